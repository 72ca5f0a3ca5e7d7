"""Daily rankings of replies that arrive in an earlier file than their parent.

The feed is made up for the test: a third of the replies come before their
parent, some after their post expired.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrank.plans import daily_runs
from feedrank.plans.posts_daily import daily_scores, rank_posts
from feedrank.sources.feed import Feed

LAST = 30
TS = dt.datetime(2025, 2, 1)


def made_up_rows() -> tuple[dict, dict]:
    """Posts as ``id: day``, comments as ``id: (day, parent comment, post)``."""
    random = np.random.default_rng(12)
    posts = {100 + i: int(random.integers(1, 16)) for i in range(14)}
    comments = {}
    for number in range(160):
        day = int(random.integers(1, LAST + 1))
        near = [c for c, (other, *_) in comments.items() if -4 <= other - day <= 6]
        if near and random.random() < 0.75:
            comments[number] = (day, int(random.choice(near)), None)
        else:
            comments[number] = (day, None, int(random.choice(list(posts))))
    return posts, comments


@pytest.fixture(scope="module")
def feed(spark) -> Feed:
    posts, comments = made_up_rows()
    post_rows = [(TS, p, 1, "text", "name", day) for p, day in posts.items()]
    rows = [(TS, c, 1, "text", "name", reply, post, day) for c, (day, reply, post) in comments.items()]
    post_rows += [(TS, 100, 1, "text", "name", LAST)]  # delivered again
    return Feed(
        spark.createDataFrame(post_rows, "ts timestamp, post_id long, user_id long, post string, user_name string, day long"),
        spark.createDataFrame(rows, "ts timestamp, comment_id long, user_id long, comment string, user_name string, "
                              "comment_replied long, post_commented long, day long"),
        spark.createDataFrame([], "ts timestamp, user_id long, comment_id long, day long"),
        spark.createDataFrame([], "ts timestamp, user_id_1 long, user_id_2 long, day long"),
    )


def ranked_as_delivered() -> list[tuple]:
    """Day loop in which a reply counts once its whole chain has arrived."""
    posts, comments = made_up_rows()
    joining = defaultdict(list)
    for comment, (born, reply, post) in comments.items():
        known = born
        while reply is not None:
            day, reply, post = comments[reply]
            known = max(known, day)
        if born >= posts[post]:
            joining[max(known, posts[post])].append((post, born))
    live, found = {}, []
    for day in range(1, LAST + 1):
        live |= {post: [born] for post, born in posts.items() if born == day}
        for post, born in joining[day]:
            if post in live:
                live[post].append(born)
        totals = sorted((-sum(10 - day + born for born in items), post) for post, items in live.items())
        found += [(day, rank, post, -total) for rank, (total, post) in enumerate(totals[:3], 1)]
        live = {post: items for post, items in live.items() if sum(9 - day + born for born in items) > 0}
    return found


def published(spark, folder: str) -> list[tuple]:
    rows = spark.read.parquet(folder).select(F.col("day").cast("long"), "rank", "post_id", "score")
    return sorted(map(tuple, rows.collect()))


def test_days_run_in_order_count_replies_as_delivered(spark, feed, scratch_dir):
    first = 1
    for last in (13, 14, 15, LAST):
        daily_runs.advance_post_days(spark, feed, first, last, f"{scratch_dir}/state", scratch_dir)
        first = last + 1
    assert published(spark, f"{scratch_dir}/posts/rankings") == ranked_as_delivered()
