"""The change feed of communities against the ranking at single instants."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from feedrank.operators import range_steps
from feedrank.plans import communities_feed
from feedrank.plans.communities_event import top_communities_as_of
from tests import brute

START = dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)
TICK = dt.timedelta(microseconds=1)


@pytest.fixture(scope="module")
def made_up_feed(spark, tmp_path_factory):
    """A small feed, invented for the test, with events that fall together."""
    random = np.random.default_rng(6)

    def at() -> dt.datetime:
        return START + dt.timedelta(hours=int(random.integers(0, 24 * 12)))

    comments = [(at(), c, 1, None, None, None, 1, 1) for c in [*range(12), 3, 4]]
    likes = [(at(), int(u), int(c), 1) for u, c in zip(random.integers(0, 14, 260), random.integers(0, 14, 260))]
    friends = [(at(), int(a), int(b), 1) for a, b in random.integers(0, 14, (45, 2))]
    folder = str(tmp_path_factory.mktemp("communities-feed"))
    for name, rows, schema in (
        ("feed_comments", comments, "ts timestamp, comment_id long, user_id long, comment string, user_name string, "
         "comment_replied long, post_commented long, day long"),
        ("comment_likes", likes, "ts timestamp, user_id long, comment_id long, day long"),
        ("friend_links", friends, "ts timestamp, user_id_1 long, user_id_2 long, day long"),
        ("feed_posts", [], "ts timestamp, post_id long, user_id long, post string, user_name string, day long"),
    ):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder, comments, likes, friends


def ranking(comments, likes, friends, at: dt.datetime) -> tuple[list, list]:
    created: dict = {}
    for ts, comment, *_ in comments:
        created[comment] = min(ts, created.get(comment, ts))
    pairs = {(min(a, b), max(a, b)) for ts, a, b, _ in friends if a != b and ts <= at}
    found = []
    for comment, ts in created.items():
        if at - dt.timedelta(days=7) <= ts <= at:
            users = {u for t, u, c, _ in likes if c == comment and t <= at}
            labels = list(brute.components(users, {p for p in pairs if users.issuperset(p)}).values())
            found.append((-max(map(labels.count, labels), default=0), comment))
    best = sorted(found)[:5]
    return [c for _, c in best], [-size for size, _ in best]


@pytest.mark.parametrize("slice_edges", [range_steps.SLICE_EDGES, 3])
def test_feed_equals_the_ranking_at_every_instant(spark, made_up_feed, monkeypatch, slice_edges):
    folder, *tables = made_up_feed
    monkeypatch.setattr(range_steps.range_steps, "__defaults__", (slice_edges,))
    events = {row[0] for table in tables for row in table}
    events |= {row[0] + dt.timedelta(days=7) + TICK for row in tables[0]}
    expected, before = [], ([], [])
    for at in sorted(events):
        now = ranking(*tables, at)
        if now != before:
            expected.append((at.replace(tzinfo=None), *now))
        before = now
    found = communities_feed.top_communities_change_feed(spark, folder).orderBy("at").collect()
    assert [(row["at"], row.comment_ids, row.range_sizes) for row in found] == expected
    assert expected[-1][1] == []


def test_feed_agrees_with_the_batch_ranking(spark, small):
    feed = communities_feed.top_communities_change_feed(spark, small).orderBy("at").collect()
    for row in (feed[len(feed) // 2], feed[-40]):
        held = top_communities_as_of(spark, small, as_of=str(row["at"])).orderBy("rank").collect()
        assert [(r.comment_id, r.range_size) for r in held] == list(zip(row.comment_ids, row.range_sizes))
