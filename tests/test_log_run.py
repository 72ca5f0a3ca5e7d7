"""The whole run over new log files against the rankings of all rows together."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedrank.plans import ingest, log_run
from feedrank.plans.communities_daily import DailyCommunities
from feedrank.plans.posts_daily import daily_scores, rank_posts
from feedrank.sources.feed import Feed, load_feed


def test_new_files_continue_both_rankings_and_reruns_repeat(spark, tiny, scratch_dir):
    found = sorted(map(tuple, log_run.rank_new_log_files(spark, tiny, scratch_dir, last_day=75).collect()))
    stored = load_feed(spark, tiny)
    new = {
        "posts": ingest.parse_post_lines(spark, tiny),
        "comments": ingest.parse_comment_lines(spark, tiny),
        "likes": ingest.parse_like_lines(spark, tiny),
        "friendships": ingest.parse_friendship_lines(spark, tiny),
    }
    feed = Feed(**{k: stored.table(k).unionByName(rows.select(*stored.table(k).columns)) for k, rows in new.items()})
    posts = rank_posts(daily_scores(feed, 75).scores()).where("day >= 61").collect()
    communities = DailyCommunities(feed).top().where("day >= 61").collect()
    expected = [("posts", *row) for row in posts] + [("communities", *row) for row in communities]
    assert [row[:5] for row in found] == sorted(expected)
    assert {row[1] for row in found if row[0] == "posts"} > {70, 71}
    assert all(row[5].split("|")[2] == str(row[3]) for row in found)

    reports = spark.read.text(f"{scratch_dir}/reports/posts", wholetext=True)
    assert reports.count() == len({row[1] for row in found if row[0] == "posts"})
    tables = [f"{scratch_dir}/tables/{name}" for name in ("feed_comments", "rejected_lines")]
    before = [spark.read.parquet(table).count() for table in tables] + [reports.agg(F.sum(F.crc32("value"))).first()[0]]
    again = sorted(map(tuple, log_run.rank_new_log_files(spark, tiny, scratch_dir, last_day=75).collect()))
    reports = spark.read.text(f"{scratch_dir}/reports/posts", wholetext=True)
    after = [spark.read.parquet(table).count() for table in tables] + [reports.agg(F.sum(F.crc32("value"))).first()[0]]
    assert again == found and after == before
