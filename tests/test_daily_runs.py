"""Day-by-day runs from saved state against the whole-table rankings."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedrank.plans import communities_daily, daily_runs, posts_daily
from feedrank.plans.communities_daily import DailyCommunities
from feedrank.sources.feed import Feed, load_feed


def known_by(feed: Feed, day: int) -> Feed:
    return Feed(*(feed.table(k).where(F.col("day") <= day) for k in ("posts", "comments", "likes", "friendships")))


def test_days_in_order_equal_batch_and_reruns_repeat(spark, tiny, scratch_dir):
    feed = load_feed(spark, tiny)
    state, out = f"{scratch_dir}/state", f"{scratch_dir}/out"
    for day in range(1, 7):
        daily_runs.advance_post_days(spark, feed, day, day, f"{state}/posts", out)
        daily_runs.advance_community_days(spark, feed, day, day, f"{state}/graph", out)
    published = spark.read.parquet(f"{out}/posts/rankings").select("day", "rank", "post_id", "score")
    # Each day equals the whole-table ranking over the rows delivered by then
    # (a reply may arrive before its parent, which only later days can see).
    for day in range(1, 7):
        ranked = posts_daily.rank_posts(posts_daily.daily_scores(known_by(feed, day)).scores())
        expected = sorted(map(tuple, ranked.where(F.col("day") == day).collect()))
        assert sorted(map(tuple, published.where(F.col("day") == day).collect())) == expected
    comms = spark.read.parquet(f"{out}/communities/rankings").select("day", "rank", "comment_id", "range_size")
    expected_c = communities_daily.top_communities_daily(spark, tiny).where("day <= 6")
    assert sorted(map(tuple, comms.collect())) == sorted(map(tuple, expected_c.collect()))
    # Rerunning a day from the same saved state gives the same rows.
    before = sorted(map(tuple, published.where("day = 6").collect()))
    daily_runs.advance_post_days(spark, feed, 6, 6, f"{state}/posts", out)
    again = spark.read.parquet(f"{out}/posts/rankings").select("day", "rank", "post_id", "score")
    assert sorted(map(tuple, again.where("day = 6").collect())) == before


def test_missing_state_fails(spark, tiny, scratch_dir):
    try:
        daily_runs.advance_post_days(spark, load_feed(spark, tiny), 5, 5, f"{scratch_dir}/none", f"{scratch_dir}/out")
    except FileNotFoundError:
        return
    raise AssertionError("a day after the first needs the previous day's state")


def test_backfill_builds_the_liker_graphs_once(spark, tiny, monkeypatch):
    built, init = [], DailyCommunities.__init__
    monkeypatch.setattr(DailyCommunities, "__init__", lambda self, feed: built.append(1) or init(self, feed))
    assert daily_runs.backfill_rankings(spark, tiny, 59, 60).count() > 0
    assert len(built) == 1
