"""Physical plans: no all-pairs joins, pruned scans, partial top-k."""

from __future__ import annotations

from feedrank.operators import dedup
from feedrank.plans import communities_daily, communities_event, posts_daily, threads
from feedrank.sources.feed import load_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_liker_graphs_use_equi_joins(spark, tiny):
    for df in (
        communities_daily.comment_liker_edges(spark, tiny),
        communities_daily.liker_friend_edges(spark, tiny),
        communities_event.WindowCommunities(communities_event.load_feed(spark, tiny), 1, 60).sub_edges,
    ):
        text = plan_text(df)
        assert "CartesianProduct" not in text
        assert "BroadcastNestedLoopJoin" not in text


def test_daily_top_k_is_limited_before_the_shuffle(spark, tiny):
    text = plan_text(posts_daily.top_posts_daily(spark, tiny))
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text
