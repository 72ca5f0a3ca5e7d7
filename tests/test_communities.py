"""Liker groups and ranges: a hand-worked sample, brute force, graph shapes."""

from __future__ import annotations

import datetime as dt
import random

import brute
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedrank.operators import communities as com
from feedrank.operators.components import connected_components, linked_components
from feedrank.plans import communities_daily as cd
from feedrank.plans import communities_event as ce
from feedrank.sources.feed import Feed, load_feed

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, 12)

# A hand-made sample: three comments, their likers and friendships.
SAMPLE_LIKES = [(u, 10001) for u in range(1, 10)] + [(u, 20001) for u in range(101, 105)]
SAMPLE_EDGES = [(1, 8), (2, 1), (2, 3), (9, 2), (3, 9), (4, 3), (5, 6), (7, 6), (101, 102), (102, 103), (104, 101)]


def sample_feed(spark, like_day=1, edge_day=1, extra_likes=(), extra_edges=()):
    comments = spark.createDataFrame(
        [(T0, c, 1, "c", "u", None, 5, 1) for c in (10001, 20001, 30001)],
        "ts timestamp, comment_id long, user_id long, comment string, user_name string, "
        "comment_replied long, post_commented long, day long",
    )
    likes = spark.createDataFrame(
        [(T0, u, c, like_day) for u, c in list(SAMPLE_LIKES) + list(extra_likes)],
        "ts timestamp, user_id long, comment_id long, day long",
    )
    edges = spark.createDataFrame(
        [(T0, a, b, edge_day) for a, b in list(SAMPLE_EDGES) + list(extra_edges)],
        "ts timestamp, user_id_1 long, user_id_2 long, day long",
    )
    posts = spark.createDataFrame([], "ts timestamp, post_id long, user_id long, post string, user_name string, day long")
    return Feed(posts, comments, likes, edges)


def test_sample_ranges(spark):
    ranges = {r.comment_id: r.range_size for r in cd.DailyCommunities(sample_feed(spark)).ranges.collect()}
    assert ranges == {10001: 6, 20001: 4, 30001: 0}


def test_repeats_reversed_edges_and_self_pairs_do_not_change_ranges(spark):
    feed = sample_feed(
        spark,
        extra_likes=[(1, 10001), (1, 10001), (101, 20001)],
        extra_edges=[(8, 1), (3, 2), (5, 5), (9, 9)],
    )
    ranges = {r.comment_id: r.range_size for r in cd.DailyCommunities(feed).ranges.collect()}
    assert ranges == {10001: 6, 20001: 4, 30001: 0}


def test_likes_on_a_later_day_do_not_count(spark):
    ranges = {r.comment_id: r.range_size for r in cd.DailyCommunities(sample_feed(spark, like_day=2)).ranges.collect()}
    assert ranges == {10001: 0, 20001: 0, 30001: 0}


def test_friends_made_after_the_day_do_not_count(spark):
    ranges = {r.comment_id: r.range_size for r in cd.DailyCommunities(sample_feed(spark, edge_day=2)).ranges.collect()}
    assert ranges == {10001: 1, 20001: 1, 30001: 0}


def test_groups_and_details(spark):
    dc = cd.DailyCommunities(sample_feed(spark))
    groups = {(r.comment_id, r.grp): (r.members, r.size) for r in dc.groups().collect()}
    assert groups[(10001, 1)] == ([1, 2, 3, 4, 8, 9], 6)
    assert groups[(10001, 2)] == ([5, 6, 7], 3)
    assert groups[(20001, 1)] == ([101, 102, 103, 104], 4)
    details = {r.comment_id: r for r in cd.winner_details(dc, dc.top(5)).collect()}
    assert details[10001].groups == [[1, 2, 3, 4, 8, 9], [5, 6, 7]]
    assert details[10001].edges[0] == [1, 2]
    assert details[30001].groups == [] and details[30001].edges == []


def test_daily_ranges_match_brute_force(spark, tiny, odd):
    for folder in (tiny, odd):
        got = {(r.day, r.comment_id): r.range_size for r in cd.comment_ranges_daily(spark, folder).collect()}
        assert got == brute.daily_ranges(folder)


def test_window_ranges_match_brute_force(spark, tiny):
    at = dt.datetime(2025, 4, 2, tzinfo=UTC)
    expected = brute.window_ranges(tiny, at, dt.timedelta(days=7))
    got = {r.comment_id: (r.likers, r.range_size) for r in ce.comment_ranges_as_of(spark, tiny).collect()}
    assert got == expected
    top = [tuple(r) for r in ce.top_communities_as_of(spark, tiny).orderBy("rank").collect()]
    ranked = sorted((-r, c) for c, (_, r) in expected.items())[:5]
    assert top == [(i + 1, c, -r) for i, (r, c) in enumerate(ranked)]


def components_of(spark, nodes, pairs):
    vertices = spark.createDataFrame([(1, n) for n in nodes], "g long, user_id long")
    edges = spark.createDataFrame([(1, a, b) for a, b in pairs] or [], "g long, src long, dst long")
    out = connected_components(vertices, edges, ["g"])
    return {r.user_id: r.component for r in out.collect()}


def test_long_path_and_star(spark):
    order = list(range(1, 301))
    random.Random(3).shuffle(order)
    path = list(zip(order, order[1:]))
    got = components_of(spark, order, path)
    assert set(got.values()) == {1}
    star = [(500, i) for i in range(501, 560)]
    got = components_of(spark, [500] + list(range(501, 560)) + [999], star)
    assert got[999] == 999 and {got[i] for i in range(501, 560)} == {500}


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 30), st.integers(1, 30)), max_size=40))
def test_components_match_search(spark, pairs):
    nodes = sorted({n for p in pairs for n in p} | {31})
    pairs = [(a, b) for a, b in pairs if a != b]
    assert components_of(spark, nodes, pairs) == brute.components(set(nodes), set(pairs))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 3), st.integers(1, 15), st.integers(1, 15)), max_size=40))
def test_crowded_graphs_get_the_groups_of_small_ones(spark, rows):
    vertices = spark.createDataFrame([(g, n) for g in range(1, 4) for n in range(1, 16)], "g long, user_id long")
    edges = spark.createDataFrame(rows, "g long, src long, dst long")
    spread = {tuple(r) for r in connected_components(vertices, edges, ["g"], most=10).collect()}
    expected = {
        (g, n, c)
        for g in range(1, 4)
        for n, c in brute.components(set(range(1, 16)), {(a, b) for h, a, b in rows if h == g and a != b}).items()
    }
    assert spread == expected


def test_liker_graphs_are_stored_once_for_all_later_steps(spark):
    dc = cd.DailyCommunities(sample_feed(spark))
    assert dc.likers.inputFiles() and dc.sub_edges.inputFiles() and dc.components.inputFiles()


def test_likers_without_friends_are_not_stored_again(spark):
    """Two friends among 50 likers of comment 7; nobody likes comment 8."""
    graph = [(1, 7, 1, 2)]
    likers = spark.createDataFrame([(1, 7, u) for u in range(1, 51)], "day long, comment_id long, user_id long")
    linked = linked_components(spark.createDataFrame(graph, "day long, comment_id long, src long, dst long"), cd.KEYS)
    assert sorted(tuple(r) for r in linked.collect()) == [(1, 7, 1, 1), (1, 7, 2, 1)]
    candidates = spark.createDataFrame([(1, 7), (1, 8), (2, 9)], "day long, comment_id long")
    likers = likers.union(spark.createDataFrame([(2, 9, 5)], likers.schema))
    assert sorted(tuple(r) for r in com.ranges(candidates, likers, linked, cd.KEYS).collect()) == [
        (1, 7, 2), (1, 8, 0), (2, 9, 1),
    ]


def test_community_members_are_the_largest_group(spark, tiny):
    members = {}
    for r in cd.community_members(spark, tiny).collect():
        members.setdefault((r.day, r.comment_id), set()).add(r.user_id)
    comps = {}
    for r in cd.comment_liker_components(spark, tiny).collect():
        comps.setdefault((r.day, r.comment_id), {}).setdefault(r.component, set()).add(r.user_id)
    top = {(r.day, r.comment_id): r.range_size for r in cd.top_communities_daily(spark, tiny).collect()}
    for key, size in top.items():
        if size == 0:
            assert key not in members
            continue
        groups = comps[key]
        best = min(groups, key=lambda label: (-len(groups[label]), label))
        assert members[key] == groups[best] and len(members[key]) == size


def test_members_are_looked_up_in_the_graphs_of_winners_only(spark, tiny, monkeypatch):
    asked, of = [], cd.DailyCommunities.components_of
    monkeypatch.setattr(cd.DailyCommunities, "components_of", lambda dc, graphs: asked.append(graphs.count()) or of(dc, graphs))
    monkeypatch.setattr(cd.DailyCommunities, "components", None)
    found = cd.community_members(spark, tiny, k=1).select("day").distinct().count()
    assert asked == [found]


def test_community_ranking_changes_follow_lists(spark, tiny):
    top = cd.top_communities_daily(spark, tiny).collect()
    last = max(r.day for r in spark.read.parquet(f"{tiny}/feed_comments.parquet").select("day").collect())
    lists = {d: ([], []) for d in range(1, last + 1)}
    for r in sorted(top, key=lambda r: (r.day, r.rank)):
        lists[r.day][0].append(r.comment_id)
        lists[r.day][1].append(r.range_size)
    expected, prev = [], []
    for d in range(1, last + 1):
        if lists[d][0] != prev:
            expected.append((d, lists[d][0], lists[d][1]))
        prev = lists[d][0]
    got = [(r.day, r.comment_ids, r.range_sizes) for r in cd.community_ranking_changes(spark, tiny).orderBy("day").collect()]
    assert got == expected


def test_friendships_of_busy_users_are_looked_up_from_the_quieter_end(spark):
    # Made-up likes: user 1 likes everything and is everyone's friend.
    likers = [(1, c, 1) for c in range(100)] + [(1, u, u) for u in range(2, 50)]
    likers = spark.createDataFrame(likers, "day long, comment_id long, user_id long")
    edges = spark.createDataFrame([(1, u) for u in range(2, 60)], "src long, dst long")
    near = com.from_quieter_end(edges, likers)
    assert near.join(likers, near.near == likers.user_id).count() == 48
    found = com.liker_edges(likers, edges, ["day", "comment_id"]).collect()
    assert sorted(tuple(r) for r in found) == [(1, u, 1, u) for u in range(2, 50)]


def test_details_read_the_texts_of_winners_only(spark, monkeypatch):
    read, clean = [], cd.dedup.clean_comments
    monkeypatch.setattr(cd.dedup, "clean_comments", lambda rows: read.append(rows.count()) or clean(rows))
    dc = cd.DailyCommunities(sample_feed(spark))
    assert [r.comment for r in cd.winner_details(dc, dc.top(1)).collect()] == ["c"]
    assert read == [1]


def test_friendships_made_after_a_comments_end_are_left_out(spark):
    likers = spark.createDataFrame(
        [(7, u, 10, 20) for u in (1, 2, 3)], "comment_id long, user_id long, liked_at long, end long"
    )
    edges = spark.createDataFrame([(1, 2, 15), (2, 3, 20)], "src long, dst long, since long")
    assert [tuple(r) for r in com.timed_liker_edges(likers, edges).collect()] == [(7, 1, 2, 15)]


def test_friends_who_did_not_like_the_comment_leave_before_they_are_looked_up(spark):
    """Two friends like comment 7, each with 500 friends who like comment 8."""
    others = range(100, 600)
    likers = spark.createDataFrame(
        [(7, 1), (7, 2), *((8, user) for user in others)], "comment_id long, user_id long"
    )
    edges = spark.createDataFrame([(1, 2), *((end, user) for end in (1, 2) for user in others)], "src long, dst long")
    met = com.likely_pairs(likers, edges, ["comment_id"]).select("comment_id", "near", "far").collect()
    assert (7, 1, 2) in {(r.comment_id, *sorted((r.near, r.far))) for r in met}
    assert len(met) < 100
    assert [tuple(r) for r in com.liker_edges(likers, edges, ["comment_id"]).collect()] == [(7, 1, 2)]


def test_likes_and_friendships_after_the_last_instant_leave_first(spark, tiny):
    feed, at = load_feed(spark, tiny), dt.datetime(2025, 3, 20, tzinfo=UTC)
    wc = ce.WindowCommunities(feed, 0, 0, origin="2025-03-20 00:00:00")
    micros = int(at.timestamp()) * 1_000_000
    assert feed.likes.where(F.col("ts") > F.lit(at)).count() and feed.friendships.where(F.col("ts") > F.lit(at)).count()
    assert 0 < wc.likes.agg(F.max("at")).first()[0] <= micros
    assert 0 < wc.friends.agg(F.max("since")).first()[0] <= micros
