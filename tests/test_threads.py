"""Reply roots: deep chains in any order, orphans, cycles, parent kinds."""

from __future__ import annotations

import datetime as dt
import random

import brute
from pyspark.sql import functions as F

from feedrank.operators import threads as thr
from feedrank.plans import threads as plans

T0 = dt.datetime(2024, 1, 1, 8, 0, 0)
COMMENT_SCHEMA = (
    "ts timestamp, comment_id long, user_id long, comment string, user_name string, "
    "comment_replied long, post_commented long, day long"
)


def comments_df(spark, rows):
    full = [(T0, cid, 7, "c", "u", rep, post, day) for cid, rep, post, day in rows]
    return spark.createDataFrame(full, COMMENT_SCHEMA)


def posts_df(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "post_id long")


def roots_of(spark, comment_rows, post_ids):
    comments = comments_df(spark, comment_rows)
    out = thr.resolve_roots(thr.comment_parents(comments), posts_df(spark, post_ids))
    return {r.comment_id: (r.post_id, r.depth, r.status) for r in out.collect()}


def test_deep_chain_in_shuffled_order(spark):
    depth = 200
    rows = [(1000, None, 1, 1)] + [(1000 + i, 1000 + i - 1, None, 1) for i in range(1, depth)]
    random.Random(7).shuffle(rows)
    got = roots_of(spark, rows, [1])
    assert all(v[0] == 1 and v[2] == "rooted" for v in got.values())
    assert got[1000 + depth - 1][1] == depth
    assert got[1000][1] == 1


def test_orphans_cycles_and_missing_parents(spark):
    rows = [
        (10, None, 1, 1),  # direct comment on a known post
        (11, 10, None, 1),  # reply to it
        (12, 99, None, 1),  # reply to an unknown comment
        (13, None, 98, 1),  # comment on an unknown post
        (14, 15, None, 1),  # 14 and 15 reply to each other
        (15, 14, None, 1),
        (16, 14, None, 1),  # leads into the cycle
        (17, None, None, 1),  # no parent at all
        (18, 17, None, 1),  # reply to the parentless comment
        (19, 10, 2, 1),  # both parents set: the comment wins
    ]
    got = roots_of(spark, rows, [1, 2])
    assert got[10] == (1, 1, "rooted")
    assert got[11] == (1, 2, "rooted")
    assert got[12][2] == "unknown_parent"
    assert got[13][2] == "unknown_parent"
    assert got[14][2] == got[15][2] == got[16][2] == "cycle"
    assert got[17][2] == "no_parent"
    assert got[18][2] == "no_parent"
    assert got[19] == (1, 2, "rooted")


def test_roots_match_chain_walk_on_dirty_tables(spark, odd):
    posts = brute.earliest(brute.records(brute.load(odd, "feed_posts")), "post_id", brute.POST_ORDER)
    comments = brute.earliest(
        brute.records(brute.load(odd, "feed_comments")), "comment_id", brute.COMMENT_ORDER
    )
    expected = brute.roots(posts, comments)
    got = {r.comment_id: r.post_id for r in plans.comment_thread_roots(spark, odd).collect()}
    assert got == {k: v[0] for k, v in expected.items()}
    depths = {r.comment_id: r.depth for r in plans.thread_depths(spark, odd).collect()}
    assert depths == {k: v[1] for k, v in expected.items() if v[2] == "rooted"}
    reasons = {r.comment_id: r.reason for r in plans.orphan_comments(spark, odd).collect()}
    assert reasons == {k: v[2] for k, v in expected.items() if v[2] != "rooted"}


def test_parent_kinds(spark, tiny):
    kinds = plans.comment_parent_kinds(spark, tiny)
    rows = {r.comment_id: (r.parent_kind, r.parent_id) for r in kinds.collect()}
    comments = brute.earliest(
        brute.records(brute.load(tiny, "feed_comments")), "comment_id", brute.COMMENT_ORDER
    )
    for cid, r in comments.items():
        if r["comment_replied"] is not None:
            assert rows[cid] == ("comment", r["comment_replied"])
        elif r["post_commented"] is not None:
            assert rows[cid] == ("post", r["post_commented"])
        else:
            assert rows[cid] == ("none", None)


def test_thread_shapes(spark, tiny):
    lists = {r.post_id: r.comment_ids for r in plans.posts_with_comment_lists(spark, tiny).collect()}
    sizes = {r.post_id: r for r in plans.thread_sizes(spark, tiny).collect()}
    assert set(lists) == set(sizes)
    for pid, ids in lists.items():
        assert ids == sorted(ids)
        assert sizes[pid].comments == len(ids)
        assert (sizes[pid].max_depth == 0) == (len(ids) == 0)


def test_clean_rows_keep_earliest_delivery(spark, odd):
    got = plans.clean_posts(spark, odd)
    assert got.count() == got.select("post_id").distinct().count()
    expected = brute.earliest(brute.records(brute.load(odd, "feed_posts")), "post_id", brute.POST_ORDER)
    rows = {r.post_id: r.asDict() for r in got.collect()}
    for pid, r in expected.items():
        assert rows[pid]["day"] == r["day"]
        assert rows[pid]["post"] == r["post"]
    assert got.where(F.col("post_id").isNull()).count() == 0


def test_thread_items_match_chain_walk(spark, tiny):
    posts = brute.earliest(brute.records(brute.load(tiny, "feed_posts")), "post_id", brute.POST_ORDER)
    comments = brute.earliest(
        brute.records(brute.load(tiny, "feed_comments")), "comment_id", brute.COMMENT_ORDER
    )
    rts = brute.roots(posts, comments)
    expected = {(pid, None, r["day"]) for pid, r in posts.items()}
    for cid, (pid, _, status) in rts.items():
        if status == "rooted" and comments[cid]["day"] >= posts[pid]["day"]:
            expected.add((pid, cid, comments[cid]["day"]))
    got = {(r.post_id, r.comment_id, r.day) for r in plans.thread_items(spark, tiny).collect()}
    assert got == expected


def test_comments_with_post_keep_only_rooted(spark, tiny):
    posts = brute.earliest(brute.records(brute.load(tiny, "feed_posts")), "post_id", brute.POST_ORDER)
    comments = brute.earliest(
        brute.records(brute.load(tiny, "feed_comments")), "comment_id", brute.COMMENT_ORDER
    )
    rts = brute.roots(posts, comments)
    expected = {cid: pid for cid, (pid, _, status) in rts.items() if status == "rooted"}
    rows = plans.comments_with_post(spark, tiny).collect()
    assert {r.comment_id: r.post_id for r in rows} == expected
    assert all(r.day == comments[r.comment_id]["day"] for r in rows)


def test_thread_sizes_match_chain_walk(spark, tiny):
    posts = brute.earliest(brute.records(brute.load(tiny, "feed_posts")), "post_id", brute.POST_ORDER)
    comments = brute.earliest(
        brute.records(brute.load(tiny, "feed_comments")), "comment_id", brute.COMMENT_ORDER
    )
    rts = brute.roots(posts, comments)
    per = {pid: [0, set(), 0] for pid in posts}
    for cid, (pid, depth, status) in rts.items():
        if status == "rooted":
            per[pid][0] += 1
            per[pid][1].add(comments[cid]["user_id"])
            per[pid][2] = max(per[pid][2], depth)
    expected = {pid: (n, len(users), d) for pid, (n, users, d) in per.items()}
    got = {r.post_id: (r.comments, r.commenters, r.max_depth) for r in plans.thread_sizes(spark, tiny).collect()}
    assert got == expected
