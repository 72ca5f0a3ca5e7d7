"""Reply threads: parents, roots and depths of comments.

A comment replies either to another comment (``comment_replied``, which wins
when both are set) or directly to a post (``post_commented``). Its root is the
post reached by following parents. Chains can be hundreds deep and arrive in
any order, so roots are resolved by pointer doubling: each round replaces an
unresolved comment's pointer with its parent's pointer, which halves the
remaining distance. A chain of depth ``L`` resolves in about ``log2(L)``
jumps, each one shuffle join of the still-unresolved comments with their
parents; their new state is checkpointed after every jump, which cuts the
lineage and makes the round's result survive the loss of an executor. Resolved
comments stay where they were written and are only read by later rounds.

Chains that end at an unknown id or at a comment without a parent are marked
as such. Rows still unresolved when a round resolves nothing new lie on, or
lead into, a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrank.session import cut_lineage

PENDING = "pending"
ROOTED = "rooted"
NO_PARENT = "no_parent"
UNKNOWN_PARENT = "unknown_parent"
CYCLE = "cycle"


def comment_parents(comments: DataFrame) -> DataFrame:
    """Classify each comment's parent: ``comment``, ``post`` or ``none``.

    Returns ``comment_id, parent_kind, parent_id``.
    """
    kind = (
        F.when(F.col("comment_replied").isNotNull(), F.lit("comment"))
        .when(F.col("post_commented").isNotNull(), F.lit("post"))
        .otherwise(F.lit("none"))
    )
    return comments.select(
        "comment_id",
        kind.alias("parent_kind"),
        F.coalesce("comment_replied", "post_commented").alias("parent_id"),
    )


def resolve_roots(
    parents: DataFrame, post_ids: DataFrame, max_rounds: int = 64, carry: str | None = None
) -> DataFrame:
    """Resolve every comment to the post at the root of its reply chain.

    ``parents`` has one row per comment (``comment_id, parent_kind,
    parent_id``); ``post_ids`` lists the known posts (``post_id``).

    Returns ``comment_id, post_id, depth, status``: ``post_id`` and ``depth``
    (comments on the path up to the post, the comment included) are set when
    ``status`` is ``rooted``; otherwise ``status`` names why the chain fails:
    ``no_parent``, ``unknown_parent`` or ``cycle``.

    With ``carry``, a column of both ``parents`` and ``post_ids``, the result
    also has ``carry``: its largest value along the chain, the root post
    included (for example the day by which the whole chain was delivered).
    """
    post_cols = [F.col("post_id").alias("_known_post")]
    if carry:
        post_cols.append(F.col(carry).alias("_post_carry"))
        known = post_ids.groupBy("post_id").agg(F.max(carry).alias(carry)).select(*post_cols)
    else:
        known = post_ids.select(*post_cols).distinct()
    extra = []
    if carry:
        extra = [F.greatest(F.col(carry), F.coalesce("_post_carry", F.col(carry))).alias("carry")]
    init = parents.join(known, parents.parent_id == known._known_post, "left").select(
        *extra,
        "comment_id",
        F.when(F.col("parent_kind") == "comment", F.col("parent_id")).alias("ptr"),
        F.when(F.col("parent_kind") == "comment", F.lit(1)).cast("long").alias("hops"),
        F.when(
            (F.col("parent_kind") == "post") & F.col("_known_post").isNotNull(),
            F.col("parent_id"),
        ).alias("post_id"),
        F.when(
            (F.col("parent_kind") == "post") & F.col("_known_post").isNotNull(), F.lit(1)
        )
        .cast("long")
        .alias("depth"),
        F.when(F.col("parent_kind") == "comment", F.lit(PENDING))
        .when(F.col("parent_kind") == "none", F.lit(NO_PARENT))
        .when(F.col("_known_post").isNotNull(), F.lit(ROOTED))
        .otherwise(F.lit(UNKNOWN_PARENT))
        .alias("status"),
    )
    comments = cut_lineage(init)
    waiting = F.col("status") == PENDING
    settled, pending = comments.where(~waiting), comments.where(waiting)
    pending_count = pending.count()
    rounds = 0
    while pending_count > 0:
        if rounds == max_rounds:
            raise RuntimeError(f"reply chains have not settled after {max_rounds} rounds")
        rounds += 1
        stepped = cut_lineage(_jump(pending, settled.unionByName(pending), bool(carry)))
        settled, pending = settled.unionByName(stepped.where(~waiting)), stepped.where(waiting)
        still = pending.count()
        if still == pending_count:
            break
        pending_count = still
    out = [F.col("carry").alias(carry)] if carry else []
    found = settled.unionByName(pending.withColumn("status", F.lit(CYCLE)))
    return found.select("comment_id", "post_id", "depth", "status", *out)


def _jump(pending: DataFrame, state: DataFrame, carry: bool = False) -> DataFrame:
    """One pointer jump: every ``pending`` comment takes over its parent's ``state``."""
    parent = state.select(
        F.col("comment_id").alias("ptr"),
        F.col("ptr").alias("p_ptr"),
        F.col("hops").alias("p_hops"),
        F.col("post_id").alias("p_post"),
        F.col("depth").alias("p_depth"),
        F.col("status").alias("p_status"),
        *([F.col("carry").alias("p_carry")] if carry else []),
    )
    p_status = F.col("p_status")
    extra = [F.greatest("carry", F.coalesce("p_carry", F.col("carry"))).alias("carry")] if carry else []
    return pending.join(parent, "ptr", "left").select(
        *extra,
        "comment_id",
        F.when(p_status == PENDING, F.col("p_ptr")).alias("ptr"),
        F.when(p_status == PENDING, F.col("hops") + F.col("p_hops")).alias("hops"),
        F.when(p_status == ROOTED, F.col("p_post")).alias("post_id"),
        F.when(p_status == ROOTED, F.col("hops") + F.col("p_depth")).alias("depth"),
        F.when(p_status.isNull(), F.lit(UNKNOWN_PARENT)).otherwise(p_status).alias("status"),
    )


def thread_roots(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Roots of deduplicated ``comments`` among the ids of ``posts``."""
    return resolve_roots(comment_parents(comments), posts.select("post_id"))
