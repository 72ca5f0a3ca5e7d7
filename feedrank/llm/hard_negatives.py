"""Hard negatives: rows of another label that score just below the positives.

Rows lie in blocks, each with a cover tree. One more component gives all rows
of a tree the same length, so that the nearest row to an anchor is the one
with the largest inner product. A node covers its rows by a centre and the
distance to the farthest of them, which bounds their scores from both sides.
An anchor descends to the nodes with the highest bound first, passes by those
that lie outside its windows of allowed scores or below what it has found, and
scores the rows of the leaves exactly.

Trees are built once and stored; every anchor meets every tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrank.functions.scores import ceil_div
from feedrank.llm.storage import written
from feedrank.llm.vectors import matrix

#: Rows of a tree, and anchors that meet it in one task.
ROWS, ANCHORS = 8192, 4096
#: Children of a node, and the most rows of a leaf that do not all coincide.
CHILDREN, LEAF = 16, 128
#: Nodes with the highest bounds that an anchor opens at once.
FRONT = 256
#: Rounding of distances, against the square of the longest vector.
ROUNDING = 1e-9

TREE_SCHEMA = (
    "dims long, block long, ids array<long>, labels array<long>, vectors array<long>, centres array<long>, "
    "radii array<double>, firsts array<long>, lasts array<long>, children array<long>"
)


def build_tree(rows: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Order of ``rows`` along a cover tree, and its nodes level by level.

    Node ``i`` holds the rows ``firsts[i]:lasts[i]`` of that order; its children
    are the nodes ``children[i]:children[i + 1]``. Centres of a level's
    siblings lie at least as far apart as any row lies from its own centre.
    """
    lengths = (rows**2).sum(1)
    points = np.c_[rows.astype(float), np.sqrt(lengths.max(initial=0) - lengths)]
    order = np.arange(len(rows))

    def distances(members: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(((points[members] - points[centre]) ** 2).sum(1))

    root = distances(order, 0).max(initial=0)
    nodes, children, place = [(0, root, 0, len(rows))], [], 0
    while place < len(nodes):
        centre, radius, first, last = nodes[place]
        children.append(len(nodes))
        place += 1
        if last - first <= LEAF or radius == 0:
            continue
        members = order[first:last]
        nearest, owner, centres = distances(members, centre), np.zeros(len(members), np.int64), [centre]
        while len(centres) < CHILDREN and nearest.max() > 0:
            centres.append(int(members[nearest.argmax()]))
            away = distances(members, centres[-1])
            closer = away < nearest
            nearest[closer], owner[closer] = away[closer], len(centres) - 1
        by_owner = np.argsort(owner, kind="stable")
        order[first:last] = members[by_owner]
        ends = first + np.cumsum(np.bincount(owner, minlength=len(centres)))
        for number, end in enumerate(ends.tolist()):
            nodes.append((centres[number], float(nearest[owner == number].max()), first, end))
            first = end
    centres, radii, firsts, lasts = (np.array(x) for x in zip(*nodes, strict=True))
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    children = np.array([*children, len(nodes)])
    return order, {"centres": back[centres], "radii": radii, "firsts": firsts, "lasts": lasts, "children": children}


def joined_ranges(firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges ``firsts[i]:lasts[i]``, one range after another."""
    sizes = lasts - firsts
    return np.arange(sizes.sum()) + np.repeat(firsts - np.cumsum(sizes) + sizes, sizes)


class Windows:
    """The best rows found so far within each of an anchor's score windows."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.lows, self.highs, self.k = lows, highs, k
        self.needed = lows.copy()
        self.found = [(np.zeros(0, np.int64),) * 2 for _ in lows]

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        for number, (own, best) in enumerate(self.found):
            fits = (scores >= self.needed[number]) & (scores <= self.highs[number])
            if not fits.any():
                continue
            own, best = np.r_[own, ids[fits]], np.r_[best, scores[fits]]
            order = np.lexsort((own, -best))[: self.k]
            self.found[number] = own[order], best[order]
            if len(order) == self.k:
                self.needed[number] = best[order[-1]]

    def may_hold(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Which score ranges could still add to a window, ties included."""
        return ((high[:, None] >= self.needed) & (low[:, None] <= self.highs)).any(1)


class CoverTree:
    """A stored tree, ready to be searched."""

    def __init__(self, stored: pa.Table):
        names = ("ids", "labels", "radii", "children", "firsts", "lasts", "centres", "vectors")
        values = [stored[name][0].values.to_numpy() for name in names]
        self.ids, self.labels, self.radii, self.children, self.firsts, self.lasts, centres, vectors = values
        self.rows = vectors.astype(np.float64).reshape(len(self.ids), -1)
        self.centres = self.rows[centres]
        self.length = (self.rows**2).sum(1).max(initial=0)

    def bounds(self, anchor: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest scores that rows of these nodes can have."""
        both = (anchor**2).sum() + self.length
        away = np.sqrt(np.maximum(0, both - 2 * self.centres[nodes] @ anchor))
        radii, spare = self.radii[nodes], ROUNDING * both + ROUNDING
        low = (both - (away + radii) ** 2) / 2 - spare
        return low, (both - np.maximum(0, away - radii) ** 2) / 2 + spare

    def search(self, anchor_id: int, anchor: np.ndarray, label: int, same: bool, windows: Windows) -> None:
        """Add the rows with (``same``) or without the anchor's label to ``windows``."""
        nodes = np.zeros(1, np.int64)
        low, high = self.bounds(anchor, nodes)
        while True:
            fits = np.flatnonzero(windows.may_hold(low, high))
            if not len(fits):
                return
            fits = fits[np.argsort(-high[fits], kind="stable")]
            best, rest = nodes[fits[:FRONT]], fits[FRONT:]
            inner = self.children[best] < self.children[best + 1]
            leaves, inside = best[~inner], best[inner]
            rows = joined_ranges(self.firsts[leaves], self.lasts[leaves])
            rows = rows[((self.labels[rows] == label) == same) & (self.ids[rows] != anchor_id)]
            # Multiplying all rows in place costs less than copying many of them.
            many = 4 * len(rows) > len(self.rows)
            scores = (self.rows @ anchor)[rows] if many else self.rows[rows] @ anchor
            windows.add(self.ids[rows], scores.astype(np.int64))
            below = joined_ranges(self.children[inside], self.children[inside + 1])
            bounds = self.bounds(anchor, below)
            nodes = np.r_[nodes[rest], below]
            low, high = np.r_[low[rest], bounds[0]], np.r_[high[rest], bounds[1]]


def stored_trees(rows: DataFrame) -> DataFrame:
    """One row per block of ``rows`` (``vec_id, label, vector``) with its tree."""
    blocks = max(1, -(-rows.count() // ROWS))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        order, nodes = build_tree(matrix(table["vector"]).astype(np.int64))
        table = table.take(pa.array(order))
        columns = {"dims": table["dims"][0].as_py(), "block": table["block"][0].as_py()}
        columns |= {"ids": table["vec_id"].to_numpy(), "labels": table["label"].to_numpy()}
        columns |= {"vectors": matrix(table["vector"]).astype(np.int64).ravel(), **nodes}
        return pa.table({name: pa.array([value]) for name, value in columns.items()})

    own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    dealt = rows.select("vec_id", "label", "vector", F.size("vector").alias("dims"), own.alias("block"))
    return written(dealt.groupBy("dims", "block").applyInArrow(build, TREE_SCHEMA), "cover-trees")


def best_in_windows(trees: DataFrame, anchors: DataFrame, k: int, same: bool) -> DataFrame:
    """Each anchor's ``k`` best rows per score window, of its own or other labels.

    ``anchors`` has ``vec_id, label, vector`` and per window an entry in
    ``targets``, ``lows`` and ``highs``. Returns ``anchor_id, target, rank,
    vec_id, score``; ties go to the smaller id.
    """
    groups = max(1, -(-anchors.count() // ANCHORS))
    blocks = trees.select("dims", "block")
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group")
    asked = anchors.withColumn("dims", F.size("vector").cast("long")).select("*", group).join(blocks, "dims")
    held = trees.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(questions: pa.Table, stored: pa.Table) -> pa.Table:
        found = {name: [np.zeros(0, np.int64)] for name in ("anchor_id", "target", "vec_id", "score")}
        tree = CoverTree(stored) if questions.num_rows else None
        vectors = matrix(questions["vector"]) if questions.num_rows else []
        others = questions.select(["vec_id", "label", "targets", "lows", "highs"]).to_pylist()
        for vector, row in zip(vectors, others, strict=True):
            windows = Windows(np.array(row["lows"]), np.array(row["highs"]), k)
            tree.search(row["vec_id"], vector, row["label"], same, windows)
            for target, (ids, scores) in zip(row["targets"], windows.found, strict=True):
                found["anchor_id"].append(np.full(len(ids), row["vec_id"]))
                found["target"].append(np.full(len(ids), target))
                found["vec_id"].append(ids)
                found["score"].append(scores)
        return pa.table({name: np.concatenate(x) for name, x in found.items()})

    keys = ["dims", "block", "group"]
    # New columns for the anchors: both sides hold the blocks of one table.
    asked = asked.toDF(*asked.columns)
    met = asked.groupBy(*keys).cogroup(held.groupBy(*keys))
    best = met.applyInArrow(meet, "anchor_id long, target long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "target").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """The best negatives of every anchor for each of its positives.

    Both tables have ``vec_id, label, vector array<long>``, one row per id and
    no nulls. An anchor's positives are its ``positives`` best other rows of the
    same label; the negatives of a positive are the best rows of other labels
    whose score lies within ``least`` and ``most`` per cent of the positive's.
    Scores are inner products of vectors of equal length; ties go to the
    smaller id. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``; an anchor without positives, or a
    positive without such rows, has none. Empty tables give none either.
    """
    trees = stored_trees(rows.select("vec_id", F.col("label").cast("long"), "vector"))
    anchors = anchors.select("vec_id", F.col("label").cast("long"), "vector")
    everything = F.lit(1 << 62)
    open_anchors = anchors.select(
        "*", F.array("vec_id").alias("targets"), F.array(-everything).alias("lows"), F.array(everything).alias("highs")
    )
    near = written(best_in_windows(trees, open_anchors, positives, same=True), "positives")
    # Whole numbers of scores inside the allowed share.
    low = ceil_div(F.col("score") * least, F.lit(100))
    high = -ceil_div(F.col("score") * -most, F.lit(100))
    window = F.struct(F.col("vec_id").alias("target"), low.alias("low"), high.alias("high"))
    windows = near.select(F.col("anchor_id").alias("vec_id"), window.alias("_w")).groupBy("vec_id")
    windows = windows.agg(F.array_sort(F.collect_list("_w")).alias("_w"))
    asked = anchors.join(windows, "vec_id").select(
        "vec_id", "label", "vector",
        F.col("_w.target").alias("targets"), F.col("_w.low").alias("lows"), F.col("_w.high").alias("highs"),
    )
    found = best_in_windows(trees, asked, negatives, same=False).withColumnsRenamed(
        {"target": "positive_id", "vec_id": "negative_id", "score": "negative_score"}
    )
    scores = near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
