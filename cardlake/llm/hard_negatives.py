"""Hard negatives: for an anchor and a similar vector of its label, vectors of other labels that score a little lower.

Anchors are joined to a spanning tree with short edges. The inner products of
an anchor with all candidates bound those of its children in the tree: moving
from one anchor to the other changes a product by at most the length of the
edge times the length of the candidate. So a child multiplies only candidates
whose bounds reach its window of wanted scores; all others keep their bounds
for the next children. Nothing within a window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import QUERIES, best, is_usable, keep_best, matrix, search_blocks
from cardlake.llm.store import stored

#: Candidates per block, and anchors that are multiplied at once.
BLOCK, BATCH = 8_192, 64


def spanning_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, edge length and depth of each point in the tree of the shortest edges; point 0 is the root."""
    squares = np.einsum("ij,ij->i", points, points)
    distances = np.sqrt(np.maximum(squares[:, None] + squares - 2 * points @ points.T, 0))
    parent, depth = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    edge = distances[0].copy()
    left = np.ones(len(points), bool)
    left[0], edge[0] = False, 0
    for _ in range(len(points) - 1):
        new = np.flatnonzero(left)[np.argmin(edge[left])]
        left[new], depth[new] = False, depth[parent[new]] + 1
        nearer = left & (distances[new] < edge)
        parent[nearer], edge[nearer] = new, distances[new][nearer]
    return parent, edge, depth


def products_in_windows(
    anchors: np.ndarray, low: np.ndarray, high: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Inner products of anchors with all candidates for which they lie between the anchor's ``low`` and ``high``.

    Yields anchors, candidates and their products as a matrix, in which
    products outside of the window may be left out as NaN.
    """
    parent, edge, depth = spanning_tree(anchors)
    lengths = np.sqrt(np.einsum("ij,ij->i", candidates, candidates))
    middle = np.zeros((len(anchors), len(candidates)))
    spread = np.full((len(anchors), len(candidates)), np.inf, np.float32)
    order = np.argsort(depth, kind="stable")
    starts = [i for d in range(depth.max() + 1) for i in range(*np.searchsorted(depth[order], [d, d + 1]), BATCH)]
    for at, to in zip(starts, [*starts[1:], len(order)], strict=True):
        some = order[at:to]
        # Rounding of the bounds, which are stored short, must not leave out a product at the border.
        middle[some] = middle[parent[some]]
        spread[some] = spread[parent[some]] + edge[some, None] * lengths * (1 + 1e-5) + 1e-3
        reached = (middle[some] + spread[some] >= low[some, None]) & (middle[some] - spread[some] <= high[some, None])
        columns = np.flatnonzero(reached.any(axis=0))
        if len(columns):
            products = anchors[some] @ candidates[columns].T
            middle[some[:, None], columns], spread[some[:, None], columns] = products, 0
            inside = (products >= low[some, None]) & (products <= high[some, None])
            yield some, columns, np.where(inside, products, np.nan)


def _collected(found: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))


def _same_label(rows: pa.Table, asked: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
    anchor_ids, anchors = asked["query_id"].to_numpy(), matrix(asked["vector"])
    # The best few of some candidates are a lower limit for the best few of all.
    first = np.where(anchor_ids[:, None] == ids[: 16 * k], -np.inf, anchors @ vectors[: 16 * k].T)
    low = np.partition(first, -k, axis=1)[:, -k] if first.shape[1] >= k else np.full(len(anchors), -np.inf)
    found = []
    for some, columns, products in products_in_windows(anchors, low, np.full(len(anchors), np.inf), vectors):
        out = np.isnan(products) | (anchor_ids[some, None] == ids[columns])
        row, column = keep_best(np.where(out, np.inf, -products), k)
        found.append((anchor_ids[some][row], ids[columns][column], products[row, column]))
    return _collected(found)


def _other_labels(rows: pa.Table, asked: pa.Table, k: int, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    ids, vectors, labels = rows["vec_id"].to_numpy(), matrix(rows["vector"]), rows["label"].to_numpy()
    anchor_ids, anchors, own = asked["query_id"].to_numpy(), matrix(asked["vector"]), asked["label"].to_numpy()
    lists = asked["scores"].to_pylist()
    scores = np.full((len(lists), max(map(len, lists))), np.nan)  # of the anchor's positives
    for i, x in enumerate(lists):
        scores[i, : len(x)] = x
    # In whole numbers: low * positive <= 100 * negative <= high * positive.
    least, most = np.ceil(low * scores / 100), np.floor(high * scores / 100)
    found = []
    for some, columns, products in products_in_windows(anchors, np.nanmin(least, axis=1), np.nanmax(most, axis=1), vectors):
        out = np.isnan(products) | (own[some, None] == labels[columns])
        wanted = np.zeros(products.shape, bool)
        for i in range(scores.shape[1]):
            within = ~out & (products >= least[some, i, None]) & (products <= most[some, i, None])
            wanted[keep_best(np.where(within, -products, np.inf), k)] = True
        row, column = np.nonzero(wanted)
        found.append((anchor_ids[some][row], ids[columns][column], products[row, column]))
    return _collected(found)


def hard_negatives(
    vectors: DataFrame, is_anchor: F.Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers as doubles; scores are inner products, exact below 2**53. Anchors
    are the rows for which ``is_anchor`` holds. An anchor's positives are the
    ``positives`` other rows of its label with the highest scores. For each of
    them, the result has the ``negatives`` rows of other labels with the highest
    scores among those of ``low`` to ``high`` percent of the positive's score.
    Ties go to the smaller ``vec_id``; where there are fewer rows, all are returned.

    Rows without ``vec_id`` or ``label``, and null, empty or non-finite vectors
    take no part; vectors meet those of their own number of components only. Of
    rows that share a ``vec_id``, the one with the smallest label and vector
    counts. Other columns are ignored. An empty table gives no rows.
    """
    usable = vectors.where(is_usable("vector") & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    usable = usable.select("vec_id", F.struct("label", "vector", is_anchor.alias("asked")).alias("row"))
    usable = stored(usable.groupBy("vec_id").agg(F.min("row").alias("row")).select(
        "vec_id", "row.*", F.concat_ws(":", F.size("row.vector"), F.col("row.label").cast("string")).alias("kind"),
        F.size("row.vector").alias("width"),
    ), "labelled")
    anchors = usable.where("asked").withColumnRenamed("vec_id", "query_id")

    def sizes(cell: str) -> DataFrame:
        split = usable.groupBy(F.col(cell).alias("cell")).agg(
            F.ceil(F.count("*") / BLOCK).alias("n_blocks"), F.ceil(F.count_if("asked") / QUERIES).alias("n_parts")
        )
        return split.where("n_parts > 0")

    alike = best(search_blocks(
        usable.select(F.col("kind").alias("cell"), "vec_id", "vector"), anchors.select(F.col("kind").alias("cell"), "query_id", "vector"),
        lambda rows, asked: _same_label(rows, asked, positives), "long", sizes("kind"),
    ), positives, highest=True)
    alike = stored(alike.select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    windows = alike.groupBy(F.col("anchor_id").alias("query_id")).agg(F.collect_list("positive_score").alias("scores"))
    others = search_blocks(
        usable.select(F.col("width").alias("cell"), "vec_id", "vector", "label"),
        anchors.join(windows, "query_id").select(F.col("width").alias("cell"), "query_id", "vector", "label", "scores"),
        lambda rows, asked: _other_labels(rows, asked, negatives, low, high), "long", sizes("width"),
    ).select(F.col("query_id").alias("anchor_id"), F.col("vec_id").alias("negative_id"), F.col("score").alias("negative_score"))
    within = (low * F.col("positive_score") <= 100 * F.col("negative_score")) & (100 * F.col("negative_score") <= high * F.col("positive_score"))
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = alike.join(others, "anchor_id").where(within).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
