"""Approximate nearest neighbours along shifted space-filling curves.

Vectors are projected to a few dimensions and placed on a Hilbert curve, on
which places close to each other are mostly close in space too. Each of
several orders uses its own random projection and grid shift, so that
neighbours which one curve separates meet on another. Every order is cut into
ranges of its keys; a query is compared with the vectors of its own range and
of the two beside it, and the bests of all orders are merged.

Projections, grids and range limits come from a sample of bounded size; all
vectors are indexed. Compared vectors are ranked by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.blocks import QUERIES, best, is_usable, keep_best, matrix, search_blocks
from cardlake.llm.store import stored

#: Vectors per block.
BLOCK = 16_384
#: Vectors that a range holds at least, for each result asked for.
PER_RESULT = 10


def hilbert_keys(grid: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of ``grid``, whose numbers are below ``2**bits``.

    Works on all rows at once, from the highest bit down: each level turns and
    mirrors the axes of the levels below (J. Skilling's transform).
    """
    axes = grid.T.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        lower = (1 << level) - 1
        for axis in axes:
            mirrored = (axis >> level) & 1 == 1
            swapped = np.where(mirrored, 0, (axes[0] ^ axis) & lower)
            axes[0] ^= np.where(mirrored, lower, swapped)
            if axis is not axes[0]:
                axis ^= swapped
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    turned = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where((axes[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    axes ^= turned
    keys = np.zeros(len(grid), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << 1) | ((axis >> level) & 1)
    return keys


class Curves:
    """Several shifted Hilbert orders, fitted to a sample of vectors."""

    def __init__(self, sample: np.ndarray, orders: int, ranges: int, dims: int = 8, bits: int = 7, seed: int = 7):
        rng = np.random.default_rng(seed)
        width = sample.shape[1]
        self.bits, self.orders = bits, []
        for _ in range(orders):
            axes = np.linalg.qr(rng.normal(size=(width, width)))[0][:, : min(dims, width)]
            placed = sample @ axes
            low, span = placed.min(axis=0), np.ptp(placed, axis=0) + 1e-12
            corner = low - rng.random(axes.shape[1]) * span
            order = [axes, corner, 2 * span]
            keys = np.sort(self._keys(sample, order))
            # Each limit once: an empty range would keep those on both sides of it apart.
            limits = np.unique(keys[np.linspace(0, len(keys), ranges + 1)[1:-1].astype(int)])
            self.orders.append((*order, limits))

    def _keys(self, vectors: np.ndarray, order: list) -> np.ndarray:
        axes, corner, span = order
        cells = np.floor((vectors @ axes - corner) / span * (1 << self.bits))
        return hilbert_keys(np.clip(cells, 0, (1 << self.bits) - 1), self.bits)

    def ranges(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Each vector's range, for one order after the other."""
        for *order, limits in self.orders:
            yield np.searchsorted(limits, self._keys(vectors, order), side="right")


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int, orders: int = 20, ranges: int = 60, sample: int = 5_000
) -> DataFrame:
    """Each query's ``k`` nearest rows found: ``query_id, rank, vec_id, score`` (Euclidean distance).

    ``vectors`` has ``vec_id`` and ``vector``; queries are its rows for which
    ``is_query`` holds, and a query is never its own result. Ties go to the
    smaller ``vec_id``. The curves are fitted to at most ``sample`` rows
    of each number of components and cut into at most ``ranges`` ranges. A query
    meets three ranges of each order; a table too small for ranges that make
    this cheaper than comparing all vectors is a single range.

    Vectors that are null, empty, zero, or hold null or non-finite components
    take no part, and a query meets vectors of its own number of components only.
    Of equal vectors only the ``k + 1`` smallest ``vec_id`` can be results, so only those are
    indexed. Other columns are ignored. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    kind = dict(vectors.dtypes)["vector"]
    usable = vectors.where(
        is_usable("vector") & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()
    ).select("vec_id", "vector", is_query.alias("asked"))
    widths = usable.groupBy(F.size("vector").alias("width")).count().orderBy("width").collect()
    if not widths:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    curves = {}
    for width, count in widths:
        alike = usable.where(F.size("vector") == width)
        sampled = alike.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("vector").toArrow()
        parts = min(ranges, count // (PER_RESULT * k))
        curves[width] = Curves(matrix(sampled["vector"]), *((orders, parts) if parts >= 3 * orders else (1, 1)))

    def placed(reach: int):
        """Rows in their range of every order, and in ``reach`` ranges on both sides."""

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, width in ((b, w) for b in batches for w in pc.unique(pc.list_value_length(b["vector"])).to_pylist()):
                alike = batch.filter(pc.equal(pc.list_value_length(batch["vector"]), width))
                for order, found in enumerate(curves[width].ranges(matrix(alike["vector"]))):
                    for side in range(-reach, reach + 1):
                        at = np.flatnonzero((found + side >= 0) & (found + side < ranges))
                        cells = (width * orders + order) * ranges + found[at] + side
                        rows = alike.take(pa.array(at))
                        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int64)), *rows.columns], names=["cell", *rows.schema.names])

        return place

    copies = Window.partitionBy("vector").orderBy("vec_id")
    index = usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).select("vec_id", "vector")
    index = stored(index.mapInArrow(placed(0), f"cell long, vec_id long, vector {kind}"), "nearest")
    asked = usable.where("asked").select(F.col("vec_id").alias("query_id"), "vector")
    asked = stored(asked.mapInArrow(placed(1), f"cell long, query_id long, vector {kind}"), "asked")
    blocks = index.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).alias("n_blocks"))
    parts = asked.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES).alias("n_parts"))
    # At most as many cells as ranges in all orders.
    cells = F.broadcast(blocks.join(parts, "cell"))
    found = search_blocks(index, asked, lambda rows, queries: _distances(rows, queries, k), "double", cells)
    return best(found.dropDuplicates(["query_id", "vec_id"]), k, highest=False)


def _distances(rows: pa.Table, asked: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    ids, vectors = rows["vec_id"].to_numpy(), matrix(rows["vector"])
    query_ids, queries = asked["query_id"].to_numpy(), matrix(asked["vector"])
    squares = np.einsum("ij,ij->i", vectors, vectors)
    found = []
    for at in range(0, len(queries), 256):
        some, some_ids = queries[at : at + 256], query_ids[at : at + 256]
        rough = squares - 2 * some @ vectors.T  # lacks the query's own square, which changes no order
        rough[some_ids[:, None] == ids] = np.inf
        # Rounding can swap near ties, so a few more rows than asked for get their true distance.
        row, column = keep_best(rough, 2 * k + 2)
        distance = np.sqrt(np.square(some[row] - vectors[column]).sum(axis=1))
        order = np.lexsort((ids[column], distance, row))
        row, column, distance = row[order], column[order], distance[order]
        nth = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((some_ids[row][nth < k], ids[column][nth < k], distance[nth < k]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))
