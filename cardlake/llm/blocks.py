"""Top-k search of a set of queries over blocks of vectors.

Vectors and queries are dealt into cells by the caller. The vectors of a cell
are split into blocks of bounded size, and its queries into parts of bounded
size. A task compares one block with one part by matrix products and keeps each
query's best ``k`` rows, and a last step merges the bests of all blocks.
Only those few rows per query and block are shuffled, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Queries in a part.
QUERIES = 1_024


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equal lengths as a matrix of doubles."""
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return np.asarray(rows.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(rows), -1)


def is_usable(vector: str) -> F.Column:
    """Whether an array column is neither null nor empty and holds finite numbers only."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & (F.size(vector) > 0) & ~F.coalesce(bad, F.lit(False))


def search_blocks(
    vectors: DataFrame,
    queries: DataFrame,
    compare: Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]],
    score_type: str,
    blocks: DataFrame,
) -> DataFrame:
    """Compare the queries of each cell with the vectors of the cell.

    ``vectors`` have ``cell`` and ``vec_id``, ``queries`` have ``cell`` and
    ``query_id``; ``blocks`` has one row per cell: ``cell``, and into how many
    blocks and parts its vectors and queries are split, ``n_blocks`` and
    ``n_parts``. Cells that are not in it are left out. ``compare`` takes the
    vectors of a block and the queries of a part, and returns query ids, vector
    ids and scores of the rows to keep.
    """

    kind = pa.int64() if score_type == "long" else pa.float64()

    def one_block(both: pa.Table) -> pa.Table:
        is_query = both["query_id"].is_valid()
        rows, asked = both.filter(pc.invert(is_query)), both.filter(is_query)
        if rows.num_rows and asked.num_rows:
            found = compare(rows, asked)
        else:
            found = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table({"query_id": pa.array(found[0], pa.int64()), "vec_id": pa.array(found[1], pa.int64()),
                         "score": pa.array(found[2]).cast(kind)})

    def each(count: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))

    dealt = vectors.join(blocks, "cell").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("n_blocks"))).withColumn("part", each("n_parts"))
    asked = queries.join(blocks, "cell").withColumn("part", F.pmod(F.xxhash64("query_id"), F.col("n_parts"))).withColumn("block", each("n_blocks"))
    return (
        dealt.unionByName(asked, allowMissingColumns=True)
        .groupBy("cell", "block", "part")
        .applyInArrow(one_block, f"query_id long, vec_id long, score {score_type}")
    )


def best(found: DataFrame, k: int, highest: bool) -> DataFrame:
    """Each query's best ``k`` rows, ties to the smaller ``vec_id``, with their ``rank`` from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if highest else F.asc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def keep_best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of each row's ``k`` smallest finite scores, ties to the earlier column."""
    if scores.shape[1] <= k:
        return np.nonzero(np.isfinite(scores))
    limit = np.partition(scores, k - 1, axis=1)[:, k - 1 : k]
    below, ties = scores < limit, scores == limit
    keep = below | (ties & (np.cumsum(ties, axis=1) <= k - below.sum(axis=1, keepdims=True)))
    return np.nonzero(keep & np.isfinite(scores))
