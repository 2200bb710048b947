"""Exact search for the highest inner products, with vectors grouped by length.

An inner product is at most the product of both lengths. Vectors go into
buckets of similar length, and each query starts from a lower limit: its
``k``-th best product with the longest vectors. That limit, divided by the
lengths, is the cosine that a vector of a bucket must reach at least:

* above 1, the query skips the bucket;
* if it is high, only vectors whose component on the query's strongest axis
  fits such a cosine are multiplied;
* otherwise, vectors that are too short are left out and the rest multiplied.

All three leave out only vectors that cannot be among the best, so the result
is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.blocks import QUERIES, best, is_usable, keep_best, matrix, search_blocks
from cardlake.llm.store import stored

#: Longest vectors from which the first limits come, and vectors per block.
SEEDS, BLOCK = 1024, 16_384
#: Buckets per doubling of the length.
BUCKETS = 8
#: Cosine from which one axis rules out enough vectors to pay for itself.
NARROW = 0.9


def _products(rows: pa.Table, asked: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = rows.sort_by("vec_id")
    ids, vectors, lengths = rows["vec_id"].to_numpy(), matrix(rows["vector"]), rows["length"].to_numpy()
    query_ids, queries = asked["query_id"].to_numpy(), matrix(asked["vector"])
    limits, query_lengths = asked["limit"].to_numpy(), asked["length"].to_numpy()
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.nan_to_num(limits / (query_lengths * lengths.max()), nan=-1.0, neginf=-1.0)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def keep(which: np.ndarray, columns: np.ndarray) -> None:
        products = queries[which] @ vectors[columns].T
        out = (products < limits[which, None]) | (query_ids[which, None] == ids[columns])
        at, column = keep_best(np.where(out, np.inf, -products), k)
        found.append((query_ids[which][at], ids[columns][column], products[at, column]))

    for i in np.flatnonzero(cosine > NARROW):
        axis = np.argmax(np.abs(queries[i]))
        share = queries[i, axis] / query_lengths[i]
        turn, spread = np.arccos(np.clip(share, -1, 1)), np.arccos(min(cosine[i], 1.0))
        low, high = np.cos(min(turn + spread, np.pi)) - 1e-9, np.cos(max(turn - spread, 0.0)) + 1e-9
        with np.errstate(divide="ignore", invalid="ignore"):
            shares = vectors[:, axis] / lengths
        fits = (shares >= low) & (shares <= high)
        keep(np.array([i]), np.flatnonzero(fits))
    wide = np.flatnonzero(cosine <= NARROW)
    for at in range(0, len(wide), 256):
        which = wide[at : at + 256]
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.nan_to_num(limits[which] / query_lengths[which], nan=0.0, neginf=0.0).min()
        keep(which, np.flatnonzero(lengths >= shortest - 1e-6))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def highest_products(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """Each query's ``k`` rows with the highest inner product: ``query_id, rank, vec_id, score``.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as
    doubles; queries are its rows for which ``is_query`` holds, and a query is
    never its own result. Ties go to the smaller ``vec_id``. Products are exact
    below 2**53.

    Null vectors, empty ones and those with null or non-finite components take
    no part, and a query meets vectors of its own number of components only.
    Repeated rows are results of their own. Other columns are ignored.
    """
    spark = vectors.sparkSession
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    usable = stored(
        vectors.where(is_usable("vector") & F.col("vec_id").isNotNull())
        .select("vec_id", "vector", F.sqrt(squares).alias("length"), is_query.alias("asked"), F.size("vector").alias("width"))
        .withColumn("bucket", F.floor(F.log2(F.greatest("length", F.lit(2.0**-64))) * BUCKETS)),
        "products",
    )
    cells = F.col("width") * 100_000 + F.col("bucket")
    buckets = usable.groupBy(cells.alias("cell"), "width").agg(F.max("length").alias("longest"), F.count("*").alias("n"), F.count_if("asked").alias("asks")).collect()
    if not buckets:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    seeds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for width in sorted({b["width"] for b in buckets}):
        longest = usable.where(F.col("width") == width).orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "vector").toArrow()
        seeds[width] = longest["vec_id"].to_numpy(), matrix(longest["vector"])

    def first_limits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            limits = np.full(batch.num_rows, -np.inf)
            widths = batch["width"].to_numpy()
            for width in np.unique(widths):
                at = np.flatnonzero(widths == width)
                ids, known = seeds[width]
                products = matrix(batch["vector"].take(pa.array(at))) @ known.T
                products[batch["query_id"].to_numpy()[at][:, None] == ids] = -np.inf
                if len(ids) > k:
                    limits[at] = np.partition(products, -k, axis=1)[:, -k]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limits)], names=[*batch.schema.names, "limit"])

    queries = usable.where("asked").select(F.col("vec_id").alias("query_id"), "vector", "length", "width")
    limited = queries.mapInArrow(first_limits, "query_id long, vector array<double>, length double, width int, limit double")
    known = F.array(*[F.struct(F.lit(b["cell"]).alias("cell"), F.lit(b["width"]).alias("width"), F.lit(b["longest"]).alias("longest")) for b in buckets])
    reached = F.filter(known, lambda b: (b["width"] == F.col("width")) & (b["longest"] * F.col("length") * (1 + 1e-9) >= F.col("limit")))
    asked = limited.select("query_id", "vector", "length", "limit", F.explode(F.transform(reached, lambda b: b["cell"])).alias("cell"))
    asks = {width: sum(b["asks"] for b in buckets if b["width"] == width) for width in seeds}
    sizes = spark.createDataFrame(
        [(b["cell"], -(-b["n"] // BLOCK), max(1, -(-asks[b["width"]] // QUERIES))) for b in buckets], "cell long, n_blocks long, n_parts long"
    )
    found = search_blocks(
        usable.select(cells.alias("cell"), "vec_id", "vector", "length"), asked,
        lambda rows, queries: _products(rows, queries, k), "long", F.broadcast(sizes),
    )
    return best(found, k, highest=True)
