"""Packing documents into training sequences of a fixed length: concatenate and cut.

Each document is its token ids followed by an end id. All documents, one after
the other, form one long stream, which is cut every ``length`` ids. Only the
last sequence can be shorter than ``length``, so there is next to no padding.

Two passes suffice, and no row is shuffled:

1. Each partition encodes its documents, keeps a running start per document,
   and stores the ids.
2. The partitions' totals (one number per partition) give each partition's
   place in the stream by a prefix sum. Each document is then cut at the
   sequence boundaries that it crosses, one row per piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.encoding import encoder
from cardlake.llm.store import stored


def encoded_documents(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each row's ``doc_id``, its ids with the end id (``ids``), and its start within its partition."""
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [x + end for x in encoder(tokenizer).encode(rows["text"].to_pylist())]
                sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
                starts = start + np.cumsum(sizes) - sizes
                start += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(sizes),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, part int, part_start long, n_tokens long, ids binary"
    )


def with_stream_start(rows: DataFrame) -> DataFrame:
    """Add ``stream_start``: the ids of all earlier partitions plus ``part_start``.

    The totals are one row per partition, so they fit the driver and a broadcast at any size of the corpus.
    """
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    before = accumulate((r["n"] for r in totals), initial=0)
    bases = rows.sparkSession.createDataFrame(
        [(r["part"], b) for r, b in zip(totals, before, strict=False)], "part int, part_base long"
    )
    return (
        rows.join(F.broadcast(bases), "part")
        .withColumn("stream_start", F.col("part_base") + F.col("part_start"))
        .drop("part_base")
    )


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents and their places in sequences of ``length`` ids.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per piece: ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``ids`` (the piece's ids, little-endian unsigned 32-bit),
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence.

    A null or empty text is a document of just the end id. Rows with a null or
    repeated ``doc_id`` are documents of their own. An empty table gives no rows.
    """
    rows = with_stream_start(stored(encoded_documents(docs, tokenizer, end_id), "packing"))
    first = F.floor(F.col("stream_start") / length)
    last = F.floor((F.col("stream_start") + F.col("n_tokens") - 1) / length)
    cut = rows.select("*", F.explode(F.sequence(first, last)).alias("sequence_id"))
    opened = F.greatest(F.col("stream_start"), F.col("sequence_id") * length)
    closed = F.least(F.col("stream_start") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    return (
        cut.withColumn("start", opened - F.col("stream_start"))
        .withColumn("length", closed - opened)
        .select(
            "doc_id", "start", "length",
            F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int")).alias("ids"),
            F.col("n_tokens").alias("doc_tokens"), "sequence_id",
            (opened - F.col("sequence_id") * length).alias("offset"),
        )
    )
