"""A trie of conversations by their first turns, for training that computes common beginnings once.

A node stands for a distinct sequence of first turns. Each turn extends a
running digest of its conversation, so a node is a digest. Most conversations
soon differ from all others, and their remaining nodes need no grouping:

1. A count-min sketch of all digests is built, of bounded size. Where it counts
   one, no other conversation has that beginning, nor any longer one.
2. Beginnings below such a point are nodes of their own and are put out at once.
3. Only the others are shuffled and grouped by their exact digests.

What the sketch cannot tell apart is grouped, so its size changes the amount of
work but no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.llm.store import stored

#: Cells that each of the sketch's two rows has for every turn, and at most.
CELLS_PER_TURN, MOST_CELLS = 8, 1 << 26
#: Cells that are merged at once.
_CHUNK = 1 << 16
_ROOT = bytes(16)
_PREFIXES = "conv_id long, depth int, digest binary, above binary, size long, last boolean"


def _prefixes(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row for each beginning of each conversation, the empty one included.

    ``above`` is the digest of the beginning without its last turn, ``size``
    that turn's text in bytes, and ``last`` tells whether the conversation ends there.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.lit(1).alias("kind"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    starts = turns.select("conv_id") if conversations is None else conversations.select("conv_id").union(turns.select("conv_id"))
    starts = starts.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    rows = rows.unionByName(starts.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    names = [c.split()[0] for c in _PREFIXES.split(",")]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list | None = None  # the row before, until it is known whether its conversation goes on
        for batch in batches:
            found = []
            for conv, kind, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "kind", "role", "text")), strict=True):
                if held:
                    found.append([*held, kind == 0])
                if kind == 0:
                    held = [conv, 0, _ROOT, None, 0]
                    continue
                role, text = role.encode(), text.encode()
                digest = hashlib.blake2b(held[2] + len(role).to_bytes(8, "little") + role + text, digest_size=16).digest()
                held = [conv, held[1] + 1, digest, held[2], len(text)]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names=names)
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*held, True], types, strict=True)], names=names)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "kind", "role", "text").mapInArrow(digests, _PREFIXES)


def _cells(digests: pa.Array, width: int) -> np.ndarray:
    """The cell of each digest in both rows of the sketch, as two columns."""
    data = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    return (data % np.uint64(width)).astype(np.int64) + np.array([0, width])


def _often(prefixes: DataFrame, width: int) -> np.ndarray:
    """The merged sketch, as one bit per cell: whether it counted more than one beginning."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * width, np.uint8)
        for batch in batches:
            cells, times = np.unique(_cells(batch["digest"], width), return_counts=True)
            counts[cells] = np.minimum(counts[cells] + np.minimum(times, 2), 2)
        chunks = counts.reshape(-1, min(_CHUNK, 2 * width))
        used = np.flatnonzero(chunks.any(axis=1))
        for i in used:
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int64()), pa.array([chunks[i].tobytes()])], names=["chunk", "counts"])

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch["chunk"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.uint8)
                sums[chunk] = np.minimum(sums[chunk] + counts, 2) if chunk in sums else counts
        bits = [np.packbits(s > 1).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(bits, pa.binary())], names=["chunk", "bits"])

    parts = prefixes.select("digest").mapInArrow(counted, "chunk long, counts binary").repartition("chunk")
    size = min(_CHUNK, 2 * width) // 8
    bits = np.zeros(2 * width // 8, np.uint8)
    for chunk, some in parts.mapInArrow(merged, "chunk long, bits binary").collect():
        bits[chunk * size : (chunk + 1) * size] = np.frombuffer(some, np.uint8)
    return bits


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    may name further ``conv_id`` values, of conversations without turns. Turns
    are ordered by ``turn``, null first, then by role and text. Null roles and
    texts count as empty, and rows without ``conv_id`` are left out. Repeated
    rows are turns of their own, and other columns are ignored. Without any
    conversation there is no node.

    A node is known by ``conv_id``, the smallest that begins so, and ``depth``,
    its number of turns. It has ``parent_conv_id`` (null at the root),
    ``n_convs`` that begin so, ``n_children``, and for all nodes from it
    downwards ``n_leaves`` and ``saved_bytes``: the text that need not be
    computed again, because several conversations share it.

    The second table has ``conv_id`` and ``depth`` of a node and ``ending``, a
    conversation that ends there.
    """
    prefixes = stored(_prefixes(turns, conversations), "prefixes")
    total = prefixes.count()
    width = 1 << max(10, min(MOST_CELLS, CELLS_PER_TURN * total).bit_length() - 1)
    often = prefixes.sparkSession.sparkContext.broadcast(_often(prefixes, width))

    def screened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def is_single(digests: pa.Array) -> np.ndarray:
            cells = _cells(digests, width)
            return ~((often.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1).all(axis=1)

        for batch in batches:
            above = is_single(batch["above"].fill_null(_ROOT)) & (batch["depth"].to_numpy() > 0)
            marks = [pa.array(is_single(batch["digest"])), pa.array(above)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], names=[*batch.schema.names, "single", "in_tail"])

    screen = prefixes.mapInArrow(screened, _PREFIXES + ", single boolean, in_tail boolean")
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    goes_on = (~F.col("last")).cast("long")
    alone = [one.alias("n_convs"), goes_on.alias("n_children"), one.alias("n_leaves"), none.alias("saved_bytes")]
    tails = screen.where("in_tail").select("conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), *alone)

    shared = screen.where("not single and not in_tail")
    groups = stored(shared.groupBy("digest").agg(
        F.min("conv_id").alias("first"), F.count("*").alias("members"), F.count_if("last").alias("ends")
    ), "groups")
    # Of beginnings with more than a thousandth of all rows there are fewer than a thousand: their rows stay where they are.
    frequent = F.broadcast(groups.where(F.col("members") * 1000 > total))
    others = shared.join(frequent.select("digest"), "digest", "left_anti").join(groups, "digest")
    columns = ["conv_id", "depth", "digest", "size", "last", "single", "first", "members", "ends"]
    tops = screen.where("single and not in_tail").select(
        "*", F.col("conv_id").alias("first"), one.alias("members"), F.col("last").cast("long").alias("ends")
    )
    known = shared.join(frequent, "digest").select(columns).unionByName(others.select(columns)).unionByName(tops.select(columns))

    # A conversation accounts for the nodes of which it is the first member: the deepest ones on its way.
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    so_far = upwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.col("conv_id") == F.col("first")
    is_leaf = own & (F.col("single") | (F.col("last") & (F.col("members") == F.col("ends"))))
    path = stored(known.select(
        *columns,
        F.lead("first").over(upwards).alias("parent"),
        F.lag(own.cast("long"), 1, 0).over(upwards).alias("child"),
        F.max(is_leaf.cast("long")).over(so_far).alias("leaf"),
        F.sum(F.when(own, (F.col("members") - 1) * F.col("size")).otherwise(0)).over(so_far).alias("saved"),
    ), "paths")
    grouped = path.where("not single").groupBy("digest", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.min(F.when(own, F.col("parent"))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"),
    ).drop("digest")
    branches = path.where("single").select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), *alone)
    ends = path.where("last").select(F.col("first").alias("conv_id"), "depth", F.col("conv_id").alias("ending"))
    tail_ends = screen.where("in_tail and last").select("conv_id", "depth", F.col("conv_id").alias("ending"))
    return grouped.unionByName(branches).unionByName(tails), ends.unionByName(tail_ends)


def text_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """For each combination of ``keys``, ``sha256`` of its ``value`` numbers as text, ascending and joined by commas.

    The numbers pass through one after the other, so a group of any size takes no memory.
    """
    kinds = dict(rows.dtypes)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, running = None, None

        def put(found: list) -> pa.RecordBatch:
            table = pa.Table.from_pylist([dict(zip([*keys, "sha256"], row, strict=True)) for row in found], schema)
            return table.combine_chunks().to_batches()[0]

        schema = None
        for batch in batches:
            schema = schema or pa.schema([*[batch.schema.field(k) for k in keys], pa.field("sha256", pa.string())])
            found = []
            for *key, number in zip(*(batch[c].to_pylist() for c in [*keys, value]), strict=True):
                if key != held:
                    if running:
                        found.append([*held, running.hexdigest()])
                    held, running = key, hashlib.sha256(str(number).encode())
                else:
                    running.update(f",{number}".encode())
            if found:
                yield put(found)
        if running:
            yield put([[*held, running.hexdigest()]])

    ordered = rows.select(*keys, value).repartition(*keys).sortWithinPartitions(*keys, value)
    return ordered.mapInArrow(digest, ", ".join(f"{k} {kinds[k]}" for k in keys) + ", sha256 string")
