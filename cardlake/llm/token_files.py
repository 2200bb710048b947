"""Token-id files: concatenated ids with Elias-Fano encoded document boundaries.

The files hold *segments*, one row each. A segment is a run of documents in
ascending ``doc_id`` order: their ids in one array, and two rising sequences
in Elias-Fano form, the documents' end offsets and their ``doc_id`` values.
Elias-Fano takes about ``2 + log2(largest / count)`` bits per value, where a
plain table takes 64, and still finds any single value directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.encoding import encoder
from cardlake.llm.packing import with_stream_start

SEGMENT_SCHEMA = (
    "part int, part_start long, n_tokens long, n_docs int, n_null_ids int, least_id long, ids binary, ends binary,"
    " doc_ids binary"
)
#: Set bits between two remembered positions of the high part.
_STEP = 256


class EliasFano:
    """A non-decreasing sequence of non-negative integers in near-minimal space.

    Each value is split: its low bits are stored as they are, and its high
    part as a gap of zero bits before a one bit. Value ``i`` is found by
    selecting the ``i``-th one bit, starting from a remembered position.

    Layout in bytes: count (8), width of the low parts (1), length of the low
    part (8), low bits, high bits.
    """

    def __init__(self, data: bytes):
        self.count = int.from_bytes(data[:8], "little")
        self._width = data[8]
        n_low = int.from_bytes(data[9:17], "little")
        self._low = np.frombuffer(data, np.uint8, n_low, 17)
        self._high = np.frombuffer(data, np.uint8, -1, 17 + n_low)
        ones = np.cumsum(np.bitwise_count(self._high), dtype=np.int64)
        self._bytes = np.searchsorted(ones, np.arange(0, self.count, _STEP), side="right")
        self._before = ones[self._bytes] - np.bitwise_count(self._high[self._bytes])

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.int64)
        n = len(values)
        width = max(0, (int(values[-1]) // n).bit_length() - 1) if n else 0
        low = ((values[:, None] >> np.arange(width)) & 1).astype(np.uint8)
        packed = np.packbits(low.ravel(), bitorder="little").tobytes()
        places = (values >> width) + np.arange(n)
        high = np.zeros(int(places[-1]) + 1 if n else 0, np.uint8)
        high[places] = 1
        head = n.to_bytes(8, "little") + bytes([width]) + len(packed).to_bytes(8, "little")
        return head + packed + np.packbits(high, bitorder="little").tobytes()

    def __getitem__(self, i: int) -> int:
        """Value ``i``, read from the few bytes that hold it."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at, left = int(self._bytes[i // _STEP]), i - int(self._before[i // _STEP])
        while left >= (held := int(self._high[at]).bit_count()):
            at, left = at + 1, left - held
        place = at * 8 + int(np.flatnonzero(np.unpackbits(self._high[at : at + 1], bitorder="little"))[left])
        first = i * self._width
        window = int.from_bytes(self._low[first // 8 : (first + self._width + 7) // 8].tobytes(), "little")
        return ((place - i) << self._width) | ((window >> (first % 8)) & ((1 << self._width) - 1))

    def values(self) -> np.ndarray:
        """All values."""
        places = np.flatnonzero(np.unpackbits(self._high, bitorder="little"))[: self.count]
        bits = np.unpackbits(self._low, bitorder="little")[: self.count * self._width]
        low = bits.reshape(self.count, self._width).astype(np.int64) @ (1 << np.arange(self._width, dtype=np.int64))
        return ((places - np.arange(self.count)) << self._width) | low


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, segment_tokens: int = 1 << 20) -> None:
    """Encode ``text``, append ``end_id`` to each document and write the files in ascending ``doc_id`` order.

    A null or empty text is a document of just the end id. Null ``doc_id``
    values come first; rows with equal ``doc_id`` keep their own documents,
    ordered by text. Other columns are ignored. A segment closes once it holds
    ``segment_tokens`` ids, so a task holds one segment at a time.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segment(keys: list, ids: list[bytes], part: int, start: int) -> pa.RecordBatch:
        sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        present = np.array([k for k in keys if k is not None], dtype=np.int64)
        least = int(present[0]) if len(present) else 0
        row = [part, start, int(sizes.sum()), len(ids), len(ids) - len(present), least, b"".join(ids),
               EliasFano.encode(np.cumsum(sizes)), EliasFano.encode(present - least)]
        types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), *[pa.binary()] * 3]
        names = [c.split()[0] for c in SEGMENT_SCHEMA.split(",")]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names=names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held = TaskContext.get().partitionId(), 0, 0
        keys: list = []
        ids: list[bytes] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for key, x in zip(rows["doc_id"].to_pylist(), encoder(tokenizer).encode(rows["text"].to_pylist()), strict=True):
                    keys.append(key)
                    ids.append(x + end)
                    held += len(x) // 4 + 1
                    if held >= segment_tokens:
                        yield segment(keys, ids, part, start)
                        start, held, keys, ids = start + held, 0, [], []
        if ids:
            yield segment(keys, ids, part, start)

    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    )
    ordered.mapInArrow(write, SEGMENT_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the files at ``path``: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["ends"]).values()
                starts = np.concatenate([[0], ends[:-1]])
                keys = [None] * row["n_null_ids"] + (EliasFano(row["doc_ids"]).values() + row["least_id"]).tolist()
                ids = [row["ids"][a * 4 : b * 4] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array(starts + row["stream_start"]), pa.array(ends - starts),
                     pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

    segments = with_stream_start(spark.read.schema(SEGMENT_SCHEMA).parquet(path))
    return segments.select("stream_start", "n_null_ids", "least_id", "ids", "ends", "doc_ids").mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids binary"
    )
