"""Removal of passages that repeat anywhere in the corpus, found through difference-cover anchors.

A passage of ``window`` words is removed where it occurs again, and stays where
it occurs first. Hashing every window of the corpus would move far more data
than the corpus itself. Anchors make that needless:

1. Short anchors are hashed at a few positions out of every 13 only, those of a
   difference cover: for any two places there is a shift below 13 that brings
   both to such a position. So the two places of any repeated window share an
   anchor inside it, wherever they lie in their documents.
2. Only windows around anchors that occur twice are hashed whole and compared.

Documents are dealt into groups and codes into buckets, each of bounded size.
Tasks first settle what repeats within their own rows, so even the most
frequent passage reaches a bucket at most twice per slice of rows or group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.store import stored
from cardlake.llm.words import Words, runs, slices, words_of

#: A perfect difference cover: every distance below 13 is a difference of two of these positions modulo 13.
PERIOD, COVER = 13, (0, 1, 3, 9)
#: Text bytes that are handled together, and buckets of codes for as many bytes.
GROUP_BYTES = 6 << 20

#: Codes for one bucket or group, with what belongs to each code.
_SENT = "key int, codes binary, owners binary"
_PLACED = "key int, grp int, codes binary, docs binary, places binary"


def _whole_runs(words: Words, codes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ``n`` words, and which of them lie within one text."""
    text = words.text_of_word()
    return runs(codes, n), text[n - 1 :] == text[: max(0, len(text) - n + 1)]


def _split(keys: np.ndarray, *columns: np.ndarray) -> list[tuple]:
    """One row per key: the key, and its part of each column as bytes."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    return [(int(keys[at[0]]), *(c[at].tobytes() for c in columns)) for at in np.split(order, cuts) if len(at)]


def _same_as_before(*columns: np.ndarray) -> np.ndarray:
    """Whether a row equals the one before it in all ``columns``."""
    same = np.zeros(len(columns[0]), bool)
    same[1:] = np.logical_and.reduce([c[1:] == c[:-1] for c in columns])
    return same


def _rows(rows: list[tuple], schema: str) -> pa.Table:
    types = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table({name: pa.array(column, types[kind]) for (name, kind), column in zip(fields, columns, strict=True)})


def _joined(column: pa.ChunkedArray, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), dtype)


def _anchors(texts: DataFrame, length: int, buckets: int) -> DataFrame:
    """Anchor codes, sent to their bucket with the group that asks.

    What repeats within a slice of rows needs no answer: its groups are told
    at once, under the key ``-1 - group``, and the bucket just learns, by two
    entries without a group, that the code repeats.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"])
                codes, whole = _whole_runs(words, words.codes(), length)
                text = words.text_of_word()[: len(codes)]
                place = np.arange(len(codes)) - words.first[text]
                at = np.flatnonzero(whole & np.isin(place % PERIOD, COVER))
                codes, groups = codes[at], part["grp"].to_numpy()[text[at]].astype(np.int32)
                order = np.lexsort((groups, codes))
                codes, groups = codes[order], groups[order]
                again = _same_as_before(codes)
                repeated = again | np.append(again[1:], False)[: len(codes)]
                told = repeated & ~_same_as_before(codes, groups)
                # The first of equal codes and the one after it: two entries per code that repeats.
                noted = repeated & (~again | ~np.append(False, again[:-1])[: len(codes)])
                sent = ~repeated | noted
                owners = np.where(repeated, np.int32(-1), groups)
                by_group = np.argsort(owners[sent], kind="stable")
                codes_sent, owners_sent = codes[sent][by_group], owners[sent][by_group]
                rows = _split((codes_sent % np.uint64(buckets)).astype(np.int64), codes_sent, owners_sent)
                rows += [(*row, None) for row in _split(-1 - groups[told].astype(np.int64), codes[told])]
                yield from _rows(rows, _SENT).to_batches()

    return texts.mapInArrow(find, _SENT)


def _repeated(table: pa.Table) -> pa.Table:
    """Codes of a bucket that occur more than once, for each group that asked."""
    key, codes = table["key"][0].as_py(), _joined(table["codes"], "<u8")
    if key < 0:
        return _rows([(-1 - key, np.unique(codes).tobytes(), None)], _SENT)
    owners = _joined(table["owners"], "<i4")
    order = np.lexsort((owners, codes))
    codes, owners = codes[order], owners[order]
    again = _same_as_before(codes)
    repeated = again | np.append(again[1:], False)[: len(codes)]
    asked = repeated & (owners >= 0) & ~_same_as_before(codes, owners)
    return _rows([(*row, None) for row in _split(owners[asked], codes[asked])], _SENT)


def _windows(window: int, length: int, buckets: int) -> Callable[[pa.Table], pa.Table]:
    """First place within its group of each window that has a repeated anchor."""

    def find(table: pa.Table) -> pa.Table:
        repeated = np.unique(_joined(table["codes"], "<u8"))
        rows = table.filter(table["codes"].is_null()).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        words = words_of(rows["text"].combine_chunks())
        codes = words.codes()
        anchors, _ = _whole_runs(words, codes, length)
        found = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(np.isin(anchors, repeated), out=found[1 : len(anchors) + 1])
        whole_codes, whole = _whole_runs(words, codes, window)
        at = np.flatnonzero(whole)
        at = at[found[at + window - length + 1] > found[at]]
        _, first = np.unique(whole_codes[at], return_index=True)
        at = at[first]
        text = words.text_of_word()[at]
        docs = rows["doc_id"].to_numpy()[text].astype(np.int64)
        places = (at - words.first[text]).astype(np.int64)
        grp = table["grp"][0].as_py()
        sent = _split((whole_codes[at] % np.uint64(buckets)).astype(np.int64), whole_codes[at], docs, places)
        return _rows([(key, grp, *columns) for key, *columns in sent], _PLACED)

    return find


def _later(table: pa.Table) -> pa.Table:
    """Window codes of a bucket, for each group that has them but not their first place."""
    sizes = [len(x) // 8 for x in table["codes"].to_pylist()]
    codes, groups = _joined(table["codes"], "<u8"), np.repeat(table["grp"].to_numpy(), sizes)
    order = np.lexsort((_joined(table["places"], "<i8"), _joined(table["docs"], "<i8"), codes))
    codes, groups = codes[order], groups[order]
    later = _same_as_before(codes)
    return _rows([(*row, None) for row in _split(groups[later], codes[later])], _SENT)


def _cleaner(window: int, columns: list[str]) -> Callable[[pa.Table], pa.Table]:
    """Cut the words out that lie in a window which occurs earlier."""

    def clean(table: pa.Table) -> pa.Table:
        elsewhere = np.unique(_joined(table["codes"], "<u8"))
        rows = table.filter(table["codes"].is_null()).sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        words = words_of(rows["text"].combine_chunks())
        codes, whole = _whole_runs(words, words.codes(), window)
        at = np.flatnonzero(whole)
        _, first = np.unique(codes[at], return_index=True)
        again = np.ones(len(at), bool)
        again[first] = False
        again |= np.isin(codes[at], elsewhere)
        edges = np.zeros(len(words.starts) + 1, np.int64)
        edges[at[again]] += 1
        edges[at[again] + window] -= 1
        gone = np.cumsum(edges)[:-1] > 0
        text = words.text_of_word()
        removed = np.bincount(text[gone], minlength=words.texts)
        kept = []
        data = words.data.tobytes()
        for t, whole_text in enumerate(rows["text"].to_pylist()):
            if not removed[t]:
                kept.append(whole_text)
                continue
            # Each stretch of kept words keeps the white space in front of it.
            a, b = words.first[t], words.first[t + 1]
            stays = ~gone[a:b]
            begins = np.flatnonzero(stays & ~np.append(False, stays[:-1]))
            ends = np.flatnonzero(stays & ~np.append(stays[1:], False))
            pieces = [data[(words.ends[a + i - 1] if i else words.starts[a]) : words.ends[a + j]] for i, j in zip(begins, ends, strict=True)]
            kept.append(b"".join(pieces).strip().decode())
        rows = rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(kept, pa.string()))
        rows = rows.append_column("n_words", pa.array(np.diff(words.first).astype(np.int64)))
        return rows.append_column("n_removed", pa.array(removed.astype(np.int64))).select([*columns, "n_words", "n_removed"])

    return clean


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """``docs`` without the words that lie in a window of ``window`` words which occurs earlier in the corpus.

    Earlier means in a smaller ``doc_id``, or further up in the same document.
    Windows are judged on the texts as given. Adds ``n_words`` and
    ``n_removed``; all other columns stay as they are (columns of those two
    names are replaced). Remaining words keep the white space in front of them.

    Null texts stay null, and texts shorter than a window stay whole. Rows
    without a ``doc_id`` come after all others. Rows that repeat a ``doc_id``
    are taken in the order of their texts.
    """
    length = window - PERIOD + 1
    if length < 1:
        raise ValueError(f"a window takes at least {PERIOD} words")
    named = docs.drop("n_words", "n_removed")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // GROUP_BYTES) + 8
    held = named.select(F.struct(*named.columns).alias("row"))
    rows = held.select(
        F.coalesce(F.col("row.doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("row.text").alias("text"), "row"
    ).withColumn("grp", F.pmod(F.xxhash64("doc_id", F.when(F.col("row.doc_id").isNull(), F.col("text"))), F.lit(buckets)).cast("int"))

    def with_codes(found: DataFrame, frame: DataFrame) -> DataFrame:
        return frame.unionByName(found.select(F.col("key").alias("grp"), "codes"), allowMissingColumns=True).groupBy("grp")

    texts = rows.select("grp", "doc_id", "text")
    anchors = _anchors(texts.select("grp", "text"), length, buckets).groupBy("key").applyInArrow(_repeated, _SENT)
    windows = with_codes(stored(anchors, "anchors"), texts).applyInArrow(_windows(window, length, buckets), _PLACED)
    later = stored(windows.groupBy("key").applyInArrow(_later, _SENT), "windows")
    others = [c for c in named.columns if c != "text"]
    flat = rows.select("grp", "doc_id", "text", F.struct(*[F.col("row")[c].alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    schema = f"text string, others {flat.schema['others'].dataType.simpleString()}, n_words long, n_removed long"
    cleaned = with_codes(later, flat).applyInArrow(_cleaner(window, ["text", "others"]), schema)
    back = [F.col("text") if c == "text" else F.col("others")[f"c{others.index(c)}"].alias(c) for c in named.columns]
    return cleaned.select(*back, "n_words", "n_removed")
