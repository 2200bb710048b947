"""SentencePiece ids of texts and back, by a Viterbi search that words with a common beginning share.

A text is cut into marked words: a word together with the spaces before it. No
piece spans two of them, so each distinct word is cut by itself, into the
pieces with the highest total score. What is best up to a character depends
only on the characters before it. So the new words are sorted, which makes a
trie of them, and the search goes through it depth first: each word resumes
where it leaves the word before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.words import slices

_WORD = re.compile(" *[^ ]+| +")
#: What an unknown character costs beyond the lowest score.
_UNKNOWN = 10.0
#: Words a worker remembers before it starts afresh.
_REMEMBERED = 700_000


class SentencePieces:
    """Encodes and decodes with the pieces and scores of a SentencePiece model file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes_of: list[bytes] = []
        self._byte_ids = [0] * 256
        #: Every beginning of a piece, with the piece's id and score if it is whole.
        self._trie: dict[str, tuple[int, float] | None] = {}
        scores = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i).replace("▁", " ")
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                self._byte_ids[value] = i
                self.bytes_of.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.bytes_of.append(b"")
            else:
                self.bytes_of.append(piece.encode())
                for end in range(1, len(piece)):
                    self._trie.setdefault(piece[:end])
                self._trie[piece] = i, model.get_score(i)
                scores.append(model.get_score(i))
        self.unknown = min(scores) - _UNKNOWN
        self._known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Find the best pieces of new words, in sorted order."""
        trie, unknown = self._trie, self.unknown
        # Up to each depth of the current word: the best score, where its last piece begins, that piece's id (or -1),
        # and the beginnings of pieces that are still open there.
        score, begin, last, still_open = [0.0], [0], [-1], [[]]
        before = ""
        for word in sorted(words):
            depth = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                depth += 1
            del score[depth + 1 :], begin[depth + 1 :], last[depth + 1 :], still_open[depth + 1 :]
            for i in range(depth, len(word)):
                best, best_start, best_id, going = -np.inf, i, -1, []
                for start in (*still_open[i], i):
                    piece = word[start : i + 1]
                    if piece in trie:
                        going.append(start)
                        whole = trie[piece]
                        if whole and score[start] + whole[1] > best:
                            best, best_start, best_id = score[start] + whole[1], start, whole[0]
                if trie.get(word[i]) is None and score[i] + unknown > best:
                    best, best_start, best_id = score[i] + unknown, i, -1
                score.append(best)
                begin.append(best_start)
                last.append(best_id)
                still_open.append(going)
            ids: list[int] = []
            end = len(word)
            while end:
                ids += [last[end]] if last[end] >= 0 else [self._byte_ids[b] for b in reversed(word[end - 1].encode())]
                end = begin[end]
            self._known[word] = np.array(ids[::-1], "<u4").tobytes()
            before = word

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers; null and empty texts have none."""
        if len(self._known) > _REMEMBERED:
            self._known = {}
        cut = [_WORD.findall(" " + t) if t else [] for t in texts]
        self._learn(list({w for words in cut for w in words if w not in self._known}))
        return [b"".join(map(self._known.__getitem__, words)) for words in cut]

    def decode(self, ids: bytes) -> str:
        """The text of ids from ``encode``."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))[1:].decode()


@lru_cache(maxsize=1)
def _model(path: str) -> SentencePieces:
    return SentencePieces(path)


def encode_sentence_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``text`` replaced by ``ids``, little-endian unsigned 32-bit integers in one binary value.

    Null and empty texts have no ids: a null stays null, and an empty text
    becomes an empty value. Other columns stay as they are, but for one named ``ids``.
    """
    kept = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part["text"].to_pylist()
                ids = [None if t is None else x for t, x in zip(texts, _model(model).encode(texts), strict=True)]
                yield part.set_column(part.schema.get_field_index("text"), "ids", pa.array(ids, pa.binary()))

    fields = [("ids", "binary") if name == "text" else (name, kind) for name, kind in kept.dtypes]
    return kept.mapInArrow(encode, ", ".join(f"`{name}` {kind}" for name, kind in fields))


def decode_sentence_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The reverse of ``encode_sentence_pieces``: ``ids`` replaced by ``text``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = pa.array([None if x is None else _model(model).decode(x) for x in part["ids"].to_pylist()], pa.string())
                yield part.set_column(part.schema.get_field_index("ids"), "text", texts)

    kept = encoded.drop("text")
    fields = [("text", "string") if name == "ids" else (name, kind) for name, kind in kept.dtypes]
    return kept.mapInArrow(decode, ", ".join(f"`{name}` {kind}" for name, kind in fields))
