"""Token counts by greedy longest match, without building the tokens.

Each word is cut from the left into the longest pieces of a vocabulary. A trie
of all pieces does this in one pass over the word: where no longer match can
follow, a failure link leads to the state in which the rest of the match would
be, and the state knows how many pieces the link completes. So the count is
a sum over links, and no character is read twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.encoding import BYTE_SIGNS
from cardlake.llm.words import slices, words_of


class LongestMatch:
    """The automaton of a vocabulary that holds every single byte."""

    def __init__(self, pieces: list[bytes]):
        children: list[dict[int, int]] = [{}]
        ends = {0}
        for piece in pieces:
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends.add(node)
        if len(children[0]) < 256:
            raise ValueError("the vocabulary must hold every single byte")
        #: Next state per state and byte, or -1; where a failure link leads, and the pieces that it completes.
        self.next = np.full((len(children), 256), -1, np.int32)
        self.link = np.zeros(len(children), np.int32)
        self.completes = np.zeros(len(children), np.int32)
        level = [(0, 0, 0)]
        while level:
            below = []
            for node, parent, last in level:
                if node and node in ends:
                    self.completes[node] = 1
                elif node:
                    # The longest piece ends earlier: follow the parent's links until one can take the last byte.
                    state, count = self.link[parent], self.completes[parent]
                    while last not in children[state]:
                        state, count = self.link[state], count + self.completes[state]
                    self.link[node], self.completes[node] = children[state][last], count
                for byte, child in children[node].items():
                    self.next[node, byte] = child
                    below.append((child, node, byte))
            level = below

    def counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: int) -> np.ndarray:
        """Pieces of each span of ``data``, with the byte ``first`` put in front; all spans advance together."""
        order = np.argsort(starts - ends, kind="stable")  # longest first, so that those still read are in front
        starts, lengths = starts[order], (ends - starts)[order]
        state = np.full(len(starts), self.next[0, first], np.int32)
        count = np.zeros(len(starts), np.int64)
        reading = len(starts)
        for i in range(int(lengths[0]) if len(lengths) else 0):
            reading = int(np.searchsorted(-lengths[:reading], -i, side="left"))
            byte = data[starts[:reading] + i]
            stuck = np.flatnonzero(self.next[state[:reading], byte] < 0)
            while len(stuck):
                count[stuck] += self.completes[state[stuck]]
                state[stuck] = self.link[state[stuck]]
                stuck = stuck[self.next[state[stuck], byte[stuck]] < 0]
            state[:reading] = self.next[state[:reading], byte]
        left = np.flatnonzero(state)
        while len(left):
            count[left] += self.completes[state[left]]
            state[left] = self.link[state[left]]
            left = left[state[left] > 0]
        found = np.empty_like(count)
        found[order] = count
        return found


def byte_pieces(path: str) -> list[bytes]:
    """The pieces of a byte-level vocabulary file as bytes."""
    from tokenizers import Tokenizer

    byte_of = {sign: b for b, sign in BYTE_SIGNS.items()}
    pieces = Tokenizer.from_file(path).get_vocab(with_added_tokens=False)
    return [bytes(byte_of[c] for c in piece) for piece in pieces if all(c in byte_of for c in piece)]


@lru_cache(maxsize=1)
def _automaton(path: str) -> LongestMatch:
    return LongestMatch(byte_pieces(path))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row.

    Every word, with a space in front, is cut greedily into the longest pieces
    of the byte-level ``vocabulary`` file. Null and empty texts have neither
    words nor tokens. Rows may repeat and ``doc_id`` may be null; other columns
    are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part["text"])
                _, sample, of_word = np.unique(words.codes(), return_index=True, return_inverse=True)
                each = _automaton(vocabulary).counts(words.data, words.starts[sample], words.ends[sample], ord(" "))
                sums = np.concatenate([[0], np.cumsum(each[of_word])]).astype(np.int64)
                totals = sums[words.first[1:]] - sums[words.first[:-1]]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(words.first).astype(np.int64)), pa.array(totals)],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
