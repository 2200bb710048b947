"""Words of many texts at once, and 64-bit codes of words and of runs of words.

A word is a run of bytes other than the ASCII white-space characters. All work
is on arrays that cover a slice of the rows, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once; a longer text is a slice of its own.
SLICE_BYTES = 4 << 20

_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_RANDOM = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Classes of bytes for the shape of a word: capital, other letter, digit, and every other byte by itself.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:], _SHAPE[48:58] = 65, 97, 97, 48


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit codes over all their bits."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


@lru_cache(maxsize=2)
def _slice_powers(base: int) -> np.ndarray:
    return _all_powers(base, SLICE_BYTES + 1)


def _all_powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, out=steps)


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base``. A worker keeps those for a slice; a longer text gets its own for a while."""
    return _slice_powers(base)[:n] if n <= SLICE_BYTES + 1 else _all_powers(base, n)


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A code for the bytes of each span, from one running sum over all of them."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RANDOM[data] * _powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * _powers(_INVERSE, len(data) + 1)[starts])


@dataclass
class Words:
    """Words of a slice of texts. Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.texts), np.diff(self.first))

    def codes(self) -> np.ndarray:
        """A code per word; equal words have equal codes."""
        return _codes(self.data, self.starts, self.ends)

    def shapes(self) -> np.ndarray:
        """A code per word of its shape: capitals, letters, digits and signs, each run counted once."""
        kind = _SHAPE[self.data]
        kept = np.ones(len(kind), bool)
        kept[1:] = kind[1:] != kind[:-1]
        kept[self.starts] = True
        place = np.concatenate([[0], np.cumsum(kept)])
        return _codes(kind[kept], place[self.starts], place[self.ends])


def runs(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each ``n`` consecutive codes."""
    count = max(0, len(codes) - n + 1)
    found = np.zeros(count, np.uint64)
    for i in range(n):
        found = found * np.uint64(_BASE) + codes[i : i + count]
    return mixed(found)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """The words of ``texts``; a null text has none. ``lower`` turns A-Z to lower case."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.append(~_SPACE[data], False)
    border = np.zeros(len(data) + 1, bool)
    border[offsets] = True
    before = np.concatenate([[False], inside[:-1]])
    starts = np.flatnonzero(inside & (~before | border))
    ends = np.flatnonzero(before & (~inside | border))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """``batch`` in parts whose texts take at most about ``SLICE_BYTES`` together."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield batch.slice(at, to - at)
        at = to
