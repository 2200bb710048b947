"""Token ids of whole texts by the ``tokenizers`` library, with a memory of earlier pieces.

Byte-level BPE never merges across certain places of a text: in front of
white space that follows other characters, and between a letter and ASCII
punctuation. Cutting there gives short pieces whose ids simply concatenate to
the ids of the whole text. Words repeat, so each worker encodes a piece once
and remembers its ids. Texts with unusual white space, or with a token that was
added to the vocabulary, are encoded whole.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

_SPACE = r" \t-\r"
_LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
#: White space; then letters up to punctuation (an apostrophe may start a contraction, so it does not count) or
#: white space, or else everything up to the next white space.
_PIECE = re.compile(
    rf"[{_SPACE}]*+(?:[{_LETTER}]++(?=[{_SPACE}!-&(-/:-@\[-`{{-~]|\Z)|[^{_SPACE}]++)|[{_SPACE}]++"
)
_OTHER_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: A word that the library's first step leaves whole, so that only the merges are left to do.
_WORD = re.compile(f" ?[{_LETTER}]+")
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
#: How byte-level vocabularies write each byte: printable ones as themselves, the others as characters from 256 on.
BYTE_SIGNS = {b: chr(b) for b in _SHOWN} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in _SHOWN)}
#: Pieces a worker remembers before it starts afresh: about 150 MB.
_REMEMBERED = 700_000


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        # Text that spells an added token, such as <|endoftext|>, gets that token's id.
        added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self._known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, dtype="<u4").tobytes() for e in encoded]

    def _learn(self, pieces: dict[str, None]) -> None:
        others = []
        for piece in pieces:
            if _WORD.fullmatch(piece):
                tokens = self._model.tokenize(piece.encode().decode("latin-1").translate(BYTE_SIGNS))
                self._known[piece] = np.array([t.id for t in tokens], dtype="<u4").tobytes()
            else:
                others.append(piece)
        self._known.update(zip(others, self._encode(others), strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, as bytes; a null text has none."""
        if len(self._known) > _REMEMBERED:
            self._known = {}
        known = self._known
        cut: list[list[str] | None] = []
        new: dict[str, None] = {}
        for text in texts:
            if text and (self._added.search(text) or (not text.isascii() and _OTHER_SPACE.search(text))):
                cut.append(None)
                continue
            pieces = _PIECE.findall(text or "")
            new.update(dict.fromkeys(set(pieces).difference(known)))
            cut.append(pieces)
        self._learn(new)
        return [
            self._encode([text])[0] if pieces is None else b"".join(map(known.__getitem__, pieces))
            for text, pieces in zip(texts, cut, strict=True)
        ]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file."""
    return Encoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
