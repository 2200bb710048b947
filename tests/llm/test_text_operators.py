"""Identifiers, token counts, sentence pieces and quality scores."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardlake.llm.encoding import tokenizer_file
from cardlake.llm.personal_data import find_identifiers, identifiers, mask_identifiers, plain_identifiers
from cardlake.llm.quality import score_quality, train_quality_model
from cardlake.llm.sentence_pieces import SentencePieces, decode_sentence_pieces, encode_sentence_pieces
from cardlake.llm.token_counts import LongestMatch, byte_pieces, count_tokens

SCHEMA = "doc_id long, text string, score string, ids string"  # with clashing names
VOCABULARY, MODEL = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


def _valid(kind, s):
    digits = re.sub("[^0-9]", "", s)
    if kind == "ip":
        return all(int(p) <= 255 for p in s.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@settings(max_examples=1500, deadline=None)
@given(st.text("a.@-+1234 059()%\n", max_size=60) | st.from_regex("|".join(f"({p})" for p in PATTERNS.values())))
def test_plain_identifiers_match_the_patterns(text):
    want = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(k, m[0])]
    assert plain_identifiers(text) == want


# Made-up identifiers in disguise; the number passes the check of card numbers.
@pytest.mark.parametrize("text,kind,source", [
    ("ask jo.doe [at] mail (dot) example dot com", "email", "jo.doe [at] mail (dot) example dot com"),
    ("ask jo [at] example dot com", "email", "jo [at] example dot com"),
    ("ask jo@example dot com", "email", "jo@example dot com"),
    ("ask jo at mail dot example dot com now", "email", "jo at mail dot example dot com"),
    ("ask jo＠mаil.example.com", "email", "jo＠mаil.example.com"),
    ("call +1 five five five 010 two three four nine.", "phone", "+1 five five five 010 two three four nine"),
    ("pay four one one one 1111 1111 one one one one", "card", "four one one one 1111 1111 one one one one"),
])
def test_disguised_identifiers_map_back(text, kind, source):
    assert [(k, text[a:b], plain) for k, a, b, plain in identifiers(text)] == [(kind, source, False)]


@pytest.mark.parametrize("text", ["look at one of two dots at home", "at a dot", "one, two, three", "naïve café at 5 dot 3", ""])
def test_clean_texts_have_no_identifiers(text):
    assert identifiers(text) == []


def test_identifiers_of_a_table(spark):
    rows = [(1, "a@b.c and 1.2.3.4", "s", None), (1, None, None, None), (None, "", "", ""), (2, "x" * 200_000 + "@b.c", "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = find_identifiers(frame).collect()
    assert sorted(len(r["identifiers"]) for r in got) == [0, 0, 1, 2]
    hidden = mask_identifiers(frame)
    assert hidden.columns == frame.columns
    assert [r["text"] for r in hidden.collect()] == ["<email> and <ip>", None, "", "<email>"]
    assert find_identifiers(spark.createDataFrame([], SCHEMA)).collect() == []


def _greedy(word, pieces):
    count = 0
    while word:
        size = next(n for n in range(len(word), 0, -1) if word[:n] in pieces)
        word, count = word[size:], count + 1
    return count


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=2, max_size=6), max_size=12), st.lists(st.text("abc", max_size=14), min_size=1, max_size=5))
def test_automaton_counts_like_a_greedy_cut(pieces, words):
    vocabulary = {bytes([b]) for b in range(256)} | {p.encode() for p in pieces}
    ends = np.cumsum([len(w) for w in words])
    data = np.frombuffer("".join(words).encode(), np.uint8)
    got = _automaton_of(tuple(sorted(vocabulary))).counts(data, ends - [len(w) for w in words], ends, ord("a"))
    assert got.tolist() == [_greedy(b"a" + w.encode(), vocabulary) for w in words]


def _automaton_of(vocabulary):
    return LongestMatch(list(vocabulary))


def test_token_counts_of_a_table(spark):
    texts = ["Hello  tokenised wörld!\n再", "", None, "same same", "z" * 5000]
    rows = [(i, t, "", "") for i, t in enumerate(texts)] + [(None, "same same", "", "")]
    pieces = set(byte_pieces(VOCABULARY))
    words = [re.findall("[^ \t-\r]+", t or "") for t in [*texts, "same same"]]
    want = sorted((len(w), sum(_greedy(b" " + x.encode(), pieces) for x in w)) for w in words)
    assert sorted(tuple(r)[1:] for r in count_tokens(spark.createDataFrame(rows, SCHEMA), VOCABULARY).collect()) == want


_pieces = SentencePieces(MODEL)


def _best_score(text):
    """The highest total score over all ways to cut ``text``."""
    best = [0.0]
    for i in range(1, len(text) + 1):
        options = [best[j] + _pieces._trie[text[j:i]][1] for j in range(i) if _pieces._trie.get(text[j:i])]
        options += [best[i - 1] + _pieces.unknown] if not _pieces._trie.get(text[i - 1]) else []
        best.append(max(options, default=-np.inf))
    return best[-1]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.sampled_from("the in ga▁é再\n☂"), max_size=14) | st.text(max_size=8), max_size=6))
def test_sentence_pieces_are_the_best_and_decode_to_the_text(texts):
    scores = {v[0]: v[1] for v in _pieces._trie.values() if v}
    for text, ids in zip(texts, _pieces.encode(texts), strict=True):
        assert _pieces.decode(ids) == text
        if text:
            got = sum(scores.get(i, 0) for i in np.frombuffer(ids, "<u4").tolist())
            got += _pieces.unknown * sum(not _pieces._trie.get(c) for c in text)
            assert got == pytest.approx(_best_score(" " + text), abs=1e-3)


def test_sentence_pieces_of_a_table(spark):
    rows = [(1, "Some  words, some\nwords ", "s", "i"), (None, None, None, None), (1, "", "", ""), (2, "ab" * 3000, "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    encoded = encode_sentence_pieces(frame, MODEL)
    assert encoded.columns == ["doc_id", "ids", "score"]
    assert [tuple(r) for r in decode_sentence_pieces(encoded, MODEL).collect()] == [r[:3] for r in rows]


def test_quality_of_held_out_texts(spark):
    rng = np.random.default_rng(0)
    # Made-up labels: texts that shout are poor.
    texts = [" ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(rng.integers(5, 60))) for _ in range(400)]
    rows = [(i, t.upper().replace(" ", "!! ") if i % 4 == 0 else t, int(i % 4 > 0)) for i, t in enumerate(texts)]
    weights = train_quality_model(spark.createDataFrame([*rows[:200], (900, None, 1), (901, "x", None)], "doc_id long, text string, label int"))
    odd = [(i, t, "old", None) for i, t, _ in rows[200:]] + [(None, None, None, None), (7, "", "", "")]
    got = score_quality(spark.createDataFrame(odd, SCHEMA), weights).collect()
    right = [(r["score"] >= 0.5) == (r["doc_id"] % 4 > 0) for r in got[:200]]
    assert np.mean(right) > 0.97
    assert got[200]["score"] == got[201]["score"] and 0 <= got[200]["score"] <= 1
    untrained = train_quality_model(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert [r["score"] for r in score_quality(spark.createDataFrame(odd[:2], SCHEMA), untrained).collect()] == [0.5, 0.5]


def test_disguised_identifiers_among_many_plain_ones():
    text = "10.0.0.1 a " * 300 + "jo [at] example dot com " + "10.0.0.2 b " * 300 + "1０.0.0.3"  # made up; a full-width digit at the end
    found = identifiers(text)
    assert [text[a:b] for kind, a, b, plain in found if not plain] == ["jo [at] example dot com", "1０.0.0.3"]
    assert sum(plain for *_, plain in found) == 600
