"""Encoding, packing and token files, against the tokenizer run on whole texts."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardlake.llm.encoding import Encoder, tokenizer_file
from cardlake.llm.packing import pack_documents
from cardlake.llm.token_files import EliasFano, read_token_files, write_token_files

PATH = tokenizer_file("byte_bpe_50k.json")
WHOLE = Tokenizer.from_file(PATH)
# Made-up rows with odd white space, special-token strings, nulls and repeats.
TEXTS = [
    "It's  a test,\n\n  isn't it?  \n", "", None, "hello <|endoftext|> x", "a  b　　c", "naïve café… ok.yes 'll",
    "12 345  6,7\t\t8", "same", "same", "x" * 5000, " \n ", "日本語 テキスト。 абв", "word " * 3000,
]
ROWS = [(i if i != 4 else None, t, "left", 7) for i, t in enumerate(TEXTS)] + [(3, "again", None, None)]
SCHEMA = "doc_id long, text string, part string, n_tokens int"  # with clashing names


def whole_ids(text):
    return WHOLE.encode(text or "", add_special_tokens=False).ids


def as_ids(data):
    return np.frombuffer(bytes(data), "<u4").tolist()


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("ab'st lé.,!-1 \n\t …ß×<|>"), max_size=30) | st.text(max_size=20))
def test_pieces_give_the_ids_of_the_whole_text(text):
    assert as_ids(_encoder.encode([text])[0]) == whole_ids(text)


_encoder = Encoder(PATH)


@pytest.mark.parametrize("length", [7, 2048])
def test_packing_holds_every_id_once(spark, length):
    rows = pack_documents(spark.createDataFrame(ROWS, SCHEMA), PATH, length=length, end_id=1).collect()
    docs = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        assert len(as_ids(r["ids"])) == r["length"]
        docs.setdefault(r["doc_id"], []).append(r)
    for i, t in enumerate(TEXTS):
        if i not in (3, 4):
            assert [x for r in docs[i] for x in as_ids(r["ids"])] == whole_ids(t) + [1]
            assert {r["doc_tokens"] for r in docs[i]} == {len(whole_ids(t)) + 1}
    filled = {}
    for r in rows:
        filled.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for s, places in filled.items():
        at = 0
        for offset, n in sorted(places):
            assert offset == at
            at += n
        assert at == length or s == max(filled)
    assert sorted(filled) == list(range(len(filled)))


def test_packing_an_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], SCHEMA), PATH).collect() == []


@given(st.lists(st.integers(0, 10**9) | st.integers(0, 5), max_size=600))
def test_elias_fano_round_trip(values):
    values = sorted(values)
    sequence = EliasFano(EliasFano.encode(np.array(values, dtype=np.int64)))
    assert sequence.values().tolist() == values
    assert [sequence[i] for i in range(len(values))] == values


def test_token_files_round_trip(spark, tmp_path):
    write_token_files(spark.createDataFrame(ROWS, SCHEMA).repartition(3), str(tmp_path / "ids"), PATH, 2, segment_tokens=50)
    got = sorted(read_token_files(spark, str(tmp_path / "ids")).collect(), key=lambda r: r["start"])
    want = sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    at = 0
    for r, (key, text, *_) in zip(got, want, strict=True):
        assert (r["doc_id"], r["start"], as_ids(r["ids"])) == (key, at, whole_ids(text) + [2])
        at += r["n_tokens"]


def test_token_files_of_an_empty_table(spark, tmp_path):
    write_token_files(spark.createDataFrame([], SCHEMA), str(tmp_path / "ids"), PATH)
    assert read_token_files(spark, str(tmp_path / "ids")).collect() == []
