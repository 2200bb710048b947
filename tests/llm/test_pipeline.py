"""The pipeline's stages on a few made-up rows, odd ones among them."""

import random

from corpus_pipeline import STAGES

SCHEMA = "doc_id long, text string, score string, n_words string, n_chars int"  # with clashing names


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    passage = _text(1, 60)
    rows = [
        (1, _text(2, 80), "s", None, 1), (2, _text(2, 80), "s", None, 1),  # a copy
        (3, f"{_text(3, 30)} {passage}", None, "w", 1), (4, f"{passage} {_text(4, 90)}", None, "w", 1),
        (5, "write to jo@mail.example.com", "", "", None), (6, None, None, None, None), (7, "", "", "", 0), (None, "no id", "", "", 5),
    ]
    spark.createDataFrame([(1, 1), (5, None)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows, SCHEMA)
    for _, stage in STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "score", "n_words", "n_chars"]
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert texts == {1: rows[0][1], 3: rows[2][1], 4: _text(4, 90), 5: "write to <email>", 6: None, 7: "", None: "no id"}
    packed = STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(texts)
