"""Hard negatives against comparing every pair. All vectors are made up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import blocks, hard_negatives as hard

SCHEMA = "vec_id long, label int, vector array<double>, rank int, cell string"  # with clashing names


def _want(rows, every, positives=5, negatives=3):
    use = {}
    for i, label, v, *_ in rows:
        if None not in (i, label, v) and len(v) and all(x is not None and np.isfinite(x) for x in v):
            use[i] = min(use.get(i, (label, v)), (label, v))
    out = []
    for a, (label, v) in use.items():
        if a % every:
            continue
        scored = sorted((-int(np.dot(v, w)), i, other) for i, (other, w) in use.items() if i != a and len(w) == len(v))
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and -50 * score <= -100 * s[0] <= -95 * score][:negatives]
            out += [(a, p, rank + 1, n, -score, -s) for rank, (s, n, _) in enumerate(fitting)]
    return sorted(out)


def _rows(n, seed=1, width=6):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(8, width)) * 60
    vectors = np.floor(centres[rng.integers(0, 8, n)] + rng.normal(size=(n, width)) * 25)
    vectors[: n // 3] = vectors[0]  # a third are copies
    return [(i, int(rng.integers(0, 4)), v.tolist(), 1, "x") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("size", [8_192, 40])
def test_all_pairs(spark, monkeypatch, size):
    for module, name in ((hard, "BLOCK"), (hard, "QUERIES"), (blocks, "QUERIES")):
        monkeypatch.setattr(module, name, size)
    monkeypatch.setattr(hard, "BATCH", 8)
    rows = _rows(400)
    rows += [(500, None, [1.0] * 6, 1, ""), (501, 1, None, 1, ""), (502, 1, [], 1, ""), (503, 1, [None] * 6, 1, ""), (504, 1, [float("nan")] * 6, 1, ""),
             (None, 1, [9.0] * 6, 1, ""), (505, 1, [0.0] * 6, 1, ""), (506, 1, [5.0, 1.0], 1, ""), (508, 1, [4.0, 1.0], 1, ""), (510, 2, [3.0, 1.0], 1, ""),
             (7, 3, [1.0] * 6, 1, ""), rows[8]]
    got = hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect()
    want = _want(rows, 4)
    assert len(want) > 300 and sorted(map(tuple, got)) == want


def test_nothing_to_compare(spark):
    for rows in ([], [(4, 1, [1.0], 0, "")], [(4, 1, [1.0], 0, ""), (5, 2, [1.0], 0, "")]):
        assert hard.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.lit(True)).collect() == []


def test_bounds_spare_products_and_miss_none():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16)) * 100
    anchors, candidates = (np.floor(centres[rng.integers(0, 20, n)] + rng.normal(size=(n, 16)) * 2) for n in (200, 3000))
    products = anchors @ candidates.T
    low, high = np.percentile(products, [97, 99], axis=1)
    found, multiplied = np.full(products.shape, np.nan), 0
    for some, columns, part in hard.products_in_windows(anchors, low, high, candidates):
        found[some[:, None], columns] = part
        multiplied += part.size
    inside = (products >= low[:, None]) & (products <= high[:, None])
    assert (found[inside] == products[inside]).all() and np.isnan(found[~inside]).all()
    assert multiplied < products.size / 2
