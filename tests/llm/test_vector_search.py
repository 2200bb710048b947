"""Vector searches against comparing every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlake.llm import nearest, top_products
from cardlake.llm.nearest import hilbert_keys, nearest_neighbours
from cardlake.llm.top_products import highest_products

SCHEMA = "vec_id long, vector array<double>, cell string, score int"  # with clashing names


def _rows(vectors):
    return [(i, None if v is None else [None if x is None else float(x) for x in v], "x", None) for i, v in enumerate(vectors)]


def _vectors(n, seed, width=12):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, width)) * 3
    found = [np.floor(v * 40) for v in centres[rng.integers(0, 5, n)] + rng.normal(size=(n, width))]
    found[:60] = [found[0]] * 60  # many copies
    found += [v * 30 for v in found[70:80]]  # some much longer
    odd = [None, [], [None] * width, [float("nan")] * width, [float("inf")] * width, [0.0] * width]
    return found + odd


def _best(vectors, every, k, score, smallest, takes_part):
    use = {i: np.asarray(v) for i, v in enumerate(vectors) if takes_part(v)}
    out = []
    for q in (i for i in use if i % every == 0):
        scored = sorted((score(use[q], v) * (1 if smallest else -1), i) for i, v in use.items() if i != q)[:k]
        out += [(q, rank + 1, i, s if smallest else -s) for rank, (s, i) in enumerate(scored)]
    return out


def _whole(v):
    return v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v)


@pytest.mark.parametrize("n", [8, 900])
def test_highest_products_match_all_pairs(spark, monkeypatch, n):
    monkeypatch.setattr(top_products, "QUERIES", 50)
    vectors = _vectors(max(n, 80), 3)[-n:]
    got = highest_products(spark.createDataFrame(_rows(vectors), SCHEMA), F.col("vec_id") % 7 == 0, 5).collect()
    want = _best(vectors, 7, 5, lambda a, b: int(a @ b), False, _whole)
    assert sorted(map(tuple, got)) == sorted(want)


@pytest.mark.parametrize("per_part", [1_024, 7])
def test_nearest_neighbours_find_most_and_measure_exactly(spark, monkeypatch, per_part):
    monkeypatch.setattr(nearest, "PER_RESULT", 2)  # so that this small table has ranges
    monkeypatch.setattr(nearest, "QUERIES", per_part)
    vectors = _vectors(1500, 5)
    table = spark.createDataFrame(_rows(vectors), SCHEMA)
    got = nearest_neighbours(table, F.col("vec_id") % 10 == 0, 10, orders=16, ranges=48).collect()
    want = _best(vectors, 10, 10, lambda a, b: float(np.linalg.norm(a - b)), True, lambda v: _whole(v) and any(v))
    assert len(got) == len(want)
    assert len({(r[0], r[2]) for r in got} & {(r[0], r[2]) for r in want}) >= 0.9 * len(want)
    for r in got:
        assert r["score"] == pytest.approx(np.linalg.norm(vectors[r["query_id"]] - vectors[r["vec_id"]]), abs=1e-9)
    copies = sorted((r["rank"], r["vec_id"]) for r in got if r["query_id"] == 20)
    assert [v for _, v in copies] == list(range(10))  # ties go to the smallest ids


@pytest.mark.parametrize("n", [2, 12, 40])
def test_nearest_neighbours_in_a_small_table_are_complete(spark, n):
    vectors = list(np.random.default_rng(n).normal(size=(n, 12)))
    got = nearest_neighbours(spark.createDataFrame(_rows(vectors), SCHEMA), F.lit(True), 10).collect()
    want = _best(vectors, 1, 10, lambda a, b: float(np.linalg.norm(a - b)), True, _whole)
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in want)


def test_nearest_neighbours_of_each_length(spark):
    rng = np.random.default_rng(9)
    vectors = [rng.normal(size=12 if i % 3 else 5) for i in range(60)]
    got = nearest_neighbours(spark.createDataFrame(_rows(vectors), SCHEMA), F.lit(True), 4).collect()
    want = []
    for width in (5, 12):
        alike = [v if len(v) == width else None for v in vectors]
        want += _best(alike, 1, 4, lambda a, b: float(np.linalg.norm(a - b)), True, _whole)
    assert sorted(r[:3] for r in got) == sorted(r[:3] for r in want)


@pytest.mark.parametrize("search", [nearest_neighbours, highest_products])
def test_no_usable_vector(spark, search):
    for rows in ([], _rows([None, [None]])):
        assert search(spark.createDataFrame(rows, SCHEMA), F.lit(True), 3).collect() == []


def test_hilbert_curve_moves_one_step_at_a_time():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    path = grid[np.argsort(keys)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
