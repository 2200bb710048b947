"""A fact load reads only the stored ids that lie near its own, and misses none. All ids are made up."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardlake.operators.facts import MOST_RANGES, in_ranges_of


@pytest.mark.parametrize(
    ("batch", "near", "far"),
    [
        (["0005", "0009", None, "A3"], ["0005", "0007", "0009", "A3"], ["0004", "0010", "A2", "A30", "5", ""]),
        ([], [], ["", "1"]),
        ([None], [], ["", "1"]),
        (["", "b"], ["", "b"], ["a", "c"]),
        ([chr(0x100 + i) for i in range(MOST_RANGES + 1)], [chr(0x100), chr(0x105) + "x"], ["a", chr(0x200)]),
    ],
)
def test_ranges_cover_every_key_of_the_batch(spark, batch, near, far):
    keys = spark.createDataFrame([(k,) for k in batch], "id string")
    stored = spark.createDataFrame([(k,) for k in [*near, *far, None]], "id string")
    assert sorted(r[0] for r in stored.where(in_ranges_of(keys, "id")).collect()) == sorted(near)
