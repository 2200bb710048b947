"""Each table writer, run twice on the same input, leaves the table as it was."""

import pytest
from pyspark.sql import functions as F

from cardlake.operators import history as hist
from cardlake.plans import fraud, tables
from cardlake.plans.inputs import Inputs
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark, odd):
    return Inputs(spark, odd)


@pytest.mark.parametrize("name", ["facts", "listings", "report"])
def test_writing_again_adds_nothing(inputs, tmp_path, name):
    write, rows = {
        "facts": (tables.store_facts, lambda: inputs.typed),
        "listings": (tables.store_listings, lambda: inputs.blacklist_rows),
        "report": (tables.store_report, lambda: fraud.report_from(inputs)),
    }[name]
    first = write(rows(), str(tmp_path / name)).collect()
    assert first
    assert_same_rows(write(rows(), str(tmp_path / name)).collect(), first, name)


def test_staging_keeps_every_line(inputs, tmp_path):
    for _ in range(2):
        valid, invalid = tables.store_staging(inputs.lines, str(tmp_path / "staging"))
        assert valid.count() + invalid.count() == inputs.lines.count()


def test_staging_deals_a_date_out_to_several_tasks(spark, inputs, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows would be joined again
    try:
        tables.store_staging(inputs.lines.coalesce(1), str(tmp_path / "staging"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "staging" / "business_date=2022-06-03").glob("*.parquet"))) > 1


@pytest.mark.parametrize("name", list(hist.DIMENSIONS))
def test_stored_history_of_each_date(spark, odd, inputs, tmp_path, name):
    dim = hist.DIMENSIONS[name]
    path = str(tmp_path / name)
    tables.store_known_versions(inputs.history_with_lineage(name), dim, path)
    latest = tables.store_known_versions(inputs.history_with_lineage(name), dim, path)
    assert_same_rows(latest.collect(), inputs.history(name).collect(), name)
    date = "2022-06-03"
    then = spark.read.parquet(path).where(F.lit(date).cast("date").between(F.col("known_from"), F.col("known_to")))
    want = Inputs(spark, odd, through=date).history(name)
    assert_same_rows(then.select(*dim.history_columns).collect(), want.collect(), f"{name} on {date}")
