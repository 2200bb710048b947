"""Writers of the warehouse's tables, one per table; each returns the stored table.

The tables of facts, listings and report rows only grow: a writer adds the rows
whose key is not stored yet, so writing the same input again changes nothing.
``afresh`` replaces the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from cardlake.operators import facts as facts_ops
from cardlake.operators import history as hist
from cardlake.operators import staging
from cardlake.schemas import FACT_COLUMNS, REPORT_COLUMNS, TXN_COLUMNS

STAGING_COLUMNS = ["trans_id", "trans_date", "amt", "card_num", "oper_type", "oper_result", "terminal", "business_date"]
#: Parts that the staged lines of one date can be split into.
DATE_SHARES = 32


def stored_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """A stored table, or None if it was never written; a table that cannot be read is an error.

    With its ``schema`` given, Spark need not open a file to find it.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return None
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "UNABLE_TO_INFER_SCHEMA":  # a folder without a file
            return None
        raise


def _write(rows: DataFrame, path: str, afresh: bool, by: str | None = None) -> DataFrame:
    """Write ``rows``, with ``by`` in one folder for each of its values, and return the whole table."""
    rows.write.mode("overwrite" if afresh else "append").partitionBy(*[by] if by else []).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)


def _gathered(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` dealt out by ``by``, so that each of its folders gets few files; Spark splits large values."""
    return rows.hint("rebalance", F.col(by))


def store_staging(lines: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Check transaction lines and store them by business date; returns the valid ones, typed, and the others with a reason."""
    checked = staging.with_validation(lines).select(*TXN_COLUMNS, "file_name", "business_date", "trans_date", "reason")
    # The writer sorts a task's rows by date in memory. A large file often holds one date only, so each date is dealt out in
    # shares: Spark joins small ones and leaves no task with more than it can hold.
    shares = checked.withColumn("_share", F.pmod(F.hash("trans_id", "transaction_date"), F.lit(DATE_SHARES)))
    gathered = shares.hint("rebalance", F.col("business_date"), F.col("_share")).drop("_share")
    kept = _write(gathered, path, True, "business_date")
    return staging.typed(kept).select(*STAGING_COLUMNS), kept.where("reason is not null").drop("trans_date")


def store_facts(typed: DataFrame, path: str, afresh: bool = False) -> DataFrame:
    """Add the first arrival of each transaction id not stored yet, by transaction day and in files sorted by id."""
    stored = None if afresh else stored_table(typed.sparkSession, path)
    new = facts_ops.new_facts(typed, stored).select(*FACT_COLUMNS)
    gathered = _gathered(new.withColumn("trans_day", F.to_date("trans_date")), "trans_day")
    return _write(gathered.sortWithinPartitions("trans_day", "trans_id"), path, afresh, "trans_day")


def store_listings(rows: DataFrame, path: str, afresh: bool = False) -> DataFrame:
    """Add the first listing of each passport not stored yet."""
    stored = None if afresh else stored_table(rows.sparkSession, path)
    return _write(facts_ops.new_listings(rows, stored), path, afresh)


def store_report(rows: DataFrame, path: str, afresh: bool = False) -> DataFrame:
    """Add the hits whose ``event_type`` and ``trans_id`` are not reported yet, by report date.

    Columns are bound by name, whatever order the rows carry them in.
    """
    stored = None if afresh else stored_table(rows.sparkSession, path)
    if stored is not None:
        rows = rows.join(stored.select("event_type", "trans_id"), ["event_type", "trans_id"], "left_anti")
    return _write(_gathered(rows.select(*REPORT_COLUMNS), "report_dt"), path, afresh, "report_dt")


def store_known_versions(lineage: DataFrame, dim: hist.Dimension, path: str) -> DataFrame:
    """Store a history as it stood after each date, and return it as it stands after the last.

    Each date's folder holds only the versions that its snapshot opened or
    ended, so the table grows with the changes, not with the dates. The history
    after date D is the rows with ``known_from <= D <= known_to``.
    """
    known = _write(_gathered(hist.known_versions(lineage, dim), "known_from"), path, True, "known_from")
    return known.where(F.col("known_to") == F.lit("9999-12-31").cast("date")).select(*dim.history_columns)
