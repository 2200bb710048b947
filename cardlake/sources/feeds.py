"""Readers for the six raw feeds as stored Parquet tables.

A warehouse receives six feeds per business date.  Each reader selects the
feed's columns explicitly, so a scan reads only what the load needs and column
pruning reaches the Parquet reader.  Table names are the folder layout::

    <folder>/txn_feed.parquet        lines of the daily transaction text files
    <folder>/terminal_feed.parquet   rows of the daily terminal workbooks
    <folder>/blacklist_feed.parquet  rows of the daily passport-blacklist workbooks
    <folder>/client_snap.parquet     daily full extracts of the client table
    <folder>/account_snap.parquet    daily full extracts of the account table
    <folder>/card_snap.parquet       daily full extracts of the card table
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import business_date
from cardlake.schemas import (
    ACCOUNT_COLUMNS,
    BLACKLIST_COLUMNS,
    CARD_COLUMNS,
    CLIENT_COLUMNS,
    TERMINAL_COLUMNS,
    TXN_COLUMNS,
)

#: The column with each feed's business date.
DATE_COLUMNS = {
    "transactions": "business_date",
    "terminals": "business_date",
    "passport_blacklist": "business_date",
    "clients": "extract_date",
    "accounts": "extract_date",
    "cards": "extract_date",
}


def _read(spark: SparkSession, folder: str, table: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet").select(*columns)


def transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction lines, all text, with ``business_date`` from the file name."""
    df = _read(spark, folder, "txn_feed", TXN_COLUMNS + ["file_name"])
    return df.withColumn("business_date", business_date("file_name"))


def terminal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Terminal workbook rows with ``business_date`` from the workbook name."""
    df = _read(spark, folder, "terminal_feed", TERMINAL_COLUMNS + ["file_name"])
    return df.withColumn("business_date", business_date("file_name"))


def regional_terminal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of the workbooks joined from regional lists, ``terminal_region_feed.parquet``, with their business date."""
    df = _read(spark, folder, "terminal_region_feed", TERMINAL_COLUMNS + ["file_name"])
    return df.withColumn("business_date", business_date("file_name"))


def blacklist_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Passport blacklist workbook rows with ``business_date`` from the workbook name."""
    df = _read(spark, folder, "blacklist_feed", BLACKLIST_COLUMNS + ["file_name"])
    return df.withColumn("business_date", business_date("file_name"))


def client_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "client_snap", CLIENT_COLUMNS + ["extract_date"])


def account_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "account_snap", ACCOUNT_COLUMNS + ["extract_date"])


def card_extracts(spark: SparkSession, folder: str) -> DataFrame:
    return _read(spark, folder, "card_snap", CARD_COLUMNS + ["extract_date"])


def of_dated_files(rows: DataFrame, through: dt.date | None = None) -> DataFrame:
    """Rows of files that have a business date in their name, on request only one up to ``through``.

    The date is read once for each file name, of which there are a few per date;
    a filter on ``business_date`` would search the name of every row several times.
    """
    files = rows.select("file_name").distinct().select("file_name", business_date("file_name").alias("d")).collect()
    names = [r["file_name"] for r in files if r["d"] is not None and (through is None or r["d"] <= through)]
    return rows.where(F.col("file_name").isin(names))


def all_feeds(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six feeds keyed by their warehouse names."""
    return {
        "transactions": transaction_lines(spark, folder),
        "terminals": terminal_rows(spark, folder),
        "passport_blacklist": blacklist_rows(spark, folder),
        "clients": client_extracts(spark, folder),
        "accounts": account_extracts(spark, folder),
        "cards": card_extracts(spark, folder),
    }
