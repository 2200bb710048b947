"""Scalar parsing rules on small rows built here, odd ones included."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.functions import business_date, decimal_amount, event_time, full_name


def test_amounts(spark):
    cases = {
        "1046,40": Decimal("1046.40"),
        "1046,405": Decimal("1046.41"),
        "1046": Decimal("1046.00"),
        "1046.40": Decimal("1046.40"),
        "-5,5": Decimal("-5.50"),
        "1 046,40": None,
        "н/д": None,
        "abc": None,
        "1e3": None,
        ",5": None,
        "5,": None,
        "": None,
        None: None,
        "99999999999999999,00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "a string")
    got = {r["a"]: r["v"] for r in df.select("a", decimal_amount("a").alias("v")).collect()}
    assert got == cases


def test_event_times(spark):
    cases = {
        "2022-06-01 10:15:00": dt.datetime(2022, 6, 1, 10, 15),
        "2022-06-30 23:59:59": dt.datetime(2022, 6, 30, 23, 59, 59),
        "2022-06-31 10:15:00": None,
        "2022-06-30 25:61:00": None,
        "31.06.2022 10:15:00": None,
        "2022-6-1 1:02:03": None,
        "н/д": None,
        "": None,
        None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", event_time("t").alias("v")).collect()}
    assert got == cases


def test_business_dates(spark):
    cases = {
        "transactions_01062022.txt": dt.date(2022, 6, 1),
        "terminals_10062022.xlsx": dt.date(2022, 6, 10),
        "passport_blacklist_31122021.xlsx": dt.date(2021, 12, 31),
        "transactions_31062022.txt": None,
        "transactions.txt": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "f string")
    got = {r["f"]: r["d"] for r in df.select("f", business_date("f").alias("d")).collect()}
    assert got == cases


def test_full_name_keeps_text_and_nulls(spark):
    df = spark.createDataFrame(
        [("Иванов ", "Иван", "Иванович"), ("Петрова", "Анна", None)], "l string, f string, p string"
    )
    got = [r[0] for r in df.select(full_name("l", "f", "p")).collect()]
    assert got == ["Иванов  Иван Иванович", None]


def test_identifiers_keep_leading_zeros(spark):
    df = spark.createDataFrame([("007",)], "id string")
    assert df.select(F.col("id")).first()[0] == "007"
