"""Random extract sequences: the one-pass history, the daily step and the
literal restatement agree on every version."""

import datetime as dt
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from cardlake.functions import business_date
from cardlake.operators import history as hist
from tests import brute
from tests.compare import assert_same_rows

DATES = [dt.date(2022, 6, d) for d in range(1, 8)]


def _extracts(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for k in range(40):
        key = f"{k:020d}"
        create = dt.datetime(2022, 5, 20) + dt.timedelta(hours=rng.randrange(400))
        stamp = None
        valid_to, client = dt.date(2030, 1, 1), f"{k % 7:010d}"
        for d in DATES:
            if rng.random() < 0.25:
                continue  # the key is missing from this extract
            roll = rng.random()
            if roll < 0.2:
                # A stamped change during the extract's day.
                stamp = dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=rng.randrange(86400))
                valid_to = valid_to + dt.timedelta(days=rng.randrange(1, 30))
            elif roll < 0.3:
                client = f"{rng.randrange(7):010d}"  # a change without a new stamp
            elif roll < 0.35 and stamp is None:
                stamp = rng.choice([create, create - dt.timedelta(days=1)])  # equal to or before creation
            rows.append((key, valid_to, client, create, stamp, d))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_account_extracts(spark, seed):
    schema = ("account_num string, valid_to date, client string, create_dt timestamp_ntz, "
              "update_dt timestamp_ntz, extract_date date")
    snaps = spark.createDataFrame(_extracts(seed), schema)
    one_pass = hist.build_history(snaps, hist.ACCOUNTS, "extract_date").collect()

    current = None
    for d in DATES:
        day = snaps.where(F.col("extract_date") == F.lit(d)).drop("extract_date")
        current = hist.apply_snapshot(current, day, hist.ACCOUNTS, d)
        current = spark.createDataFrame(current.collect(), current.schema)
    assert_same_rows(one_pass, current.collect(), "one pass against daily steps")

    folder = tempfile.mkdtemp(prefix="cardlake-random-")
    snaps.write.parquet(f"{folder}/account_snap.parquet")
    literal = brute.history_rows(*brute.stamped_history(folder, "accounts"))
    assert_same_rows(one_pass, literal, "one pass against the literal rules")


def _workbooks(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    cities = ["Белогорск", "Дубогорск", None]
    for d in DATES:
        if rng.random() < 0.15:
            continue  # no workbook that day
        name = f"terminals_{d:%d%m%Y}.xlsx"
        for k in range(15):
            if rng.random() < 0.2:
                continue
            city = rng.choice(cities)
            address = rng.choice(["ул. Новая, д. 1", "ул. Речная, д. 2", None])
            kind = rng.choice(["POS", "ATM"])
            rows.append((f"T{k:05d}", kind, city, address, name))
            if rng.random() < 0.1:
                rows.append((f"T{k:05d}", kind, rng.choice(cities), address, name))  # listed twice
    return rows


@pytest.mark.parametrize("seed", [4, 5])
def test_random_terminal_workbooks(spark, seed):
    schema = "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string"
    rows = spark.createDataFrame(_workbooks(seed), schema)
    feed = rows.withColumn("business_date", business_date("file_name"))
    one_pass = hist.build_history(feed, hist.TERMINALS, "business_date").collect()
    folder = tempfile.mkdtemp(prefix="cardlake-random-")
    rows.write.parquet(f"{folder}/terminal_feed.parquet")
    literal = brute.history_rows(*brute.terminal_history(folder))
    assert_same_rows(one_pass, literal, "terminals")

