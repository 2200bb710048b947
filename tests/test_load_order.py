"""Loads that see only what had arrived, late extracts, partial loads and malformed files, on small feeds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.operators import history as hist
from cardlake.plans import ingest
from tests.compare import assert_same_rows
from tests.small_feeds import account, card, client, day, payment, terminal, write_feeds


@pytest.fixture(scope="module")
def renewed(spark, tmp_path_factory):
    """An expired passport whose renewal arrives a day later, stamped before the payment."""
    return write_feeds(
        spark, tmp_path_factory.mktemp("renewed"),
        txn_feed=[payment(1, "1", "2022-06-01 12:00:00"), payment(2, "2", "2022-06-02 12:00:00")],
        terminal_feed=[terminal(1), terminal(2)],
        client_snap=[client(1, valid_to=dt.date(2022, 5, 1)),
                     client(2, "2222 000002", updated=dt.datetime(2022, 6, 1, 9))],
        account_snap=[account(1), account(2)],
        card_snap=[card(1), card(2)],
    )


def test_times_and_amounts_must_match_exactly(spark, tmp_path):
    times = ["2022-06-01 10:15:59", "2022-06-01 10:15:60", "2022-06-01 10:15:00\n"]
    feeds = write_feeds(spark, tmp_path, txn_feed=[payment(1, str(i), t, "12\n") for i, t in enumerate(times)])
    assert [(r["trans_id"], r["reason"]) for r in ingest.txn_quarantine(spark, feeds).orderBy("trans_id").collect()] == [
        ("1", "bad_time"), ("2", "bad_time")]
    assert [r["amt"] for r in ingest.txn_staging(spark, feeds).collect()] == [None]


def test_known_versions_are_the_history_of_each_date(spark, tiny):
    extracts = spark.read.parquet(f"{tiny}/client_snap.parquet")
    known = hist.known_versions(hist.build_history(extracts, hist.CLIENTS, "extract_date", with_lineage=True), hist.CLIENTS)
    for n in (1, 4, 10):
        want = hist.build_history(extracts.where(F.col("extract_date") <= F.lit(day(n))), hist.CLIENTS, "extract_date")
        then = known.where(F.lit(day(n)).between(F.col("known_from"), F.col("known_to")))
        assert_same_rows(then.drop("known_from", "known_to").collect(), want.collect(), f"clients on {n} June")
