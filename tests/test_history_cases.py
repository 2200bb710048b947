"""History boundary cases on small snapshots built here; the one-pass build and
the daily step must agree on every case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardlake.operators import history as hist

D1, D2, D3 = dt.date(2022, 6, 1), dt.date(2022, 6, 2), dt.date(2022, 6, 3)
END = dt.datetime(2999, 12, 31)


def _m(d, s=0):
    return dt.datetime.combine(d, dt.time()) + dt.timedelta(seconds=s)


def _terminals(spark, rows):
    return spark.createDataFrame(
        rows, "terminal_id string, terminal_type string, terminal_city string, terminal_address string, business_date date"
    )


def _accounts(spark, rows):
    return spark.createDataFrame(
        rows, "account_num string, valid_to date, client string, create_dt timestamp_ntz, update_dt timestamp_ntz, "
        "extract_date date"
    )


def _key(row):
    # Key, then effective_from, then the rest, all as text (NULLs sort too).
    return (str(row[0]), str(row[-3]), tuple(str(x) for x in row))


def _both(spark, snaps, dim, date_col):
    one_pass = sorted((tuple(r) for r in hist.build_history(snaps, dim, date_col).collect()), key=_key)
    current = None
    for d in sorted(r[0] for r in snaps.select(date_col).distinct().collect()):
        snap = snaps.where(F.col(date_col) == F.lit(d)).drop(date_col)
        current = hist.apply_snapshot(current, snap, dim, d)
        current = spark.createDataFrame(current.collect(), current.schema)
    daily = sorted((tuple(r) for r in current.collect()), key=_key)
    assert one_pass == daily
    return one_pass


def test_terminal_changes_then_vanishes(spark):
    rows = [("T1", "POS", "A", "x", D1), ("T1", "POS", "B", "x", D2), ("T9", "POS", "Z", "z", D3)]
    got = [r for r in _both(spark, _terminals(spark, rows), hist.TERMINALS, "business_date") if r[0] == "T1"]
    assert [(r[4], r[5], r[6]) for r in got] == [
        (_m(D1), _m(D2), "N"), (_m(D2, 1), _m(D3), "N"), (_m(D3, 1), END, "Y")
    ]


def test_terminal_absent_one_day_returns(spark):
    rows = [("T1", "POS", "A", "x", D1), ("T9", "POS", "Z", "z", D2), ("T1", "POS", "A", "x", D3)]
    got = [r for r in _both(spark, _terminals(spark, rows), hist.TERMINALS, "business_date") if r[0] == "T1"]
    assert [(r[4], r[5], r[6]) for r in got] == [
        (_m(D1), _m(D2), "N"), (_m(D2, 1), _m(D3), "Y"), (_m(D3, 1), END, "N")
    ]


@pytest.mark.parametrize("change", [("B", "x"), ("A", None)])
def test_terminal_tracked_change_holds(spark, change):
    city, address = change
    rows = [("T1", "POS", "A", "x", D1), ("T1", "POS", city, address, D2), ("T1", "POS", city, address, D3)]
    got = _both(spark, _terminals(spark, rows), hist.TERMINALS, "business_date")
    assert [(r[4], r[5], r[6]) for r in got] == [(_m(D1), _m(D2), "N"), (_m(D2, 1), END, "N")]


def test_terminal_type_only_change_is_not_versioned(spark):
    rows = [("T1", "POS", "A", "x", D1), ("T1", "ATM", "A", "x", D2)]
    got = _both(spark, _terminals(spark, rows), hist.TERMINALS, "business_date")
    assert [(r[1], r[4], r[5]) for r in got] == [("POS", _m(D1), END)]


def test_account_updated_and_vanished(spark):
    c = dt.datetime(2020, 1, 1)
    u = dt.datetime(2022, 6, 2, 12)
    rows = [
        ("A1", dt.date(2030, 1, 1), "C1", c, None, D1),
        ("A1", dt.date(2031, 1, 1), "C1", c, u, D2),
        ("A2", None, "C2", c, None, D1),
        ("A2", None, "C2", c, None, D2),
        ("A1", dt.date(2031, 1, 1), "C1", c, u, D3),
    ]
    got = _both(spark, _accounts(spark, rows), hist.ACCOUNTS, "extract_date")
    a1 = [(r[1], r[3], r[4], r[5]) for r in got if r[0] == "A1"]
    assert a1 == [
        (dt.date(2030, 1, 1), c, u, "N"),
        (dt.date(2031, 1, 1), u + dt.timedelta(seconds=1), END, "N"),
    ]
    a2 = [(r[3], r[4], r[5]) for r in got if r[0] == "A2"]
    assert a2 == [(c, _m(D3), "N"), (_m(D3, 1), END, "Y")]


def test_first_seen_with_stamp_opens_two_versions(spark):
    c = dt.datetime(2022, 5, 1)
    rows = [("A1", None, "C1", c, c, D1), ("A1", None, "C1", c, c, D2)]
    got = _both(spark, _accounts(spark, rows), hist.ACCOUNTS, "extract_date")
    assert [(r[3], r[4]) for r in got] == [(c, c), (c + dt.timedelta(seconds=1), END)]


def test_empty_snapshot_deletes_nothing(spark):
    c = dt.datetime(2020, 1, 1)
    first = _accounts(spark, [("A1", None, "C1", c, None, D1)])
    after = hist.apply_snapshot(
        hist.build_history(first, hist.ACCOUNTS, "extract_date"), first.limit(0).drop("extract_date"), hist.ACCOUNTS, D2
    )
    assert [(r[3], r[4], r[5]) for r in after.collect()] == [(c, END, "N")]


def test_stamp_later_than_a_restoration_counts_the_day_after(spark):
    c, u, d4 = dt.datetime(2020, 1, 1), _m(D3, 3600), dt.date(2022, 6, 4)
    rows = [("A2", None, "C2", c, None, d) for d in (D1, D2, D3, d4)]
    rows += [("A1", None, "C1", c, None, D1), ("A1", None, "C1", c, u, D3), ("A1", None, "C3", c, u, d4)]
    got = [r for r in _both(spark, _accounts(spark, rows), hist.ACCOUNTS, "extract_date") if r[0] == "A1"]
    assert [(r[2], r[4], r[5]) for r in got][-2:] == [("C1", u, "N"), ("C3", END, "N")]
