"""Boundary cases of the sequence rules on small rows built here."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.operators import fraud

T0 = dt.datetime(2022, 6, 1, 10, 0, 0)


def _hop_hits(spark, seq, match, bucket):
    rows = [(f"{i:04d}", "card", T0 + dt.timedelta(seconds=s), c) for i, (c, s) in enumerate(seq)]
    df = spark.createDataFrame(rows, "trans_id string, card_num string, trans_date timestamp_ntz, city string")
    cand = fraud.city_hop_candidates(df, bucket_seconds=bucket)
    hits = cand.where(fraud.city_hop_flag(match)).select("trans_date").collect()
    return sorted(int((r[0] - T0).total_seconds()) for r in hits)


HOPS = [
    ([("A", 0), ("B", 600)], [], [600]),
    ([("A", 0), ("B", 600), ("B", 3600)], [600], [600]),
    ([("A", 0), ("B", 600), ("B", 3601)], [], [600]),
    ([("A", 0), ("A", 600), ("B", 1200), ("B", 1800)], [600, 1200], [1200]),
    ([("A", 0), ("B", 600), ("A", 1200)], [600], [600, 1200]),
    ([("A", 0), ("B", 3600), ("A", 7201)], [], [3600]),
    ([("A", 0), (None, 600), ("B", 1200)], [], []),
]


@pytest.mark.parametrize("bucket", [None, 60, 3600])
@pytest.mark.parametrize("seq,span,previous", HOPS)
def test_city_hops(spark, seq, span, previous, bucket):
    assert _hop_hits(spark, seq, "span", bucket) == span
    assert _hop_hits(spark, seq, "previous", bucket) == previous


def _probe_hits(spark, seq, bucket):
    rows = []
    for i, (result, amount, second, tid) in enumerate(seq):
        rows.append((tid or f"{i:04d}", "card", T0 + dt.timedelta(seconds=second), result,
                     None if amount is None else Decimal(amount)))
    df = spark.createDataFrame(
        rows, "trans_id string, card_num string, trans_date timestamp_ntz, oper_result string, amt decimal(18,2)"
    )
    cand = fraud.probing_candidates(df, bucket_seconds=bucket)
    return sorted(r[0] for r in cand.where(fraud.amount_probing_flag()).select("trans_id").collect())


R, S = "REJECT", "SUCCESS"
PROBES = [
    ([(R, 400, 0, None), (R, 300, 400, None), (R, 200, 800, None), (S, 100, 1200, None)], ["0003"]),
    ([(R, 400, 0, None), (R, 300, 400, None), (R, 200, 800, None), (S, 100, 1201, None)], []),
    ([(R, 300, 0, None), (R, 200, 60, None), (S, 100, 120, None)], []),
    ([(R, 500, 0, None), (R, 400, 60, None), (R, 300, 120, None), (R, 200, 180, None), (S, 100, 240, None)], ["0004"]),
    ([(R, 400, 0, None), (R, 300, 60, None), (R, 300, 120, None), (S, 100, 180, None)], []),
    ([(R, 400, 0, None), (R, None, 60, None), (R, 200, 120, None), (S, 100, 180, None)], []),
    ([(R, 400, 5, "a1"), (R, 300, 5, "a2"), (R, 200, 5, "a3"), (S, 100, 5, "a4")], ["a4"]),
    ([(R, 400, 0, None), (S, 350, 30, None), (R, 300, 60, None), (R, 200, 120, None), (S, 100, 180, None)], []),
]


@pytest.mark.parametrize("bucket", [None, 60, 3600])
@pytest.mark.parametrize("seq,expected", PROBES)
def test_amount_probing(spark, seq, expected, bucket):
    assert _probe_hits(spark, seq, bucket) == expected


def test_chain_across_midnight_reported_on_second_date(spark):
    midnight = dt.datetime(2022, 6, 2)
    rows = [
        ("0001", "card", midnight - dt.timedelta(seconds=120), R, Decimal(400), dt.date(2022, 6, 1)),
        ("0002", "card", midnight - dt.timedelta(seconds=60), R, Decimal(300), dt.date(2022, 6, 1)),
        ("0003", "card", midnight + dt.timedelta(seconds=60), R, Decimal(200), dt.date(2022, 6, 2)),
        ("0004", "card", midnight + dt.timedelta(seconds=120), S, Decimal(100), dt.date(2022, 6, 2)),
    ]
    df = spark.createDataFrame(
        rows,
        "trans_id string, card_num string, trans_date timestamp_ntz, oper_result string, amt decimal(18,2), "
        "load_date date",
    ).withColumn("city", F.lit("A"))
    hits = fraud.sequence_first_hits(df).collect()
    assert [(h["event_type"], h["trans_id"], h["report_dt"]) for h in hits] == [("4", "0004", dt.date(2022, 6, 2))]


def test_late_file_completes_a_hop_on_its_own_date(spark):
    rows = [
        ("0001", "card", T0, "A", dt.date(2022, 6, 1)),
        ("0002", "card", T0 + dt.timedelta(seconds=600), "B", dt.date(2022, 6, 3)),
        ("0003", "card", T0 + dt.timedelta(seconds=1200), "A", dt.date(2022, 6, 1)),
    ]
    df = spark.createDataFrame(
        rows, "trans_id string, card_num string, trans_date timestamp_ntz, city string, load_date date"
    ).withColumn("oper_result", F.lit(S)).withColumn("amt", F.lit(Decimal(1)))
    hits = sorted((h["trans_id"], h["report_dt"]) for h in fraud.sequence_first_hits(df).collect())
    assert hits == [("0002", dt.date(2022, 6, 3))]
