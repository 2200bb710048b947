"""Queries about reported fraud, restated in plain Python from facts, owners and report, and on small made-up feeds."""

import datetime as dt
from collections import defaultdict

import pytest

from cardlake.operators import facts as facts_ops
from cardlake.plans import evidence, fraud, ingest
from tests.compare import assert_same_rows
from tests.small_feeds import account, card, client, day, payment, write_feeds


@pytest.fixture(scope="module")
def known(spark, odd):
    report = fraud.fraud_report(spark, odd).collect()
    facts = ingest.transaction_fact_load(spark, odd).collect()
    return facts, report


def test_terminal_rates(spark, odd, known):
    facts, report = known
    flagged = {r["trans_id"] for r in report}
    want = defaultdict(lambda: [0, 0, 0])
    for f in facts:
        row = want[f["terminal"]]
        row[0] += 1
        if f["trans_id"] in flagged:
            row[1] += 1
            row[2] += (f["amt"] or 0) if f["oper_result"] == "SUCCESS" else 0
    assert_same_rows(evidence.terminal_fraud_rates(spark, odd).collect(), [(t, n, k, a, k / n) for t, (n, k, a) in want.items()], "rates")


def test_compromise_points(spark, odd, known):
    facts, report = known
    hits = {r["trans_id"] for r in report if r["event_type"] in "34"}
    begins = {}
    for f in facts:
        if f["trans_id"] in hits and f["card_num"] is not None:
            begins[f["card_num"]] = min(begins.get(f["card_num"], dt.datetime.max), f["trans_date"])
    want = []
    for t in {f["terminal"] for f in facts} - {None}:
        here = [f for f in facts if f["terminal"] == t and f["card_num"] is not None]
        exposed = [f for f in here if f["card_num"] in begins and begins[f["card_num"]] - f["trans_date"] > dt.timedelta(hours=1)]
        cards, victims = {f["card_num"] for f in here}, {f["card_num"] for f in exposed}
        times = [f["trans_date"] for f in exposed]
        want.append((t, len(cards), len(victims), len(victims) / len(cards) if cards else None, min(times, default=None), max(times, default=None)))
    assert_same_rows(evidence.compromise_points(spark, odd).collect(), want, "points")


@pytest.fixture(scope="module")
def listed_late(spark, tmp_path_factory):
    """Payments 1 and 2 precede the listing of the passport; 2 is sent again afterwards, and so reported. Payment 3 comes later."""
    return write_feeds(
        spark, tmp_path_factory.mktemp("listed"),
        txn_feed=[payment(1, "1", "2022-06-01 12:00:00"), payment(1, "2", "2022-06-01 13:00:00"), payment(2, "2", "2022-06-01 13:00:00"),
                  payment(3, "3", "2022-06-03 12:00:00")],
        blacklist_feed=[("1111 000001", dt.date(2022, 5, 9), "passport_blacklist_02062022.xlsx")],
        client_snap=[client(1), client(2), client(3, valid_to=dt.date(2022, 6, 2), updated=dt.datetime(2022, 6, 3, 1))],
        account_snap=[account(1), account(2), account(3, dt.date(2022, 6, 2), dt.datetime(2022, 6, 3, 1))],
        card_snap=[card(1), card(2), card(3)],
    )


def test_lookback_finds_what_the_report_missed(spark, listed_late):
    got = evidence.blacklist_lookback(spark, listed_late).collect()
    assert [tuple(r) for r in got] == [("1", dt.datetime(2022, 6, 1, 12), "1111 000001", "L F P", "+1", day(1), day(2))]


def test_evidence_names_every_reason(spark, listed_late):
    entry, end = dt.date(2022, 5, 9), dt.date(2022, 6, 2)
    noon = dt.datetime(2022, 6, 3, 12)
    want = [("1", "2", dt.datetime(2022, 6, 1, 13), day(2), "a1", ("blacklisted",), None, day(2), entry),
            ("1", "3", noon, day(3), "a1", ("expired_passport", "blacklisted"), end, day(2), entry),
            ("2", "3", noon, day(3), "a1", ("ended_contract",), end, None, None)]
    assert_same_rows(evidence.document_hit_evidence(spark, listed_late).collect(), want, "evidence")


def test_recheck_of_a_renewed_passport(spark, tmp_path):
    """The first payment was reported for an expired passport; the renewal, made before the payment, arrives a day later."""
    feeds = write_feeds(
        spark, tmp_path, txn_feed=[payment(1, "1", "2022-06-01 12:00:00")], account_snap=[account(1), account(2)], card_snap=[card(1), card(2)],
        client_snap=[client(1, valid_to=dt.date(2022, 5, 1)), client(2, "2222 000002", updated=dt.datetime(2022, 6, 1, 9))],
    )
    rows = evidence.fraud_report_recheck(spark, feeds).collect()
    assert [(r["trans_id"], r["passport"], r["finding"], r["passport_now"]) for r in rows] == [("1", "1111 000001", "refuted", "2222 000002")]


@pytest.mark.parametrize("query", [evidence.fraud_report_recheck, evidence.terminal_fraud_rates, evidence.compromise_points])
def test_report_and_evidence_share_the_facts(spark, listed_late, monkeypatch, query):
    built = []
    build = facts_ops.first_arrival_facts
    monkeypatch.setattr(facts_ops, "first_arrival_facts", lambda lines: built.append(1) or build(lines))
    query(spark, listed_late).collect()
    assert len(built) == 1
