"""The Spark jobs against a literal, date-by-date restatement of the rules."""

import pytest

from cardlake.plans import dimensions, fraud, ingest
from tests import brute
from tests.compare import assert_same_rows

FOLDERS = ["tiny", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return spark, folder, brute.World(folder)


@pytest.mark.parametrize("name", ["clients", "accounts", "cards", "terminals"])
def test_histories(case, name):
    spark, folder, world = case
    query = {
        "clients": dimensions.client_history,
        "accounts": dimensions.account_history,
        "cards": dimensions.card_history,
        "terminals": dimensions.terminal_history,
    }[name]
    expected = brute.history_rows(*world.hist[name])
    assert_same_rows(query(spark, folder).collect(), expected, name)


def test_facts(case):
    spark, folder, world = case
    expected = [
        (f["trans_id"], f["card_num"], f["trans_date"], f["oper_type"], f["amt"], f["oper_result"], f["terminal"],
         f["load_date"])
        for f in world.facts.values()
    ]
    assert_same_rows(ingest.transaction_fact_load(spark, folder).collect(), expected, "facts")


def test_blacklist(case):
    spark, folder, world = case
    expected = [(b["passport_num"], b["entry_dt"], b["load_date"]) for b in world.blacklist.values()]
    assert_same_rows(ingest.blacklist_fact_load(spark, folder).collect(), expected, "blacklist")


def test_rules_one_and_two(case):
    spark, folder, world = case
    actual = fraud.fraud_bad_passport(spark, folder).unionByName(fraud.fraud_expired_account(spark, folder))
    assert_same_rows(actual.collect(), world.rule12(), "types 1 and 2")


def test_rule_variants(case):
    spark, folder, world = case
    assert_same_rows(
        fraud.fraud_expiry_through_day(spark, folder).collect(), world.rule12(through_day=True), "through day"
    )
    expected = [r for r in world.rule12(respect_entry=True) if r[5] == "1"]
    assert_same_rows(fraud.fraud_bad_passport_entry_dated(spark, folder).collect(), expected, "entry dated")


@pytest.mark.parametrize("match", ["span", "previous"])
def test_sequence_rules_over_all_facts(case, match):
    spark, folder, world = case
    hits = world.sequence_hits(world.facts.values(), match=match)
    expected_hop = sorted(t for et, t in hits if et == "3")
    query = fraud.fraud_city_hop if match == "span" else fraud.fraud_city_hop_previous
    got = sorted(r["trans_id"] for r in query(spark, folder).collect())
    assert got == expected_hop
    if match == "span":
        expected_probe = sorted(t for et, t in hits if et == "4")
        got = sorted(r["trans_id"] for r in fraud.fraud_amount_probing(spark, folder).collect())
        assert got == expected_probe


def test_report(case):
    spark, folder, world = case
    assert_same_rows(fraud.fraud_report(spark, folder).collect(), world.report(), "report")


def test_owner_enrichment(case):
    spark, folder, world = case
    expected = []
    for f in world.facts.values():
        o = world.owner(f["card_num"], f["trans_date"])
        expected.append((f["trans_id"], f["trans_date"], f["card_num"], o["account_num"], o["client_id"],
                         o["passport_num"], o["fio"], o["phone"], world.city(f["terminal"], f["trans_date"])))
    assert_same_rows(fraud.transaction_owner_enrichment(spark, folder).collect(), expected, "enrichment")
