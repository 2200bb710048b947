"""Dimension queries against the literal histories of the restatement module."""

import datetime as dt

import pytest

from cardlake.plans import dimensions, fraud
from tests import brute
from tests.compare import assert_same_rows

AT = dt.datetime(2022, 6, 10, 12)


@pytest.fixture(scope="module", params=["tiny", "odd"])
def case(request, spark):
    folder = request.getfixturevalue(request.param)
    return spark, folder, brute.World(folder)


def _versions(world, name):
    """key -> versions in effective_from order, as (from, to, attrs, flag)."""
    return {k: sorted(vs, key=lambda v: v[0]) for k, vs in world.hist[name][2].items()}


def _fio(a):
    last, first, patr = a[0], a[1], a[2]
    return None if None in (last, first, patr) else f"{last} {first} {patr}"


def test_dimensions_as_of(case):
    spark, folder, world = case
    expected = []
    for card, vs in world.hist["cards"][2].items():
        v = brute.at(world.hist["cards"][2], card, AT)
        if v is None:
            continue
        account = v[2][0]
        av = brute.at(world.hist["accounts"][2], account, AT)
        valid_to, client = (av[2][0], av[2][1]) if av else (None, None)
        kv = brute.at(world.hist["clients"][2], client, AT)
        passport, pvt, phone = (kv[2][4], kv[2][5], kv[2][6]) if kv else (None, None, None)
        expected.append((card, v[3] == "Y", account, valid_to, client, passport, pvt, phone))
    assert_same_rows(dimensions.dimensions_as_of(spark, folder).collect(), expected, "as of")


def test_current_card_owners(case):
    spark, folder, world = case
    end = brute.END

    def open_version(name, key):
        for v in world.hist[name][2].get(key, ()):
            if v[1] == end:
                return v
        return None

    expected = []
    for card in world.hist["cards"][2]:
        v = open_version("cards", card)
        if v is None or v[3] != "N":
            continue
        account = v[2][0]
        av = open_version("accounts", account) if account is not None else None
        valid_to, client = (av[2][0], av[2][1]) if av else (None, None)
        kv = open_version("clients", client) if client is not None else None
        if kv:
            expected.append((card, account, valid_to, client, _fio(kv[2]), kv[2][4], kv[2][5], kv[2][6]))
        else:
            expected.append((card, account, valid_to, client, None, None, None, None))
    assert_same_rows(dimensions.current_card_owners(spark, folder).collect(), expected, "owners")


def _live_pairs(world, name):
    for key, vs in _versions(world, name).items():
        for a, b in zip(vs, vs[1:]):
            if a[3] == "N" and b[3] == "N":
                yield key, a, b


def test_terminal_relocations(case):
    spark, folder, world = case
    expected = [(k, b[0], a[2][1], b[2][1]) for k, a, b in _live_pairs(world, "terminals") if a[2][1] != b[2][1]]
    assert_same_rows(dimensions.terminal_relocations(spark, folder).collect(), expected, "relocations")


def test_passport_reissues(case):
    spark, folder, world = case
    expected = [(k, b[0], a[2][4], a[2][5], b[2][4], b[2][5]) for k, a, b in _live_pairs(world, "clients")
                if a[2][4] != b[2][4]]
    assert_same_rows(dimensions.passport_reissues(spark, folder).collect(), expected, "reissues")


def test_card_account_moves(case):
    spark, folder, world = case
    expected = []
    for k, a, b in _live_pairs(world, "cards"):
        if a[2][0] != b[2][0]:
            def client(account):
                v = brute.at(world.hist["accounts"][2], account, b[0])
                return v[2][1] if v else None
            expected.append((k, b[0], a[2][0], b[2][0], client(a[2][0]), client(b[2][0])))
    assert_same_rows(dimensions.card_account_moves(spark, folder).collect(), expected, "moves")


def test_expired_documents(case):
    spark, folder, world = case
    expected = []
    for kind, name, idx in (("passport", "clients", 5), ("contract", "accounts", 0)):
        for key in world.hist[name][2]:
            v = brute.at(world.hist[name][2], key, AT)
            if v and v[3] == "N" and v[2][idx] is not None and dt.datetime.combine(v[2][idx], dt.time()) < AT:
                expected.append((kind, key, v[2][idx]))
    assert_same_rows(dimensions.expired_documents_as_of(spark, folder).collect(), expected, "expired")


def test_owner_lookup_all_versions(case):
    spark, folder, world = case
    expected = []
    for f in world.facts.values():
        cards = world.hist["cards"][2].get(f["card_num"], []) if f["card_num"] is not None else []
        if not cards:
            expected.append((f["trans_id"], None, None, None, None, None, None))
            continue
        for cv in cards:
            accounts = world.hist["accounts"][2].get(cv[2][0], []) if cv[2][0] is not None else []
            if not accounts:
                expected.append((f["trans_id"], cv[0], None, None, None, None, None))
                continue
            for av in accounts:
                clients = world.hist["clients"][2].get(av[2][1], []) if av[2][1] is not None else []
                if not clients:
                    expected.append((f["trans_id"], cv[0], av[0], None, None, None, av[2][0]))
                for kv in clients:
                    expected.append((f["trans_id"], cv[0], av[0], kv[0], kv[2][4], kv[2][5], av[2][0]))
    assert_same_rows(fraud.owner_lookup_all_versions(spark, folder).collect(), expected, "all versions")


def test_fact_quality(case):
    spark, folder, world = case
    per = {}
    for f in world.facts.values():
        t = f["trans_date"]
        row = per.setdefault(f["load_date"], [0, 0, 0, 0, 0, 0])
        row[0] += 1
        row[1] += f["amt"] is None
        row[2] += brute.at(world.hist["cards"][2], f["card_num"], t) is None
        row[3] += brute.at(world.hist["terminals"][2], f["terminal"], t) is None
        row[4] += t.date() < f["load_date"]
        row[5] += f["oper_result"] == "REJECT"
    expected = [(d, *v) for d, v in per.items()]
    assert_same_rows(fraud.fact_quality_report(spark, folder).collect(), expected, "quality")
