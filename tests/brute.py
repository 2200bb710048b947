"""A slow, literal re-statement of the warehouse rules in plain Python.

The tests compare the Spark jobs with this module on small tables.  It applies
every snapshot one date at a time and re-runs the fraud rules after each date
over the facts loaded so far, exactly as the rules are written, with no
shortcuts.  It reads the Parquet tables with pyarrow and never uses Spark.
"""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq

END = dt.datetime(2999, 12, 31)
SECOND = dt.timedelta(seconds=1)
_TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
_AMOUNT = re.compile(r"^-?\d+(\.\d+)?$")
_FILE_DATE = re.compile(r"(\d{8})\.[A-Za-z0-9]+$")


def rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def file_date(name):
    m = _FILE_DATE.search(name or "")
    if not m:
        return None
    s = m.group(1)
    try:
        return dt.date(int(s[4:]), int(s[2:4]), int(s[:2]))
    except ValueError:
        return None


def event_time(text):
    if text is None or not _TIME.match(text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def amount(text):
    if text is None:
        return None
    s = text.replace(",", ".")
    if not _AMOUNT.match(s):
        return None
    try:
        v = Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(v) >= Decimal(10) ** 16:
        return None
    return v


def _nl(v):
    return (v is None, v if v is not None else "")


def typed_lines(folder):
    out = []
    for r in rows(folder, "txn_feed"):
        t = event_time(r["transaction_date"])
        if r["trans_id"] is None or t is None:
            continue
        out.append(dict(r, trans_date=t, amt=amount(r["amount"]), business_date=file_date(r["file_name"])))
    return out


def line_order(r):
    return (r["business_date"], r["transaction_date"], _nl(r["amount"]), _nl(r["card_num"]), _nl(r["oper_type"]),
            _nl(r["oper_result"]), _nl(r["terminal"]))


def facts(lines):
    best = {}
    for r in lines:
        cur = best.get(r["trans_id"])
        if cur is None or line_order(r) < line_order(cur):
            best[r["trans_id"]] = r
    return {k: dict(trans_id=k, card_num=r["card_num"], trans_date=r["trans_date"], oper_type=r["oper_type"],
                    amt=r["amt"], oper_result=r["oper_result"], terminal=r["terminal"], load_date=r["business_date"])
            for k, r in best.items()}


def blacklist(folder):
    best = {}
    for r in rows(folder, "blacklist_feed"):
        d = file_date(r["file_name"])
        key = (d, _nl(r["entry_date"]))
        cur = best.get(r["passport_num"])
        if cur is None or key < cur[0]:
            best[r["passport_num"]] = (key, r["entry_date"], d)
    return {p: dict(passport_num=p, entry_dt=v[1], load_date=v[2]) for p, v in best.items()}


STAMPED = {
    "clients": ("client_snap", "client_id", ["lastname", "firstname", "patronymic", "date_of_birth", "passport_num",
                                             "passport_valid_to", "phone"]),
    "accounts": ("account_snap", "account_num", ["valid_to", "client"]),
    "cards": ("card_snap", "card_num", ["account_num"]),
}


def stamped_history(folder, name, through=dt.date.max):
    """Apply each extract up to ``through`` in date order with the four rules, literally."""
    table, key, attrs = STAMPED[name]
    by_date = defaultdict(dict)
    for r in rows(folder, table):
        if r["extract_date"] <= through:
            by_date[r["extract_date"]].setdefault(r[key], r)
    versions = defaultdict(list)  # key -> list of [from, to, attrs tuple, flag]
    for d in sorted(by_date):
        snap = by_date[d]
        midnight = dt.datetime.combine(d, dt.time())
        for k, r in snap.items():
            a = tuple(r[x] for x in attrs)
            vs = versions[k]
            if not vs:
                if r["update_dt"] is None:
                    vs.append([r["create_dt"], END, a, "N"])
                else:
                    vs.append([r["create_dt"], r["update_dt"], a, "N"])
                    vs.append([r["update_dt"] + SECOND, END, a, "N"])
                continue
            cur = vs[-1]
            if cur[3] == "N" and r["update_dt"] is not None and r["update_dt"] >= cur[0]:
                cur[1] = r["update_dt"]
                vs.append([r["update_dt"] + SECOND, END, a, "N"])
            elif cur[3] == "Y":
                at = max(midnight, cur[0])
                cur[1] = at
                vs.append([at + SECOND, END, a, "N"])
        if snap:
            for k, vs in versions.items():
                if k in snap or not vs:
                    continue
                cur = vs[-1]
                if cur[3] == "N":
                    at = max(midnight, cur[0])
                    cur[1] = at
                    vs.append([at + SECOND, END, cur[2], "Y"])
    return key, attrs, versions


def terminal_history(folder, through=dt.date.max):
    by_date = defaultdict(list)
    for r in rows(folder, "terminal_feed"):
        if file_date(r["file_name"]) <= through:
            by_date[file_date(r["file_name"])].append(r)
    versions = defaultdict(list)
    for d in sorted(by_date):
        midnight = dt.datetime.combine(d, dt.time())
        snap = {}
        for r in sorted(by_date[d], key=lambda r: (_nl(r["terminal_city"]), _nl(r["terminal_address"]),
                                                    _nl(r["terminal_type"]))):
            snap.setdefault(r["terminal_id"], r)
        for k, r in snap.items():
            a = (r["terminal_type"], r["terminal_city"], r["terminal_address"])
            vs = versions[k]
            if not vs:
                vs.append([midnight, END, a, "N"])
                continue
            cur = vs[-1]
            if cur[3] == "N" and (cur[2][1], cur[2][2]) != (a[1], a[2]):
                cur[1] = midnight
                vs.append([midnight + SECOND, END, a, "N"])
            elif cur[3] == "Y":
                cur[1] = midnight
                vs.append([midnight + SECOND, END, a, "N"])
        if snap:
            for k, vs in versions.items():
                if k not in snap and vs and vs[-1][3] == "N":
                    vs[-1][1] = midnight
                    vs.append([midnight + SECOND, END, vs[-1][2], "Y"])
    return "terminal_id", ["terminal_type", "terminal_city", "terminal_address"], versions


def history_rows(key, attrs, versions):
    out = []
    for k, vs in versions.items():
        for f, t, a, flag in vs:
            out.append((k, *a, f, t, flag))
    return out


def at(versions, k, t):
    if k is None:
        return None
    for v in versions.get(k, ()):
        if v[0] <= t <= v[1]:
            return v
    return None


class World:
    """Everything the rules need, built literally from one folder."""

    def __init__(self, folder):
        self.folder = folder
        self.lines = typed_lines(folder)
        self.facts = facts(self.lines)
        self.blacklist = blacklist(folder)
        self.load_histories()

    def load_histories(self, through=dt.date.max):
        """The histories as they stand after the load of ``through``."""
        self.hist = {n: stamped_history(self.folder, n, through) for n in STAMPED}
        self.hist["terminals"] = terminal_history(self.folder, through)

    def owner(self, card, t):
        cv = at(self.hist["cards"][2], card, t)
        account = cv[2][0] if cv else None
        av = at(self.hist["accounts"][2], account, t)
        valid_to, client = (av[2][0], av[2][1]) if av else (None, None)
        kv = at(self.hist["clients"][2], client, t)
        if kv:
            last, first, patr, _dob, passport, pvt, phone = kv[2]
            fio = None if None in (last, first, patr) else f"{last} {first} {patr}"
        else:
            passport = pvt = phone = fio = None
        return dict(card_found=cv is not None, account_num=account, valid_to=valid_to, client_id=client,
                    passport_num=passport, passport_valid_to=pvt, phone=phone, fio=fio)

    def city(self, terminal, t):
        v = at(self.hist["terminals"][2], terminal, t)
        return v[2][1] if v else None

    def rule12(self, through_day=False, respect_entry=False, only_date=None):
        best = {}
        for r in self.lines:
            if only_date not in (None, r["business_date"]):
                continue
            o = self.owner(r["card_num"], r["trans_date"])
            t = r["trans_date"]

            def exp(v):
                if v is None:
                    return False
                return v < t.date() if through_day else dt.datetime.combine(v, dt.time()) < t

            bl = self.blacklist.get(o["passport_num"]) if o["passport_num"] is not None else None
            listed = bl is not None and bl["load_date"] <= r["business_date"]
            if listed and respect_entry and bl["entry_dt"] is not None and bl["entry_dt"] > t.date():
                listed = False
            for et, hit in (("1", exp(o["passport_valid_to"]) or listed), ("2", exp(o["valid_to"]))):
                if not hit:
                    continue
                row = (r["trans_id"], t, o["passport_num"], o["fio"], o["phone"], et, r["business_date"])
                cur = best.get((et, r["trans_id"]))
                if cur is None or line_order(r) < cur[0]:
                    best[(et, r["trans_id"])] = (line_order(r), row)
        return [v[1] for v in best.values()]

    def sequence_hits(self, facts, match="span"):
        """Type 3 and 4 hits over a set of facts: {(type, trans_id)}."""
        by_card = defaultdict(list)
        for f in facts:
            by_card[f["card_num"]].append(f)
        hits = set()
        for seq in by_card.values():
            seq.sort(key=lambda f: (f["trans_date"], f["trans_id"]))
            cities = [self.city(f["terminal"], f["trans_date"]) for f in seq]
            for i, f in enumerate(seq):
                c = cities[i]
                if match == "span" and 0 < i < len(seq) - 1:
                    pc, nc = cities[i - 1], cities[i + 1]
                    differs = (c is not None and pc is not None and c != pc) or (
                        c is not None and nc is not None and c != nc)
                    if differs and (seq[i + 1]["trans_date"] - seq[i - 1]["trans_date"]).total_seconds() <= 3600:
                        hits.add(("3", f["trans_id"]))
                if match == "previous" and i > 0:
                    pc = cities[i - 1]
                    if c is not None and pc is not None and c != pc and (
                            f["trans_date"] - seq[i - 1]["trans_date"]).total_seconds() <= 3600:
                        hits.add(("3", f["trans_id"]))
                if i >= 3 and f["oper_result"] == "SUCCESS":
                    chain = seq[i - 3:i + 1]
                    amts = [x["amt"] for x in chain]
                    if ([x["oper_result"] for x in chain[:3]] == ["REJECT"] * 3 and None not in amts
                            and amts[0] > amts[1] > amts[2] > amts[3]
                            and (f["trans_date"] - chain[0]["trans_date"]).total_seconds() <= 1200):
                        hits.add(("4", f["trans_id"]))
        return hits

    def report(self):
        """Judge after each date's load, with the histories as they stand then."""
        dates = sorted({f["load_date"] for f in self.facts.values()} | {r["business_date"] for r in self.lines})
        out = {}
        for d in dates:
            self.load_histories(d)
            for r in self.rule12(only_date=d):
                out.setdefault((r[5], r[0]), r)
            loaded = [f for f in self.facts.values() if f["load_date"] <= d]
            for et, tid in sorted(self.sequence_hits(loaded)):
                if (et, tid) in out:
                    continue
                f = self.facts[tid]
                o = self.owner(f["card_num"], f["trans_date"])
                out[(et, tid)] = (tid, f["trans_date"], o["passport_num"], o["fio"], o["phone"], et, d)
        self.load_histories()
        return list(out.values())
