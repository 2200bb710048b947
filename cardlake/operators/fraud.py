"""The four fraud rules and the fraud report.

Type 1  a transaction made with an expired or blacklisted passport;
type 2  a transaction on an account whose contract has ended;
type 3  a card used in different cities within an hour;
type 4  three rejected attempts with falling amounts, then a success, within
        twenty minutes.

Types 1 and 2 judge each business date's staged lines.  Types 3 and 4 judge
each card's fact sequence in time buckets (see ``sequences``), so that a very busy
card is still spread over many tasks.  Owners (passport, name, phone) are
looked up at the transaction time, and for types 3 and 4 only for the hits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import midnight, nulls_last_key, seconds_between, shift_seconds
from cardlake.operators.asof import city_at, expired, owner_at
from cardlake.operators.sequences import (
    DEFAULT_BUCKET_SECONDS,
    NEAR_BUCKET_SECONDS,
    epoch_seconds,
    group_keys,
    near_neighbours,
    neighbours,
)
from cardlake.checkpoints import stored_copy
from cardlake.schemas import REPORT_COLUMNS

CITY_HOP_SECONDS = 3600
PROBING_SECONDS = 1200
PROBING_REJECTS = 3
REJECT = "REJECT"
SUCCESS = "SUCCESS"
SEQUENCE_ORDER = ["trans_date", "trans_id"]


def lines_with_owner(typed_lines: DataFrame, owners: DataFrame, as_of: str | None = None) -> DataFrame:
    """Staged lines with the card's owner as it stood at each line's time (``owners`` is an owner timeline)."""
    return owner_at(typed_lines, owners, as_of=as_of)


def line_hits(
    owned_lines: DataFrame,
    blacklist: DataFrame,
    types: tuple[str, ...] = ("1", "2"),
    respect_entry_dt: bool = False,
    through_day: bool = False,
    evidence: bool = False,
) -> DataFrame:
    """Type 1 and 2 report rows from staged lines that carry their owner, in one pass.

    Type 1: the owner's passport has expired at the line's time, or it is
    blacklisted by a workbook loaded on or before the line's business date.
    Type 2: the card's account had ended at the line's time.
    ``respect_entry_dt`` counts a listing only from its entry date (NULL entry
    dates always count); ``through_day`` keeps documents valid through their
    last day.  Each (type, trans_id) is reported once, from its earliest
    hitting date and line.  ``evidence`` adds the account, the documents' end
    dates and the listing by which the row was judged.
    """
    bl = blacklist.select(
        F.col("passport_num").alias("_bl_passport"),
        F.col("load_date").alias("_bl_load"),
        F.col("entry_dt").alias("_bl_entry"),
    )
    x = owned_lines
    if "1" in types:
        cond = (F.col("passport_num") == F.col("_bl_passport")) & (F.col("_bl_load") <= F.col("business_date"))
        if respect_entry_dt:
            cond = cond & (F.col("_bl_entry").isNull() | (F.col("_bl_entry") <= F.to_date("trans_date")))
        x = x.join(bl, cond, "left")
    flags = {
        "1": lambda: expired("passport_valid_to", "trans_date", through_day) | F.col("_bl_passport").isNotNull(),
        "2": lambda: expired("valid_to", "trans_date", through_day),
    }
    kinds = F.filter(F.array(*[F.when(flags[t](), F.lit(t)) for t in types]), lambda k: k.isNotNull())
    hits = x.select("*", F.explode(kinds).alias("event_type"))
    order_key = F.struct(
        "business_date",
        "transaction_date",
        *nulls_last_key("amount", "card_num", "oper_type", "oper_result", "terminal"),
    )
    judged_by = {"account_num": "account_num", "valid_to": "valid_to", "passport_valid_to": "passport_valid_to",
                 "_bl_load": "listed_dt", "_bl_entry": "entry_dt"} if evidence else {}
    value = F.struct("trans_date", "passport_num", "fio", "phone", "business_date", *judged_by)
    best = hits.groupBy("event_type", "trans_id").agg(
        F.min(F.struct(order_key.alias("k"), value.alias("v"))).alias("b")
    )
    return best.select(
        "trans_id",
        F.col("b.v.trans_date").alias("event_dt"),
        F.col("b.v.passport_num").alias("passport"),
        F.col("b.v.fio").alias("fio"),
        F.col("b.v.phone").alias("phone"),
        "event_type",
        F.col("b.v.business_date").alias("report_dt"),
        *[F.col(f"b.v.{column}").alias(name) for column, name in judged_by.items()],
    )


def bad_passport(
    owned_lines: DataFrame,
    blacklist: DataFrame,
    respect_entry_dt: bool = False,
    through_day: bool = False,
) -> DataFrame:
    """Type 1 report rows: an expired or blacklisted passport (see ``line_hits``)."""
    return line_hits(owned_lines, blacklist, ("1",), respect_entry_dt, through_day)


def expired_account(owned_lines: DataFrame, through_day: bool = False) -> DataFrame:
    """Type 2 report rows: the card's account had ended at the line's time."""
    empty = owned_lines.sparkSession.createDataFrame([], "passport_num string, load_date date, entry_dt date")
    return line_hits(owned_lines, empty, ("2",), through_day=through_day)


def facts_with_city(facts: DataFrame, terminals: DataFrame) -> DataFrame:
    """Facts with their terminal's city at the transaction time."""
    return city_at(facts, terminals)


def _differs(a: Column, b: Column) -> Column:
    return F.coalesce(a != b, F.lit(False))


def city_hop_flag(match: str = "span", seconds: int = CITY_HOP_SECONDS) -> Column:
    """Hit test over ``prev_1``/``next_1`` structs of (trans_date, city).

    ``span``: both neighbours exist, the city differs from either, and the next
    minus the previous time is at most ``seconds``.  ``previous``: the city
    differs from the previous one, at most ``seconds`` earlier.
    """
    prev, nxt = F.col("prev_1"), F.col("next_1")
    if match == "span":
        return (
            prev.isNotNull()
            & nxt.isNotNull()
            & (_differs(F.col("city"), prev["city"]) | _differs(F.col("city"), nxt["city"]))
            & (seconds_between(prev["trans_date"], nxt["trans_date"]) <= seconds)
        )
    if match == "previous":
        return (
            prev.isNotNull()
            & _differs(F.col("city"), prev["city"])
            & (seconds_between(prev["trans_date"], F.col("trans_date")) <= seconds)
        )
    raise ValueError(f"unknown match {match!r}")


def amount_probing_flag(seconds: int = PROBING_SECONDS, rejects: int = PROBING_REJECTS) -> Column:
    """Hit test over ``prev_1..prev_n`` structs of (trans_date, oper_result, amt).

    The row is a success, the ``rejects`` rows before it are rejects, every
    amount is strictly below the one before, and the oldest is at most
    ``seconds`` earlier.  Only the success ending a run can hit, so a longer
    run yields one hit, judged on its last rows.
    """
    cond = F.col("oper_result") == SUCCESS
    later_amt = F.col("amt")
    for k in range(1, rejects + 1):
        p = F.col(f"prev_{k}")
        cond = cond & p.isNotNull() & (p["oper_result"] == REJECT) & (p["amt"] > later_amt)
        later_amt = p["amt"]
    oldest = F.col(f"prev_{rejects}")
    cond = cond & (seconds_between(oldest["trans_date"], F.col("trans_date")) <= seconds)
    return F.coalesce(cond, F.lit(False))


def city_hop_candidates(
    facts_city: DataFrame,
    partition_by: list[str] | None = None,
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Facts with their previous and next fact's (trans_date, city, trans_id)."""
    return neighbours(
        facts_city,
        partition_by or ["card_num"],
        SEQUENCE_ORDER,
        "trans_date",
        ["trans_date", "city", "trans_id"],
        lags=1,
        leads=1,
        bucket_seconds=bucket_seconds,
    )


def probing_candidates(
    facts: DataFrame,
    partition_by: list[str] | None = None,
    bucket_seconds: int | None = DEFAULT_BUCKET_SECONDS,
    rejects: int = PROBING_REJECTS,
) -> DataFrame:
    """Facts with the (trans_date, oper_result, amt, trans_id) of the rows before."""
    return neighbours(
        facts,
        partition_by or ["card_num"],
        SEQUENCE_ORDER,
        "trans_date",
        ["trans_date", "oper_result", "amt", "trans_id"],
        lags=rejects,
        leads=0,
        bucket_seconds=bucket_seconds,
    )


def with_owner_report(hits: DataFrame, owners: DataFrame, event_type: str | None = None) -> DataFrame:
    """Report columns for sequence hits, owners looked up at the hit's time; the hits may bring their ``event_type``."""
    owned = owner_at(hits, owners)
    cols = [
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        F.lit(event_type).alias("event_type") if event_type else "event_type",
    ]
    if "report_dt" in hits.columns:
        cols.append("report_dt")
    return owned.select(*cols)


def city_hop(facts_city: DataFrame, owners: DataFrame, match: str = "span", bucket_seconds=NEAR_BUCKET_SECONDS) -> DataFrame:
    """Type 3 hits over all given facts (no report date)."""
    seq = near_neighbours(
        facts_city, ["card_num"], SEQUENCE_ORDER, "trans_date", ["trans_date", "city"], CITY_HOP_SECONDS,
        lags=1, leads=1, bucket_seconds=bucket_seconds,
    )
    hits = seq.where(city_hop_flag(match)).select("trans_id", "card_num", "trans_date")
    return with_owner_report(hits, owners, "3")


def amount_probing(facts: DataFrame, owners: DataFrame, bucket_seconds=NEAR_BUCKET_SECONDS) -> DataFrame:
    """Type 4 hits over all given facts (no report date)."""
    seq = near_neighbours(
        facts, ["card_num"], SEQUENCE_ORDER, "trans_date", ["trans_date", "oper_result", "amt"], PROBING_SECONDS,
        lags=PROBING_REJECTS, bucket_seconds=bucket_seconds,
    )
    hits = seq.where(amount_probing_flag()).select("trans_id", "card_num", "trans_date")
    return with_owner_report(hits, owners, "4")


def sequence_candidates(
    facts_city: DataFrame,
    partition_by: list[str] | None = None,
    bucket_seconds: int | None = NEAR_BUCKET_SECONDS,
    carry_load_date: bool = False,
    horizon_seconds: int = CITY_HOP_SECONDS,
) -> DataFrame:
    """Facts with the three previous and the next fact within the horizon: what rules 3 and 4 read."""
    carry = ["trans_date", "city", "oper_result", "amt"]
    if carry_load_date:
        carry.append("load_date")
    return near_neighbours(
        facts_city,
        partition_by or ["card_num"],
        SEQUENCE_ORDER,
        "trans_date",
        carry,
        horizon_seconds,
        lags=PROBING_REJECTS,
        leads=1,
        bucket_seconds=bucket_seconds,
    )


JUDGED_COLUMNS = ["trans_id", "card_num", "trans_date", "load_date", "city", "oper_result", "amt"]


def judged_facts(
    facts_city: DataFrame, horizon_seconds: int = CITY_HOP_SECONDS, bucket_seconds: int | None = NEAR_BUCKET_SECONDS
) -> DataFrame:
    """Each fact with the sequence rules it meets among all given facts, and whether one of its neighbours was loaded later.

    The one full pass feeds several branches; a stored copy of its few columns
    computes it once, and each branch reads only what it needs.
    """
    seq = sequence_candidates(facts_city, bucket_seconds=bucket_seconds, carry_load_date=True, horizon_seconds=horizon_seconds)
    unsettled = _any_neighbour(lambda p: p["load_date"] > F.col("load_date"))
    return stored_copy(seq.select(*JUDGED_COLUMNS, unsettled.alias("_unsettled"), hit_kinds().alias("_kinds")))


def sequence_hits(judged: DataFrame) -> DataFrame:
    """``event_type`` and ``trans_id`` of all type 3 and 4 hits among ``judged_facts``."""
    return judged.select(F.explode("_kinds").alias("event_type"), "trans_id")


def hit_kinds() -> Column:
    """The sequence rules a row meets, as an array of event types."""
    return F.filter(
        F.array(F.when(city_hop_flag("span"), F.lit("3")), F.when(amount_probing_flag(), F.lit("4"))),
        lambda k: k.isNotNull(),
    )


def _hour_bucket(horizon_seconds: int) -> Column:
    return F.floor(epoch_seconds("trans_date") / F.lit(horizon_seconds))


def _spread(df: DataFrame, cols: list[str], reach: int, bucket: str = "_hb") -> DataFrame:
    """Each row repeated for the buckets ``bucket - reach .. bucket + reach``, deduplicated."""
    out = df.select(*cols, bucket, F.explode(F.sequence(F.lit(-reach), F.lit(reach))).alias("_off"))
    return out.select(*cols, (F.col(bucket) + F.col("_off")).alias(bucket)).distinct()


def near_new_facts(facts: DataFrame, new: DataFrame, busiest: dt.date, horizon_seconds: int = CITY_HOP_SECONDS) -> DataFrame:
    """The ``facts`` that the sequence rules need to judge ``new`` ones and their neighbours; some others may be among them.

    They lie within two horizons of a new fact of the same card. On the day on
    which most new facts happened, ``busiest``, and just around it, all facts are
    taken. Elsewhere new facts are rare, so few others lie near them.
    """
    start = midnight(F.lit(busiest))
    around = F.col("trans_date").between(
        shift_seconds(start, -2 * horizon_seconds), shift_seconds(start, 86400 + 2 * horizon_seconds)
    )
    late, key = group_keys(
        new.where(F.to_date("trans_date") != F.lit(busiest)).withColumn("_hb", _hour_bucket(horizon_seconds)), ["card_num"], prefix="_c"
    )
    others, _ = group_keys(facts.where(~around).withColumn("_hb", _hour_bucket(horizon_seconds)), ["card_num"], prefix="_c")
    near = others.join(_spread(late, key, 2), [*key, "_hb"], "left_semi")
    return facts.where(around).unionByName(near.select(*facts.columns))


def sequence_first_hits(
    facts_city: DataFrame,
    horizon_seconds: int = CITY_HOP_SECONDS,
    bucket_seconds: int | None = NEAR_BUCKET_SECONDS,
    only_date=None,
) -> DataFrame:
    """For each type 3 or 4 hit, the first load date at which it is found.

    The report runs the sequence rules after each business date D over the
    facts loaded through D, so a hit can first appear after its own date: the
    next transaction of a card arrives the following day, or a late file fills
    a gap.  No rule looks further than ``horizon_seconds`` from the judged fact.

    A fact is *settled* when every neighbour the rules read that lies within
    the horizon was loaded no later than the fact itself: then the facts
    loaded through its own date already show it the same neighbours as all
    facts do, so one pass over all facts decides it, reported on its own load
    date.  The few other facts (next to a later day's first transactions or
    to a late file) are judged again at each load date of a fact within their
    horizon, over just the facts loaded by then within one horizon bucket of
    them.  Returns ``event_type``, ``trans_id``, ``card_num``, ``trans_date``
    and ``report_dt``.

    ``only_date`` judges a single load date instead (the daily increment):
    every fact first loaded on it, or with such a fact among the neighbours
    that the rules read.  Its hits may include ones found before, which the
    caller removes against the stored report.
    """
    if only_date is not None:
        return _hits_on_date(facts_city, only_date, horizon_seconds, bucket_seconds)
    return first_found(judged_facts(facts_city, horizon_seconds, bucket_seconds), horizon_seconds, bucket_seconds)


def first_found(
    seq: DataFrame, horizon_seconds: int = CITY_HOP_SECONDS, bucket_seconds: int | None = NEAR_BUCKET_SECONDS
) -> DataFrame:
    """``sequence_first_hits`` from ``judged_facts``."""
    settled = seq.where(~F.col("_unsettled")).select(
        F.explode("_kinds").alias("event_type"),
        "trans_id",
        "card_num",
        "trans_date",
        F.col("load_date").alias("report_dt"),
    )

    facts, card_key = group_keys(seq.withColumn("_hb", _hour_bucket(horizon_seconds)), ["card_num"], prefix="_c")
    pending = facts.where("_unsettled")
    pending_buckets = pending.select(*card_key, "_hb").distinct()
    # The load dates at which a pending fact's verdict can change: those of the
    # facts within one bucket of it (its own load date among them).  Each
    # neighbouring bucket keeps the pending bucket it came from, so the join
    # stays an equi-join on (card, bucket).
    around = pending_buckets.select(
        *card_key,
        F.col("_hb").alias("_core"),
        F.explode(F.sequence(F.lit(-1), F.lit(1))).alias("_off"),
    ).select(*card_key, "_core", (F.col("_core") + F.col("_off")).alias("_hb"))
    judged_at = (
        around.join(
            facts.select(*card_key, "_hb", F.col("load_date").alias("report_dt")).distinct(), [*card_key, "_hb"], "inner"
        )
        .select(*card_key, "report_dt", F.col("_core").alias("_hb"))
        .distinct()
    )
    region_buckets = _spread(judged_at, [*card_key, "report_dt"], 1)
    region = facts.join(region_buckets, [*card_key, "_hb"], "inner").where(F.col("load_date") <= F.col("report_dt"))
    region = region.select(*JUDGED_COLUMNS, "report_dt", "_unsettled")
    reseq = sequence_candidates(
        region, partition_by=["report_dt", "card_num"], bucket_seconds=bucket_seconds, horizon_seconds=horizon_seconds
    )
    redone = reseq.where("_unsettled").select(
        F.explode(hit_kinds()).alias("event_type"), "trans_id", "card_num", "trans_date", "report_dt"
    )
    both = settled.unionByName(redone)
    first = both.groupBy("event_type", "trans_id").agg(
        F.min(F.struct("report_dt", "card_num", "trans_date")).alias("f")
    )
    return first.select("event_type", "trans_id", "f.card_num", "f.trans_date", "f.report_dt")


def _any_neighbour(meets) -> Column:
    """Whether any neighbour that the sequence rules read meets a condition."""
    out = F.lit(False)
    for name in [*(f"prev_{k}" for k in range(1, PROBING_REJECTS + 1)), "next_1"]:
        out |= F.coalesce(meets(F.col(name)), F.lit(False))
    return out


def _hits_on_date(facts_city: DataFrame, only_date, horizon_seconds: int, bucket_seconds) -> DataFrame:
    """Sequence hits on one load date among its new facts and those that have one as a neighbour."""
    today = F.lit(only_date).cast("date")
    facts = facts_city.where(F.col("load_date") <= today)
    seq = sequence_candidates(facts, bucket_seconds=bucket_seconds, carry_load_date=True, horizon_seconds=horizon_seconds)
    changed = (F.col("load_date") == today) | _any_neighbour(lambda p: p["load_date"] == today)
    hits = seq.where(changed).select(F.explode(hit_kinds()).alias("event_type"), "trans_id", "card_num", "trans_date")
    return hits.withColumn("report_dt", today)


def report_rows(
    owned_lines: DataFrame,
    blacklist: DataFrame,
    judged: DataFrame,
    owners: DataFrame,
) -> DataFrame:
    """The whole fraud report: every hit once per (event_type, trans_id).

    ``judged`` comes from ``judged_facts``. ``owners`` is a timeline that says when each segment was known; each hit
    shows its owner as known on the date of its report.

    Equivalent to running the four rules after each business date and
    appending the hits not yet reported, with each hit's first date as
    ``report_dt``.
    """
    t12 = line_hits(owned_lines, blacklist)
    seq = first_found(judged)
    t34 = owner_at(seq, owners, as_of="report_dt").select(
        "trans_id",
        F.col("trans_date").alias("event_dt"),
        F.col("passport_num").alias("passport"),
        "fio",
        "phone",
        "event_type",
        "report_dt",
    )
    return t12.unionByName(t34).select(*REPORT_COLUMNS)
