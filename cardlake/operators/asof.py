"""Point-in-time lookups into the dimension histories.

A key's version at time ``t`` is the one with ``effective_from <= t <=
effective_to``; tombstones count, so a deleted card still resolves to its last
known account.  Each lookup is a left equi-join on the key with the validity
range as a join condition, so Spark plans an ordinary hash or sort-merge join
(adaptive execution splits a skewed key, e.g. one very busy card) and the
row count of the left side is preserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import full_name, shift_seconds


def version_at(
    df: DataFrame,
    history: DataFrame,
    left_key: str,
    right_key: str,
    ts: str,
    columns: dict[str, str],
    found: str | None = None,
    as_of: str | None = None,
) -> DataFrame:
    """Attach history columns (renamed ``{history_column: output_name}``) valid at ``ts``.

    ``as_of`` names a date column: only versions known on that date count, by
    the history's ``known_from`` and ``known_to``.  ``found`` names an optional boolean column that is true when a version
    matched.  Unmatched rows keep NULLs.
    """
    picked = [F.col(src).alias(dst) for src, dst in columns.items()]
    h = history.select(
        F.col(right_key).alias("_hk"),
        F.col("effective_from").alias("_hf"),
        F.col("effective_to").alias("_ht"),
        *picked,
        F.lit(True).alias("_hfound"),
        *([F.col("known_from").alias("_hkf"), F.col("known_to").alias("_hkt")] if as_of else []),
    )
    cond = (F.col(left_key) == F.col("_hk")) & F.col(ts).between(F.col("_hf"), F.col("_ht"))
    if as_of:
        cond &= F.col(as_of).between(F.col("_hkf"), F.col("_hkt"))
    out = df.join(h, cond, "left").drop("_hk", "_hf", "_ht", "_hkf", "_hkt")
    if found:
        return out.withColumn(found, F.coalesce(F.col("_hfound"), F.lit(False))).drop("_hfound")
    return out.drop("_hfound")


def _segments(left: DataFrame, versions: DataFrame, link: str, key: str, carry: dict[str, str]) -> DataFrame:
    """Split each ``[s, e]`` segment of ``left`` by the versions its ``link`` pointed to.

    A key's non-empty versions cover one stretch from its first start to the
    end of time without gaps (each version starts a second after the previous
    one ends), so a segment is covered by intersections with those versions
    plus, before the first start, an uncovered piece whose carried columns are
    NULL.  A NULL link or a key without versions leaves the segment whole and
    uncovered.
    """
    v = versions.where(F.col("effective_from") <= F.col("effective_to")).select(
        F.col(key).alias("_vk"),
        F.col("effective_from").alias("_vs"),
        F.col("effective_to").alias("_ve"),
        *[F.col(src).alias(dst) for src, dst in carry.items()],
    )
    first = v.groupBy("_vk").agg(F.min("_vs").alias("_vfirst"))
    with_first = left.join(first, F.col(link) == F.col("_vk"), "left").drop("_vk")
    before = F.when(F.col("_vfirst").isNull(), F.col("e")).otherwise(
        F.least(F.col("e"), shift_seconds("_vfirst", -1))
    )
    uncovered = with_first.where(F.col("_vfirst").isNull() | (F.col("s") < F.col("_vfirst")))
    uncovered = uncovered.withColumn("e", before).drop("_vfirst")
    for dst in carry.values():
        uncovered = uncovered.withColumn(dst, F.lit(None).cast(v.schema[dst].dataType))
    covered = left.join(
        v, (F.col(link) == F.col("_vk")) & (F.col("_vs") <= F.col("e")) & (F.col("s") <= F.col("_ve")), "inner"
    )
    covered = covered.withColumn("s", F.greatest("s", "_vs")).withColumn("e", F.least("e", "_ve"))
    covered = covered.drop("_vk", "_vs", "_ve")
    return uncovered.unionByName(covered)


def _known_segments(left: DataFrame, versions: DataFrame, link: str, key: str, carry: dict[str, str]) -> DataFrame:
    """``_segments`` for histories that say when each version was known.

    A segment then also spans the load dates ``kf`` to ``kt``.  On the dates
    before its key was first seen it is uncovered as a whole; from then on,
    only before the key's first start.
    """
    v = versions.where(F.col("effective_from") <= F.col("effective_to")).select(
        F.col(key).alias("_vk"),
        F.col("effective_from").alias("_vs"),
        F.col("effective_to").alias("_ve"),
        F.col("known_from").alias("_vkf"),
        F.col("known_to").alias("_vkt"),
        *[F.col(src).alias(dst) for src, dst in carry.items()],
    )
    first = v.groupBy("_vk").agg(F.min("_vs").alias("_first"), F.min("_vkf").alias("_seen"))
    unseen = F.struct("s", "e", "kf", F.least("kt", F.date_sub("_seen", 1)).alias("kt"))
    early = F.struct("s", F.least("e", shift_seconds("_first", -1)).alias("e"), F.greatest("kf", "_seen").alias("kf"), "kt")
    pieces = F.when(F.col("_seen").isNull(), F.array(F.struct("s", "e", "kf", "kt"))).otherwise(F.array(unseen, early))
    others = [c for c in left.columns if c not in ("s", "e", "kf", "kt")]
    uncovered = (
        left.join(first, F.col(link) == F.col("_vk"), "left")
        .select(*others, F.explode(F.filter(pieces, lambda p: (p["s"] <= p["e"]) & (p["kf"] <= p["kt"]))).alias("_piece"))
        .select(*others, "_piece.*", *[F.lit(None).cast(v.schema[dst].dataType).alias(dst) for dst in carry.values()])
    )
    overlap = (F.col("_vs") <= F.col("e")) & (F.col("s") <= F.col("_ve")) & (F.col("_vkf") <= F.col("kt")) & (F.col("kf") <= F.col("_vkt"))
    covered = left.join(v, (F.col(link) == F.col("_vk")) & overlap, "inner").select(
        *others, F.greatest("s", "_vs").alias("s"), F.least("e", "_ve").alias("e"),
        F.greatest("kf", "_vkf").alias("kf"), F.least("kt", "_vkt").alias("kt"), *carry.values(),
    )
    return uncovered.unionByName(covered)


def owner_timeline(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Per card, the time segments over which its account, owner and their details stay fixed.

    Built from the dimension histories alone (interval intersections joined
    on keys), so it is the size of the card history, not of the facts.  One
    range join of the facts with it then answers what three chained lookups
    would, with the facts shuffled once instead of three times.

    Histories from ``known_versions`` give a timeline that also says on which
    load dates each segment was known (``known_from`` and ``known_to``).
    """
    dated = "known_from" in cards.columns
    known = [F.col("known_from").alias("kf"), F.col("known_to").alias("kt")] if dated else []
    split = _known_segments if dated else _segments
    segs = cards.where(F.col("effective_from") <= F.col("effective_to")).select(
        "card_num", F.col("effective_from").alias("s"), F.col("effective_to").alias("e"), "account_num",
        (F.col("deleted_flg") == "Y").alias("card_deleted"), *known,
    )
    segs = split(segs, accounts, "account_num", "account_num", {"valid_to": "valid_to", "client": "client_id"})
    segs = split(
        segs,
        clients,
        "client_id",
        "client_id",
        {
            "passport_num": "passport_num",
            "passport_valid_to": "passport_valid_to",
            "phone": "phone",
            "lastname": "_lastname",
            "firstname": "_firstname",
            "patronymic": "_patronymic",
        },
    )
    return segs.select(
        "card_num",
        F.col("s").alias("seg_from"),
        F.col("e").alias("seg_to"),
        "card_deleted",
        "account_num",
        "valid_to",
        "client_id",
        "passport_num",
        "passport_valid_to",
        "phone",
        full_name("_lastname", "_firstname", "_patronymic").alias("fio"),
        *([F.col("kf").alias("known_from"), F.col("kt").alias("known_to")] if dated else []),
    )


OWNER_VALUES = ["card_deleted", "account_num", "valid_to", "client_id", "passport_num", "passport_valid_to", "phone", "fio"]


def longest_runs(timeline: DataFrame) -> DataFrame:
    """An owner timeline with adjoining segments of equal values joined into one."""
    w = Window.partitionBy("card_num").orderBy("seg_from")
    before = F.lag(F.struct("seg_to", *OWNER_VALUES)).over(w)
    goes_on = F.col("_before").isNotNull() & (shift_seconds("_before.seg_to", 1) == F.col("seg_from"))
    for value in OWNER_VALUES:
        goes_on &= F.col(value).eqNullSafe(F.col(f"_before.{value}"))
    runs = timeline.withColumn("_before", before).withColumn("_run", F.sum(F.when(goes_on, 0).otherwise(1)).over(w))
    joined = runs.groupBy("card_num", "_run").agg(
        F.min("seg_from").alias("seg_from"), F.max("seg_to").alias("seg_to"), *[F.first(v).alias(v) for v in OWNER_VALUES]
    )
    return joined.select("card_num", "seg_from", "seg_to", *OWNER_VALUES)


def owner_at(
    df: DataFrame, timeline: DataFrame, card_col: str = "card_num", ts: str = "trans_date", as_of: str | None = None
) -> DataFrame:
    """Follow card -> account -> client, each at ``ts``, through an ``owner_timeline``.

    Adds ``account_num``, ``card_found``, ``valid_to`` (the account's
    contract end), ``client_id``, ``passport_num``, ``passport_valid_to``,
    ``phone`` and ``fio``.  A missing version or a NULL link gives NULLs from
    there on.  ``as_of`` names a date column: the lookup then sees the
    histories as loaded through that date.  One range join on the card number.
    """
    owner_cols = ["account_num", "valid_to", "client_id", "passport_num", "passport_valid_to", "phone", "fio"]
    return version_at(
        df.drop(*[c for c in owner_cols if c in df.columns and c != card_col]),
        timeline.withColumnRenamed("seg_from", "effective_from").withColumnRenamed("seg_to", "effective_to"),
        card_col,
        "card_num",
        ts,
        {c: c for c in owner_cols},
        found="card_found",
        as_of=as_of,
    )


def city_at(df: DataFrame, terminals: DataFrame, terminal_col: str = "terminal", ts: str = "trans_date") -> DataFrame:
    """Add ``city`` (and ``terminal_found``): the terminal's city at ``ts``."""
    return version_at(
        df, terminals, terminal_col, "terminal_id", ts, {"terminal_city": "city"}, found="terminal_found"
    )


def all_versions(
    df: DataFrame, history: DataFrame, left_key: str, right_key: str, columns: dict[str, str], as_of: str | None = None
) -> DataFrame:
    """Join every version of the key, ignoring validity (one row per version).

    ``as_of`` names a date column: versions that a later snapshot opened (the
    history's ``business_date``) then don't count.
    """
    picked = [F.col(src).alias(dst) for src, dst in columns.items()]
    h = history.select(F.col(right_key).alias("_hk"), *picked, *([F.col("business_date").alias("_hd")] if as_of else []))
    cond = F.col(left_key) == F.col("_hk")
    if as_of:
        cond &= F.col("_hd") <= F.col(as_of)
    return df.join(h, cond, "left").drop("_hk", "_hd")


def expired(valid_to: str | Column, ts: str | Column, through_day: bool = False) -> Column:
    """True when a validity date has passed at ``ts``; a NULL date never expires.

    By default the date is taken as its midnight, so a document valid to D is
    expired from D 00:00:01.  With ``through_day`` it stays valid through all
    of D.
    """
    v = F.col(valid_to) if isinstance(valid_to, str) else valid_to
    t = F.col(ts) if isinstance(ts, str) else ts
    if through_day:
        return F.coalesce(v < F.to_date(t), F.lit(False))
    return F.coalesce(v.cast("timestamp_ntz") < t, F.lit(False))
