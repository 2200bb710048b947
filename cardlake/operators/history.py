"""Type-2 history (SCD2) of the four dimensions.

Two ways to the same versions:

``build_history``
    Rebuilds a dimension's whole history from all of its snapshots in one
    pass: one shuffle by key and a few window passes over each key's
    snapshots.  Used for backfills, audits and every query that needs the
    history as of the last snapshot.

``apply_snapshot``
    The daily incremental step: applies one snapshot to the stored history
    (a full outer join of the open versions with the snapshot).

Rules, per snapshot applied in date order (D is the snapshot date's midnight):

1. A new key opens ``[create_dt, END]``; with an ``update_dt`` it opens
   ``[create_dt, update_dt]`` and ``[update_dt + 1 s, END]``.  A new terminal
   (versioned by difference, no stamps) opens ``[D, END]``.
2. A live open version is replaced when the source says it changed: for the
   stamped dimensions when ``update_dt`` is set and at least the version's
   start (closing at ``update_dt``, next version ``update_dt + 1 s``); for
   terminals when the tracked city or address differs (closing at D).
3. A key with a live open version missing from a non-empty snapshot is closed
   at the later of D and the version's start, and a tombstone (same values,
   ``deleted_flg = 'Y'``) opens one second later.
4. A tombstoned key that reappears: the tombstone closes likewise and a live
   version with the snapshot's values opens one second later.

How the one-pass build works.  Per key, the events are its snapshot rows plus
one synthesised deletion at the first snapshot date after each run of
presence.  The only state the rules carry is the open version's start ``f``.
Each event either leaves ``f`` or moves it to ``max(anchor, f + step)``, where
``step`` is one second for a deletion or restoration (close at ``max(D, f)``,
reopen a second later) and zero otherwise.  Writing ``t`` for the running
count of deletions and restorations, ``f - t`` is therefore a running maximum
of ``anchor - t``, which a window computes.  An update stamp that does not
fire is below ``f`` and cannot move the maximum, so it may be included.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import end_of_time, midnight, next_second, null_safe_differs, nulls_last_key, shift_seconds
from cardlake.schemas import ACCOUNT_ATTRIBUTES, CARD_ATTRIBUTES, CLIENT_ATTRIBUTES

HISTORY_EXTRA = ["effective_from", "effective_to", "deleted_flg"]
# Kept beside stored versions: the snapshots that opened and closed each, and when a load last wrote or closed it.
LINEAGE = ["opened_on", "closed_on", "processed_dt"]


@dataclass(frozen=True)
class Dimension:
    """How one dimension is keyed and versioned.

    ``tracked`` empty means the dimension is versioned by the source's update
    stamps (``create_dt``/``update_dt``); otherwise a difference in a tracked
    attribute opens a new version and the snapshot date is the version time.
    ``pick_order`` decides which row counts when a snapshot holds a key twice.
    """

    name: str
    key: str
    attributes: tuple[str, ...]
    tracked: tuple[str, ...] = ()
    pick_order: tuple[str, ...] = field(default=())

    @property
    def stamped(self) -> bool:
        return not self.tracked

    @property
    def history_columns(self) -> list[str]:
        return [self.key, *self.attributes, *HISTORY_EXTRA]


CLIENTS = Dimension("clients", "client_id", tuple(CLIENT_ATTRIBUTES))
ACCOUNTS = Dimension("accounts", "account_num", tuple(ACCOUNT_ATTRIBUTES))
CARDS = Dimension("cards", "card_num", tuple(CARD_ATTRIBUTES))
TERMINALS = Dimension(
    "terminals",
    "terminal_id",
    ("terminal_type", "terminal_city", "terminal_address"),
    tracked=("terminal_city", "terminal_address"),
    pick_order=("terminal_city", "terminal_address", "terminal_type"),
)
DIMENSIONS = {d.name: d for d in (CLIENTS, ACCOUNTS, CARDS, TERMINALS)}


def snapshot_calendar(snapshots: DataFrame, date_col: str) -> DataFrame:
    """Each snapshot date with the next snapshot date (NULL for the last).

    One row per business date, so the table is bounded by the calendar, not by
    the data; it is small enough to broadcast to every task.
    """
    dates = snapshots.select(F.col(date_col).alias("snapshot_date")).distinct()
    # The calendar holds one row per business date, so a single ordered window is cheap.
    w = Window.orderBy("snapshot_date")
    return dates.withColumn("next_snapshot", F.lead("snapshot_date").over(w))


def _one_row_per_key_and_date(snapshots: DataFrame, dim: Dimension, date_col: str) -> DataFrame:
    """Keep one row per key and snapshot date, chosen deterministically."""
    order = [F.col(date_col), *nulls_last_key(*(dim.pick_order or dim.attributes))]
    if dim.stamped:
        order += nulls_last_key("create_dt", "update_dt")
    w = Window.partitionBy(dim.key).orderBy(*order)
    ranked = snapshots.withColumn("_prev_date", F.lag(date_col).over(w))
    return ranked.where(F.col("_prev_date").isNull() | (F.col("_prev_date") != F.col(date_col))).drop(
        "_prev_date"
    )


def _events(snapshots: DataFrame, dim: Dimension, date_col: str) -> DataFrame:
    """Per key: its snapshot rows plus synthesised deletions, as one event stream."""
    rows = _one_row_per_key_and_date(snapshots, dim, date_col)
    calendar = F.broadcast(snapshot_calendar(snapshots, date_col))
    w = Window.partitionBy(dim.key).orderBy(date_col)
    rows = rows.withColumn("_next_present", F.lead(date_col).over(w))
    rows = rows.join(calendar, rows[date_col] == calendar["snapshot_date"], "inner").drop("snapshot_date")
    deletes_after = F.col("next_snapshot").isNotNull() & (
        F.col("_next_present").isNull() | (F.col("_next_present") != F.col("next_snapshot"))
    )
    attrs = F.struct(*dim.attributes)
    stamps = [F.col("create_dt"), F.col("update_dt")] if dim.stamped else [F.lit(None), F.lit(None)]
    present = F.struct(
        F.col(date_col).alias("ev_date"),
        F.lit("P").alias("ev"),
        attrs.alias("attrs"),
        stamps[0].cast("timestamp_ntz").alias("create_dt"),
        stamps[1].cast("timestamp_ntz").alias("update_dt"),
    )
    deletion = F.struct(
        F.col("next_snapshot").alias("ev_date"),
        F.lit("D").alias("ev"),
        F.lit(None).cast(attrs_type(snapshots, dim)).alias("attrs"),
        F.lit(None).cast("timestamp_ntz").alias("create_dt"),
        F.lit(None).cast("timestamp_ntz").alias("update_dt"),
    )
    events = F.when(deletes_after, F.array(present, deletion)).otherwise(F.array(present))
    return rows.select(dim.key, F.explode(events).alias("e")).select(dim.key, "e.*")


def attrs_type(df: DataFrame, dim: Dimension) -> str:
    fields = ", ".join(f"`{a}`: {df.schema[a].dataType.simpleString()}" for a in dim.attributes)
    return f"struct<{fields}>"


def _versions_from_events(events: DataFrame, dim: Dimension) -> DataFrame:
    key = dim.key
    w = Window.partitionBy(key).orderBy("ev_date")
    upto_now = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before_now = w.rowsBetween(Window.unboundedPreceding, -1)
    d = midnight("ev_date")

    prev_ev = F.lag("ev").over(w)
    kind = (
        F.when(F.col("ev") == "D", F.lit("delete"))
        .when(prev_ev.isNull(), F.lit("insert"))
        .when(prev_ev == "D", F.lit("restore"))
        .otherwise(F.lit("live"))
    )
    ev = events.withColumn("kind", kind)
    if dim.tracked:
        prev_attrs = F.lag("attrs").over(w)
        changed = null_safe_differs(
            [F.col(f"attrs.{a}") for a in dim.tracked], [prev_attrs[a] for a in dim.tracked]
        )
        ev = ev.withColumn("_differs", changed)
        idle = ~F.col("_differs")
        insert_anchor: Column = d
        live_anchor: Column = F.when(F.col("_differs"), next_second(d))
    else:
        # A stamp seen the day before has moved the start already, unless that row restored the key.
        seen = F.col("update_dt").eqNullSafe(F.lag("update_dt").over(w)) & F.coalesce(F.lag("ev", 2).over(w) != "D", F.lit(True))
        ev = ev.withColumn("_seen", seen)
        idle = F.col("update_dt").isNull() | F.col("_seen")
        insert_anchor = F.coalesce(next_second("update_dt"), F.col("create_dt"))
        live_anchor = next_second("update_dt")

    # Most snapshot rows only repeat the one before: they open nothing and leave the start where it is.
    ev = ev.where((F.col("kind") != "live") | ~idle)

    steps = F.when(F.col("kind").isin("delete", "restore"), 1).otherwise(0)
    ev = ev.withColumn("_t", F.sum(steps).over(upto_now))
    anchor = (
        F.when(F.col("kind") == "insert", insert_anchor)
        .when(F.col("kind") == "live", live_anchor)
        .otherwise(next_second(d))
    )
    ev = ev.withColumn("_h", shift_seconds(anchor, -F.col("_t")))
    ev = ev.withColumn("_f_after", shift_seconds(F.max("_h").over(upto_now), F.col("_t")))
    t_before = F.col("_t") - steps
    ev = ev.withColumn("_f_before", shift_seconds(F.max("_h").over(before_now), t_before))

    if dim.tracked:
        fires = F.col("_differs")
    else:
        fires = F.col("update_dt").isNotNull() & (F.col("update_dt") >= F.col("_f_before"))
    opens = (F.col("kind") != "live") | fires
    opens_live = opens & (F.col("kind") != "delete")
    ev = ev.withColumn("_opens", opens)
    ev = ev.withColumn(
        "_version_attrs",
        F.last(F.when(opens_live, F.col("attrs")), ignorenulls=True).over(upto_now),
    )

    opened = ev.where("_opens")
    change = F.when(F.col("kind") == "live", F.lit("update")).otherwise(F.col("kind"))
    main_version = F.struct(
        F.lit(1).alias("sub"),
        F.col("_f_after").alias("effective_from"),
        change.alias("change"),
    )
    versions = [main_version]
    if dim.stamped:
        first_stamped = F.struct(
            F.lit(0).alias("sub"),
            F.col("create_dt").alias("effective_from"),
            F.lit("insert").alias("change"),
        )
        two = (F.col("kind") == "insert") & F.col("update_dt").isNotNull()
        exploded = F.when(two, F.array(first_stamped, main_version)).otherwise(F.array(main_version))
    else:
        exploded = F.array(main_version)
    opened = opened.select(
        key,
        "ev_date",
        F.col("_version_attrs").alias("attrs"),
        F.when(F.col("kind") == "delete", F.lit("Y")).otherwise(F.lit("N")).alias("deleted_flg"),
        F.explode(exploded).alias("v"),
    )
    w3 = Window.partitionBy(key).orderBy("ev_date", "v.sub")
    next_start = F.lead("v.effective_from").over(w3)
    next_opened = F.lead("ev_date").over(w3)
    return opened.select(
        key,
        "attrs.*",
        F.col("v.effective_from").alias("effective_from"),
        F.coalesce(shift_seconds(next_start, -1), end_of_time()).alias("effective_to"),
        "deleted_flg",
        F.col("ev_date").alias("business_date"),
        F.col("v.change").alias("change"),
        next_opened.alias("superseded_on"),
    )


def known_versions(lineage: DataFrame, dim: Dimension) -> DataFrame:
    """Each version as it stood over time: with ``known_from`` and ``known_to``, the dates of the loads that showed it so.

    A version is first known open-ended.  Once the next one opens, it is known
    with its end.  The rows known on a date are the history as loaded through
    that date, so a lookup can see what the load of that date saw.
    """
    opened, ended = F.col("business_date"), F.col("superseded_on")
    forever = F.lit("9999-12-31").cast("date")
    states = F.array(
        F.when(ended.isNull() | (ended > opened), F.struct(
            end_of_time().alias("until"), opened.alias("known_from"), F.coalesce(F.date_sub(ended, 1), forever).alias("known_to"))),
        F.when(ended.isNotNull(), F.struct(
            F.col("effective_to").alias("until"), ended.alias("known_from"), forever.alias("known_to"))),
    )
    rows = lineage.withColumn("_state", F.explode(F.filter(states, lambda s: s.isNotNull())))
    return rows.withColumn("effective_to", F.col("_state.until")).select(
        *dim.history_columns, "_state.known_from", "_state.known_to"
    )


def build_history(snapshots: DataFrame, dim: Dimension, date_col: str, with_lineage: bool = False) -> DataFrame:
    """All versions of a dimension from all of its snapshots, in one pass.

    ``snapshots`` holds the key, the attributes, ``date_col`` and, for the
    stamped dimensions, ``create_dt`` and ``update_dt``.  Returns one row per
    version: key, attributes, ``effective_from``, ``effective_to`` and
    ``deleted_flg``; with ``with_lineage`` also ``business_date`` (the snapshot
    that opened the version), ``change`` (insert, update, delete, restore) and
    ``superseded_on`` (the snapshot that opened the next version).
    """
    rows = snapshots.where(F.col(dim.key).isNotNull() & F.col(date_col).isNotNull())
    versions = _versions_from_events(_events(rows, dim, date_col), dim)
    if with_lineage:
        return versions
    return versions.select(*dim.history_columns)


def open_versions(history: DataFrame, deleted: bool | None = None) -> DataFrame:
    """Versions still open (ending at END), optionally only live or only tombstones."""
    out = history.where(F.col("effective_to") == end_of_time())
    if deleted is not None:
        out = out.where(F.col("deleted_flg") == ("Y" if deleted else "N"))
    return out


def apply_snapshot(
    history: DataFrame | None,
    snapshot: DataFrame,
    dim: Dimension,
    snapshot_date,
    nonempty: bool | None = None,
) -> DataFrame:
    """The history after applying one snapshot taken on ``snapshot_date``.

    ``history`` holds the versions so far (or None before the first load).  An
    empty snapshot deletes nothing; pass ``nonempty`` when the caller already
    knows, otherwise one row of the snapshot is read to find out.  Applying the
    same snapshot twice gives the same history, so a replayed date is a no-op.
    Returns all versions.
    """
    if history is None:
        return apply_to_open(None, snapshot, dim, snapshot_date, nonempty).select(*dim.history_columns)
    history = history.select(*dim.history_columns)
    closed = history.where(F.col("effective_to") != end_of_time())
    applied = apply_to_open(open_versions(history), snapshot, dim, snapshot_date, nonempty)
    return closed.unionByName(applied.select(*dim.history_columns))


def apply_to_open(
    current: DataFrame | None,
    snapshot: DataFrame,
    dim: Dimension,
    snapshot_date,
    nonempty: bool | None = None,
) -> DataFrame:
    """Apply one snapshot to the open versions only.

    Closed versions never change, so a stored history can keep them in an
    append-only table and rewrite only the open ones.  Returns the versions
    that replace ``current``: the open versions afterwards plus the versions
    this snapshot closed, with their ``LINEAGE``.  ``processed_dt`` is NULL for
    versions that the snapshot opened or closed, and kept for the others.
    """
    if nonempty is None:
        nonempty = not snapshot.isEmpty()
    d = midnight(F.lit(snapshot_date).cast("date"))
    snap = _one_row_per_key_and_date(
        snapshot.where(F.col(dim.key).isNotNull()).withColumn("_snap_date", F.lit(snapshot_date).cast("date")),
        dim,
        "_snap_date",
    )
    if dim.stamped:
        snap = snap.select(dim.key, F.struct(*dim.attributes).alias("new"), "create_dt", "update_dt")
    else:
        snap = snap.select(dim.key, F.struct(*dim.attributes).alias("new"))
    if current is None:
        current = snapshot.sparkSession.createDataFrame([], snapshot.select(dim.key, *dim.attributes).schema).select(
            dim.key,
            *dim.attributes,
            F.lit(None).cast("timestamp_ntz").alias("effective_from"),
            F.lit(None).cast("timestamp_ntz").alias("effective_to"),
            F.lit(None).cast("string").alias("deleted_flg"),
        )
    for name, kind in (("opened_on", "date"), ("processed_dt", "timestamp_ntz")):
        if name not in current.columns:
            current = current.withColumn(name, F.lit(None).cast(kind))
    current = current.select(
        dim.key,
        F.struct(*dim.attributes).alias("old"),
        F.col("effective_from").alias("f"),
        (F.col("deleted_flg") == "Y").alias("tomb"),
        "opened_on",
        "processed_dt",
    )
    joined = current.join(snap, dim.key, "full_outer")
    has_old = F.col("f").isNotNull()
    has_new = F.col("new").isNotNull()
    later = F.greatest(d, F.col("f"))

    if dim.stamped:
        insert_versions = F.when(
            F.col("update_dt").isNull(),
            F.array(_version(F.col("new"), F.col("create_dt"), end_of_time(), "N")),
        ).otherwise(
            F.array(
                _version(F.col("new"), F.col("create_dt"), F.col("update_dt"), "N"),
                _version(F.col("new"), next_second("update_dt"), end_of_time(), "N"),
            )
        )
        live_changed = F.col("update_dt").isNotNull() & (F.col("update_dt") >= F.col("f"))
        change_at = F.col("update_dt")
    else:
        insert_versions = F.array(_version(F.col("new"), d, end_of_time(), "N"))
        live_changed = null_safe_differs(
            [F.col("old")[a] for a in dim.tracked], [F.col("new")[a] for a in dim.tracked]
        )
        change_at = d
    keep = F.array(_version(F.col("old"), F.col("f"), end_of_time(), F.when(F.col("tomb"), "Y").otherwise("N")))
    update = F.array(
        _version(F.col("old"), F.col("f"), change_at, "N"),
        _version(F.col("new"), next_second(change_at), end_of_time(), "N"),
    )
    restore = F.array(
        _version(F.col("old"), F.col("f"), later, "Y"),
        _version(F.col("new"), next_second(later), end_of_time(), "N"),
    )
    delete = F.array(
        _version(F.col("old"), F.col("f"), later, "N"),
        _version(F.col("old"), next_second(later), end_of_time(), "Y"),
    )
    outcome = (
        F.when(~has_old, insert_versions)
        .when(has_new & ~F.col("tomb") & live_changed, update)
        .when(has_new & F.col("tomb"), restore)
        .when(~has_new & ~F.col("tomb") & F.lit(nonempty), delete)
        .otherwise(keep)
    )
    changed = joined.select(dim.key, "f", "opened_on", "processed_dt", F.explode(outcome).alias("v"))
    today = F.lit(snapshot_date).cast("date")
    was_open = F.coalesce(F.col("v.effective_from") == F.col("f"), F.lit(False))  # every new version starts later
    is_open = F.col("v.effective_to") == end_of_time()
    return changed.select(
        dim.key,
        "v.attrs.*",
        "v.effective_from",
        "v.effective_to",
        "v.deleted_flg",
        F.when(was_open, F.col("opened_on")).otherwise(today).alias("opened_on"),
        F.when(~is_open, today).alias("closed_on"),
        F.when(was_open & is_open, F.col("processed_dt")).alias("processed_dt"),
    )


def _version(attrs: Column, start: Column, end: Column, flag) -> Column:
    flag_col = flag if isinstance(flag, Column) else F.lit(flag)
    return F.struct(
        attrs.alias("attrs"),
        start.alias("effective_from"),
        end.alias("effective_to"),
        flag_col.alias("deleted_flg"),
    )
