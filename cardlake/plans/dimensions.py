"""Queries over the dimension histories.

Histories come from ``operators.history.build_history`` over all snapshots.
Point-in-time questions use the validity ranges, so they are equi-joins on the
key with a range condition.  Sequence questions (a terminal's relocations, a
card's moves) compare consecutive versions of one key with ``lag``; a key has
at most a couple of versions per snapshot date, so no group grows with the
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import end_of_time, full_name, next_second
from cardlake.operators import history as hist
from cardlake.operators.asof import expired, version_at
from cardlake.operators.staging import typed_lines
from cardlake.plans.inputs import Inputs
from cardlake.plans.tables import store_known_versions
from cardlake.plans.workspace import new_folder
from cardlake.sources import feeds

DEFAULT_AS_OF = "2022-06-10 12:00:00"


def _stored_history(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Store a dimension's history with one table version per date, and return the latest."""
    lineage = Inputs(spark, folder).history_with_lineage(name)
    return store_known_versions(lineage, hist.DIMENSIONS[name], new_folder(spark, f"{name}-history"))


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of clients from the daily extracts."""
    return _stored_history(spark, folder, "clients")


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of accounts from the daily extracts."""
    return _stored_history(spark, folder, "accounts")


def card_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of cards from the daily extracts."""
    return _stored_history(spark, folder, "cards")


def terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history of terminals from the daily workbooks."""
    return _stored_history(spark, folder, "terminals")


def integrity(history: DataFrame, key: str, name: str) -> DataFrame:
    """Counts that a correct history keeps at zero, for one dimension.

    Everything is computed per key first (one shuffle by key) and then summed.
    Overlapping versions are counted without forming pairs: a sweep over each
    key's start and end events (a running sum in a window) gives, at every
    start, how many other versions are still open.
    """
    end = end_of_time()
    w = Window.partitionBy(key).orderBy("effective_from", "effective_to")
    prev_to = F.lag("effective_to").over(w)
    flagged = history.withColumn(
        "_gap", (prev_to.isNotNull() & (F.col("effective_from") != next_second(prev_to))).cast("int")
    )
    per_key = flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum((F.col("effective_to") == end).cast("int")).alias("open_versions"),
        F.sum(((F.col("effective_to") == end) & (F.col("deleted_flg") == "Y")).cast("int")).alias("tombstones"),
        F.sum((F.col("effective_to") < F.col("effective_from")).cast("int")).alias("inverted"),
        F.sum("_gap").alias("gaps"),
    )

    proper = history.where(F.col("effective_to") >= F.col("effective_from"))
    sweep = proper.select(
        key,
        F.explode(
            F.array(
                F.struct(F.col("effective_from").alias("at"), F.lit(1).alias("kind"), F.lit(1).alias("delta")),
                F.struct(next_second("effective_to").alias("at"), F.lit(0).alias("kind"), F.lit(-1).alias("delta")),
            )
        ).alias("e"),
    ).select(key, "e.*")
    ws = Window.partitionBy(key).orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, -1)
    sweep = sweep.withColumn("_active", F.coalesce(F.sum("delta").over(ws), F.lit(0)))
    overlaps = sweep.where(F.col("kind") == 1).groupBy(key).agg(F.sum("_active").alias("overlaps"))

    per_key = per_key.join(overlaps, key, "left")
    totals = per_key.agg(
        F.count(F.lit(1)).alias("keys"),
        F.sum("versions").alias("versions"),
        F.sum("open_versions").alias("open_versions"),
        F.sum("tombstones").alias("tombstones"),
        F.sum((F.col("open_versions") != 1).cast("int")).alias("bad_open"),
        F.sum(F.coalesce("overlaps", F.lit(0))).alias("overlaps"),
        F.sum("gaps").alias("gaps"),
        F.sum("inverted").alias("inverted"),
    )
    metrics = ["keys", "versions", "open_versions", "tombstones", "bad_open", "overlaps", "gaps", "inverted"]
    return totals.select(
        F.lit(name).alias("dimension"), *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in metrics]
    )


def history_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dimension: keys, versions, open versions and integrity faults."""
    inputs = Inputs(spark, folder)
    out = None
    for name, dim in hist.DIMENSIONS.items():
        row = integrity(inputs.history(name), dim.key, name)
        out = row if out is None else out.unionByName(row)
    return out


def dimension_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of the four histories with the snapshot and kind of change that opened it."""
    inputs = Inputs(spark, folder)
    out = None
    for name, dim in hist.DIMENSIONS.items():
        log = inputs.history_with_lineage(name).select(
            F.lit(name).alias("dimension"),
            F.col(dim.key).alias("key_value"),
            "effective_from",
            "business_date",
            "change",
        )
        out = log if out is None else out.unionByName(log)
    return out


def consecutive_live_changes(history: DataFrame, key: str, column: str) -> DataFrame:
    """Pairs of consecutive live versions of a key whose ``column`` differs (NULL-safe)."""
    w = Window.partitionBy(key).orderBy("effective_from")
    x = history.withColumn("_prev", F.lag(F.struct("*")).over(w))
    both_live = (F.col("deleted_flg") == "N") & (F.col("_prev.deleted_flg") == "N")
    return x.where(both_live & ~F.col(column).eqNullSafe(F.col(f"_prev.{column}")))


def terminal_relocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a terminal's city between consecutive live versions."""
    moves = consecutive_live_changes(Inputs(spark, folder).terminals, "terminal_id", "terminal_city")
    return moves.select(
        "terminal_id",
        F.col("effective_from").alias("changed_at"),
        F.col("_prev.terminal_city").alias("from_city"),
        F.col("terminal_city").alias("to_city"),
    )


def passport_reissues(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of a client's passport number between consecutive live versions."""
    moves = consecutive_live_changes(Inputs(spark, folder).clients, "client_id", "passport_num")
    return moves.select(
        "client_id",
        F.col("effective_from").alias("changed_at"),
        F.col("_prev.passport_num").alias("old_passport"),
        F.col("_prev.passport_valid_to").alias("old_valid_to"),
        F.col("passport_num").alias("new_passport"),
        F.col("passport_valid_to").alias("new_valid_to"),
    )


def card_account_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each move of a card to another account, with both accounts' owners at the time."""
    inputs = Inputs(spark, folder)
    moves = consecutive_live_changes(inputs.cards, "card_num", "account_num").select(
        "card_num",
        F.col("effective_from").alias("moved_at"),
        F.col("_prev.account_num").alias("from_account"),
        F.col("account_num").alias("to_account"),
    )
    accounts = inputs.accounts
    moves = version_at(moves, accounts, "from_account", "account_num", "moved_at", {"client": "from_client"})
    moves = version_at(moves, accounts, "to_account", "account_num", "moved_at", {"client": "to_client"})
    return moves


def _at(history: DataFrame, ts: Column) -> DataFrame:
    return history.where((F.col("effective_from") <= ts) & (ts <= F.col("effective_to")))


def dimensions_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Every card's account, owner and passport as they stood at ``at``."""
    inputs = Inputs(spark, folder)
    ts = F.lit(at).cast("timestamp_ntz")
    cards = _at(inputs.cards, ts).select(
        "card_num", (F.col("deleted_flg") == "Y").alias("card_deleted"), "account_num"
    )
    accounts = _at(inputs.accounts, ts).select(F.col("account_num").alias("_a"), "valid_to", "client")
    clients = _at(inputs.clients, ts).select(
        F.col("client_id").alias("_c"), "passport_num", "passport_valid_to", "phone"
    )
    out = cards.join(accounts, F.col("account_num") == F.col("_a"), "left")
    out = out.join(clients, F.col("client") == F.col("_c"), "left")
    return out.select(
        "card_num", "card_deleted", "account_num", "valid_to", "client", "passport_num", "passport_valid_to", "phone"
    )


def current_card_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Each live card with its current account, owner, full name, passport and phone."""
    inputs = Inputs(spark, folder)
    cards = hist.open_versions(inputs.cards, deleted=False).select("card_num", "account_num")
    accounts = hist.open_versions(inputs.accounts).select(
        F.col("account_num").alias("_a"), F.col("valid_to").alias("account_valid_to"), F.col("client").alias("client_id")
    )
    clients = hist.open_versions(inputs.clients).select(
        F.col("client_id").alias("_c"),
        full_name("lastname", "firstname", "patronymic").alias("fio"),
        "passport_num",
        "passport_valid_to",
        "phone",
    )
    out = cards.join(accounts, F.col("account_num") == F.col("_a"), "left")
    out = out.join(clients, F.col("client_id") == F.col("_c"), "left")
    return out.select(
        "card_num", "account_num", "account_valid_to", "client_id", "fio", "passport_num", "passport_valid_to", "phone"
    )


def blacklisted_clients_current(spark: SparkSession, folder: str) -> DataFrame:
    """Live clients whose current passport is blacklisted."""
    inputs = Inputs(spark, folder)
    clients = hist.open_versions(inputs.clients, deleted=False)
    out = clients.join(inputs.blacklist.select("passport_num", "entry_dt"), "passport_num", "inner")
    return out.select(
        "client_id",
        "passport_num",
        "entry_dt",
        full_name("lastname", "firstname", "patronymic").alias("fio"),
        "phone",
    )


def expired_documents_as_of(spark: SparkSession, folder: str, at: str = DEFAULT_AS_OF) -> DataFrame:
    """Live clients with an expired passport and live accounts with an ended contract at ``at``."""
    inputs = Inputs(spark, folder)
    ts = F.lit(at).cast("timestamp_ntz")
    clients = _at(inputs.clients, ts).where(F.col("deleted_flg") == "N")
    accounts = _at(inputs.accounts, ts).where(F.col("deleted_flg") == "N")
    passports = clients.where(expired("passport_valid_to", ts)).select(
        F.lit("passport").alias("kind"), F.col("client_id").alias("key_value"), F.col("passport_valid_to").alias("expired_on")
    )
    contracts = accounts.where(expired("valid_to", ts)).select(
        F.lit("contract").alias("kind"), F.col("account_num").alias("key_value"), F.col("valid_to").alias("expired_on")
    )
    return passports.unionByName(contracts)


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    """References that point at nothing, per business date."""
    inputs = Inputs(spark, folder)
    staged = typed_lines(inputs.lines)
    cards = inputs.card_extracts.select(F.col("card_num").alias("_k"), F.col("extract_date").alias("business_date"))
    accounts = inputs.account_extracts.select(
        F.col("account_num").alias("_k"), F.col("extract_date").alias("business_date")
    )
    clients = inputs.client_extracts.select(F.col("client_id").alias("_k"), F.col("extract_date").alias("business_date"))

    def missing(refs: DataFrame, targets: DataFrame, kind: str) -> DataFrame:
        refs = refs.where(F.col("value").isNotNull())
        counted = refs.groupBy("business_date", "value").agg(F.count(F.lit(1)).alias("rows"))
        targets = targets.select("business_date", F.col("_k").alias("value")).distinct()
        gone = counted.join(targets, ["business_date", "value"], "left_anti")
        return gone.select("business_date", F.lit(kind).alias("kind"), "value", "rows")

    txn_card = missing(staged.select("business_date", F.col("card_num").alias("value")), cards, "txn_card")
    card_account = missing(
        inputs.card_extracts.select(F.col("extract_date").alias("business_date"), F.col("account_num").alias("value")),
        accounts,
        "card_account",
    )
    account_client = missing(
        inputs.account_extracts.select(F.col("extract_date").alias("business_date"), F.col("client").alias("value")),
        clients,
        "account_client",
    )

    # Terminals of a date are those of the latest workbook dated on or before it.
    books = inputs.terminal_rows.select("business_date").distinct()
    txn_dates = staged.select("business_date").distinct()
    # Both sides hold one row per business date, so this range join is bounded by the calendar.
    latest = (
        txn_dates.alias("t")
        .join(F.broadcast(books.alias("b")), F.col("b.business_date") <= F.col("t.business_date"))
        .groupBy(F.col("t.business_date").alias("business_date"))
        .agg(F.max("b.business_date").alias("book_date"))
    )
    terminals = inputs.terminal_rows.select(F.col("business_date").alias("book_date"), F.col("terminal_id").alias("_k"))
    terminals_on = F.broadcast(latest).join(terminals, "book_date").select("business_date", "_k")
    txn_terminal = missing(
        staged.select("business_date", F.col("terminal").alias("value")), terminals_on, "txn_terminal"
    )
    return txn_card.unionByName(txn_terminal).unionByName(card_account).unionByName(account_client)


def terminal_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals whose rows within one workbook disagree on the city, over the plain and the regional workbooks."""
    rows = feeds.terminal_rows(spark, folder).unionByName(feeds.regional_terminal_rows(spark, folder))
    cities = rows.groupBy("file_name", "business_date", "terminal_id").agg(
        F.sort_array(F.collect_set("terminal_city")).alias("cities"),
        F.count("*").alias("rows"),
        F.count_if(F.col("terminal_city").isNull()).alias("no_city"),
    )
    values = F.size("cities") + (F.col("no_city") > 0).cast("int")
    return cities.where(values > 1)


TERMINAL_CITY_CONFLICTS_SQL = r"""
SELECT file_name, try_strptime(regexp_extract(file_name, '(\d{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y')::DATE AS business_date, terminal_id,
       coalesce(list_sort(list(DISTINCT terminal_city) FILTER (terminal_city IS NOT NULL)), []) AS cities,
       count(*) AS rows, count(*) - count(terminal_city) AS no_city
FROM (SELECT terminal_id, terminal_city, file_name FROM terminal_feed
      UNION ALL SELECT terminal_id, terminal_city, file_name FROM terminal_region_feed)
GROUP BY file_name, terminal_id
HAVING count(DISTINCT terminal_city) + (count(*) > count(terminal_city))::INTEGER > 1
"""
