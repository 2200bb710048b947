"""Queries over the intake: staging, quarantine, fact loads and feed checks.

Each public function takes ``(spark, folder)`` and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the raw tables
(views named after them); the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlake.functions import START_MARK
from cardlake.plans import tables
from cardlake.plans.inputs import Inputs
from cardlake.plans.warehouse import Warehouse
from cardlake.plans.workspace import new_folder
from cardlake.schemas import COLUMN_WIDTHS, FACT_COLUMNS, TXN_COLUMNS

# SQL fragments shared by the reference statements below.
_BUSINESS_DATE_SQL = r"try_strptime(regexp_extract(file_name, '(\d{8})\.[A-Za-z0-9]+$', 1), '%d%m%Y')::DATE"
_EVENT_TIME_SQL = (
    r"CASE WHEN regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]') "
    r"THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END"
)
_AMOUNT_SQL = (
    r"CASE WHEN regexp_full_match(replace(amount, ',', '.'), '-?[0-9]+(\.[0-9]+)?') "
    r"THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18,2)) END"
)
_LINES_SQL = f"""
  SELECT *, {_BUSINESS_DATE_SQL} AS business_date, {_EVENT_TIME_SQL} AS trans_date, {_AMOUNT_SQL} AS amt
  FROM txn_feed
"""
_VALID_SQL = f"SELECT * FROM ({_LINES_SQL}) WHERE trans_id IS NOT NULL AND trans_date IS NOT NULL"
_FACTS_SQL = f"""
  SELECT trans_id, card_num, trans_date, oper_type, amt, oper_result, terminal, business_date AS load_date
  FROM ({_VALID_SQL})
  QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY business_date, transaction_date,
      amount NULLS LAST, card_num NULLS LAST, oper_type NULLS LAST, oper_result NULLS LAST,
      terminal NULLS LAST) = 1
"""


def txn_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Valid transaction lines, typed, with their business date (repeats kept), from the staging table it writes."""
    return tables.store_staging(Inputs(spark, folder).lines, new_folder(spark, "staging"))[0]


TXN_STAGING_SQL = f"""
SELECT trans_id, trans_date, amt, card_num, oper_type, oper_result, terminal, business_date
FROM ({_VALID_SQL})
"""


def txn_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Lines rejected by validation, as received, with the reason, from the staging table it writes."""
    return tables.store_staging(Inputs(spark, folder).lines, new_folder(spark, "staging"))[1]


TXN_QUARANTINE_SQL = f"""
SELECT trans_id, transaction_date, amount, card_num, oper_type, oper_result, terminal, file_name,
       business_date, CASE WHEN trans_id IS NULL THEN 'null_id' ELSE 'bad_time' END AS reason
FROM ({_LINES_SQL})
WHERE trans_id IS NULL OR trans_date IS NULL
"""


def transaction_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fact table, each transaction once as it first arrived, and return it."""
    return tables.store_facts(Inputs(spark, folder).typed, new_folder(spark, "facts")).select(*FACT_COLUMNS)


TRANSACTION_FACT_LOAD_SQL = _FACTS_SQL


def blacklist_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store the blacklisted passports, each once from the first workbook listing it, and return them."""
    return tables.store_listings(Inputs(spark, folder).blacklist_rows, new_folder(spark, "blacklist"))


BLACKLIST_FACT_LOAD_SQL = f"""
SELECT passport_num, entry_date AS entry_dt, business_date AS load_date
FROM (SELECT *, {_BUSINESS_DATE_SQL} AS business_date FROM blacklist_feed)
QUALIFY row_number() OVER (PARTITION BY passport_num ORDER BY business_date, entry_date NULLS LAST) = 1
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Facts loaded on a later business date than the day they happened."""
    facts = Inputs(spark, folder).facts
    late = facts.where(F.col("load_date") > F.to_date("trans_date"))
    return late.select(
        "trans_id",
        "trans_date",
        "load_date",
        F.date_diff("load_date", F.to_date("trans_date")).cast("int").alias("days_late"),
    )


LATE_ARRIVALS_SQL = f"""
SELECT trans_id, trans_date, load_date, (load_date - trans_date::DATE)::INTEGER AS days_late
FROM ({_FACTS_SQL})
WHERE load_date > trans_date::DATE
"""


def resent_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids delivered in several files, or repeated with different values."""
    typed = Inputs(spark, folder).typed
    raw = F.struct("file_name", *TXN_COLUMNS)
    # Few ids come twice; only their lines are copied for the distinct counts.
    repeated = typed.groupBy("trans_id").count().where("count > 1")
    per_id = typed.join(repeated, "trans_id", "left_semi").groupBy("trans_id").agg(
        F.count_distinct("file_name").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("amt").alias("amounts"),
        F.min("business_date").alias("first_date"),
        F.max("business_date").alias("last_date"),
        F.count_distinct(raw).alias("_variants"),
    )
    flagged = per_id.where((F.col("files") > 1) | (F.col("_variants") > F.col("files")))
    return flagged.select("trans_id", "files", "lines", "amounts", "first_date", "last_date")


RESENT_TRANSACTIONS_SQL = f"""
WITH v AS ({_VALID_SQL}),
variants AS (
  SELECT trans_id, count(*) AS n FROM (
    SELECT DISTINCT trans_id, file_name, transaction_date, amount, card_num, oper_type, oper_result, terminal FROM v)
  GROUP BY trans_id)
SELECT v.trans_id, count(DISTINCT file_name) AS files, count(*) AS lines, count(DISTINCT amt) AS amounts,
       min(business_date) AS first_date, max(business_date) AS last_date
FROM v JOIN variants USING (trans_id)
GROUP BY v.trans_id, variants.n
HAVING count(DISTINCT file_name) > 1 OR variants.n > count(DISTINCT file_name)
"""


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction file: lines, distinct lines and exact repeats."""
    line = ["file_name", "business_date", *TXN_COLUMNS]
    # Most lines are distinct: dealt out first, each task gathers only its share of them, not all of a large file part.
    copies = Inputs(spark, folder).lines.select(*line).repartition(*line).groupBy(*line).count()
    per_file = copies.groupBy("file_name", "business_date").agg(
        F.sum("count").alias("lines"),
        F.count(F.lit(1)).alias("distinct_lines"),
    )
    return per_file.withColumn("extra_lines", F.col("lines") - F.col("distinct_lines"))


REPEATED_LINES_SQL = f"""
SELECT file_name, {_BUSINESS_DATE_SQL} AS business_date, count(*) AS lines,
       count(DISTINCT (trans_id, transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS distinct_lines,
       count(*) - count(DISTINCT (trans_id, transaction_date, amount, card_num, oper_type, oper_result, terminal)) AS extra_lines
FROM txn_feed GROUP BY file_name
"""


FILE_FEEDS = {
    "transactions": "lines",
    "terminals": "terminal_rows",
    "passport_blacklist": "blacklist_rows",
}


def feed_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file feed per business date: its file and row count, or its absence."""
    inputs = Inputs(spark, folder)
    files = None
    for feed, attr in FILE_FEEDS.items():
        per_file = (
            getattr(inputs, attr)
            .groupBy("file_name", "business_date")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("feed", F.lit(feed))
        )
        files = per_file if files is None else files.unionByName(per_file)
    span = files.agg(F.min("business_date").alias("lo"), F.max("business_date").alias("hi"))
    # One row per calendar date between the first and last file: bounded by the calendar.
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("business_date"))
    grid = calendar.select("business_date", F.explode(F.array(*[F.lit(f) for f in FILE_FEEDS])).alias("feed"))
    out = F.broadcast(grid).join(files, ["feed", "business_date"], "left")
    return out.select(
        "feed",
        "business_date",
        "file_name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.col("file_name").isNotNull().alias("present"),
    )


FEED_FILE_INVENTORY_SQL = f"""
WITH files AS (
  SELECT 'transactions' AS feed, file_name, {_BUSINESS_DATE_SQL} AS business_date, count(*) AS rows FROM txn_feed GROUP BY file_name
  UNION ALL
  SELECT 'terminals', file_name, {_BUSINESS_DATE_SQL}, count(*) FROM terminal_feed GROUP BY file_name
  UNION ALL
  SELECT 'passport_blacklist', file_name, {_BUSINESS_DATE_SQL}, count(*) FROM blacklist_feed GROUP BY file_name),
days AS (SELECT unnest(generate_series(min(business_date), max(business_date), INTERVAL 1 DAY))::DATE AS business_date FROM files),
feeds AS (SELECT DISTINCT feed FROM (VALUES ('transactions'), ('terminals'), ('passport_blacklist')) t(feed))
SELECT feeds.feed, days.business_date, files.file_name, coalesce(files.rows, 0) AS rows, files.file_name IS NOT NULL AS present
FROM feeds CROSS JOIN days LEFT JOIN files ON files.feed = feeds.feed AND files.business_date = days.business_date
"""


WIDTH_TABLES = {
    "txn_feed": ["trans_id", "card_num", "oper_type", "oper_result", "terminal"],
    "terminal_feed": ["terminal_id", "terminal_type", "terminal_city", "terminal_address"],
    "blacklist_feed": ["passport_num"],
    "client_snap": ["client_id", "lastname", "firstname", "patronymic", "passport_num", "phone"],
    "account_snap": ["account_num", "client"],
    "card_snap": ["card_num", "account_num"],
}


def width_conformance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Feed values longer than their warehouse column, which would fail the load."""
    out = None
    base = folder.rstrip("/")
    for table, columns in WIDTH_TABLES.items():
        df = spark.read.parquet(f"{base}/{table}.parquet")
        # Rows are made for over-long values only.
        cells = F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"), F.char_length(c).alias("length"),
                     F.lit(COLUMN_WIDTHS[c]).alias("width"))
            for c in columns
        ])
        bad = df.select(F.explode(F.filter(cells, lambda cell: cell["length"] > cell["width"])).alias("cell")).select("cell.*")
        counted = bad.groupBy("column_name", "value", "length", "width").agg(F.count(F.lit(1)).alias("rows"))
        counted = counted.withColumn("table_name", F.lit(table))
        out = counted if out is None else out.unionByName(counted)
    return out.select(
        "table_name", "column_name", "value", F.col("length").cast("int"), F.col("width").cast("int"), "rows"
    )


def _width_sql() -> str:
    parts = []
    for table, columns in WIDTH_TABLES.items():
        for c in columns:
            w = COLUMN_WIDTHS[c]
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS value, length({c})::INTEGER AS length, "
                f"{w} AS width, count(*) AS rows FROM {table} WHERE length({c}) > {w} GROUP BY {c}"
            )
    return "\nUNION ALL\n".join(parts)


WIDTH_CONFORMANCE_CHECK_SQL = _width_sql()


def load_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Load every date into a warehouse and return the marks it recorded once its tables were written."""
    warehouse = Warehouse(spark, new_folder(spark, "marks"))
    warehouse.rebuild(folder, with_report=False)
    return warehouse.marks()


LOAD_MARKS_SQL = f"""
SELECT feed, TIMESTAMP '{START_MARK}' AS mark_dt
FROM (VALUES ('transactions'), ('terminals'), ('passport_blacklist'), ('clients'), ('accounts'), ('cards')) t(feed)
UNION ALL SELECT DISTINCT 'transactions', {_BUSINESS_DATE_SQL}::TIMESTAMP FROM txn_feed
UNION ALL SELECT DISTINCT 'terminals', {_BUSINESS_DATE_SQL}::TIMESTAMP FROM terminal_feed
UNION ALL SELECT DISTINCT 'passport_blacklist', {_BUSINESS_DATE_SQL}::TIMESTAMP FROM blacklist_feed
UNION ALL SELECT DISTINCT 'clients', extract_date::TIMESTAMP FROM client_snap
UNION ALL SELECT DISTINCT 'accounts', extract_date::TIMESTAMP FROM account_snap
UNION ALL SELECT DISTINCT 'cards', extract_date::TIMESTAMP FROM card_snap
"""

DEFAULT_TERMINAL_MARK = "2022-06-03"


def terminal_freshness_gate(spark: SparkSession, folder: str, mark: str = DEFAULT_TERMINAL_MARK) -> DataFrame:
    """Which terminal workbooks a run starting at load mark ``mark`` admits."""
    rows = Inputs(spark, folder).terminal_rows
    books = rows.groupBy("file_name", "business_date").agg(F.count(F.lit(1)).alias("rows"))
    # One row per workbook; the admitted dates only grow, so a workbook is
    # admitted when it is after the mark and the first workbook of its date.
    w = Window.partitionBy("business_date").orderBy("file_name")
    first_of_date = F.row_number().over(w) == 1
    admitted = (F.col("business_date") > F.lit(mark).cast("date")) & first_of_date
    return books.select("file_name", "business_date", admitted.alias("admitted"), "rows")


TERMINAL_FRESHNESS_GATE_SQL = f"""
SELECT file_name, business_date,
       business_date > DATE '{DEFAULT_TERMINAL_MARK}'
         AND row_number() OVER (PARTITION BY business_date ORDER BY file_name) = 1 AS admitted,
       rows
FROM (SELECT file_name, {_BUSINESS_DATE_SQL} AS business_date, count(*) AS rows FROM terminal_feed GROUP BY file_name)
"""


def approx_distinct_cards_per_terminal_day(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct cards per terminal and day, counted exactly: most terminals see too few cards a day for a sketch."""
    facts = Inputs(spark, folder).facts.where(F.col("terminal").isNotNull())
    return facts.groupBy("terminal", F.to_date("trans_date").alias("day")).agg(
        F.count_distinct("card_num").cast("double").alias("cards_est")
    )


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of amounts per operation type (rank error 0.1%)."""
    facts = Inputs(spark, folder).facts.where(F.col("amt").isNotNull())
    q = F.percentile_approx(F.col("amt").cast("double"), [0.5, 0.9, 0.99], 1000)
    agg = facts.groupBy("oper_type").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(
        "oper_type",
        "n",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def card_activity_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per card and calendar day of the transaction: how busy the card was.

    Transactions, rejected ones, distinct terminals, the amount total and the
    first and last time.  Shows which cards burst into activity (what the
    sequence rules chase) and which cards carry so many rows that per-card work
    has to be split.  Distinct terminals are counted in two aggregation steps,
    each with a partial step, so even the busiest card-day needs no single task
    to see all its rows at once.
    """
    facts = Inputs(spark, folder).facts
    return facts.groupBy("card_num", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("oper_result") == "REJECT").alias("rejects"),
        F.count_distinct("terminal").alias("terminals"),
        F.sum("amt").alias("amount"),
        F.min("trans_date").alias("first_time"),
        F.max("trans_date").alias("last_time"),
    )


CARD_ACTIVITY_DAILY_SQL = f"""
SELECT card_num, trans_date::DATE AS day, count(*) AS transactions,
       sum(CASE WHEN oper_result = 'REJECT' THEN 1 ELSE 0 END) AS rejects,
       count(DISTINCT terminal) AS terminals, sum(amt) AS amount,
       min(trans_date) AS first_time, max(trans_date) AS last_time
FROM ({_FACTS_SQL})
GROUP BY card_num, trans_date::DATE
"""


def blacklist_delistings(spark: SparkSession, folder: str) -> DataFrame:
    """Passports a workbook dropped although the previous workbook listed them."""
    rows = Inputs(spark, folder).blacklist_rows
    listed = rows.select("passport_num", "business_date").distinct()
    books = rows.select("business_date").distinct()
    # One row per workbook date: bounded by the calendar.
    w = Window.orderBy("business_date")
    following = books.withColumn("dropped_on", F.lead("business_date").over(w)).where(F.col("dropped_on").isNotNull())
    candidates = listed.join(F.broadcast(following), "business_date")
    still = listed.select("passport_num", F.col("business_date").alias("dropped_on"))
    dropped = candidates.join(still, ["passport_num", "dropped_on"], "left_anti")
    return dropped.select("passport_num", "dropped_on", F.col("business_date").alias("last_listed"))


BLACKLIST_DELISTINGS_SQL = f"""
WITH b AS (SELECT DISTINCT passport_num, {_BUSINESS_DATE_SQL} AS d FROM blacklist_feed),
books AS (SELECT d, lead(d) OVER (ORDER BY d) AS nd FROM (SELECT DISTINCT d FROM b))
SELECT b.passport_num, books.nd AS dropped_on, b.d AS last_listed
FROM b JOIN books ON b.d = books.d
WHERE books.nd IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM b b2 WHERE b2.passport_num = b.passport_num AND b2.d = books.nd)
"""


UNSTAMPED_TABLES = {
    "clients": ("client_extracts", "client_id", ["lastname", "firstname", "patronymic", "date_of_birth",
                                                 "passport_num", "passport_valid_to", "phone"]),
    "accounts": ("account_extracts", "account_num", ["valid_to", "client"]),
    "cards": ("card_extracts", "card_num", ["account_num"]),
}


def unstamped_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute changes between consecutive extracts that carry no new update stamp."""
    inputs = Inputs(spark, folder)
    out = None
    for table, (attr, key, attributes) in UNSTAMPED_TABLES.items():
        snaps = getattr(inputs, attr)
        dates = snaps.select("extract_date").distinct()
        # One row per extract date: bounded by the calendar.
        prev_date = dates.withColumn("prev_date", F.lag("extract_date").over(Window.orderBy("extract_date")))
        cur = snaps.join(F.broadcast(prev_date), "extract_date")
        prev = snaps.select(
            F.col(key).alias("_pk"),
            F.col("extract_date").alias("_pd"),
            F.col("update_dt").alias("_pu"),
            *[F.col(a).alias(f"_p_{a}") for a in attributes],
        )
        pair = cur.join(prev, (F.col(key) == F.col("_pk")) & (F.col("prev_date") == F.col("_pd")), "inner")
        changed = F.filter(
            F.array(*[F.when(~F.col(a).eqNullSafe(F.col(f"_p_{a}")), F.lit(a)) for a in attributes]),
            lambda x: x.isNotNull(),
        )
        pair = pair.select(
            F.lit(table).alias("table_name"),
            F.col(key).alias("key_value"),
            "extract_date",
            changed.alias("changed"),
            F.col("update_dt").eqNullSafe(F.col("_pu")).alias("_same_stamp"),
        ).where(F.col("_same_stamp") & (F.size("changed") > 0))
        pair = pair.drop("_same_stamp")
        out = pair if out is None else out.unionByName(pair)
    return out
