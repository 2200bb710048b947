"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import duckdb
import pytest

from cardlake.plans import dimensions, ingest
from tests.compare import assert_same_rows

TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "client_snap", "account_snap", "card_snap", "terminal_region_feed"]
CASES = {
    "txn_staging": (ingest.txn_staging, ingest.TXN_STAGING_SQL),
    "txn_quarantine": (ingest.txn_quarantine, ingest.TXN_QUARANTINE_SQL),
    "transaction_fact_load": (ingest.transaction_fact_load, ingest.TRANSACTION_FACT_LOAD_SQL),
    "blacklist_fact_load": (ingest.blacklist_fact_load, ingest.BLACKLIST_FACT_LOAD_SQL),
    "late_arrivals": (ingest.late_arrivals, ingest.LATE_ARRIVALS_SQL),
    "resent_transactions": (ingest.resent_transactions, ingest.RESENT_TRANSACTIONS_SQL),
    "repeated_lines": (ingest.repeated_lines, ingest.REPEATED_LINES_SQL),
    "feed_file_inventory": (ingest.feed_file_inventory, ingest.FEED_FILE_INVENTORY_SQL),
    "width_conformance_check": (ingest.width_conformance_check, ingest.WIDTH_CONFORMANCE_CHECK_SQL),
    "load_marks": (ingest.load_marks, ingest.LOAD_MARKS_SQL),
    "terminal_freshness_gate": (ingest.terminal_freshness_gate, ingest.TERMINAL_FRESHNESS_GATE_SQL),
    "blacklist_delistings": (ingest.blacklist_delistings, ingest.BLACKLIST_DELISTINGS_SQL),
    "card_activity_daily": (ingest.card_activity_daily, ingest.CARD_ACTIVITY_DAILY_SQL),
    "terminal_city_conflicts": (dimensions.terminal_city_conflicts, dimensions.TERMINAL_CITY_CONFLICTS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("where", ["tiny", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, where, name):
    folder = request.getfixturevalue(where)
    query, sql = CASES[name]
    assert_same_rows(query(spark, folder).collect(), _duck(folder).sql(sql).fetchall(), name)
