"""Writes small feed folders, row by row, for tests of single cases. All rows are made up."""

import datetime as dt

TABLES = {
    "txn_feed": "trans_id string, transaction_date string, amount string, card_num string, oper_type string,"
    " oper_result string, terminal string, file_name string",
    "terminal_feed": "terminal_id string, terminal_type string, terminal_city string, terminal_address string, file_name string",
    "blacklist_feed": "passport_num string, entry_date date, file_name string",
    "client_snap": "client_id string, lastname string, firstname string, patronymic string, date_of_birth date,"
    " passport_num string, passport_valid_to date, phone string, create_dt timestamp_ntz, update_dt timestamp_ntz, extract_date date",
    "account_snap": "account_num string, valid_to date, client string, create_dt timestamp_ntz, update_dt timestamp_ntz,"
    " extract_date date",
    "card_snap": "card_num string, account_num string, create_dt timestamp_ntz, update_dt timestamp_ntz, extract_date date",
}
CREATED = dt.datetime(2020, 1, 1)


def day(n):
    return dt.date(2022, 6, n)


def file_name(kind, n):
    return f"{kind}_{n:02d}062022.{'txt' if kind == 'transactions' else 'xlsx'}"


def client(n, passport="1111 000001", valid_to=None, phone="+1", updated=None):
    return ("c1", "L", "F", "P", None, passport, valid_to, phone, CREATED, updated, day(n))


def account(n, valid_to=None, updated=None):
    return ("a1", valid_to, "c1", CREATED, updated, day(n))


def card(n, account_num="a1", updated=None):
    return ("k1", account_num, CREATED, updated, day(n))


def payment(n, trans_id, time, amount="1,00", terminal="t1"):
    return (trans_id, time, amount, "k1", "PAYMENT", "SUCCESS", terminal, file_name("transactions", n))


def terminal(n, city="A"):
    return ("t1", "POS", city, "street", file_name("terminals", n))


def write_feeds(spark, folder, **rows):
    """One table per feed below ``folder``; feeds without rows are empty tables."""
    for table, schema in TABLES.items():
        spark.createDataFrame(rows.get(table, []), schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)
