"""Feed and warehouse schemas.

Every feed has one explicit schema, never inferred, so identifiers keep their
leading zeros and spaces.  Column order matters for the text and workbook
feeds, which are bound by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the transaction text files, in file order.
TXN_COLUMNS = [
    "trans_id",
    "transaction_date",
    "amount",
    "card_num",
    "oper_type",
    "oper_result",
    "terminal",
]
TXN_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in TXN_COLUMNS])

# Columns of the terminal workbook sheet ``terminals``, in sheet order.
TERMINAL_COLUMNS = ["terminal_id", "terminal_type", "terminal_city", "terminal_address"]
# Columns of the blacklist workbook sheet ``blacklist`` as the warehouse names them.
BLACKLIST_COLUMNS = ["passport_num", "entry_date"]

CLIENT_ATTRIBUTES = [
    "lastname",
    "firstname",
    "patronymic",
    "date_of_birth",
    "passport_num",
    "passport_valid_to",
    "phone",
]
ACCOUNT_ATTRIBUTES = ["valid_to", "client"]
CARD_ATTRIBUTES = ["account_num"]

CLIENT_COLUMNS = ["client_id", *CLIENT_ATTRIBUTES, "create_dt", "update_dt"]
ACCOUNT_COLUMNS = ["account_num", *ACCOUNT_ATTRIBUTES, "create_dt", "update_dt"]
CARD_COLUMNS = ["card_num", *CARD_ATTRIBUTES, "create_dt", "update_dt"]

# Columns of the fraud report, with the transaction id kept beside the six
# report columns so that a hit is recognised again by (event_type, trans_id).
REPORT_COLUMNS = [
    "trans_id",
    "event_dt",
    "passport",
    "fio",
    "phone",
    "event_type",
    "report_dt",
]

FACT_COLUMNS = [
    "trans_id",
    "card_num",
    "trans_date",
    "oper_type",
    "amt",
    "oper_result",
    "terminal",
    "load_date",
]

# Warehouse column widths in characters.  A value longer than its width would
# fail the load into the relational warehouse.
COLUMN_WIDTHS = {
    "trans_id": 60,
    "card_num": 19,
    "oper_type": 11,
    "oper_result": 10,
    "terminal": 6,
    "terminal_id": 6,
    "terminal_type": 3,
    "terminal_city": 25,
    "terminal_address": 60,
    "passport_num": 15,
    "account_num": 20,
    "client": 20,
    "client_id": 10,
    "lastname": 20,
    "firstname": 20,
    "patronymic": 20,
    "phone": 16,
}
