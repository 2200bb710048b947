"""Validation and typing of transaction lines.

A line is valid when it has a ``trans_id`` and its ``transaction_date`` parses
exactly.  Invalid lines are never dropped silently: they are stored with their
reason, and the load audit counts them.  A bad amount alone does not
invalidate a line; the amount becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import decimal_amount, event_time
from cardlake.schemas import TXN_COLUMNS

NULL_ID = "null_id"
BAD_TIME = "bad_time"


def with_validation(lines: DataFrame) -> DataFrame:
    """Add ``trans_date`` (parsed) and ``reason`` (NULL for a valid line)."""
    parsed = lines.withColumn("trans_date", event_time("transaction_date"))
    reason = (
        F.when(F.col("trans_id").isNull(), F.lit(NULL_ID))
        .when(F.col("trans_date").isNull(), F.lit(BAD_TIME))
    )
    return parsed.withColumn("reason", reason)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines typed for the warehouse, repeats kept.

    Keeps the raw ``transaction_date`` and ``amount`` text beside the typed
    values; the first-arrival rule of the fact load breaks ties on that text.
    """
    return typed(with_validation(lines))


def typed(checked: DataFrame) -> DataFrame:
    """The valid ones of lines that went through ``with_validation``, typed."""
    return checked.where(F.col("reason").isNull()).select(
        "trans_id",
        "trans_date",
        decimal_amount("amount").alias("amt"),
        "card_num",
        "oper_type",
        "oper_result",
        "terminal",
        "business_date",
        "file_name",
        "transaction_date",
        "amount",
    )
