"""Insert-only fact loads: each key is stored once and the first arrival wins.

Both loads are a single aggregation on the key after one shuffle, followed, in
the incremental case, by an anti-join against the stored keys.  Neither ever
updates or removes a stored row, so replaying a batch changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import nulls_last_key
from cardlake.schemas import FACT_COLUMNS

#: Ranges of ids that a batch is looked up by, at most.
MOST_RANGES = 64


def first_arrival_facts(typed_lines: DataFrame) -> DataFrame:
    """One fact per ``trans_id``: the line from the earliest business date.

    Among that date's lines the smallest ``transaction_date``, then ``amount``,
    ``card_num``, ``oper_type``, ``oper_result`` and ``terminal`` as text with
    NULLs last wins, so the choice is deterministic whatever the file order.
    ``typed_lines`` is the output of ``staging.typed_lines``.
    """
    order_key = F.struct(
        "business_date",
        "transaction_date",
        *nulls_last_key("amount", "card_num", "oper_type", "oper_result", "terminal"),
    )
    # Ids are nearly unique: dealt out first, each task sorts only its share of them, not all of a large file part.
    best = typed_lines.repartition("trans_id").groupBy("trans_id").agg(
        F.min(F.struct(order_key.alias("k"), "trans_date", "amt")).alias("best")
    )
    return best.select(
        "trans_id",
        "best.k.card_num",
        "best.trans_date",
        "best.k.oper_type",
        "best.amt",
        "best.k.oper_result",
        "best.k.terminal",
        F.col("best.k.business_date").alias("load_date"),
    )


def in_ranges_of(batch: DataFrame, key: str) -> Column:
    """Whether a text ``key`` lies where ``batch`` has keys: between the least and the greatest with the same first character.

    Values outside can't be among the batch's. The ranges are literals, so a
    Parquet scan skips the row groups and pages that hold none of them. The batch
    is read once for this. Keys with more than ``MOST_RANGES`` different first
    characters make a single range.
    """
    ends = F.min(key).alias("least"), F.max(key).alias("greatest")
    some = batch.where(F.col(key).isNotNull())
    ranges = some.groupBy(F.substring(key, 1, 1)).agg(*ends).limit(MOST_RANGES + 1).collect()
    if len(ranges) > MOST_RANGES:
        ranges = some.agg(*ends).select(F.lit(None), "least", "greatest").collect()
    return reduce(Column.__or__, [F.col(key).between(r["least"], r["greatest"]) for r in ranges], F.lit(False))


def new_facts(typed_batch: DataFrame, stored_facts: DataFrame | None) -> DataFrame:
    """Facts of a batch whose ``trans_id`` is not stored yet (append-only load).

    Of the stored ids only those in the ranges of the batch's are read.
    """
    batch = first_arrival_facts(typed_batch)
    if stored_facts is None:
        return batch
    stored_ids = stored_facts.select("trans_id").where(in_ranges_of(typed_batch, "trans_id"))
    return batch.join(stored_ids, "trans_id", "left_anti").select(*FACT_COLUMNS)


def first_listings(blacklist_rows: DataFrame) -> DataFrame:
    """One row per passport: the entry of the earliest workbook that lists it.

    ``entry_dt`` is the earliest non-NULL entry date in that workbook (NULL only
    if all its entries for the passport are NULL); ``load_date`` is the
    workbook's business date.  Later workbooks never change the row.
    """
    key = F.struct("business_date", *nulls_last_key("entry_date"))
    best = blacklist_rows.where(F.col("passport_num").isNotNull()).groupBy("passport_num").agg(
        F.min(key).alias("best")
    )
    return best.select(
        "passport_num",
        F.col("best.entry_date").alias("entry_dt"),
        F.col("best.business_date").alias("load_date"),
    )


def new_listings(batch_rows: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Passports of a workbook batch that are not stored yet."""
    batch = first_listings(batch_rows)
    if stored is None:
        return batch
    return batch.join(stored.select("passport_num"), "passport_num", "left_anti")
