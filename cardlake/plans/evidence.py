"""What lies behind reported fraud, and what later data says about it.

These queries start from the few rows in question (hits, listed passports,
cards with fraud) and look up only what concerns them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import seconds_between
from cardlake.operators import fraud
from cardlake.operators.asof import expired, owner_at
from cardlake.plans.fraud import stored_report
from cardlake.plans.inputs import Inputs
from cardlake.schemas import REPORT_COLUMNS

#: Transactions this close to a card's first fraud belong to it and expose nothing.
EXPOSURE_GAP_SECONDS = 3600


def blacklist_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Past transactions of passports that were blacklisted only after the transaction was loaded.

    Goes from the listed passports to the cards and times that they covered, and
    from there to the facts, so no other fact needs its owner.
    """
    inputs = Inputs(spark, folder)
    listed = inputs.blacklist.select("passport_num", F.col("load_date").alias("listed_dt"))
    covered = inputs.owners.join(listed, "passport_num").select(
        F.col("card_num").alias("_card"), "seg_from", "seg_to", "passport_num", "fio", "phone", "listed_dt"
    )
    facts = inputs.facts.select("trans_id", "card_num", "trans_date", "load_date")
    held = (F.col("card_num") == F.col("_card")) & F.col("trans_date").between(F.col("seg_from"), F.col("seg_to"))
    found = facts.join(covered, held & (F.col("listed_dt") > F.col("load_date")))
    # Reported all the same: the passport had expired, or the transaction was sent again after the listing.
    lines = inputs.typed.join(found.select("trans_id"), "trans_id", "left_semi")
    reported = fraud.line_hits(fraud.lines_with_owner(lines, inputs.dated_owners, as_of="business_date"), inputs.blacklist, ("1",))
    return found.join(reported, "trans_id", "left_anti").select(
        "trans_id", F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), "fio", "phone",
        F.col("load_date").alias("loaded_dt"), "listed_dt",
    )


def document_hit_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Why each type 1 and 2 report row was reported: the documents as known on that date."""
    inputs = Inputs(spark, folder)
    owned = fraud.lines_with_owner(inputs.typed, inputs.dated_owners, as_of="business_date")
    hits = fraud.line_hits(owned, inputs.blacklist, evidence=True)
    is_passport = F.col("event_type") == "1"
    valid_to = F.when(is_passport, F.col("passport_valid_to")).otherwise(F.col("valid_to"))
    has_ended = expired(valid_to, "event_dt")
    reasons = F.array(
        F.when(is_passport & has_ended, "expired_passport"),
        F.when(is_passport & F.col("listed_dt").isNotNull(), "blacklisted"),
        F.when(~is_passport & has_ended, "ended_contract"),
    )
    return hits.select(
        "event_type", "trans_id", "event_dt", "report_dt", "account_num", F.array_compact(reasons).alias("reasons"),
        valid_to.alias("valid_to"), F.when(is_passport, F.col("listed_dt")).alias("listed_dt"),
        F.when(is_passport, F.col("entry_dt")).alias("entry_dt"),
    )


def terminal_fraud_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: transactions, how many are reported, their amount and their share."""
    inputs = Inputs(spark, folder).materialize("typed", "facts")
    flagged = stored_report(inputs).select("trans_id").distinct().withColumn("_flagged", F.lit(True))
    facts = inputs.facts.join(flagged, "trans_id", "left")
    amount = F.when(F.col("_flagged") & (F.col("oper_result") == fraud.SUCCESS), F.col("amt"))
    rates = facts.groupBy("terminal").agg(
        F.count("*").alias("transactions"),
        F.count("_flagged").alias("flagged"),
        F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(28,2)").alias("flagged_amount"),
    )
    return rates.withColumn("rate", F.col("flagged") / F.col("transactions"))


def compromise_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per terminal: how many cards used it, and how many of them before fraud on them began elsewhere.

    Card fraud means hits of types 3 and 4; the other types concern the client's documents.
    """
    inputs = Inputs(spark, folder).materialize("typed", "facts")
    facts = inputs.facts.select("trans_id", "card_num", "trans_date", "terminal")
    hits = stored_report(inputs).where(F.col("event_type").isin("3", "4")).select("trans_id").distinct()
    begins = facts.join(hits, "trans_id").where("card_num is not null").groupBy("card_num").agg(F.min("trans_date").alias("begins"))
    exposed = F.when(seconds_between("trans_date", "begins") > EXPOSURE_GAP_SECONDS, F.col("trans_date"))
    # One row per terminal and card first, so that no terminal's cards are gathered to be counted.
    visits = facts.where("terminal is not null").join(begins, "card_num", "left").groupBy("terminal", "card_num").agg(
        F.min(exposed).alias("exposed_from"), F.max(exposed).alias("exposed_to")
    )
    points = visits.groupBy("terminal").agg(
        F.count("card_num").alias("cards"), F.count("exposed_from").alias("victims"),
        F.min("exposed_from").alias("exposed_from"), F.max("exposed_to").alias("exposed_to"),
    )
    share = F.when(F.col("cards") > 0, F.col("victims") / F.col("cards"))
    return points.select("terminal", "cards", "victims", share.alias("share"), "exposed_from", "exposed_to")


def fraud_report_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that all data loaded by now refutes, or ties to another passport."""
    inputs = Inputs(spark, folder).materialize("typed", "facts", "owners")
    report = stored_report(inputs)
    facts = inputs.facts.join(report.select("trans_id").distinct(), "trans_id", "left_semi")
    owned = owner_at(facts, inputs.owners).select(
        "trans_id", "trans_date", "valid_to", "passport_valid_to", F.col("passport_num").alias("passport_now")
    )
    listed = inputs.blacklist.select(F.col("passport_num").alias("passport_now"), F.lit(True).alias("_listed"))
    sequences = fraud.sequence_hits(inputs.judged).withColumn("_sequence", F.lit(True))
    judged = report.join(owned, "trans_id", "left").join(listed, "passport_now", "left").join(sequences, ["event_type", "trans_id"], "left")
    holds = (
        F.when(F.col("event_type") == "1", expired("passport_valid_to", "trans_date") | F.col("_listed").isNotNull())
        .when(F.col("event_type") == "2", expired("valid_to", "trans_date"))
        .otherwise(F.col("_sequence").isNotNull())
    )
    finding = F.when(~holds, "refuted").when(~F.col("passport").eqNullSafe(F.col("passport_now")), "other_passport")
    return judged.withColumn("finding", finding).where("finding is not null").select(
        "event_type", *[c for c in REPORT_COLUMNS if c != "event_type"], "finding", "passport_now"
    )
