"""Fraud rules, the fraud report and the evidence behind each hit.

The report holds one row per (event_type, trans_id) with the business date on
which the hit was first found.  ``fraud_report`` derives it in one pass over
all loaded dates (see ``operators.fraud.sequence_first_hits``); the daily
pipeline in ``plans.warehouse`` appends the same rows one date at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import seconds_between
from cardlake.operators import fraud
from cardlake.operators.asof import all_versions, city_at, owner_at, version_at
from cardlake.plans.inputs import Inputs
from cardlake.plans.tables import store_report
from cardlake.plans.workspace import new_folder

DEFAULT_REPORT_DATE = "2022-06-05"


def _owned_lines(inputs: Inputs) -> DataFrame:
    return fraud.lines_with_owner(inputs.typed, inputs.owners)


def _facts_city(inputs: Inputs) -> DataFrame:
    return fraud.facts_with_city(inputs.facts, inputs.terminals)


def fraud_bad_passport(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1: transactions made with an expired or blacklisted passport."""
    inputs = Inputs(spark, folder)
    return fraud.bad_passport(_owned_lines(inputs), inputs.blacklist)


def fraud_bad_passport_entry_dated(spark: SparkSession, folder: str) -> DataFrame:
    """Type 1, counting a blacklist entry only from its entry date onward."""
    inputs = Inputs(spark, folder)
    return fraud.bad_passport(_owned_lines(inputs), inputs.blacklist, respect_entry_dt=True)


def fraud_expired_account(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2: transactions on an account whose contract has ended."""
    return fraud.expired_account(_owned_lines(Inputs(spark, folder)))


def fraud_expiry_through_day(spark: SparkSession, folder: str) -> DataFrame:
    """Types 1 and 2 with documents valid through their whole last day."""
    inputs = Inputs(spark, folder)
    owned = _owned_lines(inputs)
    return fraud.line_hits(owned, inputs.blacklist, ("1", "2"), through_day=True)


def fraud_city_hop(spark: SparkSession, folder: str) -> DataFrame:
    """Type 3 over all facts: a city change within an hour, judged on both neighbours."""
    inputs = Inputs(spark, folder)
    return fraud.city_hop(_facts_city(inputs), inputs.owners, match="span")


def fraud_city_hop_previous(spark: SparkSession, folder: str) -> DataFrame:
    """Type 3 variant: a different city from the previous transaction at most an hour earlier."""
    inputs = Inputs(spark, folder)
    return fraud.city_hop(_facts_city(inputs), inputs.owners, match="previous")


def fraud_amount_probing(spark: SparkSession, folder: str) -> DataFrame:
    """Type 4 over all facts: three falling rejected attempts, then a success, within 20 minutes."""
    inputs = Inputs(spark, folder)
    return fraud.amount_probing(inputs.facts, inputs.owners)


def report_from(inputs: Inputs) -> DataFrame:
    # The typed lines feed both the line rules and the facts, and the owner
    # timeline both owner lookups: keep one copy of each.  Each date's hits see
    # the owners as known after that date's load; later extracts change none.
    inputs.materialize("typed", "dated_owners")
    owned = fraud.lines_with_owner(inputs.typed, inputs.dated_owners, as_of="business_date")
    return fraud.report_rows(owned, inputs.blacklist, inputs.judged, inputs.dated_owners)


def stored_report(inputs: Inputs) -> DataFrame:
    """The fraud report, stored; what it computes once stays with ``inputs`` for further use."""
    return store_report(report_from(inputs), new_folder(inputs.spark, "report"))


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Store the fraud report, by the date whose load appended each row, and return it."""
    return stored_report(Inputs(spark, folder))


def fraud_report_for_date(spark: SparkSession, folder: str, report_date: str = DEFAULT_REPORT_DATE) -> DataFrame:
    """The report rows appended for one business date, from the feeds up to that date."""
    inputs = Inputs(spark, folder, through=report_date)
    return report_from(inputs).where(F.col("report_dt") == F.lit(report_date).cast("date"))


def fraud_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows per report date and fraud type."""
    report = fraud_report(spark, folder)
    return report.groupBy("report_dt", "event_type").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("passport").alias("passports"),
        F.sum(F.col("passport").isNull().cast("long")).alias("unknown_owner"),
    )


def client_fraud_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per passport: how often and how it appears in the fraud report."""
    report = fraud_report(spark, folder).where(F.col("passport").isNotNull())
    latest = F.max(F.struct("event_dt", "trans_id", "fio", "phone"))
    agg = report.groupBy("passport").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sort_array(F.collect_set("event_type")).alias("types"),
        F.min("event_dt").alias("first_event"),
        F.max("event_dt").alias("last_event"),
        latest.alias("_latest"),
    )
    return agg.select(
        "passport", "hits", "types", "first_event", "last_event", F.col("_latest.fio").alias("fio"),
        F.col("_latest.phone").alias("phone"),
    )


def transaction_owner_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with its card owner and terminal city as they stood at its time."""
    inputs = Inputs(spark, folder)
    owned = owner_at(inputs.facts, inputs.owners)
    with_city = city_at(owned, inputs.terminals)
    return with_city.select(
        "trans_id",
        "trans_date",
        "card_num",
        "account_num",
        "client_id",
        "passport_num",
        "fio",
        "phone",
        F.col("city").alias("terminal_city"),
    )


def fact_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load date: new facts, NULL amounts, unknown cards and terminals, late and rejected rows."""
    inputs = Inputs(spark, folder)
    facts = city_at(inputs.facts, inputs.terminals)
    facts = version_at(facts, inputs.cards, "card_num", "card_num", "trans_date", {}, found="card_found")
    return facts.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("facts"),
        F.sum(F.col("amt").isNull().cast("long")).alias("null_amounts"),
        F.sum((~F.col("card_found")).cast("long")).alias("unknown_cards"),
        F.sum((~F.col("terminal_found")).cast("long")).alias("unknown_terminals"),
        F.sum((F.to_date("trans_date") < F.col("load_date")).cast("long")).alias("late"),
        F.count_if(F.col("oper_result") == fraud.REJECT).alias("rejects"),
    )


def owner_lookup_all_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact joined to every version of its card, account and client, ignoring validity."""
    inputs = Inputs(spark, folder)
    facts = inputs.facts.select("trans_id", "card_num")
    x = all_versions(facts, inputs.cards, "card_num", "card_num", {"effective_from": "card_from", "account_num": "_acc"})
    x = all_versions(
        x, inputs.accounts, "_acc", "account_num",
        {"effective_from": "account_from", "client": "_client", "valid_to": "valid_to"},
    )
    x = all_versions(
        x, inputs.clients, "_client", "client_id",
        {"effective_from": "client_from", "passport_num": "passport_num", "passport_valid_to": "passport_valid_to"},
    )
    return x.select("trans_id", "card_from", "account_from", "client_from", "passport_num", "passport_valid_to", "valid_to")


def card_neighbour_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with the city and time of the card's previous and next facts."""
    seq = fraud.city_hop_candidates(_facts_city(Inputs(spark, folder)))
    return seq.select(
        "trans_id",
        "card_num",
        "trans_date",
        "city",
        F.col("prev_1.city").alias("prev_city"),
        F.col("prev_1.trans_date").alias("prev_time"),
        F.col("next_1.city").alias("next_city"),
        F.col("next_1.trans_date").alias("next_time"),
    )


def card_lookback_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each fact with the time, result and amount of the card's three previous facts."""
    seq = fraud.probing_candidates(Inputs(spark, folder).facts)
    cols = ["trans_id", "card_num", "trans_date", "amt", "oper_result"]
    for k in (1, 2, 3):
        cols += [
            F.col(f"prev_{k}.trans_date").alias(f"time_{k}"),
            F.col(f"prev_{k}.oper_result").alias(f"result_{k}"),
            F.col(f"prev_{k}.amt").alias(f"amt_{k}"),
        ]
    return seq.select(*cols)


def amount_probing_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence for each type 4 hit: the rejected attempts, the amounts and the duration."""
    seq = fraud.probing_candidates(Inputs(spark, folder).facts)
    hits = seq.where(fraud.amount_probing_flag())
    return hits.select(
        "trans_id",
        "card_num",
        F.array("prev_3.trans_id", "prev_2.trans_id", "prev_1.trans_id").alias("reject_ids"),
        F.array("prev_3.amt", "prev_2.amt", "prev_1.amt", "amt").alias("amounts"),
        F.col("prev_3.trans_date").alias("started"),
        seconds_between("prev_3.trans_date", "trans_date").alias("seconds"),
    )


def city_hop_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Evidence for each type 3 hit: the neighbouring cities and the span between them."""
    seq = fraud.city_hop_candidates(_facts_city(Inputs(spark, folder)))
    hits = seq.where(fraud.city_hop_flag("span"))
    return hits.select(
        "trans_id",
        "card_num",
        "city",
        F.col("prev_1.city").alias("prev_city"),
        F.col("next_1.city").alias("next_city"),
        seconds_between("prev_1.trans_date", "next_1.trans_date").alias("span_seconds"),
    )
