"""A load judges its new facts from the few others near them. All rows are made up."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cardlake.operators.fraud import near_new_facts, sequence_first_hits
from tests.compare import assert_same_rows
from tests.small_feeds import day

FACTS = (
    "trans_id string, card_num string, trans_date timestamp_ntz, oper_type string, amt decimal(18,2), oper_result string,"
    " terminal string, load_date date, city string"
)


def _facts(spark):
    """Facts of five days, a few of them loaded late, on busy cards, quiet ones and without a card."""
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        happened = dt.datetime(2022, 6, 1) + dt.timedelta(seconds=rng.randrange(5 * 86400))
        late = rng.choice([0] * 60 + [1, 2])
        card = rng.choice(["k1", "k2", None, f"q{rng.randrange(200)}"])
        result = rng.choice(["REJECT", "REJECT", "REJECT", "SUCCESS"])
        loaded = happened.date() + dt.timedelta(days=late)
        rows.append((f"{i:05d}", card, happened, "PAYMENT", Decimal(rng.randrange(99)), result, "t1", loaded, rng.choice("AB")))
    return spark.createDataFrame(rows, FACTS)


def test_facts_near_new_ones_are_enough_to_judge_them(spark):
    facts = _facts(spark).where(F.col("load_date") <= F.lit(day(4))).cache()
    new = facts.where(F.col("load_date") == F.lit(day(4)))
    near = near_new_facts(facts, new, day(4)).cache()
    assert near.count() == near.select("trans_id").distinct().count()
    assert near.count() < facts.count() / 2
    want = sequence_first_hits(facts, only_date=day(4)).collect()
    assert {r["trans_id"] for r in want} - {r["trans_id"] for r in new.where(F.to_date("trans_date") == F.lit(day(4))).collect()}
    assert_same_rows(sequence_first_hits(near, only_date=day(4)).collect(), want, "hits")
