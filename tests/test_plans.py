"""Plan shape: pruned scans, no cartesian products, no Python evaluation of rows."""

import contextlib
import io

import pytest

from cardlake.operators import facts
from cardlake.plans import dimensions, fraud, ingest
from cardlake.plans.inputs import Inputs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(ingest.blacklist_delistings(spark, tiny))
    assert "ReadSchema: struct<passport_num:string,file_name:string>" in plan


@pytest.mark.parametrize(
    "query",
    [fraud.fraud_report, fraud.fraud_city_hop, fraud.fraud_amount_probing, fraud.transaction_owner_enrichment,
     dimensions.client_history, dimensions.history_integrity_report, ingest.transaction_fact_load],
)
def test_no_cartesian_products_or_python_rows(spark, tiny, query):
    plan = _plan(query(spark, tiny))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert node not in plan, node


def test_repeated_lines_are_dealt_out_before_they_are_gathered(spark, tiny):
    plan = _plan(ingest.repeated_lines(spark, tiny))
    tree = plan[: plan.index("\n(1) ")]  # the scan comes last
    assert tree.rindex("Exchange") > tree.rindex("HashAggregate")


def test_facts_are_dealt_out_before_they_are_sorted(spark, tiny):
    plan = _plan(facts.first_arrival_facts(Inputs(spark, tiny).typed))
    tree = plan[: plan.index("\n(1) ")]  # the scan comes last
    assert tree.rindex("Exchange") > tree.rindex("SortAggregate")
