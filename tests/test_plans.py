"""Physical plans: no Python UDFs, no Cartesian products, pushdown, shuffle counts."""

from __future__ import annotations

import re

import pytest

from tieout.operators import dedupe, quality
from tieout.plans import jobs
from tieout.plans.marts import Reconciled, quality_models
from tieout.sources.feeds import load_feeds, read_feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [jobs.reconciliation, jobs.recon_export, jobs.quality_report,
                                 jobs.export_order, jobs.cycle_kpis, jobs.id_high_water])
def test_no_python_udf_and_no_cartesian(spark, sf_small, job):
    text = plan_text(job(spark, sf_small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_drill_down_filter_reaches_the_scan(spark, sf_small):
    text = plan_text(jobs.account_verdict(spark, sf_small, "ACCT-0000000001", "B0012"))
    pushed = [line.split("PushedFilters: ")[1] for line in text.splitlines() if "PushedFilters: " in line]
    assert pushed
    for filters in pushed:
        assert "EqualTo(account_id,ACCT-0000000001)" in filters and "EqualTo(batch_id,B0012)" in filters


def test_zero_out_shuffles_the_ledgers_once(spark, sf_small):
    df = jobs.zero_out_dedupe(spark, sf_small)
    text = plan_text(df)
    ledger_exchanges = [line for line in text.splitlines()
                        if "Exchange hashpartitioning(check_name" in line]
    assert len(ledger_exchanges) <= 2  # the stacked ledgers, and the small resolved targets


def test_zero_out_needs_no_join_for_its_targets(spark, sf_small):
    text = plan_text(jobs.zero_out_dedupe(spark, sf_small))
    assert "Window" in text and "Join" not in text


def test_rules_do_not_filter_an_array_for_each_row(spark, sf_small):
    text = plan_text(quality.stack_violations(quality_models(Reconciled.from_feeds(load_feeds(spark, sf_small)))))
    assert "inline(" in text and "lambda" not in text


def test_more_ledger_rows_make_more_tasks(spark, sf_small, monkeypatch):
    monkeypatch.setattr(dedupe, "TASK_ROWS", 100)
    text = plan_text(jobs.charges_zeroed(spark, sf_small))
    tasks = [int(n) for n in re.findall(r"hashpartitioning\(check_name[^)]*, (\d+)\), REPARTITION_BY_NUM", text)]
    assert tasks and min(tasks) >= read_feed(spark, sf_small, "utility_charges").count() / 100
