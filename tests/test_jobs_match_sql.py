"""Jobs equal their independent DuckDB statements on the small feeds; the zero-out and the
verdict, which reports build on, equal a plain Python version."""

from __future__ import annotations

import tempfile
from collections import Counter

import pytest

from tests import plain
from tests.compare import assert_same, duck
from tieout.plans import jobs
from tieout.plans import jobs_sql as sql
from tieout.plans.marts import Reconciled
from tieout.sources.feeds import load_feeds

ORDERED = [
    (jobs.match_rate_trend, sql.MATCH_RATE_TREND),
    (jobs.cycle_roster, sql.CYCLE_ROSTER),
    (jobs.export_order, sql.EXPORT_ORDER),
    (jobs.quality_report, sql.QUALITY_REPORT),
]


def with_results(spark, folder: str, scratch: str):
    """The feeds of ``folder`` and what the jobs that reports build on return for them."""
    con, r = duck(folder), Reconciled.from_feeds(load_feeds(spark, folder)).materialized(scratch)
    for name, df in (("zeroed", r.zeroed), ("rollup", r.rollup), ("reconciliation", r.verdict), ("recon_export", r.export)):
        df.write.parquet(f"{scratch}/tables/{name}")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{scratch}/tables/{name}/*.parquet')")
    return con


@pytest.fixture(scope="module")
def con(spark, sf_small):
    return with_results(spark, sf_small, tempfile.mkdtemp(prefix="tieout-run-"))


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_zero_out_and_verdict_match_plain_python(spark, folder, request):
    folder = request.getfixturevalue(folder)
    tables, r = plain.load(folder), Reconciled.from_feeds(load_feeds(spark, folder))
    several, cents = plain.ambiguous(tables), lambda x: None if x is None else int(x * 100)
    want = Counter((x["check"], x["id"], *x["key"], x["amount"], x["duplicate"], x["zeroed"]) for x in plain.zeroed(tables) if x["key"] not in several)
    rows = [x for x in jobs.zero_out_dedupe(spark, folder).collect() if (x["account_id"], x["batch_id"]) not in several]
    assert Counter((*x[:4], cents(x["original_amount"]), x["is_duplicate"], x["is_zeroed"]) for x in rows) == want
    assert all(x["adjusted_amount"] == (0 if x["is_zeroed"] else x["original_amount"]) for x in rows)
    verdicts = {k: v for k, v in plain.verdicts(tables).items() if k not in several}
    got = {(x["account_id"], x["batch_id"]): x for x in r.verdict.collect() if (x["account_id"], x["batch_id"]) not in several}
    assert set(got) == set(verdicts)
    for k, v in verdicts.items():
        assert (got[k]["status"], got[k]["total_zeroed_rows"], cents(got[k]["computed_rc_difference"])) == (v["status"], sum(v["zeroed"].values()), v["computed"])
        for check, flag in v["flags"].items():
            assert got[k][f"{check}_check_passed"] == flag
            assert check == "rc" or cents(got[k][f"{check}_residual"]) == v["gaps"][check]


@pytest.mark.parametrize("job,statement", ORDERED, ids=[j.__name__ for j, _ in ORDERED])
def test_ordered_job_matches_sql(spark, sf_small, con, job, statement):
    assert_same(job(spark, sf_small), con, statement, ordered=True)


def test_account_detail_matches_sql(spark, sf_small, con):
    # Repeated rows share every column, so their positions may swap; compare
    # the rows without position, then the positions per source.
    got = jobs.account_detail(spark, sf_small)
    assert_same(got.drop("position"), con, f"SELECT * EXCLUDE (position) FROM ({sql.ACCOUNT_DETAIL})")
    assert_same(got.select("source", "position"), con, f"SELECT source, position FROM ({sql.ACCOUNT_DETAIL})")


ODD_CASES = [
    (jobs.unreconciled_keys, sql.UNRECONCILED_KEYS),
    (jobs.group_excess, sql.GROUP_EXCESS),
    (jobs.stack_violations, sql.STACK_VIOLATIONS),
]


@pytest.fixture(scope="module")
def odd_con(spark, sf_odd):
    return with_results(spark, sf_odd, tempfile.mkdtemp(prefix="tieout-run-"))


@pytest.mark.parametrize("job,statement", ODD_CASES, ids=[j.__name__ for j, _ in ODD_CASES])
def test_job_matches_sql_on_odd_rows(spark, sf_odd, odd_con, job, statement):
    # The odd copy carries NULL keys and amounts, repeated rows and repeated summary keys.
    assert_same(job(spark, sf_odd), odd_con, statement)
