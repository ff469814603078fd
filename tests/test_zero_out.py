"""The zero-out rule: worked cases, a brute-force comparison, and equality of
the window route and the distributed-scan route used for large groups."""

from __future__ import annotations

import random
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import Case, build, ledger_frame, money
from tieout.config import CHARGE
from tieout.operators.dedupe import zero_out
from tieout.operators.reconcile import group_excess

# (amounts in id order, target, zeroed positions (1-based), duplicate positions)
CASES = {
    "basic_repair": ([341.50, 467.99, 341.50], 809.49, [3], [3]),
    "legitimate_repeat": ([50, 50], 100, [], [2]),
    "duplicated_credit": ([-20, 5, -20], -15, [3], [3]),
    "blocking": ([100, 100, 30, 30], 230, [], [2, 4]),
    "second_occurrences_first": ([10, 10, 10, 25, 25], 45, [2, 5], [2, 3, 5]),
    "partial_repair": ([40, 40, 15], 45, [2], [2]),
    "never_overshoots": ([60, 30, 60], 100, [], [3]),
    "wrong_direction": ([20, 20], 70, [], [2]),
    "tolerance_inclusive": ([99.99], 100, [], []),
    "just_outside": ([99.98], 100, [], []),
    "zero_and_null": ([0, 0, None, None, 5], 3, [], [2, 4]),
    "null_target": ([10, 10], None, [2], [2]),
    "only_matching_sign": ([30, 30, -5, -5], 20, [2], [2, 4]),
    "one_cent": ([0.01, 0.01], 0.01, [2], [2]),
    "orphan_detail": ([10, 10], "absent", [2], [2]),
}

ROUTES = {"windows": dict(hot_group_rows=None), "scans": dict(hot_group_rows=0, buckets=3)}


def brute_force(amounts: list, target) -> tuple[list[bool], list[bool]]:
    """Direct transcription of the rule over one group, for comparison."""
    ids = list(range(len(amounts)))
    seen: dict = {}
    occ = []
    for i in ids:
        key = amounts[i]
        seen[key] = seen.get(key, 0) + 1
        occ.append(seen[key])
    total = sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None
    t = Decimal(0) if target in (None, "absent") else money(target)
    excess = None if total is None else money(total) - t
    order = sorted(ids, key=lambda i: (occ[i], i))
    pos_run = neg_run = Decimal(0)
    zeroed = [False] * len(amounts)
    for i in order:
        a = amounts[i]
        a = None if a is None else money(a)
        if occ[i] > 1 and a is not None and a > 0:
            pos_run += a
        if occ[i] > 1 and a is not None and a < 0:
            neg_run += a
        if occ[i] > 1 and excess is not None and a is not None:
            if excess > Decimal("0.005") and a > 0 and pos_run <= excess + Decimal("0.005"):
                zeroed[i] = True
            if excess < Decimal("-0.005") and a < 0 and neg_run >= excess - Decimal("0.005"):
                zeroed[i] = True
    return [o > 1 for o in occ], zeroed


def run(spark, groups, route):
    detail, targets = ledger_frame(spark, groups)
    out = zero_out(detail, targets, **ROUTES[route]).orderBy("account_id", "record_id").collect()
    by_account: dict = {}
    for r in out:
        by_account.setdefault(r["account_id"], []).append(r)
    return by_account


@pytest.mark.parametrize("route", list(ROUTES))
def test_worked_cases(spark, route):
    groups = {name: (amounts, target) for name, (amounts, target, _, _) in CASES.items()}
    got = run(spark, groups, route)
    for name, (amounts, target, zeroed, dups) in CASES.items():
        rows = got[name]
        assert len(rows) == len(amounts), name
        assert [i + 1 for i, r in enumerate(rows) if r["is_zeroed"]] == zeroed, name
        assert [i + 1 for i, r in enumerate(rows) if r["is_duplicate"]] == dups, name
        for r in rows:
            assert r["adjusted_amount"] == (0 if r["is_zeroed"] else r["original_amount"]) or (
                r["original_amount"] is None and r["adjusted_amount"] is None)


@pytest.mark.parametrize("route", list(ROUTES))
def test_matches_brute_force_on_random_groups(spark, route):
    rnd = random.Random(7)
    groups = {}
    for g in range(120):
        n = rnd.randint(1, 9)
        pool = [rnd.choice([5, 10, 25, -5, -10, 0.01, 40]) for _ in range(3)] + [None]
        amounts = [rnd.choice(pool) if rnd.random() < 0.6 else rnd.randint(-20, 60) for _ in range(n)]
        base = sum(a for a in amounts if a is not None)
        target = rnd.choice([round(base, 2), round(base - 10, 2), round(base + 5, 2), None, "absent", 0])
        groups[f"G{g:03d}"] = (amounts, target)
    got = run(spark, groups, route)
    for name, (amounts, target) in groups.items():
        dups, zeroed = brute_force(amounts, target)
        rows = got[name]
        assert [r["is_duplicate"] for r in rows] == dups, name
        assert [r["is_zeroed"] for r in rows] == zeroed, (name, amounts, target)


def test_routes_agree_on_the_feeds(spark, sf_odd):
    """Route the busiest groups of the odd feeds through the scans and the rest
    through windows; the result equals the all-windows plan row for row."""
    from tieout.operators.dedupe import resolve_targets, stack_checks, stacked_detail
    from tieout.operators.staging import stage_all
    from tieout.sources.feeds import load_feeds

    staged = stage_all(load_feeds(spark, sf_odd))
    detail, targets = stacked_detail(staged), resolve_targets(stack_checks(staged))
    cols = ["check_name", "record_id", "account_id", "batch_id", "original_amount", "occurrence_num",
            "pos_dup_running", "neg_dup_running", "is_duplicate", "is_zeroed", "adjusted_amount",
            "raw_detail_sum", "excess_amount", "target_amount"]
    plain = zero_out(detail, targets, hot_group_rows=None).select(*cols)
    mixed = zero_out(detail, targets, hot_group_rows=200, buckets=5).select(*cols)
    # Repeated rows are identical, so compare as multisets.
    assert plain.exceptAll(mixed).count() == 0
    assert mixed.exceptAll(plain).count() == 0
    assert mixed.count() == detail.count()


def test_every_row_kept_and_sums_consistent(spark, sf_odd):
    from tieout.operators.dedupe import zero_out_dedupe
    from tieout.operators.staging import stage_all
    from tieout.sources.feeds import load_feeds

    staged = stage_all(load_feeds(spark, sf_odd))
    z = zero_out_dedupe(staged)
    total = staged.payments.count() + staged.utility_charges.count() + staged.adjustment_amts.count()
    assert z.count() == total
    agg = z.agg(
        F.sum("original_amount").alias("raw"),
        F.sum(F.when(F.col("is_zeroed"), F.col("original_amount"))).alias("zeroed"),
        F.sum("adjusted_amount").alias("adjusted"),
        F.count_if(F.col("is_zeroed") & ~F.col("is_duplicate")).alias("bad"),
    ).first()
    assert agg["raw"] - agg["zeroed"] == agg["adjusted"]
    assert agg["bad"] == 0


def test_gap_never_grows_or_changes_sign(spark):
    rnd = random.Random(11)
    groups = {}
    for g in range(80):
        amounts = [rnd.choice([10, 20, 35, -5, -15]) for _ in range(rnd.randint(2, 8))]
        groups[f"P{g:03d}"] = (amounts, rnd.choice([0, 15, 40, -10, 100]))
    detail, targets = ledger_frame(spark, groups)
    out = zero_out(detail, targets, hot_group_rows=None).groupBy("account_id").agg(
        F.sum("original_amount").alias("raw"), F.sum("adjusted_amount").alias("adj"),
        F.first("target_amount").alias("t")).collect()
    for r in out:
        before, after = r["raw"] - r["t"], r["adj"] - r["t"]
        assert abs(after) <= abs(before)
        assert after == 0 or (after > 0) == (before > 0)


def test_input_order_and_partitioning_do_not_matter(spark):
    groups = {name: (amounts, target) for name, (amounts, target, _, _) in CASES.items()}
    detail, targets = ledger_frame(spark, groups)
    base = zero_out(detail, targets, hot_group_rows=None)
    shuffled = zero_out(detail.repartition(7).orderBy(F.rand(3)), targets.repartition(3), hot_group_rows=None)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_rows_without_account_have_no_target(spark):
    """Whatever the summaries hold for a NULL account, on both routes."""
    detail, _ = ledger_frame(spark, {"x": ([10, 10, 10], "absent")})
    detail = detail.withColumn("account_id", F.lit(None).cast("string"))
    targets = spark.createDataFrame([("charge", None, "B0001", Decimal(20))], "check_name string, account_id string, batch_id string, target_amount decimal(12,2)")
    for limit in (None, 1):
        rows = zero_out(detail, targets, hot_group_rows=limit, buckets=2).collect()
        assert sorted(r["is_zeroed"] for r in rows) == [False, True, True] and all(r["target_amount"] is None for r in rows)


def test_excess_of_rows_without_account(spark):
    staged = build(spark, [Case("ACCT-1", charges=[10, 5], cust_charge=1), Case("ACCT-2", cust_charge=2)])
    alone = {t: staged.table(t).withColumn("account_id", F.lit(None).cast("string")) for t in ("utility_charges", "cust_charges")}
    alone["utility_charges"] = alone["utility_charges"].where("charge_amount < 20")
    rows = group_excess(replace(staged, **alone), CHARGE).collect()
    assert [(r["target_amount"], r["raw_detail_sum"], r["excess_amount"]) for r in rows] == [(None, 15, 15)] * 2


@pytest.mark.parametrize("route", ROUTES)
def test_summary_with_the_highest_id_sets_the_target(spark, route):
    detail, targets = ledger_frame(spark, {"A": ([10, 10, 10], 10)})
    older = targets.withColumn("summary_id", F.lit("S1"))
    newer = targets.withColumn("summary_id", F.lit("S2")).withColumn("target_amount", F.col("target_amount") * 2)
    out = zero_out(detail, newer.unionByName(older), **ROUTES[route]).orderBy("record_id").collect()
    assert [(r["is_zeroed"], r["target_amount"]) for r in out] == [(False, 20), (True, 20), (False, 20)]
