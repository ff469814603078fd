"""Data-quality rules.  Each rule returns its violations: empty means pass.

Rules are declared as data (:class:`Rule`) so the report, the stacked
violations and the refresh gate all read one list, and all rules of a table
are judged in one pass over it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tieout.config import CHECKS, STATUSES, TOLERANCE
from tieout.functions.columns import key_text
from tieout.operators.joins import dealt_by, union_all
from tieout.schemas import FEEDS, SUMMARIES, id_column


# --------------------------------------------------------------------------
# Generic rules
# --------------------------------------------------------------------------

def check_unique(df: DataFrame, column: str, *within: str) -> DataFrame:
    """Non-NULL values occurring more than once: (value, occurrences), for each ``within`` if given.

    Nearly every value is a group of its own, so values are dealt out before they are counted.
    """
    values = df.where(F.col(column).isNotNull()).select(*within, F.col(column).alias("value"))
    return dealt_by(values, "value").groupBy(*within, "value").agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)


def check_not_null(df: DataFrame, column: str, row_id: str) -> DataFrame:
    """Rows with NULL in ``column``, identified by ``row_id`` (repeats kept)."""
    return df.where(F.col(column).isNull()).select(F.col(row_id).alias("row_id"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str, row_id: str) -> DataFrame:
    """Child rows whose non-NULL key is missing from the parent (anti-join)."""
    keys = parent.select(F.col(field).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
    rows = child.where(F.col(column).isNotNull()).select(F.col(row_id).alias("row_id"), F.col(column).alias("key"))
    return rows.join(keys, rows["key"] == keys["__parent_key"], "left_anti")


def check_accepted_values(df: DataFrame, column: str, values: tuple[str, ...]) -> DataFrame:
    """Distinct non-NULL values outside ``values`` with their counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(F.col(column).alias("value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def check_key_unique(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Keys with two or more rows."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") >= 2)


# --------------------------------------------------------------------------
# Business invariants
# --------------------------------------------------------------------------

def wrongly_zeroed() -> Column:
    """A non-duplicate was zeroed, or an amount became something other than 0 or itself."""
    bad_flag = F.col("is_zeroed") & ~F.col("is_duplicate")
    bad_amount = (F.col("adjusted_amount") != 0) & (F.col("adjusted_amount") != F.col("original_amount"))
    return F.coalesce(bad_flag, F.lit(False)) | F.coalesce(bad_amount, F.lit(False))


def passed_but_off() -> Column:
    return F.col("check_passed") & (F.col("residual_after_dedupe") > F.lit(TOLERANCE))


def failed_but_unflagged() -> Column:
    detail_ok = F.lit(True)
    for c in CHECKS:
        detail_ok = detail_ok & F.col(f"{c.name}_check_passed")
    return ~detail_ok & ~F.col("needs_manual_review")


def check_only_duplicates_zeroed(zeroed: DataFrame) -> DataFrame:
    """The rows that :func:`wrongly_zeroed` finds."""
    return zeroed.where(wrongly_zeroed()).select(
        "check_name", "record_id", "account_id", "batch_id", "original_amount", "adjusted_amount",
        "is_duplicate", "is_zeroed",
    )


def check_reconciles_or_flags(rollup: DataFrame, verdict: DataFrame) -> DataFrame:
    """A passed check with a residual above a cent, or a failed detail check
    that is not flagged for manual review."""
    off = rollup.where(passed_but_off()).select(
        "account_id", "batch_id", "check_name",
        F.lit("marked passed but residual exceeds tolerance").alias("problem"))
    unflagged = verdict.where(failed_but_unflagged()).select(
        "account_id", "batch_id", F.lit("any").alias("check_name"),
        F.lit("detail check failed but not flagged for manual review").alias("problem"),
    )
    return off.unionByName(unflagged)


# --------------------------------------------------------------------------
# The rule catalogue
# --------------------------------------------------------------------------

#: What counts as one violation: each row, each value that several rows have, each
#: distinct value, or each row whose account the dimension lacks.
EACH_ROW, REPEATED, DISTINCT, UNKNOWN = range(4)


@dataclass(frozen=True)
class Test:
    """Rows of ``model`` that meet ``where`` are suspects, named by ``value``."""

    model: str
    where: Callable[[], Column]
    value: Callable[[], Column]
    counted: int = EACH_ROW
    across_cycles: bool = False


@dataclass(frozen=True)
class Rule:
    name: str
    kind: str
    tests: tuple[Test, ...]


#: The facts are the zeroed ledgers, so their rules read that one table.
FACT_ROWS = {"fct_payments": "payment", "fct_utility_charges": "charge", "fct_adjustments": "adjustment"}


def _test(model: str, column: str, where: Callable[[Column], Column], value: str | None = None, **how) -> Test:
    """``where`` of ``column``, for a fact as well as for a table of its own."""
    check = FACT_ROWS.get(model)
    if check is None:
        return Test(model, lambda: where(F.col(column)), lambda: F.col(value or column), **how)
    own = lambda c: F.col(c if c == "account_id" else "record_id")
    return Test("zeroed", lambda: (F.col("check_name") == check) & where(own(column)), lambda: own(value or column), **how)


def _unique_rule(model: str, column: str) -> Rule:
    test = _test(model, column, Column.isNotNull, counted=REPEATED, across_cycles=True)
    return Rule(f"unique_{model}_{column}", "unique", (test,))


def _not_null_rule(model: str, column: str, row_id: str) -> Rule:
    return Rule(f"not_null_{model}_{column}", "not_null", (_test(model, column, Column.isNull, row_id),))


def _relationship_rule(model: str) -> Rule:
    return Rule(f"relationships_{model}_account_id", "relationships", (_test(model, "account_id", Column.isNotNull, counted=UNKNOWN),))


def _key_rule(model: str) -> Rule:
    key = lambda: key_text("account_id", "batch_id")
    return Rule(f"unique_key_{model}", "key", (Test(model, lambda: F.lit(True), key, REPEATED),))


STAGED_MODELS = tuple(f"stg_{t}" for t in FEEDS)
MART_IDS = (
    ("dim_account", "account_id"), ("fct_payments", "payment_id"),
    ("fct_utility_charges", "charge_id"), ("fct_adjustments", "adjustment_id"),
    ("fct_reconciliation", "recon_id"), ("recon_export", "recon_id"),
)


def rules() -> list[Rule]:
    """The 47 rules: ids unique and present on every staged table and mart,
    required account ids and status, relationships to the dimension, accepted
    statuses, the two zero-out invariants and one row per summary key."""
    out: list[Rule] = []
    ids = {f"stg_{t}": id_column(t) for t in FEEDS} | dict(MART_IDS)
    for model, col in ids.items():
        out.append(_unique_rule(model, col))
        out.append(_not_null_rule(model, col, col))
    for model in ("stg_payments", "stg_remits", "stg_utility_charges", "fct_payments",
                  "fct_utility_charges", "fct_adjustments", "fct_reconciliation"):
        out.append(_not_null_rule(model, "account_id", ids[model]))
    out.append(_not_null_rule("fct_reconciliation", "status", "recon_id"))
    for model, _ in MART_IDS[1:5]:
        out.append(_relationship_rule(model))
    other = _test("fct_reconciliation", "status", lambda c: ~c.isin(*STATUSES), counted=DISTINCT)
    out.append(Rule("accepted_values_fct_reconciliation_status", "accepted_values", (other,)))
    out.append(Rule("assert_only_duplicates_zeroed", "invariant", (Test("zeroed", wrongly_zeroed, lambda: F.col("record_id")),)))
    key = lambda: key_text("account_id", "batch_id")
    out.append(Rule("assert_zero_out_reconciles_or_flags", "invariant", (
        Test("rollup", passed_but_off, key), Test("fct_reconciliation", failed_but_unflagged, key))))
    for t in SUMMARIES:
        out.append(_key_rule(f"stg_{t}"))
    return out


#: Cycles that one long column can mark.
_MARKS = 63


def _cycle_marks(spark: SparkSession, cycles: list[str]) -> DataFrame:
    """One row per cycle with a bit of its own, spread over as many long columns as needed."""
    words = range(-(-len(cycles) // _MARKS))
    rows = [(c, *[1 << n % _MARKS if n // _MARKS == w else 0 for w in words]) for n, c in enumerate(cycles)]
    return spark.createDataFrame(rows, ", ".join(["marked string", *[f"mark{w} long" for w in words]]))


def _marked_cycles(marks: list[str], cycles: list[str]) -> Column:
    """The cycles whose bits are set; NULL where no row had a cycle."""
    word = lambda n: F.get(F.array(*marks), F.floor(n / _MARKS).cast("int"))
    listed = F.filter(F.array(*[F.lit(c) for c in cycles]), lambda c, n: F.getbit(word(n), n % _MARKS) == 1)
    return F.when(F.col(marks[0]).isNotNull(), listed)


def stack_violations(models: dict[str, DataFrame], selected: list[Rule] | None = None,
                     with_cycles: bool = False, cycles: list[str] | None = None) -> DataFrame:
    """Violations of every rule in one table: (rule_name, violation[, cycles]).

    ``cycles`` holds the batch ids that a violation concerns; it is NULL for the
    account dimension, which concerns every cycle.  Only the given ``cycles`` are
    told apart, by default all that the tables have.

    Each table is read once: a row names the rules that suspect it, and one
    aggregation over all tables settles which values repeat.  It keeps numbers only,
    cycles as bits, because nearly every id is a group of its own.  What is left, a
    few rows per account, meets the dimension in one join.
    """
    listed = selected or rules()
    tests = [(n, t) for n, r in enumerate(listed) for t in r.tests]
    which = lambda *counted: F.col("rule").isin(*[n for n, t in tests if t.counted in counted])
    parts, used = [], {m: models[m] for m in dict.fromkeys(t.model for _, t in tests)}
    for model, df in used.items():
        cycle = F.coalesce("batch_id", F.lit("")) if "batch_id" in df.columns else F.lit(None).cast("string")
        # rows are counted per cycle only if the cycle is asked for, or part of what is counted
        apart = lambda t: not t.across_cycles and (with_cycles or t.counted in (REPEATED, DISTINCT))
        suspects = [
            F.when(t.where(), F.struct(
                F.lit(n).alias("rule"), t.value().cast("string").alias("violation"),
                F.when(F.lit(apart(t)), cycle).alias("part"), *[cycle.alias("cycle")] * with_cycles))
            for n, t in tests if t.model == model
        ]
        # empty places are dropped as rows: dropping them inside the array took most of the time
        parts.append(df.select(F.inline(F.array(*suspects))).where("rule is not null"))
    rows, marks = union_all(parts), []
    if with_cycles:
        spark = rows.sparkSession
        if cycles is None:
            seen = union_all(df.select("batch_id") for df in used.values() if "batch_id" in df.columns)
            cycles = sorted(r["batch_id"] for r in seen.where("batch_id is not null").distinct().collect())  # one value per cycle
        bits = _cycle_marks(spark, cycles or [""])
        marks = bits.columns[1:]
        rows = rows.join(F.broadcast(bits), F.col("cycle") == F.col("marked"), "left").select(
            "rule", "violation", "part", *[F.when(F.col("cycle").isNotNull(), F.coalesce(m, F.lit(0))).alias(m) for m in marks])
    found = rows.groupBy("rule", "violation", "part").agg(F.count(F.lit(1)).alias("n"), *[F.bit_or(m).alias(m) for m in marks])
    found = found.where(~which(REPEATED) | (F.col("n") > 1))
    known = models["dim_account"].select(F.col("account_id").alias("known")).where("known is not null").distinct()
    found = found.join(known, (F.col("violation") == F.col("known")) & which(UNKNOWN), "left").where("known is null")
    times = F.when(which(EACH_ROW, UNKNOWN), F.col("n")).otherwise(F.lit(1))
    names = F.array(*[F.lit(r.name) for r in listed])
    keep = [_marked_cycles(marks, cycles or [""]).alias("cycles")] if with_cycles else []
    out = found.select(F.get(names, F.col("rule")).alias("rule_name"), "violation", *keep, F.explode(F.sequence(F.lit(1), times)).alias("__copy"))
    return out.drop("__copy")


def failures_by_cycle(spark: SparkSession, violations: DataFrame, cycles: list[str],
                      selected: list[Rule] | None = None) -> DataFrame:
    """Per (cycle, rule) in ``cycles``: kind, status and failures, from
    violations carrying their cycles (NULL cycles count for every cycle)."""
    wanted = F.array(*[F.lit(c) for c in cycles])
    hits = violations.select(
        "rule_name", F.explode(F.coalesce(F.col("cycles"), wanted)).alias("batch_id")
    ).where(F.col("batch_id").isin(*cycles))
    counts = hits.groupBy("batch_id", "rule_name").agg(F.count(F.lit(1)).alias("failures"))
    grid = spark.createDataFrame(
        [(c, r.name, r.kind) for c in cycles for r in (selected or rules())],
        "batch_id string, rule_name string, kind string",
    )
    report = grid.join(counts, ["batch_id", "rule_name"], "left").select(
        "batch_id", "rule_name", "kind", F.coalesce(F.col("failures"), F.lit(0)).cast(LongType()).alias("failures"))
    return report.withColumn("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))


_REPORT_SCHEMA = StructType([StructField("rule_name", StringType()), StructField("kind", StringType())])


def quality_report(spark: SparkSession, violations: DataFrame, selected: list[Rule] | None = None) -> DataFrame:
    """One row per rule: kind, pass/fail and failures, ordered by status, kind, name."""
    catalogue = spark.createDataFrame([(r.name, r.kind) for r in (selected or rules())], _REPORT_SCHEMA)
    counts = violations.groupBy("rule_name").agg(F.count(F.lit(1)).alias("failures"))
    report = catalogue.join(counts, "rule_name", "left").select(
        "rule_name", "kind",
        F.coalesce(F.col("failures"), F.lit(0)).cast(LongType()).alias("failures"),
    )
    report = report.withColumn("status", F.when(F.col("failures") > 0, F.lit("fail")).otherwise(F.lit("pass")))
    return report.select("rule_name", "kind", "status", "failures").orderBy("status", "kind", "rule_name")
