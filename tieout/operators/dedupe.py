"""Zero-out dedupe: neutralise repeated amounts without deleting records.

Within one group (check, account, cycle):

1. equal amounts are numbered in record-id order; the second and later
   occurrences are *duplicates* (dates, methods and types are ignored);
2. the *excess* is the sum of all amounts minus the summary target
   (a missing or NULL target counts as 0);
3. duplicates are walked in (occurrence number, record id) order keeping
   separate running sums of positive and of negative duplicates;
4. with a positive excess, every positive duplicate whose running sum stays
   within the excess is zeroed; with a negative excess, every negative
   duplicate whose running sum stays within it (half a cent of slack).

It is a prefix rule, not a subset search: a duplicate too large to zero stays
in the running sum and blocks every later one of its sign.  Every input row
comes out once, with the original amount beside the adjusted one.

Groups are routed by size.  Ordinary groups (a few dozen rows) go through
one shuffle on the group key and plain windows.  Groups above
``hot_group_rows`` -- a master account can hold a large share of a ledger --
go through :func:`tieout.operators.scan.running_sums`, which spreads one
group over many tasks.  Both routes give identical rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.config import CHECKS, MONEY, MONEY_SUM, SLACK, CheckSpec
from tieout.operators.joins import dealt_by, join_null_safe, union_all
from tieout.operators.scan import running_sums
from tieout.operators.staging import Staged
from tieout.sources.workdir import ensure_checkpoint_dir

#: Group of the zero-out: one check of one account in one cycle.
GROUP: tuple[str, str, str] = ("check_name", "account_id", "batch_id")

#: Groups with more rows than this take the distributed scan route.  A
#: session can override it with ``spark.conf.set(HOT_GROUP_ROWS_CONF, n)``.
HOT_GROUP_ROWS = 2_000_000
HOT_GROUP_ROWS_CONF = "tieout.zeroOut.hotGroupRows"

#: Shares into which groups are dealt to see whether any can be that large.
SIZING_SHARES = 4096

#: Ledger rows that one task sorts, on average.  More rows make more tasks, not larger ones.
TASK_ROWS = 500_000

ZEROED_COLUMNS = (
    "check_name", "record_id", "account_id", "batch_id", "original_amount",
    "is_duplicate", "is_zeroed", "adjusted_amount", "target_amount",
    "raw_detail_sum", "excess_amount",
)


# --------------------------------------------------------------------------
# Inputs in the common long shape
# --------------------------------------------------------------------------

def check_detail(staged: Staged, spec: CheckSpec) -> DataFrame:
    """One ledger as (check_name, record_id, K, original_amount, record_date, category)."""
    return staged.table(spec.detail).select(
        F.lit(spec.name).alias("check_name"),
        F.col(spec.record_id).alias("record_id"),
        "account_id",
        "batch_id",
        F.col(spec.amount).alias("original_amount"),
        F.col(spec.record_date).alias("record_date"),
        F.col(spec.category).alias("category"),
    )


def stacked_detail(staged: Staged, checks: tuple[CheckSpec, ...] = CHECKS) -> DataFrame:
    """All ledgers stacked, tagged with their check."""
    parts = [check_detail(staged, c) for c in checks]
    out = union_all(parts)
    return out


def check_targets(staged: Staged, spec: CheckSpec) -> DataFrame:
    """One summary as (check_name, summary_id, K, target_amount), every row kept."""
    return staged.table(spec.summary).select(
        F.lit(spec.name).alias("check_name"),
        F.col(spec.summary_id).alias("summary_id"),
        "account_id",
        "batch_id",
        F.col(spec.target).alias("target_amount"),
    )


def stack_checks(staged: Staged, checks: tuple[CheckSpec, ...] = CHECKS) -> DataFrame:
    """The summaries stacked into one long table of check targets."""
    parts = [check_targets(staged, c) for c in checks]
    out = union_all(parts)
    return out


def _summary() -> Column:
    """What the summary rows of one group are compared by, with what they say."""
    return F.struct("summary_id", "target_amount")


def resolve_targets(targets: DataFrame) -> DataFrame:
    """One target per group: the summary row with the highest id.

    A summary should hold one row per key; when a re-delivery adds a second,
    the most recent one (highest id) drives the zero-out so every detail row
    is still judged once.  Aggregation (not a window) keeps this skew-safe.
    """
    return targets.groupBy(*GROUP).agg(F.max(_summary()).getField("target_amount").alias("target_amount"))


# --------------------------------------------------------------------------
# The rule
# --------------------------------------------------------------------------

def _positive_duplicate(occ: Column, amount: Column) -> Column:
    return F.when((occ > 1) & (amount > 0), amount).otherwise(F.lit(0))


def _negative_duplicate(occ: Column, amount: Column) -> Column:
    return F.when((occ > 1) & (amount < 0), amount).otherwise(F.lit(0))


def _flag(df: DataFrame) -> DataFrame:
    """Duplicate and zeroed flags from occurrence numbers, running sums and excess."""
    amount = F.col("original_amount")
    excess = F.col("excess_amount")
    slack = F.lit(SLACK)
    zero_positive = (excess > slack) & (amount > 0) & (F.col("pos_dup_running") <= excess + slack)
    zero_negative = (excess < -slack) & (amount < 0) & (F.col("neg_dup_running") >= excess - slack)
    zeroed = F.coalesce((F.col("occurrence_num") > 1) & (zero_positive | zero_negative), F.lit(False))
    return (
        df.withColumn("is_duplicate", F.col("occurrence_num") > 1)
        .withColumn("is_zeroed", zeroed)
        .withColumn("adjusted_amount", F.when(F.col("is_zeroed"), F.lit(0)).otherwise(amount).cast(MONEY))
    )


def _with_excess(df: DataFrame) -> DataFrame:
    excess = F.col("raw_detail_sum") - F.coalesce(F.col("target_amount"), F.lit(0))
    return df.withColumn("excess_amount", excess.cast(MONEY_SUM))


def _zero_out_windowed(detail: DataFrame, targets: DataFrame, tasks: int = 1) -> DataFrame:
    """Ordinary groups: one shuffle on the group, then windows inside it.

    Targets travel as rows among the ledger's, so they need neither an aggregation nor a
    join of their own.  A hash of the group leads both sorts: names and ids of accounts
    begin alike, so most comparisons would otherwise read whole keys.
    """
    # A group without an account has no target, whatever the summaries hold.
    known = targets.where(" and ".join(f"{c} is not null" for c in GROUP))
    d = detail.withColumn("__ledger", F.lit(True)).unionByName(known, allowMissingColumns=True)
    d = dealt_by(d, *GROUP, tasks=tasks).withColumn("__hash", F.xxhash64(*GROUP))
    same_amount = Window.partitionBy("__hash", *GROUP, "__ledger", "original_amount").orderBy("record_id")
    d = d.withColumn("occurrence_num", F.row_number().over(same_amount))
    # The group's total and target share the walk's partitioning and order (with a full
    # frame), so all are computed by one Window operator after one sort.
    in_order = Window.partitionBy("__hash", *GROUP).orderBy("occurrence_num", "record_id")
    walk = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole_group = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    occ, amount = F.col("occurrence_num"), F.col("original_amount")
    latest = F.max(F.when(F.col("__ledger").isNull(), _summary())).over(whole_group)
    d = d.select(
        "*",
        latest.alias("__latest"),
        F.sum(amount).over(whole_group).cast(MONEY_SUM).alias("raw_detail_sum"),
        F.sum(_positive_duplicate(occ, amount)).over(walk).cast(MONEY_SUM).alias("pos_dup_running"),
        F.sum(_negative_duplicate(occ, amount)).over(walk).cast(MONEY_SUM).alias("neg_dup_running"),
    )
    d = d.where("__ledger").withColumn("target_amount", F.col("__latest.target_amount"))
    return _flag(_with_excess(d))


def number_occurrences(detail: DataFrame, buckets: int | None = None) -> DataFrame:
    """``detail`` with the occurrence number of each amount in its group, in id order.

    Reads the ledger alone; a group of any size is split over many tasks.
    """
    return running_sums(
        detail, [*GROUP, "original_amount"], ["record_id"],
        {"occurrence_num": (F.lit(1), "bigint")}, buckets,
    )


def walk_duplicates(detail: DataFrame, buckets: int | None = None) -> DataFrame:
    """``number_occurrences`` with the running sums of positive and negative duplicates."""
    occ, amount = F.col("occurrence_num"), F.col("original_amount")
    return running_sums(
        number_occurrences(detail, buckets), list(GROUP), ["occurrence_num", "record_id"],
        {
            "pos_dup_running": (_positive_duplicate(occ, amount), MONEY_SUM),
            "neg_dup_running": (_negative_duplicate(occ, amount), MONEY_SUM),
        },
        buckets,
    )


def _zero_out_scanned(detail: DataFrame, group_info: DataFrame, buckets: int | None) -> DataFrame:
    """Hot groups: the same rule through distributed prefix scans.

    ``group_info`` holds (group, raw_detail_sum, target_amount) of the hot groups only.
    """
    d = join_null_safe(detail, group_info, GROUP, "left")
    return _flag(_with_excess(walk_duplicates(d, buckets)))


def _hot_groups(detail: DataFrame, hot_group_rows: int) -> tuple[DataFrame | None, int]:
    """Keys of all groups above the threshold, as a table of its own, or None; and the number of all rows.

    Groups are first counted many at a time, by a hash.  Only where those are above the
    threshold together can one of them be, so mostly no group is counted by itself.
    """
    share = F.pmod(F.xxhash64(*GROUP), F.lit(SIZING_SHARES))
    shares = detail.groupBy(share.alias("share")).agg(F.count(F.lit(1)).alias("rows")).collect()  # at most SIZING_SHARES rows
    total, crowded = sum(r["rows"] for r in shares), [r["share"] for r in shares if r["rows"] > hot_group_rows]
    if not crowded:
        return None, total
    ensure_checkpoint_dir(detail.sparkSession)
    sizes = detail.where(share.isin(*crowded)).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("rows"))
    hot = sizes.where(F.col("rows") > hot_group_rows).select(*GROUP).checkpoint()
    return None if hot.isEmpty() else hot, total


_FROM_SESSION = -1


def zero_out(
    detail: DataFrame,
    targets: DataFrame,
    *,
    hot_group_rows: int | None = _FROM_SESSION,
    buckets: int | None = None,
) -> DataFrame:
    """Apply the zero-out rule to stacked detail against per-group targets.

    ``detail`` has the group columns, ``record_id``, ``original_amount`` and
    any columns to carry along (dates, categories); ``targets`` has the group
    columns, ``target_amount`` and ``summary_id``, of which the highest counts; that may
    be missing if each group has one row at most.  Output: every detail row with
    ``occurrence_num``, ``pos_dup_running``, ``neg_dup_running``,
    ``is_duplicate``, ``is_zeroed``, ``adjusted_amount``, ``target_amount``,
    ``raw_detail_sum`` and ``excess_amount``.

    ``hot_group_rows=None`` disables size routing (one plan, no sizing job);
    by default the threshold is read from the session setting
    ``tieout.zeroOut.hotGroupRows`` (default 2,000,000 rows).
    """
    if hot_group_rows == _FROM_SESSION:
        hot_group_rows = int(detail.sparkSession.conf.get(HOT_GROUP_ROWS_CONF, str(HOT_GROUP_ROWS)))
    if "summary_id" not in targets.columns:
        targets = targets.withColumn("summary_id", F.lit(None).cast("string"))
    targets = targets.select(*GROUP, "summary_id", "target_amount")
    carried = [c for c in detail.columns]
    out_cols = [
        *carried, "target_amount", "occurrence_num", "raw_detail_sum", "excess_amount",
        "pos_dup_running", "neg_dup_running", "is_duplicate", "is_zeroed", "adjusted_amount",
    ]
    hot, rows = (None, 0) if hot_group_rows is None else _hot_groups(detail, hot_group_rows)
    tasks = -(-rows // TASK_ROWS)
    if hot is None:
        return _zero_out_windowed(detail, targets, tasks).select(*out_cols)

    marked = join_null_safe(detail, hot.withColumn("__hot", F.lit(True)), GROUP, "left")
    ordinary = marked.where(F.col("__hot").isNull()).drop("__hot")
    heavy = marked.where(F.col("__hot")).drop("__hot")

    raw_sums = join_null_safe(detail, hot, GROUP, "left_semi").groupBy(*GROUP).agg(
        F.sum("original_amount").cast(MONEY_SUM).alias("raw_detail_sum")
    )
    # A group without an account has no target, whatever the summaries hold.
    group_info = raw_sums.join(resolve_targets(targets), list(GROUP), "left")

    windowed = _zero_out_windowed(ordinary, targets, tasks).select(*out_cols)
    scanned = _zero_out_scanned(heavy, group_info, buckets).select(*out_cols)
    return windowed.unionByName(scanned)


def zero_out_dedupe(
    staged: Staged, checks: tuple[CheckSpec, ...] = CHECKS, **routing
) -> DataFrame:
    """Zeroed detail of the given checks, carrying record date and category."""
    return zero_out(stacked_detail(staged, checks), stack_checks(staged, checks), **routing)


def zeroed_view(zeroed: DataFrame, with_check: bool = True) -> DataFrame:
    """The published columns of zeroed detail."""
    cols = list(ZEROED_COLUMNS) if with_check else list(ZEROED_COLUMNS[1:])
    return zeroed.select(*cols)
