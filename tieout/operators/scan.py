"""Running sums that do not funnel a large group into one task.

A window ``partitionBy(key).orderBy(o)`` sends every row of a key to one
task.  When one key holds a large share of all rows that task becomes the
whole job.  :func:`running_sums` computes the same ROWS-frame running sums as
a distributed prefix scan:

1. range-partition the rows on ``(keys, order)``, so a large group is cut
   into contiguous slices ("buckets") that land in different tasks;
2. take running sums inside each (group, bucket) slice with an ordinary
   window, which is bounded by one range partition;
3. total each slice, and for every slice add the totals of the earlier
   slices of its group (a window over at most ``buckets`` rows per group);
4. join those offsets back on (group, bucket) and add them.

The bucket id is the range partition id.  Range bounds come from a sample
of the input, and the input's row order after a shuffle is not fixed, so
two separately planned range exchanges may cut at different places.  The
bucketed rows are therefore written once, as a packed Parquet table in the
shared folder (which also cuts the lineage), and both steps 2 and 3 read that
copy; step 3 reads only the columns that it sums.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.sources.workdir import fresh_dir

_BUCKET = "__scan_bucket"


def running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    values: Mapping[str, tuple[Column, str]],
    buckets: int | None = None,
) -> DataFrame:
    """Add, per output name, the running sum of a value within ``keys``.

    ``values`` maps an output column to ``(expression, type)``.  The sum
    covers the row itself and every earlier row of its group in ``order``
    (ascending, NULLs first), exactly like
    ``sum(v).over(partitionBy(keys).orderBy(order).rowsBetween(unboundedPreceding, currentRow))``.
    An ``order`` item is a column name (ascending) or a sort expression such
    as ``F.col("status").desc()``.  Rows that tie on ``order`` must be
    identical, or their relative order must not matter.  NULL keys form
    their own group.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    sort_order = [F.col(o).asc_nulls_first() if isinstance(o, str) else o for o in order]
    range_keys = [F.col(k).asc_nulls_first() for k in keys] + sort_order
    parted = df.repartitionByRange(n, *range_keys).withColumn(_BUCKET, F.spark_partition_id())
    path = fresh_dir(df.sparkSession, "slices")
    parted.write.option("compression", "zstd").parquet(path)
    parted = df.sparkSession.read.schema(parted.schema).parquet(path)

    in_slice = (
        Window.partitionBy(*keys, _BUCKET)
        .orderBy(*sort_order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = parted.select(
        *cols,
        _BUCKET,
        *[F.sum(expr).over(in_slice).alias(f"__local_{name}") for name, (expr, _) in values.items()],
    )

    totals = parted.groupBy(*keys, _BUCKET).agg(
        *[F.sum(expr).alias(f"__total_{name}") for name, (expr, _) in values.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[F.col(k).alias(f"__o_{k}") for k in keys],
        F.col(_BUCKET).alias("__o_bucket"),
        *[
            F.coalesce(F.sum(f"__total_{name}").over(earlier), F.lit(0)).alias(f"__off_{name}")
            for name in values
        ],
    )
    cond = [local[k].eqNullSafe(offsets[f"__o_{k}"]) for k in keys]
    cond.append(local[_BUCKET] == offsets["__o_bucket"])
    joined = local.join(offsets, cond, "inner")
    return joined.select(
        *cols,
        *[
            (F.col(f"__local_{name}") + F.col(f"__off_{name}")).cast(dtype).alias(name)
            for name, (_, dtype) in values.items()
        ],
    )
