"""Places in a global order, without one task that sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tieout.llm.tables import stored

_ROWS = 2**33  # the most rows that Spark numbers within one partition


def numbered(rows: DataFrame, order: list[str | Column], place: str) -> DataFrame:
    """``rows``, stored, with their ``place`` from 0 in ``order``.

    Rows are cut into ranges, each sorted by its own task; what one task sees of the
    others is the number of rows in each range.
    """
    ranked = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranked = stored(ranked.withColumn("_number", F.monotonically_increasing_id()), "sorted-rows")
    part = F.floor(F.col("_number") / _ROWS)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # one row for each partition
    out = ranked.join(F.broadcast(starts), part == F.col("_part"))
    return out.select(*(F.col(f"`{c}`") for c in rows.columns), (F.col("_start") + F.pmod("_number", F.lit(_ROWS))).alias(place))
