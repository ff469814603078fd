"""Writing feeds and marts, reading them back, and CSV history.

CSV is written with a header, quotes doubled inside quoted fields and NULL
as an empty field, and read back with the declared schema in FAILFAST mode,
so a malformed row fails the read instead of turning into NULLs.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "",
    # Feeds carry text exactly as delivered, padding included.
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as gzipped CSV, which readers unpack by themselves: as plain text a
    feed takes about ten times the space of its Parquet files."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS, compression="gzip").csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written(df: DataFrame, path: str, partition_by: tuple[str, ...] = ("batch_id",)) -> DataFrame:
    """Write ``df`` as a partitioned table and return the table, columns in their order."""
    write_parquet(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
        .option("enforceSchema", "false").csv(path)
    )


def read_csv_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The CSV dataset at ``path``, or None when nothing is there."""
    try:
        return read_csv(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise


def read_csv_history(spark: SparkSession, csv_dir: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Every table of ``schemas`` that has a CSV under ``csv_dir``; absent ones are skipped."""
    out = {}
    for name, schema in schemas.items():
        df = read_csv_if_present(spark, os.path.join(csv_dir, f"{name}.csv"), schema)
        if df is not None:
            out[name] = df
    return out


def fingerprint(df: DataFrame) -> DataFrame:
    """One row for a whole table: its ``rows`` and two sums of row hashes.

    Tables with the same rows, in whatever order, have the same fingerprint.  Others differ
    in it but for a chance of about 2^-128.  NULL text counts as empty text.  Each task
    sums its own rows, so a table of any size is compared without moving or storing them.
    """
    values = []
    for f in df.schema.fields:
        if f.dataType.simpleString() == "string":
            values.append(F.coalesce(F.col(f.name), F.lit("")))
        else:  # a hash passes over NULLs, so that they'd be alike in any column
            values += [F.col(f.name).isNull(), F.col(f.name)]
    total = lambda seed: F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)"))
    return df.agg(F.count(F.lit(1)).alias("rows"), total(1).alias("first_sum"), total(2).alias("second_sum"))


def same_multiset(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: the ``rows`` of ``a`` and ``same``, whether ``b`` holds the same rows,
    counted with multiplicity, treating NULL text and empty text as equal."""
    left, right = fingerprint(a), fingerprint(b)
    same = [F.col(f"l.{c}").eqNullSafe(F.col(f"r.{c}")) for c in left.columns]
    return left.alias("l").crossJoin(right.alias("r")).select("l.rows", (same[0] & same[1] & same[2]).alias("same"))
