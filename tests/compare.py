"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet feeds."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import duckdb

FEED_NAMES = (
    "accounts", "payments", "remits", "utility_charges", "cust_charges",
    "adjustment_amts", "adjustments", "export_rc",
)


def duck(raw_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEED_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{raw_dir}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, Decimal):
        return ("n", round(float(v), 6))
    if isinstance(v, float):
        return ("n", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    return ("s", v)


def rows_of(values) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in values]


def assert_same(spark_df, con, sql: str, ordered: bool = False, columns: bool = True) -> None:
    got_rows = spark_df.collect()
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = rows_of(res.fetchall())
    got = rows_of(got_rows)
    if columns:
        assert spark_df.columns == want_cols, (spark_df.columns, want_cols)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: spark {g} != sql {w}"
