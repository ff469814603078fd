"""Scalar column expressions: strict casts, money, tolerance, keys and ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tieout.config import MONEY, SLACK, TOLERANCE


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, dtype: str) -> Column:
    """Cast that fails the job on a non-NULL value it cannot represent.

    NULL stays NULL.  Works whatever ``spark.sql.ansi.enabled`` says, so a
    malformed date or an amount beyond ``decimal(12,2)`` never turns into a
    silent NULL.
    """
    src = _col(c)
    cast = src.try_cast(dtype)
    message = F.concat(F.lit(f"value cannot be cast to {dtype}: "), src.cast("string"))
    return F.when(src.isNotNull() & cast.isNull(), F.raise_error(message)).otherwise(cast)


def cents_to_money(c: str | Column) -> Column:
    """Integer cents to two-decimal currency, exactly (no floating point)."""
    return (_col(c).cast("decimal(18,0)") / F.lit(100)).cast(MONEY)


def within_tolerance(a: str | Column, b: str | Column) -> Column:
    """``|a - b| <= 0.01``; NULL when either side is NULL."""
    return F.abs(_col(a) - _col(b)) <= F.lit(TOLERANCE)


def above_slack(c: str | Column) -> Column:
    return _col(c) > F.lit(SLACK)


def below_minus_slack(c: str | Column) -> Column:
    return _col(c) < -F.lit(SLACK)


def money_text(c: str | Column) -> Column:
    """Money as text with exactly two decimals, minus sign kept (``-10.00``).

    Casting the decimal itself keeps both places and never goes through a
    binary double.
    """
    return _col(c).cast("decimal(38,2)").cast("string")


def key_text(account: str | Column, batch: str | Column) -> Column:
    """``account|batch``; NULL when either part is NULL."""
    return F.concat(_col(account), F.lit("|"), _col(batch))


def id_prefix(c: str | Column) -> Column:
    """Text before the first hyphen of an id such as ``CHG-000000000123``."""
    return F.substring_index(_col(c), "-", 1)


def id_number(c: str | Column) -> Column:
    """Digits after the first hyphen of an id, as a number."""
    src = _col(c)
    return src.substr(F.instr(src, "-") + 1, F.lit(1 << 20)).try_cast("bigint")


def fill(template: str, **values: Column | str) -> Column:
    """A text template with ``{name}`` placeholders filled by columns.

    Literal parts stay literal; a plain ``str`` value is inserted as text.
    Any NULL value makes the result NULL, so guard the call with ``when``.
    """
    import string

    parts: list[Column] = []
    for literal, field, _, _ in string.Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if field is not None:
            v = values[field]
            parts.append(F.lit(v) if isinstance(v, str) else v.cast("string"))
    return F.concat(*parts)
