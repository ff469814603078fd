"""Column expressions shared by the operators (all JVM-side, no UDFs)."""

from tieout.functions.columns import (
    cents_to_money,
    id_number,
    id_prefix,
    key_text,
    money_text,
    strict_cast,
    within_tolerance,
)

__all__ = [
    "cents_to_money",
    "id_number",
    "id_prefix",
    "key_text",
    "money_text",
    "strict_cast",
    "within_tolerance",
]
