"""Reconciliation model: keys, checks, tolerances and fixed texts.

The billing model is one configuration of a general idea: a *check* pairs a
detail ledger (0..n rows per key) with a summary table (one control total per
key).  Every operator reads its column names from a :class:`CheckSpec`, so
another ledger/summary pair only needs another spec.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

#: The reconciliation key: one account in one billing cycle.
KEY: tuple[str, str] = ("account_id", "batch_id")

#: A detail sum ties to its target when the absolute gap is at most this.
TOLERANCE = Decimal("0.01")

#: Slack used by the zero-out comparisons; irrelevant for two-decimal money.
SLACK = Decimal("0.005")

#: Money as staged, and sums of it.
MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"


@dataclass(frozen=True)
class CheckSpec:
    """One detail ledger tied to one summary column."""

    name: str
    detail: str
    record_id: str
    amount: str
    record_date: str
    category: str
    summary: str
    summary_id: str
    target: str


PAYMENT = CheckSpec(
    name="payment",
    detail="payments",
    record_id="payment_id",
    amount="payment_amount",
    record_date="payment_date",
    category="payment_method",
    summary="remits",
    summary_id="remit_id",
    target="remit_amount",
)
CHARGE = CheckSpec(
    name="charge",
    detail="utility_charges",
    record_id="charge_id",
    amount="charge_amount",
    record_date="charge_date",
    category="charge_type",
    summary="cust_charges",
    summary_id="cust_charge_id",
    target="cust_charge_amount",
)
ADJUSTMENT = CheckSpec(
    name="adjustment",
    detail="adjustment_amts",
    record_id="adjustment_id",
    amount="adjustment_amt",
    record_date="adj_date",
    category="reason_code",
    summary="adjustments",
    summary_id="adjustments_id",
    target="adjustments_amount",
)

#: The three detail checks, in the order notes and wide columns use.
CHECKS: tuple[CheckSpec, ...] = (PAYMENT, CHARGE, ADJUSTMENT)
CHECK_BY_NAME = {c.name: c for c in CHECKS}

#: The summary that carries the reported charge-minus-remit difference.
EXPORT_SUMMARY = ("export_rc", "export_id", "reported_rc_difference")

#: Verdict statuses and export colours.
GREEN = "GREEN"
RED = "RED"
STATUSES = (GREEN, RED)

#: Fixed texts of the verdict.  Placeholders are filled by the notes operator.
ZEROED_NOTE = "zero-out: {n} duplicate {check} row(s) totaling ${amount} zeroed"
RESIDUAL_NOTE = "{check} detail off by ${amount} after dedupe — manual review"
RC_MISMATCH_NOTE = "R-C mismatch: computed ${computed} vs reported ${reported}"
RC_DISCLOSED_NOTE = "known R-C difference of ${amount} disclosed on export"
AUDIT_NOTE = (
    "SOX adjustment note: {total} duplicate record(s) zeroed (payments {payments}, "
    "charges {charges}, adjustments {adjustments}) totaling ${amount} to reconcile "
    "detail to summary. Original amounts preserved — duplicates zeroed, no real "
    "amounts altered. Requires manager approval."
)
APPROVAL_PENDING = "PENDING MANAGER APPROVAL"
CLEAN_PASS_NOTE = "clean pass — no intervention required"
REMIT_SHORT = "remit short (owed)"
REMIT_OVER = "remit over"

#: Outcome classes of a verdict.
REPAIRED, REVIEW, MISREPORT, CLEAN = "repaired", "review", "misreport", "clean"

#: Cycles are named ``B`` plus four digits.
BATCH_FORMAT = "B%04d"
