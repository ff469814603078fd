"""Build the published marts from raw feeds, lazily.

The marts are the account dimension, three audit-trail facts, the verdict
(``fct_reconciliation``) and the analyst export.  Nothing here runs a job
except the zero-out's sizing pass; callers decide what to persist or write.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame

from tieout.config import CHECKS, CheckSpec
from tieout.operators import dedupe, reconcile
from tieout.operators.staging import Staged, dim_account, stage_all
from tieout.sources.feeds import Feeds

#: Mart names in publishing order; all but the dimension are cycle-partitioned.
MART_NAMES = (
    "dim_account", "fct_payments", "fct_utility_charges", "fct_adjustments",
    "fct_reconciliation", "recon_export",
)
FACT_OF_CHECK = {"payment": "fct_payments", "charge": "fct_utility_charges", "adjustment": "fct_adjustments"}


@dataclass
class Reconciled:
    """Every intermediate and published result of one history, built on demand."""

    staged: Staged
    routing: dict = field(default_factory=dict)

    @classmethod
    def from_feeds(cls, feeds: Feeds, **routing) -> "Reconciled":
        return cls(stage_all(feeds), routing)

    @cached_property
    def zeroed(self) -> DataFrame:
        return dedupe.zero_out_dedupe(self.staged, CHECKS, **self.routing)

    @cached_property
    def totals(self) -> DataFrame:
        return reconcile.detail_totals(self.zeroed)

    @cached_property
    def rollup(self) -> DataFrame:
        return reconcile.check_rollup(self.staged, self.totals)

    @cached_property
    def pivoted(self) -> DataFrame:
        return reconcile.pivot_checks(self.rollup)

    @cached_property
    def assembled(self) -> DataFrame:
        return reconcile.assemble_summaries(self.staged)

    @cached_property
    def verdict(self) -> DataFrame:
        return reconcile.reconciliation(self.assembled, self.pivoted)

    @cached_property
    def dim(self) -> DataFrame:
        return dim_account(self.staged)

    @cached_property
    def export(self) -> DataFrame:
        return reconcile.recon_export(self.verdict, self.dim)

    def materialized(self, work_dir: str) -> "Reconciled":
        """Write the zero-out and the verdict once as Parquet under ``work_dir``
        (a shared folder) and read them back.

        Both feed many rules and writes; reading them back from Parquet cuts
        their lineage and lets every later reader scan only its columns,
        which an RDD checkpoint (whole rows) would not.
        """
        spark = self.zeroed.sparkSession
        for name in ("zeroed", "verdict"):
            path = os.path.join(work_dir, name)
            getattr(self, name).write.mode("overwrite").option("compression", "zstd").parquet(path)
            self.__dict__[name] = spark.read.parquet(path)
        return self

    def fact(self, spec: CheckSpec) -> DataFrame:
        return reconcile.fact_table(self.zeroed, spec)

    def marts(self) -> dict[str, DataFrame]:
        out = {"dim_account": self.dim}
        for c in CHECKS:
            out[FACT_OF_CHECK[c.name]] = self.fact(c)
        out["fct_reconciliation"] = self.verdict
        out["recon_export"] = self.export
        return out


def quality_models(r: Reconciled) -> dict[str, DataFrame]:
    """The tables the quality rules read, by model name."""
    models = {f"stg_{name}": r.staged.table(name) for name in (
        "accounts", "payments", "remits", "utility_charges", "cust_charges",
        "adjustment_amts", "adjustments", "export_rc")}
    models.update(r.marts())
    models["zeroed"] = r.zeroed
    models["rollup"] = r.rollup
    return models
