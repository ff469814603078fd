"""tieout: tie detail ledgers to their control totals with Spark.

For each account and billing cycle the library checks payments, charges and
adjustments against their summary rows, zeroes repeated amounts while that
moves a ledger toward its summary (every record is kept), verifies the
reported charge-minus-remit difference, routes what still does not tie to
manual review with an audit note, and derives KPIs, queues, drill-downs,
exports and data-quality rules from the result.

Everything is a function from DataFrames to DataFrames; only
``tieout.sources`` and the jobs in ``tieout.plans`` read or write storage.
"""

__version__ = "0.1.0"
