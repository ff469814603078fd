"""DataFrame operators of the reconciliation: staging, zero-out, tie-out,
verdict, reports and data-quality rules."""
