"""Cycle-by-cycle reconciliation under Structured Streaming."""
