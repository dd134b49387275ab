"""Declarative data quality rules, validation before warehouse loads, cross-source audits, run metrics and alerts."""
