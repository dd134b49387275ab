"""Fault injection for the quality gate: corrupt copies of the sources at known rates and report what it detects."""
