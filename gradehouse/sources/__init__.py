"""Readers and exporters for the registrar's database, the student office's CSV files and the fee portal's JSON."""
