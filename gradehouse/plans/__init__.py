"""Scheduled and manual jobs that load source data through the raw and staging zones into the warehouse."""
