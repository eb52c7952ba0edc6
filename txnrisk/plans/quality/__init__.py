"""Profiling and data-quality checks for the transaction table."""
