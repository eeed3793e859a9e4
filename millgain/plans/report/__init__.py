"""Queries for each stage of the gain report, for tracing a value back to its source readings."""
