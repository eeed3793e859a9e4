"""Read-only queries, grouped by subject.

Functions that take ``(spark, data_dir)`` are entry points that run a query on a plant's data directory.
The other functions implement the logic and accept a ``Plant`` or DataFrames from any source.
"""
