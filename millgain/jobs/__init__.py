"""Batch jobs that maintain stored tables.

Each job takes its inputs and a ``Store`` from the caller. Its ``(spark, data_dir)`` wrapper
runs the job on a plant directory using a temporary store, leaves the directory unchanged, and
returns the stored result.
"""
