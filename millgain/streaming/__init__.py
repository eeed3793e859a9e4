"""Structured Streaming jobs that incrementally update stored tables as rows arrive.

Each job has a companion ``(spark, data_dir)`` function that replays a plant's folder through it,
stopping and restarting the query between deliveries, and returns the resulting table.
"""
