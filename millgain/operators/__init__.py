"""Reusable DataFrame transformations used to build the queries and jobs."""
