"""Aggregates and rankings for reporting on the recommender's results."""
