"""Models that are trained on a plant's history, saved, and loaded for scoring.

Predictive models are trained only on the earlier part of the history, so the rows marked
``is_test`` measure out-of-sample performance.
"""
