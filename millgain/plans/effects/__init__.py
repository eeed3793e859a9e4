"""Robustness checks for the reported gains: alternative formulas, controls and uncertainty estimates."""
