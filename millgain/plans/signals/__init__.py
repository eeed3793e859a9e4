"""Analyses of the sensor history, independent of any advice."""
