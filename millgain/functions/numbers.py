"""Validity checks for sensor values. In Spark, NaN is not null and compares greater than any threshold."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_present(value: Column | str) -> Column:
    """Return true unless the value is null or NaN. Infinite values count as present."""
    return F.isnotnull(value) & ~F.isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return F.isnotnull(value) & (F.abs(value) < math.inf)


def finite_or(value: Column, fallback: Column | float | None) -> Column:
    """Return the value if it is finite, otherwise the fallback."""
    return F.when(is_finite(value), value).otherwise(fallback)
