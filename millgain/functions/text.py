"""Column expressions for names and free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_ADVICE = "unknown"


def normalize_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def advice_kind(description: Column | str) -> Column:
    """Extract the advice type from an action description of the form ``advice: details``."""
    prefix = normalize_text(F.substring_index(description, ":", 1))
    return F.coalesce(F.nullif(prefix, F.lit("")), F.lit(UNKNOWN_ADVICE))


def explode_matching_conditions(**conditions: Column) -> Column:
    """Explode into one row per true condition, labelled with its name. Rows with no match are dropped."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.explode(F.array_compact(F.array(*names)))
