"""Helpers for building expressions as SQL strings.

Every ``Column`` method call is a Py4J round trip, while a SQL expression takes one round trip
regardless of length. The operators shared by all queries use SQL strings so that plans build quickly.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**expressions: str) -> list[Column]:
    """Build columns for ``select`` or ``agg``, aliasing each expression to its keyword name."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def identifier(name: str) -> str:
    """Quote a column name. Names derived from mill labels can contain dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Return a SQL string literal, hex-encoded so that quotes, backslashes and parser settings cannot alter it."""
    return f"string(X'{text.encode().hex()}')"


def time_literal(value: datetime | str | None) -> str:
    """Return a ``TIMESTAMP_NTZ`` literal. Pass a string for years outside Python's datetime range."""
    return f"TIMESTAMP_NTZ '{value}'" if value else "CAST(NULL AS TIMESTAMP_NTZ)"


def is_one_of(column: str, values: Collection[str]) -> Column:
    """Build an exact-match ``IN`` predicate on strings that Spark can push down to the scan."""
    return F.expr(
        f"{column} IN ({', '.join(map(text_literal, values))})" if values else "false"
    )
