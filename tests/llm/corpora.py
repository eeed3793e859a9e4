"""Helpers for building small test corpora. All words and texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = ("ba", "ke", "mi", "no", "pu", "ra", "se", "ti", "vo", "zu", "län", "ré")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "\n\ntwo  words\r\n",
    "no\u00a0break\u2003em\u0085next \u3000 wide",
    "日本語のテキスト 😀😀 İSTANBUL ǅ e\u0301",
    "nul\x00inside 1234 !!! it's 'quoted'",
]


def words(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    ]


def random_text(
    rng: random.Random, n_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(words(rng, n_words, syllables))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark: SparkSession, rows, extra_columns: str = "") -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, ...)`` rows."""
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string{extra_columns}"
    ).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns, plus some whose names collide with the operators' internal columns."""
    internal_names = (
        "result",
        "row",
        "key_id",
        "key_text",
        "n_rows",
        "salt",
        "node",
        "odd.name",
    )
    return df.withColumns({name: F.lit("mine") for name in (*names, *internal_names)})


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_null_safe(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_null_safe(rows) -> list:
    """Sort rows by ``repr`` so that nulls do not cause comparison errors."""
    return sorted(rows, key=repr)
