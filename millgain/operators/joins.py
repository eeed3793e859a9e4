"""Size-aware joins that avoid shuffling the large side when the other side can be broadcast.

A side is always measured before it is broadcast, and falls back to a regular shuffle join if it is
too large. Joins on potentially skewed keys are salted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from millgain.functions.sql import identifier, is_one_of, alias_columns
from millgain.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-task hash table budget for a lookup that is too large to broadcast.
MAX_SHARE_BYTES = 64 * 2**20

# Estimated size of a row in a join's hash table, excluding string data.
ROW_OVERHEAD_BYTES = 48
FIELD_BYTES = 8

# A tag lookup with up to this many rows is also pushed down to the scan as a filter.
MAX_FILTER_TAGS = 2_000

# Any key outside the MAX_SALTED_KEYS most frequent holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 8_192
ROWS_PER_SALT = 128
MAX_SALTS = 4_096

# A key is skewed if it has at least MIN_SAMPLED_ROWS rows in a 1 / SAMPLED_ONE_IN sample. The probability
# of missing a key with 4,096 rows is below 1e-23.
MIN_SAMPLED_ROWS = 4
SAMPLED_ONE_IN = 64

# The Bloom filter has one 64-bit word per KEYS_PER_WORD keys, for a false positive rate of about 1%. Its size
# is capped so that it can be broadcast. Beyond the cap, more keys share each word and that rate rises.
KEYS_PER_WORD = 4
MAX_SCREEN_WORDS = 2**20


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame, with its size and other metrics collected in the same pass."""

    frame: DataFrame
    n_rows: int
    n_bytes: int
    figures: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= MAX_BROADCAST_BYTES

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return F.broadcast(self.frame) if self.is_small else self.frame

    def for_lookup(self, key: Column) -> DataFrame:
        """Like ``for_join``, but avoid sorting the other side. The join ``key`` should have few duplicates.

        A large DataFrame becomes the build side of a shuffled hash join. Its hash tables cannot spill, so it
        is repartitioned if the session's shuffle partitions would each hold more than ``MAX_SHARE_BYTES``.
        """
        if self.is_small:
            return self.for_join
        n_partitions = math.ceil(self.n_bytes / MAX_SHARE_BYTES)
        fits = n_partitions <= int(
            self.frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return (self.frame if fits else self.frame.repartition(n_partitions, key)).hint(
            "shuffle_hash"
        )

    def where(self, condition: str, n_rows: int) -> MaterializedFrame:
        """Filter to the ``n_rows`` rows matching ``condition``, estimating their size without another pass.

        Assumes that the DataFrame has no string columns.
        """
        return MaterializedFrame(
            self.frame.where(condition),
            n_rows,
            self.n_bytes * n_rows // max(self.n_rows, 1),
            {},
        )


def materialize_with_stats(frame: DataFrame, **metric_exprs: str) -> MaterializedFrame:
    """Materialize a flat ``frame``, computing its size and the given SQL aggregates in the same pass."""
    size_exprs = [str(ROW_OVERHEAD_BYTES + FIELD_BYTES * len(frame.columns))] + [
        f"zeroifnull(octet_length({identifier(name)}))"
        for name, dtype in frame.dtypes
        if dtype == "string"
    ]
    observation = Observation()
    aggregates = alias_columns(
        n_rows="count(*)", n_bytes=f"sum({' + '.join(size_exprs)})", **metric_exprs
    )
    materialized = materialize(frame.observe(observation, *aggregates))
    metrics = dict(observation.get)
    return MaterializedFrame(
        materialized, metrics.pop("n_rows"), metrics.pop("n_bytes") or 0, metrics
    )


def join_on_tag(
    readings: DataFrame, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to a lookup by exact ``tag``; ``how`` is ``inner``, ``left`` or ``left_semi``.

    A small lookup is broadcast and joined on the tag hash if there are no collisions, because Spark
    probes a single numeric key several times faster than a string key. For inner and semi joins, the
    tags are also pushed down as a filter, so file and database scans skip other signals.
    """
    tag_hash = F.xxhash64("tag")
    hashed_lookup = lookup.where("tag IS NOT NULL").withColumn("tag_hash", tag_hash)
    head = hashed_lookup.limit(MAX_FILTER_TAGS + 1).toArrow()
    tags, hashes = (
        sorted(head[name].unique().to_pylist()) for name in ("tag", "tag_hash")
    )
    if (
        head.num_rows > MAX_FILTER_TAGS
        or head.nbytes > MAX_BROADCAST_BYTES
        or len(hashes) < len(tags)
    ):
        return readings.join(materialize(lookup), "tag", how)

    in_lookup = is_one_of("tag", tags)
    if how == "left":
        probe_side = readings.withColumn("tag_hash", F.when(in_lookup, tag_hash))
    else:
        probe_side = readings.where(in_lookup).withColumn("tag_hash", tag_hash)
    build_side = readings.sparkSession.createDataFrame(head, hashed_lookup.schema).drop(
        "tag"
    )
    return probe_side.join(F.broadcast(build_side), "tag_hash", how).drop("tag_hash")


def with_bloom_filter_flag(
    df: DataFrame, other: MaterializedFrame, keys: list[str]
) -> DataFrame:
    """Add ``may_match``, which is true for all rows whose ``keys`` occur in ``other``, plus a few false positives.

    Uses a blocked Bloom filter in which each key sets three bits of one word. ``df`` is not shuffled,
    regardless of the size of ``other``.
    """
    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    word_index = F.expr(
        f"pmod(shiftright({key_hash}, 18), {_bloom_filter_words(other)})"
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom = materialize(
        other.frame.groupBy(word_index.alias("_word")).agg(
            *alias_columns(_bits=f"bit_or({mask})")
        )
    )
    return (
        df.withColumns({"_word": word_index, "_own": F.expr(mask)})
        .join(F.broadcast(bloom), "_word", "left")
        .withColumn("may_match", F.expr("(zeroifnull(_bits) & _own) = _own"))
        .drop("_word", "_own", "_bits")
    )


def _bloom_filter_words(other: MaterializedFrame) -> int:
    return min(other.n_rows // KEYS_PER_WORD + 1, MAX_SCREEN_WORDS)


def narrow(df: DataFrame, other: MaterializedFrame, keys: list[str]) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter, only if the filter can be broadcast and ``other`` cannot."""
    bloom_bytes = _bloom_filter_words(other) * (ROW_OVERHEAD_BYTES + 2 * FIELD_BYTES)
    if other.is_small or bloom_bytes > MAX_BROADCAST_BYTES:
        return df
    return with_bloom_filter_flag(df, other, keys).where("may_match").drop("may_match")


def find_skewed_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Detect skewed keys from a sample and estimate their ``n_rows``, for choosing a plan.

    When almost all keys are rare, an exact count would need a shuffle as large as the query itself.
    """
    sample = df.select(keys).dropna().sample(fraction=1 / SAMPLED_ONE_IN, seed=0)
    key_counts = sample.groupBy(keys).count().where(F.col("count") >= MIN_SAMPLED_ROWS)
    # Re-alias the columns to avoid ambiguous references when the result is joined back to ``df``.
    return key_counts.select(*keys, F.col("count") * SAMPLED_ONE_IN).toDF(
        *keys, "n_rows"
    )


def salted_join(
    df: DataFrame,
    other: DataFrame,
    keys: list[str],
    key_counts: DataFrame,
    how: str = "inner",
    by: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``other``, salting skewed keys. ``key_counts`` has each key's ``n_rows``.

    Rows with the most frequent keys are salted with a hash of the ``by`` columns (all columns by default),
    and the matching rows of ``other`` are replicated for every salt. Keys are numbers or timestamps, so
    the broadcast list of hot keys is bounded in size.
    """
    n_salts = F.least(F.ceil(F.col("n_rows") / ROWS_PER_SALT), F.lit(MAX_SALTS)).alias(
        "n_salts"
    )
    ranked = key_counts.where(F.col("n_rows") > ROWS_PER_SALT).orderBy(
        F.desc("n_rows"), *keys
    )
    top_keys = materialize_with_stats(
        ranked.limit(MAX_SALTED_KEYS).select(*keys, n_salts)
    )
    if not top_keys.n_rows:
        return df.join(other, keys, how)

    hot_keys = F.broadcast(top_keys.frame)
    n_buckets = F.coalesce("n_salts", F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*(by or df.columns)), n_buckets)
    )
    replicated = other.join(hot_keys, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), n_buckets - 1))
    )
    return (
        salted.drop("n_salts")
        .join(replicated.drop("n_salts"), [*keys, "salt"], how)
        .drop("salt")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` against a summary that has one row per key, with the key's row count in ``n_rows``."""
    summary = materialize(summary)
    return salted_join(df, summary.drop("n_rows"), keys, summary, how)
