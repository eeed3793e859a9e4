"""Exact quantiles and robust location estimates for groups that may be too large to sort in one task.

Both are found at the point where a cumulative sum over a group's sorted values first reaches a
target. Finding that point does not require a full sort: aggregate the values into bins, locate the
bin that contains it, and refine only that bin.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millgain.operators.joins import materialize_with_stats
from millgain.sources.workspace import materialize

# Groups with more rows than this are reduced by binning before they are sorted.
MAX_SORTED_ROWS = 200_000

# Bins per unit of log(1 + |value|) in successive passes. The last separates all but adjacent doubles.
BIN_SCALES = (2.0**6, 2.0**18, 2.0**30, 2.0**42)


def _max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def _with_running_sums(
    df: DataFrame, keys: Sequence[str], sums: Sequence[str]
) -> DataFrame:
    """Add ``<name>_so_far`` (cumulative, in value order) and ``<name>_total`` for each column in ``sums``."""
    running_window = Window.partitionBy(*keys).orderBy("value")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    frames = {"so_far": running_window, "total": group_window}
    return df.withColumns(
        {
            f"{name}_{suffix}": F.sum(name).over(frame)
            for name in sums
            for suffix, frame in frames.items()
        }
    )


def _narrow(
    df: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str],
    conditions: Sequence[Column],
    scale: float,
) -> DataFrame:
    """Aggregate to one row per value in bins where a condition first holds, and one row per bin elsewhere."""
    value = F.col("value")
    binned = df.withColumn(
        "bin", F.rint(F.signum(value) * F.log1p(F.abs(value)) * scale)
    )
    bins = binned.groupBy(*keys, "bin").agg(
        F.max(value).alias("value"), *[F.sum(name).alias(name) for name in sums]
    )
    value_window = Window.partitionBy(*keys).orderBy(value)
    is_target_bin = reduce(
        or_,
        [cond & ~F.lag(cond, default=False).over(value_window) for cond in conditions],
    )
    bins = materialize(
        _with_running_sums(bins, keys, sums).withColumn("decisive", is_target_bin)
    )
    target_bins = materialize_with_stats(bins.where("decisive").select(*keys, "bin"))
    target_values = (
        binned.join(target_bins.for_join, [*keys, "bin"], "left_semi")
        .groupBy(*keys, value)
        .agg(*[F.sum(name).alias(name) for name in sums])
    )
    return materialize(
        target_values.unionByName(
            bins.where(~F.col("decisive")).select(target_values.columns)
        )
    )


class WeightedGroups:
    """Groups of weighted values, stored as rows with ``keys``, a ``value`` and an integer ``weight``.

    ``largest`` is an upper bound on rows per group and determines whether groups are binned before sorting.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], max_group_rows: int) -> None:
        self.rows = df
        self.keys = list(keys)
        self.largest = max_group_rows

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> WeightedGroups:
        """Materialize ``df`` and bound its group sizes. ``weight`` defaults to 1 if the column is missing."""
        materialized = materialize_with_stats(df)
        is_small = materialized.n_rows <= MAX_SORTED_ROWS // 2
        max_group_rows = (
            materialized.n_rows
            if is_small
            else _max_group_size(materialized.frame, keys)
        )
        weight = F.col("weight") if "weight" in df.columns else F.lit(1)
        return cls(
            materialized.frame.withColumn("weight", weight), keys, max_group_rows
        )

    def values_at(self, **ranks: Column) -> DataFrame:
        """Return each group's value at each 1-based rank, in ascending order.

        Ranks are expressions in terms of ``group_size()``, which is also included in the result.
        """
        conditions = {
            name: F.col("weight_so_far") >= rank for name, rank in ranks.items()
        }
        aggregates = [
            F.min(F.when(cond, F.col("value"))).alias(name)
            for name, cond in conditions.items()
        ]
        return (
            self._in_order(["weight"], conditions)
            .groupBy(*self.keys, group_size())
            .agg(*aggregates)
        )

    def quantiles(self, **probabilities: float) -> DataFrame:
        """Compute quantiles per group, interpolating linearly between the two nearest values."""
        offsets = {
            name: (group_size() - 1) * probability
            for name, probability in probabilities.items()
        }
        neighbours = self.values_at(
            **{
                f"{name}_below": F.floor(offset) + 1 for name, offset in offsets.items()
            },
            **{f"{name}_above": F.ceil(offset) + 1 for name, offset in offsets.items()},
        )

        def interpolate(name: str) -> Column:
            lower = F.col(f"{name}_below")
            upper = F.col(f"{name}_above")
            fraction = offsets[name] % 1
            return F.when(lower == upper, lower).otherwise(
                lower * (1 - fraction) + upper * fraction
            )

        return neighbours.select(
            *self.keys, *[interpolate(name).alias(name) for name in probabilities]
        )

    def with_median_and_mad(self) -> DataFrame:
        """Add the group's ``median`` and median absolute deviation (``mad``) to each row."""
        with_median = self.rows.join(
            materialize_with_stats(self.quantiles(median=0.5)).for_join, self.keys
        )
        deviations = with_median.withColumn(
            "value", F.abs(F.col("value") - F.col("median"))
        )
        mads = WeightedGroups(deviations, self.keys, self.largest).quantiles(mad=0.5)
        return with_median.join(materialize_with_stats(mads).for_join, self.keys)

    def huber_levels(self, clip_mads: float) -> DataFrame:
        """Compute each group's Huber M-estimate of location as ``level``.

        The estimate is the root of the sum of residuals clipped to ``clip_mads`` MADs. That sum is
        piecewise linear and non-increasing, with breakpoints at ``value - clip`` and ``value + clip``.
        Cumulative sums over the breakpoints identify the segment that crosses zero, so no iterative
        solver is needed. Groups with a MAD of 0 fall back to the median.
        """
        value = F.col("value")
        weight = F.col("weight")
        clip = F.col("clip")
        # The estimate is within one clip of the median, so clamping offsets to three clips does not change it.
        offset = F.greatest(-3 * clip, F.least(value - F.col("median"), 3 * clip))
        breakpoint_pair = F.array(
            F.struct((offset - clip).alias("value"), weight.alias("slope")),
            F.struct((offset + clip).alias("value"), (-weight).alias("slope")),
        )
        keys = [*self.keys, "median", "clip"]
        breakpoints = (
            self.with_median_and_mad()
            .withColumn("clip", F.col("mad") * clip_mads)
            .select(*keys, (weight * clip / 2).alias("pull"), F.inline(breakpoint_pair))
            .withColumn("moment", F.col("slope") * value)
        )
        residual_sum = (
            F.col("pull_total") + F.col("moment_so_far") - F.col("slope_so_far") * value
        )
        running_sums = WeightedGroups(breakpoints, keys, 2 * self.largest)._in_order(
            ["pull", "slope", "moment"], {"root": residual_sum <= 0}
        )
        root = value + F.try_divide(residual_sum, F.col("slope_so_far"))
        offset_from_median = F.max_by(root, F.when(residual_sum > 0, value))
        level = F.col("median") + F.coalesce(offset_from_median, F.lit(0.0))
        return (
            running_sums.groupBy(*keys)
            .agg(level.alias("level"))
            .select(*self.keys, "level")
        )

    def _in_order(
        self, sums: Sequence[str], conditions: Mapping[str, Column]
    ) -> DataFrame:
        """Compute cumulative sums, retaining at least the first row that meets each condition and its predecessor.

        Conditions must be monotonic: once true, they must stay true for all larger values.
        """
        df = self.rows.select(*self.keys, "value", *sums)
        max_group_rows = self.largest
        for scale in BIN_SCALES:
            if max_group_rows <= MAX_SORTED_ROWS:
                break
            df = _narrow(df, self.keys, sums, list(conditions.values()), scale)
            max_group_rows = _max_group_size(df, self.keys)
        return _with_running_sums(df, self.keys, sums)


def group_size() -> Column:
    """Return the column holding a group's total weight, for use in ``WeightedGroups.values_at``."""
    return F.col("weight_total")
