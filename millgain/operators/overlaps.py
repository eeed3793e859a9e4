"""Window totals whose cost does not depend on how much the windows overlap.

An interval join duplicates a reading for every window that contains it. That is fine for one window
per slot, but with one window per run it grows with the product of readings and runs. Instead, this
module computes prefix and suffix sums once per time bucket (``cell``), and each window looks them up
at its boundaries within each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import (
    common_bucket_minutes,
    minutes,
    period_start,
    clock_resolution,
)
from millgain.operators.scoring import gain_spans
from millgain.operators.series import Chunks, accumulate
from millgain.operators.tasks import repartition_by_size
from millgain.operators.totals import TOTALS, plant_instant_totals
from millgain.operators.windows import lookback, explode_windows
from millgain.sources.plant import Plant

# A mill's buckets within a period of this length share a partition. This keeps an anchor's boundary
# rows adjacent in the shuffle, so they compress well.
TOGETHER_MINUTES = 480


def cumulative_totals_at(
    plant: Plant, boundaries: DataFrame, width_minutes: int
) -> DataFrame:
    """Add each boundary's time bucket as ``cell``, and its mill's cumulative totals within that bucket.

    ``<total>_until`` covers the valid readings up to ``ts`` and ``<total>_from`` those from ``ts``
    onwards. Both are inclusive, and null if there are no readings. The boundaries are unioned and sorted
    with the readings, keeping all their columns, to avoid shuffling the totals for a join.
    """
    chunks = Chunks(plant.mills.by_tag(plant.readings), ["n_molino"], width_minutes)
    names_by_direction = [
        [f"{total}_{direction}" for total in TOTALS] for direction in ("until", "from")
    ]
    total_cols = [
        F.col(total).alias(name)
        for names in names_by_direction
        for total, name in zip(TOTALS, names)
    ]
    totals = plant_instant_totals(plant).select("n_molino", "ts", *total_cols)
    flagged_boundaries = boundaries.withColumn("is_cut", F.lit(True))
    df = chunks.assign(totals.unionByName(flagged_boundaries, allowMissingColumns=True))
    df = df.withColumn("cell", period_start("ts", width_minutes))
    prefix_sums, suffix_sums = (
        {name: F.sum(name) for name in names} for names in names_by_direction
    )
    n_rows = chunks.n_rows + boundaries.count()
    keys = ["n_molino", "cell"]
    is_boundary = F.col("is_cut")
    if chunks.are_whole_periods:
        df = repartition_by_size(
            df.withColumn("chunk", period_start("cell", TOGETHER_MINUTES)),
            n_rows,
            "chunk",
            "n_molino",
        )
        cumulative = accumulate(
            df, keys, is_boundary, prefix_sums, suffix_sums, single_chunk=True
        )
    else:
        cumulative = accumulate(
            df, keys, is_boundary, prefix_sums, suffix_sums, n_rows=n_rows
        )
    return cumulative.drop("chunk", "is_cut")


def overlapping_gain_cells(
    plant: Plant, anchors: DataFrame, **lookbacks: int
) -> DataFrame:
    """Compute the same result as ``scoring.gain_cells`` for anchors that may be arbitrarily close together.

    ``lookbacks`` maps the names of additional windows ending at the run to their lengths in minutes.
    """
    settings = plant.settings
    spans = gain_spans(settings) | {
        name: lookback("run_at", length) for name, length in lookbacks.items()
    }
    # No window is shorter than a bucket, so none starts and ends strictly inside the same bucket.
    width = common_bucket_minutes(
        settings.bucket_minutes,
        settings.block_minutes,
        settings.baseline_minutes,
        settings.response_minutes,
        *lookbacks.values(),
    )
    is_first = F.col("cell") == F.col("first_cell")
    end_ts = F.least("closes_at", F.col("cell") + minutes(width) - clock_resolution())
    boundaries = (
        explode_windows(anchors, **spans)
        .withColumn("first_cell", period_start("opens_at", width))
        .withColumn(
            "cell", F.explode(F.sequence("first_cell", "closes_at", minutes(width)))
        )
        .withColumn("ts", F.when(is_first, F.col("opens_at")).otherwise(end_ts))
    )
    total_cols = [
        F.when(is_first, F.col(f"{total}_from"))
        .otherwise(F.col(f"{total}_until"))
        .alias(total)
        for total in TOTALS
    ]
    return (
        cumulative_totals_at(plant, boundaries, width)
        .select(*anchors.columns, "phase", "cell", *total_cols)
        .where(F.col("n_readings").isNotNull())
    )
