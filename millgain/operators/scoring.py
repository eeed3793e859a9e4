"""Compute throughput gains from baseline and response windows.

An *anchor* is a row with ``n_molino``, ``run_at`` and ``action_at``; other columns, such as
``slot``, are passed through. The baseline window ends at the run and the response window starts at
the action. Readings are pre-aggregated into a few clock-aligned *cells* per window, so only that step
processes the full data volume. Later steps handle a few rows per anchor and share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millgain.functions.clock import block_start, common_bucket_minutes, period_start
from millgain.functions.rules import block_delta, classify_case
from millgain.functions.sql import alias_columns
from millgain.operators.catalog import ROLE_COLUMNS, grinding_catalog, route_readings
from millgain.operators.schedule import Calendar, slot_anchors
from millgain.operators.totals import plant_instant_totals, sum_totals
from millgain.operators.windows import Span, Windows, lookahead, lookback
from millgain.settings import Settings
from millgain.sources.plant import Plant

BASELINE, RESPONSE = "baseline", "response"
GAIN_KEY = ["slot", "n_molino"]

# Absolute tolerance, in tonnes, for treating two gains as equal.
GAIN_TOLERANCE = 0.000001


def in_phase(phase: str) -> Column:
    """Return a predicate that matches rows in the given window phase."""
    return F.expr(f"phase = '{phase}'")


def gain_spans(settings: Settings) -> dict[str, Span]:
    """Return an anchor's baseline and response spans, keyed by phase."""
    return {
        BASELINE: lookback("run_at", settings.baseline_minutes),
        RESPONSE: lookahead("action_at", settings.response_minutes),
    }


def gain_cell_minutes(settings: Settings) -> int:
    """Return the cell width, in minutes, that rolls up into both buckets and blocks."""
    return common_bucket_minutes(settings.bucket_minutes, settings.block_minutes)


def cell_totals(
    instant_totals: DataFrame, windows: Windows, width_minutes: int
) -> DataFrame:
    """Aggregate per-timestamp totals by window and clock-aligned ``cell``."""
    cell = period_start("ts", width_minutes).alias("cell")
    return windows.join(instant_totals).groupBy(*windows.keys, cell).agg(*sum_totals())


def gain_cells(plant: Plant, anchors: DataFrame, *phases: str) -> DataFrame:
    """Compute ``cell_totals`` for valid readings in the anchors' windows, optionally limited to ``phases``."""
    spans = gain_spans(plant.settings)
    windows = Windows(anchors, **{phase: spans[phase] for phase in phases or spans})
    return cell_totals(
        plant_instant_totals(plant, windows), windows, gain_cell_minutes(plant.settings)
    )


def reading_weighted_mean(phase: str, window_spec: WindowSpec | None = None) -> Column:
    """Return an aggregate for a phase's mean throughput, weighting each cell by its reading count."""
    sums = [
        F.sum(F.when(in_phase(phase), F.col(name)))
        for name in ("sum_tph", "n_readings")
    ]
    total, count = (
        [column.over(window_spec) for column in sums] if window_spec else sums
    )
    return total / count


def mean_of_cells(phase: str) -> Column:
    """Return an aggregate for a phase's mean throughput, weighting all cells equally."""
    return F.avg(F.when(in_phase(phase), F.col("sum_tph") / F.col("n_readings")))


def period_means(
    cells: DataFrame, keys: Sequence[str], bucket_minutes: int, block_minutes: int | str
) -> DataFrame:
    """Compute ``n_readings``, ``mean_tph`` and ``mean_hl`` per anchor, phase and non-empty ``period``.

    Baseline periods are clock-aligned buckets. Response periods are blocks aligned to midnight on
    the day of the window's first reading; they do not reset at the next midnight.
    """
    is_response = f"phase = '{RESPONSE}'"
    first_response = F.expr(f"min(if({is_response}, cell, NULL))").over(
        Window.partitionBy(*keys)
    )
    period = block_start(
        "cell",
        origin=f"date(if({is_response}, first_response, cell))",
        width_minutes=f"if({is_response}, {block_minutes}, {bucket_minutes})",
    )
    aggregates = alias_columns(
        n_readings="sum(n_readings)",
        mean_tph="sum(sum_tph) / sum(n_readings)",
        mean_hl="sum(sum_hl) / sum(n_readings)",
    )
    cells_with_origin = cells.withColumn("first_response", first_response)
    return cells_with_origin.groupBy(*keys, "phase", period.alias("period")).agg(
        *aggregates
    )


def baseline_means() -> dict[str, Column]:
    """Return baseline aggregates over ``period_means``, weighting buckets equally regardless of reading count."""
    return {
        "baseline": F.expr(f"avg(if(phase = '{BASELINE}', mean_tph, NULL))"),
        "baseline_hl": F.expr(f"avg(if(phase = '{BASELINE}', mean_hl, NULL))"),
    }


def pair_baseline_response(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return response blocks with their anchor's ``baseline_means``, dropping anchors that have no baseline."""
    # A fixed order makes floating-point sums deterministic, so a borderline mill always gets the same case.
    anchor_window = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    with_baseline = periods.withColumns(
        {name: mean.over(anchor_window) for name, mean in baseline_means().items()}
    )
    return with_baseline.where(in_phase(RESPONSE) & F.col("baseline").isNotNull()).drop(
        "phase"
    )


def scored_blocks(
    cells: DataFrame,
    keys: Sequence[str],
    settings: Settings,
    width_column: str | None = None,
) -> DataFrame:
    """Return the ``pair_baseline_response`` blocks with each block's ``delta`` in tonnes.

    ``width_column`` names a key column with a per-anchor block width that overrides ``settings.block_minutes``.
    """
    width = width_column or settings.block_minutes
    blocks = pair_baseline_response(
        period_means(cells, keys, settings.bucket_minutes, width), keys
    )
    return blocks.withColumn(
        "delta", block_delta(F.col("mean_tph"), F.col("baseline"), F.expr(str(width)))
    )


def sum_gains(blocks: DataFrame, keys: Sequence[str], settings: Settings) -> DataFrame:
    """Aggregate blocks per anchor into ``baseline``, ``baseline_hl``, ``caso``, ``n_blocks`` and ``gain``."""
    case = classify_case(F.col("baseline"), F.col("baseline_hl"), settings.case_ratio)
    totals = alias_columns(n_blocks="count(*)", gain="sum(delta)")
    return blocks.groupBy(*keys, "baseline", "baseline_hl").agg(
        case.alias("caso"), *totals
    )


def score_cells(cells: DataFrame, keys: Sequence[str], settings: Settings) -> DataFrame:
    """Compute per-anchor gains (see ``sum_gains``) from cell totals."""
    return sum_gains(scored_blocks(cells, keys, settings), keys, settings)


def score_instants(
    instant_totals: DataFrame, windows: Windows, settings: Settings
) -> DataFrame:
    """Compute per-anchor gains (see ``sum_gains``) from per-timestamp totals and ``gain_spans`` windows."""
    cells = cell_totals(instant_totals, windows, gain_cell_minutes(settings))
    return score_cells(cells, windows.anchor_columns, settings)


def score(plant: Plant, anchors: DataFrame) -> DataFrame:
    """Compute gains (see ``sum_gains``) for anchors that have valid readings in both windows.

    Every non-empty block counts in full, even if the window only partly overlaps it. With hourly
    blocks, a one-hour window that crosses an hour boundary is therefore credited two hours of gain.
    """
    return score_cells(gain_cells(plant, anchors), anchors.columns, plant.settings)


def slot_gains(plant: Plant, calendar: Calendar | None = None) -> DataFrame:
    """Compute the gain per mill and closed slot. This is the report in long format."""
    return score(plant, slot_anchors(plant, calendar))


def anchors_affected_by(
    readings: DataFrame, plant: Plant, anchors: DataFrame
) -> DataFrame:
    """Return the anchors whose gain may depend on throughput or limit values in ``readings``."""
    entries = (
        grinding_catalog(plant).select("n_molino", *ROLE_COLUMNS.values()).distinct()
    )
    windows = Windows(anchors, **gain_spans(plant.settings))
    return (
        windows.join(route_readings(readings, entries, *ROLE_COLUMNS))
        .select(anchors.columns)
        .distinct()
    )


def gains_agree(left: str, right: str) -> Column:
    """Return a null-safe equality predicate with ``GAIN_TOLERANCE``. Null equals only null, never 0."""
    is_close = F.abs(F.col(left) - F.col(right)) <= GAIN_TOLERANCE
    return F.col(left).eqNullSafe(F.col(right)) | is_close.eqNullSafe(True)
