"""Single source of truth for the plant's business rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from millgain.settings import ThresholdBand

AT_LIMIT, WITH_HEADROOM = CASES = (1, 2)


def is_eligible() -> Column:
    """Return true unless the action's mill was already within limits. A null flag counts as eligible."""
    return F.expr("NOT coalesce(entre_limites, false)")


def grinding_threshold(bands: Sequence[ThresholdBand]) -> Column:
    """Return the throughput that ``related_equipment`` must exceed. Unknown codes get null and never pass."""

    def build_code_predicate(band: ThresholdBand) -> str:
        if band.first_code is None:
            return f"<= {band.last_code:d}"
        return f"BETWEEN {band.first_code:d} AND {band.last_code:d}"

    branches = (
        f"WHEN related_equipment {build_code_predicate(band)} THEN {float(band.tph)!r}D"
        for band in bands
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def classify_case(baseline: Column, baseline_hl: Column, ratio: float) -> Column:
    """Return case 1 if the mill's baseline is at least ``ratio`` times its high limit, otherwise case 2."""
    return F.when(baseline >= baseline_hl * ratio, AT_LIMIT).otherwise(WITH_HEADROOM)


def block_delta(mean_tph: Column, baseline: Column, block_minutes: Column) -> Column:
    """Return the tonnes gained by running at ``mean_tph`` instead of ``baseline`` for a full block."""
    return (mean_tph - baseline) * (block_minutes / 60)
