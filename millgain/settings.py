"""Parameters of the gain formula."""

from __future__ import annotations

import math
from dataclasses import dataclass

MINUTES_PER_DAY = 1440


@dataclass(frozen=True)
class ThresholdBand:
    """Equipment with a code in ``first_code..last_code`` counts as grinding only above ``tph``.

    If ``first_code`` is None, the code range has no lower bound.
    """

    first_code: int | None
    last_code: int
    tph: float


# Throughput, in tonnes per hour, that each class of equipment must exceed to count as grinding.
GRINDING_THRESHOLDS = (
    ThresholdBand(None, 8, 155.0),
    ThresholdBand(9, 12, 160.0),
    ThresholdBand(13, 13, 700.0),
)


@dataclass(frozen=True)
class Settings:
    """Bucket sizes, window lengths and thresholds of the gain formula, validated on construction.

    Attributes:
        slot_minutes: Length of a shift; the report has one row per shift.
        baseline_minutes: Length of the baseline window before the run.
        bucket_minutes: The baseline is the unweighted mean of clock-aligned buckets of this width.
        response_minutes: Length of the response window after the action.
        block_minutes: Width of the response blocks. Every non-empty block is credited in full.
        case_ratio: Fraction of its high limit at or above which a mill is classified as case 1.
        horizon_hours: Lookback period that the scheduled refresh recomputes.
        thresholds: Grinding thresholds by equipment code. Other codes have no valid readings.
    """

    slot_minutes: int = 240
    baseline_minutes: int = 60
    bucket_minutes: int = 15
    response_minutes: int = 60
    block_minutes: int = 60
    case_ratio: float = 0.9
    horizon_hours: int = 48
    thresholds: tuple[ThresholdBand, ...] = GRINDING_THRESHOLDS

    def __post_init__(self) -> None:
        clock_aligned_fields = ("slot_minutes", "bucket_minutes")
        unaligned_fields = (
            "baseline_minutes",
            "response_minutes",
            "block_minutes",
            "horizon_hours",
        )
        for name in clock_aligned_fields + unaligned_fields:
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int) or value <= 0:
                raise ValueError(
                    f"{name} must be a positive whole number, got {value!r}"
                )
            if name in clock_aligned_fields and MINUTES_PER_DAY % value:
                raise ValueError(f"{name} must divide a day evenly, got {value}")
        if not 0 < self.case_ratio < math.inf:
            raise ValueError(
                f"case_ratio must be positive and finite, got {self.case_ratio!r}"
            )
        if not self.thresholds:
            raise ValueError("thresholds must hold at least one band")
