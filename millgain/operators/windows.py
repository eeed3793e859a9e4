"""Interval joins between time-stamped rows and time windows of the same mill."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millgain.functions.clock import minutes, period_start, clock_resolution
from millgain.functions.sql import time_literal
from millgain.operators.joins import materialize_with_stats, narrow

JOIN_CELL_MINUTES = 60
SPAN_TYPE = "struct<phase: string, opens_at: timestamp_ntz, closes_at: timestamp_ntz>"

# One hashed join key is much faster to probe than two keys. The two range predicates filter out hash collisions.
WINDOW_HASH = "xxhash64(window_owner, window_hour)"
IN_HOUR = f"""
    xxhash64({{owner}}, row_hour) = {WINDOW_HASH}
    AND {{owner}} BETWEEN window_owner AND window_owner
"""
IN_WINDOW = f"{IN_HOUR} AND ts BETWEEN opens_at AND closes_at"
FROM_THE_HOUR = f"{IN_HOUR} AND ts BETWEEN window_hour AND closes_at"


class Span(NamedTuple):
    """A time interval with inclusive start and end bounds."""

    opens_at: Column
    closes_at: Column

    def without_start(self) -> Span:
        """Return this span with its start excluded."""
        return Span(self.opens_at + clock_resolution(), self.closes_at)

    def without_end(self) -> Span:
        """Return this span with its end excluded."""
        return Span(self.opens_at, self.closes_at - clock_resolution())


def lookback(anchor_column: str, span_minutes: int) -> Span:
    """Return a span that ends at the timestamp in ``anchor_column``."""
    return Span(F.col(anchor_column) - minutes(span_minutes), F.col(anchor_column))


def lookahead(anchor_column: str, span_minutes: int) -> Span:
    """Return a span that starts at the timestamp in ``anchor_column``."""
    return Span(F.col(anchor_column), F.col(anchor_column) + minutes(span_minutes))


def explode_windows(anchors: DataFrame, **phases: Span) -> DataFrame:
    """Explode each anchor into one row per named span, with ``phase``, ``opens_at`` and ``closes_at``."""
    spans = [
        F.struct(F.lit(phase), *span).cast(SPAN_TYPE) for phase, span in phases.items()
    ]
    return anchors.select("*", F.inline(F.array(*spans)))


class Windows:
    """Named spans around anchors, prepared for interval joins with rows that have ``n_molino`` and ``ts``.

    Joining on the mill alone would compare each reading with every window of that mill. Instead,
    each window is exploded into the clock hours it overlaps, which gives an equi-join on mill and
    hour. A row falls in exactly one hour, so it matches each window at most once. A span produces
    no window if the anchor's timestamp for it is null. ``owner`` names a column to use as the join
    key instead of the mill.

    A long history has too many windows to broadcast. The rows are then shuffled, but the windows
    remain the build side, so tasks stream the rows without buffering or sorting them.

    Attributes:
        keys: The columns that identify a window: the ``anchor_columns`` and ``phase``.
        days: The dates that the windows overlap, in ISO format.
    """

    def __init__(
        self, anchors: DataFrame, owner: str = "n_molino", /, **phases: Span
    ) -> None:
        self._owner = owner
        self.anchor_columns = anchors.columns
        self.keys = [*anchors.columns, "phase"]
        hours = F.sequence("first_hour", "closes_at", minutes(JOIN_CELL_MINUTES))
        self._by_hour = materialize_with_stats(
            explode_windows(anchors, **phases)
            .withColumn("first_hour", period_start("opens_at", JOIN_CELL_MINUTES))
            .select(
                *self.keys,
                "opens_at",
                "closes_at",
                F.explode(hours).alias("window_hour"),
            )
            .withColumnRenamed(owner, "window_owner"),
            first="string(min(window_hour))",
            last="string(max(closes_at))",
            days="collect_set(string(date(window_hour)))",
        )
        self.days: list[str] = sorted(self._by_hour.figures["days"])

    def restrict(self, df: DataFrame) -> DataFrame:
        """Keep rows in any window using a semi-join. The overall time range is pushed down to the scan."""
        return self._match(df, IN_WINDOW, "left_semi")

    def restrict_from_the_hour(self, df: DataFrame) -> DataFrame:
        """Filter like ``restrict``, with each window's start rounded down to the hour."""
        return self._match(df, FROM_THE_HOUR, "left_semi")

    def join(self, df: DataFrame) -> DataFrame:
        """Inner-join each row to every window that contains it, adding the window's columns."""
        return self._match(df, IN_WINDOW, "inner")

    def exclude(self, df: DataFrame) -> DataFrame:
        """Keep time-stamped rows outside all windows using an anti-join."""
        return self._probe(df, IN_WINDOW, "left_anti")

    def clip(self, df: DataFrame) -> DataFrame:
        """Filter to the windows' overall time range. The predicate is pushed down to the scan."""
        start, end = (
            time_literal(self._by_hour.figures[bound]) for bound in ("first", "last")
        )
        return df.where(f"ts >= {start} AND ts <= {end}")

    def _match(self, df: DataFrame, condition: str, how: str) -> DataFrame:
        return self._probe(self.clip(df), condition, how)

    def _probe(self, df: DataFrame, condition: str, how: str) -> DataFrame:
        df = df.withColumn("row_hour", period_start("ts", JOIN_CELL_MINUTES))
        return (
            (self._narrow(df) if how == "left_semi" else df)
            .join(
                self._by_hour.for_lookup(F.expr(WINDOW_HASH)),
                F.expr(condition.format(owner=self._owner)),
                how,
            )
            .drop("row_hour", "window_owner", "window_hour")
        )

    def _narrow(self, df: DataFrame) -> DataFrame:
        """Pre-filter before a shuffle, dropping nearly all rows in hours that no window overlaps."""
        join_keys = [self._owner, "row_hour"]
        window_hours = self._by_hour.frame.select("window_owner", "window_hour").toDF(
            *join_keys
        )
        return narrow(df, replace(self._by_hour, frame=window_hours), join_keys)
