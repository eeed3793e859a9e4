"""Merge late and corrected readings into the stored readings."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millgain import schemas
from millgain.functions.numbers import is_present
from millgain.operators.joins import (
    MaterializedFrame,
    find_skewed_keys,
    materialize_with_stats,
    with_bloom_filter_flag,
)
from millgain.operators.merge import (
    TASK,
    gather,
    top_row_per_key,
    materialize_with_partitions,
)
from millgain.sources.plant import Plant
from millgain.sources.store import DAY, Store, by_day

READING_KEY = ["ts", "tag"]
PRECEDENCE_COLUMNS = ("received_at", "value")
KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"
HISTORY_SCHEMA = schemas.build_schema(schemas.LATE_READINGS, origin=schemas.TEXT)

# A merge shuffles all rows of files below this size, so repeated merges do not accumulate small files.
SMALL_FILE_BYTES = 64 * 2**10


def is_valid_correction() -> Column:
    """Return a predicate for late readings that have a tag, timestamp, arrival time and value."""
    return (
        F.isnotnull("tag")
        & F.isnotnull("ts")
        & F.isnotnull("received_at")
        & is_present("value")
    )


def get_latest_corrections(late_readings: DataFrame) -> DataFrame:
    """Return the last-received valid correction per tag and timestamp, breaking ties by largest value."""
    return top_row_per_key(
        late_readings.where(is_valid_correction()), READING_KEY, PRECEDENCE_COLUMNS
    )


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a ``spread`` salt column that lets rows with the same key go to different shuffle partitions.

    Readings without a correction need not be co-located. If a skewed key has a correction, its original
    readings are collapsed to a single row.
    """
    is_correction = F.isnotnull("received_at")
    can_salt = F.isnull("ts") | F.isnull("tag")
    originals = df.where(~is_correction)
    corrections = df.where(is_correction)
    skewed_keys = materialize_with_stats(find_skewed_keys(originals, READING_KEY))
    if skewed_keys.n_rows:
        corrected_keys = materialize_with_stats(
            skewed_keys.for_join.join(corrections, READING_KEY)
            .select(READING_KEY)
            .distinct()
        )
        df = (
            originals.join(corrected_keys.for_join, READING_KEY, "left_anti")
            .join(skewed_keys.for_join, READING_KEY, "left")
            .unionByName(corrections, allowMissingColumns=True)
            .unionByName(corrected_keys.frame, allowMissingColumns=True)
        )
        can_salt |= F.isnotnull("n_rows")
    return df.withColumn("spread", F.when(can_salt, F.col("value")))


def _settled(gathered: DataFrame) -> DataFrame:
    """Keep the latest correction per key and set its ``origin``; keep all readings of uncorrected keys."""
    precedence_window = Window.partitionBy(DAY, *READING_KEY, TASK).orderBy(
        *map(F.desc, PRECEDENCE_COLUMNS)
    )
    key_window = precedence_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_correction = F.isnotnull("received_at")
    # Reuse a stored correction's origin. Only a key's first correction derives it from the original readings.
    is_replacement = F.coalesce(
        F.max(F.when(is_correction, F.col("origin") == REPLACED)).over(key_window),
        F.max(~is_correction).over(key_window),
    )
    merge_columns = {
        "stays": (F.row_number().over(precedence_window) == 1)
        | F.isnull(F.max("received_at").over(key_window)),
        "origin": F.when(~is_correction, F.col("origin"))
        .when(is_replacement, REPLACED)
        .otherwise(INSERTED),
    }
    return gathered.withColumns(merge_columns).where("stays")


class ReadingHistory:
    """A readings table that supports upserting corrections.

    A corrected reading keeps its ``received_at``, so the latest correction wins regardless of the order in
    which deliveries are merged. Only the day partitions affected by a delivery are rewritten. Rows that may
    match a correction are merged in a single shuffle; the rest are copied to new files without shuffling.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.table = store.table("reading_history", HISTORY_SCHEMA, by_day("ts"))
        self.quarantine = store.table("rejected_corrections", schemas.LATE_READINGS)

    def add(self, readings: DataFrame) -> None:
        """Append original readings unchanged, skipping those already superseded by a correction."""
        self._take(self.table.read(()), self._as_originals(readings), days=())

    def merge(
        self, late_readings: DataFrame, delivery: str, readings: DataFrame | None = None
    ) -> None:
        """Upsert the latest corrections, each replacing all stored rows with the same tag and timestamp.

        Passing ``readings`` is equivalent to calling ``add`` first, but writes them once instead of twice.
        """
        corrections, days = materialize_with_partitions(
            self.table, get_latest_corrections(late_readings)
        )
        incoming = self.table.complete(
            corrections.frame.withColumn("origin", F.lit(None).cast(schemas.TEXT))
        )
        if readings is not None:
            incoming = incoming.union(self._as_originals(readings))
        candidates, unmoved = self._sift(days, corrections)
        with self.store.publishing():
            self._take(candidates, incoming, days, unmoved)
            if self.store.claim(f"corrections:{delivery}"):
                self.quarantine.append(late_readings.where(~is_valid_correction()))

    def read(self) -> DataFrame:
        """Return all readings with their ``origin``: kept, replaced or inserted."""
        return self.table.read().drop("received_at")

    def _as_originals(self, readings: DataFrame) -> DataFrame:
        defaults = {
            "received_at": F.lit(None).cast(schemas.TIME),
            "origin": F.lit(KEPT),
        }
        return self.table.complete(readings.withColumns(defaults))

    def _sift(
        self, days: Collection[str], corrections: MaterializedFrame
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split the stored rows of ``days`` into merge candidates and rows, if any, that can skip the shuffle."""
        stored = self.table.read(days)
        in_large_file = F.col("_metadata.file_size") >= SMALL_FILE_BYTES
        if (
            set(days).isdisjoint(self.table.partitions)
            or stored.where(in_large_file).isEmpty()
        ):
            return stored, None
        flagged = with_bloom_filter_flag(
            stored.where(in_large_file), corrections, READING_KEY
        )
        # Include stored corrections, since they may supersede a reading that is only arriving now.
        is_candidate = F.col("may_match") | F.isnotnull("received_at")
        candidates, unmoved = (
            flagged.where(condition).drop("may_match")
            for condition in (is_candidate, ~is_candidate)
        )
        return stored.where(~in_large_file).unionByName(candidates), unmoved

    def _take(
        self,
        stored: DataFrame,
        incoming: DataFrame,
        days: Collection[str],
        unmoved: DataFrame | None = None,
    ) -> None:
        """Rewrite the ``days`` that have incoming corrections, and append the readings of other days.

        ``stored`` and ``unmoved`` are the existing rows of ``days``, as split by ``_sift``.
        """
        df = stored.unionByName(incoming).withColumn("is_due", F.lit(True))
        if append_days := set(self.table.partitions).difference(days):
            append_days.intersection_update(
                incoming.agg(
                    F.collect_set(F.expr(self.table.partitioning.key))
                ).first()[0]
            )
            stored_corrections = self.table.read(append_days).where(
                "received_at IS NOT NULL"
            )
            df = df.unionByName(stored_corrections.withColumn("is_due", F.lit(False)))
        df = gather(self.table, _with_salt(df), *READING_KEY, "spread")
        if days or append_days:
            df = _settled(df).where("is_due")
        self.table.replace_gathered(df, days, unmoved)


def merge_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a plant's readings with its late readings merged in."""
    plant = Plant.from_folder(spark, data_dir)
    history = ReadingHistory(Store.scratch(spark, "readings"))
    history.add(plant.readings)
    history.merge(plant.late_readings, delivery=str(data_dir))
    return history.read()
