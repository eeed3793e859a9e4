"""Common streaming job logic: query startup and exactly-once micro-batch processing.

Plant data can arrive arbitrarily late, so no job sets a watermark. Keeping every reading in
Spark's state store would therefore cause unbounded state growth. Jobs keep their state in tables
partitioned by day instead, and each batch reads back only the affected days.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import timedelta
from typing import Any, ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millgain.jobs.retention import reclaim_store
from millgain.schemas import conform_to_schema
from millgain.session import temporary_conf
from millgain.sources.plant import INPUTS, Plant, table_path
from millgain.sources.store import Store

LAST_BATCH = "last_batch"
BATCHES_PER_RECLAIM = 20


def read_input_stream(
    spark: SparkSession, inbox: str, role: str, max_files: int | None = None
) -> DataFrame:
    """Read one input as a Parquet file stream from ``inbox``, which follows the plant folder layout."""
    table_name, schema = INPUTS[role]
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(table_path(inbox, table_name))


class StreamingJob(ABC):
    """A streaming query with a dedicated store for its tables and checkpoint.

    Args:
        plant: Provides the settings and the static tables (registry and catalogue).
        store: The job's store. Reusing the store from a previous run resumes the job.

    Attributes:
        grace: If set, the job periodically deletes data that its own batches superseded at least this long ago.
    """

    # The input roles that the job reads as streams.
    feeds: ClassVar[tuple[str, ...]] = ("readings",)
    output_mode: ClassVar[str] = "append"
    # Spark config overrides for this query only.
    conf: ClassVar[Mapping[str, str]] = {}

    def __init__(self, plant: Plant, store: Store) -> None:
        self.plant = plant
        self.store = store
        self.grace: timedelta | None = None

    @abstractmethod
    def prepare(self, streaming_plant: Plant) -> DataFrame:
        """Build the streaming DataFrame to process from a plant whose ``feeds`` are streams."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output from the store."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit a batch's changes atomically with its ID, so that replayed batches are skipped."""
        if batch_id <= self.store.marks.get(LAST_BATCH, -1):
            # Spark only saves aggregation state when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with self.store.publishing():
            self.absorb(batch_df)
            self.store.marks[LAST_BATCH] = batch_id
        if self.grace is not None and (batch_id + 1) % BATCHES_PER_RECLAIM == 0:
            reclaim_store(self.store, self.grace)

    def start(self, streams: dict[str, DataFrame], **trigger: Any) -> StreamingQuery:
        """Start the query with one stream per role in ``feeds``, from any replayable source.

        ``trigger`` is passed to ``DataStreamWriter.trigger``. By default the query processes all
        available data and then stops.
        """
        validated_streams = {
            role: conform_to_schema(streams[role], INPUTS[role][1], role)
            for role in self.feeds
        }
        writer = (
            self.prepare(self.plant.using(**validated_streams))
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.store.path}/checkpoint")
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self.process)
        )
        # The query copies the session config at startup.
        with temporary_conf(self.plant.spark, self.conf):
            return writer.start()

    def start_on_files(
        self, inbox: str, max_files: int | None = None, **trigger: Any
    ) -> StreamingQuery:
        """Start the query on Parquet files arriving in ``inbox``, reading up to ``max_files`` per feed per batch."""
        spark = self.plant.spark
        return self.start(
            {
                role: read_input_stream(spark, inbox, role, max_files)
                for role in self.feeds
            },
            **trigger,
        )
