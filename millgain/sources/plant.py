"""The input tables of one plant."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millgain import schemas
from millgain.functions.sql import is_one_of
from millgain.settings import Settings
from millgain.sources.registry import Mills
from millgain.sources.store import DAY, Table

Source = DataFrame | Table | Mills

# Maps each input role to its table name in the plant's folder and its declared schema.
INPUTS = {
    "readings": ("input_tags", schemas.READINGS),
    "late_readings": ("late_tags", schemas.LATE_READINGS),
    "catalog": ("limits_tags", schemas.CATALOG),
    "mills": ("mills", schemas.MILLS),
    "runs": ("recommender_runs", schemas.RUNS),
    "actions": ("recom_implemented", schemas.ACTIONS),
}
STORED_REPORT = "stored_report"


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``: a Parquet file or folder named ``<name>.parquet``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with a declared schema, followed by any partition columns.

    Spark would fill a missing column with nulls, so the stored schema is validated first.
    """
    schemas.conform_to_schema(spark.read.parquet(path), schema, path)
    return spark.read.schema(schema).parquet(path)


def scan_stored_report(spark: SparkSession, data_dir: str, mills: Mills) -> DataFrame:
    """Read the stored report, requiring the measure columns of every registered mill."""
    schema = schemas.report_schema(measure.name for measure in mills.measures)
    return scan_table(spark, table_path(data_dir, STORED_REPORT), schema)


def scan_stored_report_as_found(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored report, inferring the measure columns from its schema."""
    report = spark.read.parquet(table_path(data_dir, STORED_REPORT))
    measures = [
        name.lower() for name in report.columns if name.lower().startswith("caso")
    ]
    return schemas.conform_to_schema(
        report, schemas.report_schema(measures), STORED_REPORT
    )


class Plant:
    """A plant's input tables and gain formula settings.

    Each table is loaded lazily and validated against its declared schema on first access.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_input: Callable[[str], Source],
        settings: Settings | None = None,
    ) -> None:
        self.spark = spark
        self.settings = settings or Settings()
        self._open_input = cache(open_input)

    @classmethod
    def from_folder(
        cls, spark: SparkSession, data_dir: str, settings: Settings | None = None
    ) -> Plant:
        """Create a plant from the Parquet tables in ``data_dir``, using the names in ``INPUTS``."""

        def open_input(role: str) -> DataFrame:
            name, schema = INPUTS[role]
            return scan_table(spark, table_path(data_dir, name), schema)

        return cls(spark, open_input, settings)

    @classmethod
    def from_frames(
        cls,
        spark: SparkSession,
        settings: Settings | None = None,
        **inputs: Source,
    ) -> Plant:
        """Create a plant from DataFrames or stored tables, keyed by input role."""

        def raise_missing_input(role: str) -> DataFrame:
            raise ValueError(f"this job needs the plant's {role}, but none were given")

        return cls(spark, raise_missing_input, settings).using(**inputs)

    def using(self, settings: Settings | None = None, **inputs: Source) -> Plant:
        """Return a copy of this plant with the given settings or input tables overridden."""
        if unknown_roles := inputs.keys() - INPUTS.keys():
            raise ValueError(f"unknown inputs: {', '.join(sorted(unknown_roles))}")

        def open_input(role: str) -> Source:
            return inputs[role] if role in inputs else self._source(role)

        return Plant(self.spark, open_input, settings or self.settings)

    def _source(self, role: str) -> Source:
        return self.mills if role == "mills" else self._open_input(role)

    def _table(self, role: str) -> DataFrame:
        source = self._open_input(role)
        df = source.read() if isinstance(source, Table) else source
        return schemas.conform_to_schema(df, INPUTS[role][1], role)

    def readings_on(self, days: Collection[str]) -> DataFrame:
        """Return readings pruned to the given ISO dates if partitioned by ``day``; otherwise return all readings."""
        source = self._open_input("readings")
        if isinstance(source, Table) and source.partitioning.name == DAY:
            df = source.read(days)
        elif isinstance(source, DataFrame) and (DAY, "date") in source.dtypes:
            df = source.where(is_one_of(f"string({DAY})", days))
        else:
            return self.readings
        return schemas.conform_to_schema(df, schemas.READINGS, "readings")

    @cached_property
    def readings(self) -> DataFrame:
        """Sensor readings in long format. Throughputs and their limits are all tags in this table."""
        return self._table("readings")

    @cached_property
    def late_readings(self) -> DataFrame:
        """Late-arriving and corrected readings, with the time each was received."""
        return self._table("late_readings")

    @cached_property
    def catalog(self) -> DataFrame:
        """Each signal's equipment code and its low-limit and high-limit tags."""
        return self._table("catalog")

    @cached_property
    def runs(self) -> DataFrame:
        """The recommender's output. A run is identified only by the timestamp its rows share."""
        return self._table("runs")

    @cached_property
    def actions(self) -> DataFrame:
        """Operator actions: ``created_at`` is the run timestamp and ``updated_at`` the action timestamp."""
        return self._table("actions")

    @cached_property
    def mills(self) -> Mills:
        """The registered mills."""
        source = self._open_input("mills")
        return (
            source
            if isinstance(source, Mills)
            else Mills.from_frame(self._table("mills"))
        )
