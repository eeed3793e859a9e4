"""Parquet tables with atomic commits.

Overwriting Parquet in place loses data if the job fails midway. Instead, every write goes to a new
folder and is committed by publishing a small manifest that lists the current folders::

    <store>/manifests/0000000007.json
    <store>/<table>/<write>/day=2024-03-01/part-*.parquet

Files are immutable, so a query can read a table while replacing it; ``jobs.retention`` cleans up
obsolete files. A store assumes a single writer at a time. The manifest also records each table's schema,
so a column is preserved even if a later writer no longer declares it.
"""

from __future__ import annotations

import copy
import logging
import re
import time
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import Any, ClassVar, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from millgain.functions.sql import is_one_of
from millgain.schemas import (
    TEXT,
    SchemaError,
    conform_to_schema,
    build_schema,
    merge_schemas,
)
from millgain.session import temporary_conf
from millgain.sources.folder import Folder
from millgain.sources.workspace import new_temp_folder

log = logging.getLogger(__name__)

DAY = "day"
NULL_PARTITION = "none"
MANIFESTS = "manifests"

# A write folder's name consists of its compaction level, its target version and a random suffix.
WRITE_NAME = re.compile(r"(?:\d+-)?(?:(?P<version>\d+)_)?[0-9a-f]{32}")

# ``Table.compact`` skips folders of at least this size.
SMALL_FOLDER_BYTES = 64 * 2**20

# Tiered compaction: once a partition has this many folders at one level, they merge into one at the next.
# Both the folder count and write amplification then grow only logarithmically with the number of appends.
FOLDERS_PER_LEVEL = 8


class Partitioning(NamedTuple):
    """A table's partition spec.

    Attributes:
        name: Partition column name, used in folder names.
        value: SQL expression for a row's partition value, a date or number.
        order: Columns to sort files by, which enables data skipping on read.
        spread: SQL expressions that distribute a partition's rows across tasks when there are few partitions.
    """

    name: str
    value: str
    order: tuple[str, ...] = ()
    spread: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The SQL expression for a row's partition key, in the string form used by manifests and callers."""
        return f"coalesce(string({self.value}), '{NULL_PARTITION}')"

    def is_in(self, partitions: Collection[str]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        return is_one_of(self.key, partitions)


UNPARTITIONED = Partitioning("rows", "'all'")


def by_day(time_column: str) -> Partitioning:
    """Return a daily partition spec."""
    return Partitioning(DAY, f"date({time_column})", (time_column,))


def by_month(time_column: str) -> Partitioning:
    """Return a monthly partition spec, keyed by the first day of the month."""
    return Partitioning("month", f"trunc(date({time_column}), 'month')", (time_column,))


def manifest_name(version: int) -> str:
    return f"{version:010d}.json"


class Version(NamedTuple):
    """A store snapshot: its version number, commit time in epoch seconds and data folders."""

    number: int
    published_at: float
    folders: set[str]


class WriteFolder(NamedTuple):
    """A write's folder, relative to the store, and the only version that can commit it."""

    folder: str
    version: int


class Store:
    """A folder of tables, seen as a snapshot taken when it was opened plus this instance's changes."""

    # This process's writes whose ``publishing`` block is still open.
    _open_writes: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.root = Folder(spark, self.path)
        self._manifests = Folder(spark, f"{self.path}/{MANIFESTS}")
        self._manifest: dict[str, Any] = {"version": 0, "tables": {}, "marks": {}}
        self._publishing = False
        self._begun: list[str] = []
        self.reload()

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the cluster's shared folder."""
        return cls(spark, new_temp_folder(spark, purpose))

    def table(
        self, name: str, schema: StructType, partitioning: Partitioning = UNPARTITIONED
    ) -> Table:
        """Return the named table, which is empty until its first write."""
        return Table(self, name, schema, partitioning)

    def tables(self) -> list[Table]:
        """Return the tables with their stored schema and partitioning, for jobs that work on any table."""
        return [
            Table(
                self,
                name,
                StructType(),
                Partitioning(partition_column, value, tuple(order), tuple(spread)),
            )
            for name, (partition_column, value, order, spread) in self._manifest.get(
                "layouts", {}
            ).items()
        ]

    @property
    def version(self) -> int:
        """The manifest version that this instance last read or committed; 0 for an empty store."""
        return self._manifest["version"]

    def versions(self) -> list[int]:
        """List the manifest versions on disk in ascending order."""
        return [
            int(name[:10])
            for name in self._manifests.names()
            if re.fullmatch(r"\d{10}\.json", name)
        ]

    def reload(self) -> None:
        """Load the latest manifest to pick up other writers' commits."""
        if self._publishing:
            raise RuntimeError(f"{self.path} is in the middle of a change")
        if versions := self.versions():
            self._manifest = self._manifests.read_json(manifest_name(versions[-1]))

    def history(self) -> Iterator[Version]:
        """Yield the retained snapshots, newest first."""
        for version in reversed(self.versions()):
            manifest = self._manifests.read_json(manifest_name(version))
            folders = {
                name
                for table in manifest["tables"].values()
                for names in table.values()
                for name in names
            }
            yield Version(
                version,
                manifest.get("time")
                or self._manifests.modified_at(manifest_name(version)),
                folders,
            )

    def writes(self, table: str) -> list[WriteFolder]:
        """List all of a table's write folders on disk: current, superseded, failed or in progress."""
        matches = map(
            WRITE_NAME.fullmatch, Folder(self.spark, f"{self.path}/{table}").names()
        )
        return [
            WriteFolder(f"{table}/{match[0]}", int(match["version"] or 0))
            for match in matches
            if match
        ]

    def begin_write(self, table: str, level: int) -> str:
        """Reserve a write folder for the current ``publishing`` block and return its store-relative path."""
        folder = f"{table}/{level}-{self.version + 1}_{uuid.uuid4().hex}"
        self._begun.append(self.root.reserve(folder))
        self._open_writes.add(self._begun[-1])
        return folder

    def may_be_writing(self, write: WriteFolder, timeout: timedelta) -> bool:
        """Check whether an uncommitted write may still be running. For other processes, age is the only indicator."""
        if self.root.is_own(write.folder):
            return f"{self.path}/{write.folder}" in self._open_writes
        return (
            time.time() - self.root.modified_at(write.folder) < timeout.total_seconds()
        )

    @property
    def marks(self) -> dict[str, Any]:
        """Job progress markers. Set them inside ``publishing`` to commit them atomically with the data."""
        return self._manifest["marks"]

    def claim(self, delivery: str) -> bool:
        """Mark a delivery as processed, returning False if it already was. Call inside ``publishing``."""
        deliveries = self._manifest.setdefault("deliveries", {})
        is_new = delivery not in deliveries and delivery not in self.marks
        deliveries.setdefault(delivery, time.time())
        return is_new

    def forget_deliveries(self, before: float) -> None:
        """Expire claims older than ``before``, so those deliveries count as new again. Call inside ``publishing``."""
        for delivery, claimed_at in list(self._manifest.get("deliveries", {}).items()):
            if claimed_at < before:
                del self._manifest["deliveries"][delivery]

    def folders(self, table: str) -> dict[str, list[str]]:
        """Return a table's current folders by partition, relative to the store."""
        return self._manifest["tables"].setdefault(table, {})

    def stored_schema(self, table: str) -> StructType:
        """Return the merged schema of a table's writes, inferring it from the files if the manifest has none."""
        if schema_json := self._manifest.get("schemas", {}).get(table):
            return StructType.fromJson(schema_json)
        paths = self.paths(table)
        return (
            self.spark.read.parquet(*paths, mergeSchema=True).schema
            if paths
            else StructType()
        )

    def describe(self, table: Table) -> None:
        """Record a table's schema and partitioning in the manifest. Call inside ``publishing``."""
        self._manifest.setdefault("schemas", {})[table.name] = table.schema.jsonValue()
        self._manifest.setdefault("layouts", {})[table.name] = table.partitioning

    def paths(self, table: str, partitions: Collection[str] | None = None) -> list[str]:
        """Return the paths of a table's current folders, which any Parquet reader can open."""
        return [
            f"{self.path}/{folder}"
            for partition, folders in self.folders(table).items()
            if partitions is None or partition in partitions
            for folder in folders
        ]

    @contextmanager
    def publishing(self, even_if_unchanged: bool = False) -> Iterator[None]:
        """Commit all changes made in the block atomically, or roll them back if it fails."""
        if self._publishing:
            yield
            return
        previous_manifest, self._publishing = copy.deepcopy(self._manifest), True
        try:
            yield
            if even_if_unchanged or self._begun or self._manifest != previous_manifest:
                self._publish()
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._publishing = False
            self._open_writes.difference_update(self._begun)
            self._begun.clear()

    def _publish(self) -> None:
        # Retention deletes old manifests, so an unused file name does not prove that this writer is up to date.
        if max(self.versions(), default=0) > self.version:
            raise FileExistsError(
                f"{self.path} has changed since version {self.version} was read"
            )
        self._manifest |= {"version": self.version + 1, "time": time.time()}
        self._manifests.write_new_json(manifest_name(self.version), self._manifest)
        log.info("published version %d of %s", self.version, self.path)

    def obsolete_folders(self) -> list[str]:
        """List the data folders that the current manifest does not reference, regardless of age."""
        obsolete = []
        for table, partitions in self._manifest["tables"].items():
            current = {folder for folders in partitions.values() for folder in folders}
            for write_name in Folder(self.spark, f"{self.path}/{table}").names():
                names = Folder(self.spark, f"{self.path}/{table}/{write_name}").names()
                obsolete += sorted(
                    {f"{table}/{write_name}/{name}" for name in names} - current
                )
        return [f"{self.path}/{folder}" for folder in obsolete]


def _level(folder: str) -> int:
    """Parse a folder's compaction level from the prefix of its write name."""
    return int(folder.split("/")[1].rpartition("-")[0] or 0)


class Table:
    """A table in a store. Writes resolve columns by name and are validated against the declared schema.

    The schema can evolve. Columns that are no longer declared keep their values and are null in
    new rows that omit them. Newly declared columns are null in existing rows.
    """

    def __init__(
        self, store: Store, name: str, schema: StructType, partitioning: Partitioning
    ) -> None:
        self.store = store
        self.name = name
        self.partitioning = partitioning
        self._declared = schema
        for folder in next(iter(store.folders(name).values()), []):
            if f"/{partitioning.name}=" not in folder:
                raise SchemaError(
                    f"{name} is stored in {folder}, and so not divided by {partitioning.name}"
                )

    @property
    def schema(self) -> StructType:
        """The stored schema merged with the declared schema."""
        return merge_schemas(
            self.store.stored_schema(self.name), self._declared, self.name
        )

    @property
    def partitions(self) -> list[str]:
        """The sorted keys of the non-empty partitions."""
        return sorted(self.store.folders(self.name))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (all by default). Later writes do not affect the result."""
        return self._read_paths(self.store.paths(self.name, partitions))

    def read_all_files(self) -> DataFrame:
        """Read every readable file on disk, whether current, superseded or staged by an unfinished write."""
        write_paths = [
            f"{self.store.path}/{write.folder}"
            for write in self.store.writes(self.name)
        ]
        staging_globs = [
            f"{self.name}/*/_temporary/*",
            f"{self.name}/*/_temporary/*/_temporary/*",
        ]
        staged_paths = [
            path
            for pattern in staging_globs
            for path in self.store.root.matching(pattern)
        ]
        return self._read_paths(
            write_paths + staged_paths,
            recursiveFileLookup=True,
            ignoreCorruptFiles=True,
        )

    def _read_paths(self, paths: list[str], **options: bool) -> DataFrame:
        spark = self.store.spark
        if not paths:
            return spark.createDataFrame(
                pa.table({name: [] for name in self.schema.names}), self.schema
            )
        return spark.read.schema(self.schema).options(**options).parquet(*paths)

    def _read_folders(self, folders: Collection[str]) -> DataFrame:
        return self._read_paths([f"{self.store.path}/{folder}" for folder in folders])

    def append(self, df: DataFrame) -> list[str]:
        """Append rows and return the partitions written."""
        return self.replace(df, partitions=())

    def replace(
        self, df: DataFrame, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Truncate the given partitions (all by default), append ``df`` and return the partitions written."""
        return self._replace_folders(
            self._folders_of(self.partitions if partitions is None else partitions), df
        )

    def replace_gathered(
        self,
        df: DataFrame,
        partitions: Collection[str],
        unmoved: DataFrame | None = None,
    ) -> list[str]:
        """Like ``replace``, but skip the shuffle for rows already repartitioned by ``operators.merge.gather``.

        ``unmoved`` holds additional rows read from this table. They are copied file by file, without a shuffle.
        """
        return self._replace_folders(
            self._folders_of(partitions), df, gathered=True, unmoved=unmoved
        )

    def replace_keys(
        self, keys: DataFrame, df: DataFrame, partitions: Collection[str]
    ) -> None:
        """Upsert by key: delete the rows in ``partitions`` that match ``keys`` and insert ``df``.

        Only folders containing a match are rewritten, so new keys cost no more than an append.
        """
        if folders := self._folders_of(partitions):
            write_col = F.expr("split_part(_metadata.file_path, '/', -3) AS _write")
            matches = (
                self._read_folders(folders)
                .select(*keys.columns, write_col)
                .join(keys, keys.columns, "left_semi")
            )
            matched_writes = {
                name for (name,) in matches.select("_write").distinct().collect()
            }
            folders = {
                folder for folder in folders if folder.split("/")[1] in matched_writes
            }
        retained_df = self._read_folders(folders).join(keys, keys.columns, "left_anti")
        self._replace_folders(folders, retained_df.unionByName(self.complete(df)))

    def replace_where(
        self,
        condition: Column,
        df: DataFrame,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Delete the rows in ``partitions`` where ``condition`` is true and insert ``df``."""
        retained_df = self.read(partitions).where(~condition.eqNullSafe(True))
        self.replace(retained_df.unionByName(self.complete(df)), partitions)

    def compact(self) -> None:
        """Merge the small folders that repeated writes have left in each partition."""
        to_compact: set[str] = set()
        for folders in self.store.folders(self.name).values():
            if len(folders) > 1:
                small_folders = [
                    folder
                    for folder in folders
                    if self.store.root.size(folder) < SMALL_FOLDER_BYTES
                ]
                to_compact.update(small_folders if len(small_folders) > 1 else ())
        if to_compact:
            self._replace_folders(to_compact, self._read_folders(to_compact))

    def complete(self, df: DataFrame, /, **extra_cols: DataType) -> DataFrame:
        """Conform ``df`` to the table schema plus ``extra_cols``, filling missing undeclared columns with nulls."""
        schema = self.schema
        expected = {name.lower() for name in [*df.columns, *self._declared.names]}
        nulls = {
            field.name: F.lit(None).cast(field.dataType)
            for field in schema
            if field.name.lower() not in expected
        }
        return conform_to_schema(
            df.withColumns(nulls) if nulls else df,
            build_schema(schema, **extra_cols),
            self.name,
        )

    def _folders_of(self, partitions: Collection[str]) -> set[str]:
        folders_by_partition = self.store.folders(self.name)
        return {
            folder
            for partition in partitions
            for folder in folders_by_partition.get(partition, ())
        }

    def _replace_folders(
        self,
        obsolete: set[str],
        df: DataFrame,
        gathered: bool = False,
        unmoved: DataFrame | None = None,
    ) -> list[str]:
        with self.store.publishing():
            new_folders = self._write(df, level=0, gathered=gathered, unmoved=unmoved)
            folders_by_partition = self.store.folders(self.name)
            for partition in list(folders_by_partition):
                if remaining := [
                    folder
                    for folder in folders_by_partition.pop(partition)
                    if folder not in obsolete
                ]:
                    folders_by_partition[partition] = remaining
            self._list(new_folders, level=0)
        return list(new_folders)

    def _write(
        self,
        df: DataFrame,
        level: int,
        gathered: bool = False,
        unmoved: DataFrame | None = None,
    ) -> dict[str, str]:
        """Write to a new folder. Rebalancing splits large partitions and avoids small files."""
        write_path = self.store.begin_write(self.name, level)
        spec = self.partitioning
        folder = Folder(self.store.spark, f"{self.store.path}/{write_path}")
        keyed_df = self.complete(df).withColumn(spec.name, F.expr(spec.key))
        if gathered:
            output_df = self.complete(df, **{spec.name: TEXT})
        elif spec.spread:
            output_df = keyed_df.repartition(spec.name, *map(F.expr, spec.spread))
        else:
            output_df = (
                keyed_df.hint("rebalance")
                if spec == UNPARTITIONED
                else keyed_df.hint("rebalance", spec.name)
            )
        self._save(output_df, folder)
        if unmoved is not None:
            # Use one task per file, so no task sorts more rows than the task that wrote its input file.
            spark = self.store.spark
            per_file_conf = {
                "spark.sql.files.openCostInBytes": spark.conf.get(
                    "spark.sql.files.maxPartitionBytes"
                )
            }
            with temporary_conf(spark, per_file_conf):
                self._save(
                    self.complete(unmoved).withColumn(spec.name, F.expr(spec.key)),
                    folder,
                )
        self.store.describe(self)
        return {
            name.removeprefix(f"{spec.name}="): f"{write_path}/{name}"
            for name in folder.names()
        }

    def _save(self, keyed_df: DataFrame, folder: Folder) -> None:
        sorted_df = keyed_df.sortWithinPartitions(
            self.partitioning.name, *self.partitioning.order
        )
        sorted_df.write.mode("append").partitionBy(self.partitioning.name).parquet(
            folder.path
        )

    def _list(self, new_folders: dict[str, str], level: int) -> None:
        """Add new folders to the manifest, and compact this level in any partition where it is now full."""
        folders_by_partition = self.store.folders(self.name)
        to_compact = []
        for partition, folder in new_folders.items():
            partition_folders = [*folders_by_partition.get(partition, []), folder]
            level_folders = [
                path for path in partition_folders if _level(path) == level
            ]
            if len(level_folders) >= FOLDERS_PER_LEVEL:
                to_compact += level_folders
                partition_folders = [
                    path for path in partition_folders if path not in level_folders
                ]
            folders_by_partition[partition] = partition_folders
        if to_compact:
            self._list(
                self._write(self._read_folders(to_compact), level + 1), level + 1
            )
