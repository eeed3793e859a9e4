"""Mill registry: the mills to score, their throughput signals and their report columns.

A registry can be any size, including empty. A small registry is held in memory and inlined into query plans
as literals to avoid a join. A larger one stays a DataFrame, and its measured size determines the join strategy.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millgain import schemas
from millgain.functions.rules import CASES
from millgain.functions.sql import is_one_of, text_literal
from millgain.operators.joins import join_on_tag, materialize_with_stats

# Registry tables with at most this many mills are collected to the driver.
LITERAL_MILLS = 256
MILLS_PER_PAGE = 4_096


class Mill(NamedTuple):
    """A mill's number, report label and throughput signal tag."""

    n_molino: int
    label: str
    tag: str


class Measure(NamedTuple):
    """A wide report column holding the gains for one mill and case."""

    name: str
    n_molino: int
    caso: int


def _validate_registry(is_complete: bool, is_unique: bool) -> None:
    if not is_complete:
        raise ValueError("every mill needs a number, a label and a tag")
    if not is_unique:
        raise ValueError("mill numbers must be unique")


class Mills(ABC):
    """Base class for mill registries. Iteration yields mills in ascending order of mill number."""

    @staticmethod
    def from_frame(df: DataFrame) -> Mills:
        """Build a registry from a DataFrame, choosing the implementation by row count."""
        table = schemas.conform_to_schema(df, schemas.MILLS, "mills")
        first_rows = table.take(LITERAL_MILLS + 1)
        return (
            MillRegistry(first_rows)
            if len(first_rows) <= LITERAL_MILLS
            else MillTable(table)
        )

    @abstractmethod
    def __iter__(self) -> Iterator[Mill]: ...

    @property
    def measures(self) -> list[Measure]:
        """The wide report's columns in order: both cases for each mill, by descending mill number.

        Raises:
            ValueError: If two mills share a label (case-insensitive), which would duplicate column names.
        """
        measures = [
            Measure(f"caso{case}{mill.label.lower()}", mill.n_molino, case)
            for mill in sorted(self, reverse=True)
            for case in CASES
        ]
        if len({name for name, _, _ in measures}) < len(measures):
            raise ValueError(
                "the wide report needs unique mill labels, whatever their letter case"
            )
        return measures

    @abstractmethod
    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the registry as a DataFrame."""

    @abstractmethod
    def registered(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose ``n_molino`` is in the registry."""

    @abstractmethod
    def for_each_mill(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per mill, adding the mill number as ``n_molino``."""

    @abstractmethod
    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add ``label`` or ``tag`` columns, looked up by ``n_molino``. Unregistered mills get nulls."""

    @abstractmethod
    def by_tag(self, df: DataFrame) -> DataFrame:
        """Match rows to mills on ``tag`` and add ``n_molino``, returning one row per match."""


def _sql_list(numbers: Iterable[int]) -> str:
    return ", ".join(f"{number:d}L" for number in numbers)


class MillRegistry(Mills):
    """An in-memory registry, such as one loaded from a configuration file."""

    def __init__(self, mills: Iterable[Mill]) -> None:
        mills = [Mill(*mill) for mill in mills]
        _validate_registry(
            not any(None in mill for mill in mills),
            len({mill.n_molino for mill in mills}) == len(mills),
        )
        self._mills = tuple(sorted(mills))

    def __iter__(self) -> Iterator[Mill]:
        return iter(self._mills)

    @property
    def numbers(self) -> list[int]:
        """The mill numbers in ascending order."""
        return [mill.n_molino for mill in self]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        columns = {
            name: [getattr(mill, name) for mill in self] for name in Mill._fields
        }
        return spark.createDataFrame(pa.table(columns), schemas.MILLS)

    def registered(self, df: DataFrame) -> DataFrame:
        return df.where(
            f"n_molino IN ({_sql_list(self.numbers)})" if self._mills else "false"
        )

    def for_each_mill(self, df: DataFrame) -> DataFrame:
        numbers_sql = f"CAST(array({_sql_list(self.numbers)}) AS ARRAY<BIGINT>)"
        return df.selectExpr("*", f"explode({numbers_sql}) AS n_molino")

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        def build_lookup_expr(column: str) -> str:
            entries = ", ".join(
                f"{mill.n_molino:d}L, {text_literal(getattr(mill, column))}"
                for mill in self
            )
            return f"CAST(map({entries}) AS MAP<BIGINT, STRING>)[n_molino] AS {column}"

        return df.selectExpr("*", *map(build_lookup_expr, columns))

    def by_tag(self, df: DataFrame) -> DataFrame:
        mills_by_tag: dict[str, list[int]] = {}
        for mill in self:
            mills_by_tag.setdefault(mill.tag, []).append(mill.n_molino)
        entries = ", ".join(
            f"{text_literal(tag)}, array({_sql_list(mills_by_tag[tag])})"
            for tag in mills_by_tag
        )
        numbers_sql = f"CAST(map({entries}) AS MAP<STRING, ARRAY<BIGINT>>)[tag]"
        return df.where(is_one_of("tag", mills_by_tag)).selectExpr(
            "*", f"explode_outer({numbers_sql}) AS n_molino"
        )


class MillTable(Mills):
    """A DataFrame-backed registry. It is only collected for the wide report, which has columns for each mill."""

    def __init__(self, table: DataFrame) -> None:
        self._mills = materialize_with_stats(
            table, n_complete="count(n_molino, label, tag)"
        )
        n_distinct = self._mills.frame.select("n_molino").distinct().count()
        _validate_registry(
            self._mills.figures["n_complete"] == self._mills.n_rows,
            n_distinct == self._mills.n_rows,
        )

    def __iter__(self) -> Iterator[Mill]:
        return iter(sorted(Mill(*row) for row in self._mills.frame.collect()))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return self._mills.frame

    def registered(self, df: DataFrame) -> DataFrame:
        return df.join(self._mills.for_join, "n_molino", "left_semi").select(df.columns)

    def for_each_mill(self, df: DataFrame) -> DataFrame:
        """Cross join with the mills through hash buckets, so no task needs the whole registry."""
        n_pages = 1 + self._mills.n_rows // MILLS_PER_PAGE
        mills_df = self._mills.for_join.selectExpr(
            "n_molino", f"pmod(hash(n_molino), {n_pages}) AS page"
        )
        return (
            df.selectExpr("*", f"explode(sequence(0, {n_pages - 1})) AS page")
            .join(mills_df, "page")
            .drop("page")
        )

    def describe(self, df: DataFrame, *columns: str) -> DataFrame:
        lookup_df = self._mills.for_join.select("n_molino", *columns)
        return df.join(lookup_df, "n_molino", "left").select(*df.columns, *columns)

    def by_tag(self, df: DataFrame) -> DataFrame:
        return join_on_tag(df, self._mills.frame.drop("label")).select(
            *df.columns, "n_molino"
        )
