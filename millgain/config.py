"""Site configuration: input locations, output locations and settings."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from string import Template
from typing import Any

from pyspark.sql import SparkSession

from millgain.jobs.corrections import ReadingHistory
from millgain.jobs.database import PlantDatabases
from millgain.settings import Settings, ThresholdBand
from millgain.sources.database import Database
from millgain.sources.plant import Plant
from millgain.sources.registry import Mill, MillRegistry
from millgain.sources.store import Store


class ConfigError(ValueError):
    """Raised when the configuration cannot be loaded or is missing a value that a job requires."""


def _parse_database(url: str, properties: Mapping[str, Any] | None = None) -> Database:
    """Build a ``Database``, expanding ``${NAME}`` environment variables so passwords can stay out of the file."""

    def expand_env_vars(text: Any) -> str:
        return Template(str(text)).substitute(os.environ)

    return Database(
        expand_env_vars(url),
        {name: expand_env_vars(value) for name, value in (properties or {}).items()},
    )


def _parse_plant_databases(
    process: Mapping, output: Mapping, **layout: Any
) -> PlantDatabases:
    return PlantDatabases(
        _parse_database(**process), _parse_database(**output), **layout
    )


def _parse_settings(thresholds: list[Mapping] | None = None, **values: Any) -> Settings:
    if thresholds is not None:
        values["thresholds"] = tuple(
            ThresholdBand(**{"first_code": None, **band}) for band in thresholds
        )
    return Settings(**values)


@dataclass(frozen=True)
class SiteConfig:
    """A parsed site configuration file.

    Attributes:
        data: Directory containing the plant's Parquet tables.
        store: Root directory for the tables that jobs write.
        corrected_readings: Whether to use the readings table maintained by ``merge-late``.
        mills: Mill registry, for when the plant directory does not include one.
        databases: If set, ``refresh`` reads and writes these instead of ``data`` and ``store``.
    """

    settings: Settings
    data: str | None = None
    store: str | None = None
    corrected_readings: bool = False
    mills: MillRegistry | None = None
    databases: PlantDatabases | None = None

    @classmethod
    def load(cls, path: str) -> SiteConfig:
        """Load the configuration from a TOML file."""
        try:
            config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
            config["settings"] = _parse_settings(**config.get("settings", {}))
            if "mills" in config:
                config["mills"] = MillRegistry(Mill(**mill) for mill in config["mills"])
            if "databases" in config:
                config["databases"] = _parse_plant_databases(**config["databases"])
            return cls(**config)
        except KeyError as missing_var:
            raise ConfigError(
                f"{path}: environment variable {missing_var} is not set"
            ) from None
        except (OSError, TypeError, ValueError) as exc:
            raise ConfigError(f"{path}: {exc}") from exc

    def plant(self, spark: SparkSession) -> Plant:
        """Load the plant from the ``data`` directory."""
        if self.data is None:
            raise ConfigError("this job needs 'data' in the configuration")
        plant = Plant.from_folder(spark, self.data, self.settings)
        if (
            self.corrected_readings
            and (history := self.reading_history(spark)).table.partitions
        ):
            plant = plant.using(readings=history.table)
        return plant.using(mills=self.mills) if self.mills else plant

    def reading_history(self, spark: SparkSession) -> ReadingHistory:
        """Return the reading history that late-arriving readings are merged into."""
        return ReadingHistory(self.open_store(spark, "readings"))

    def open_store(self, spark: SparkSession, name: str) -> Store:
        """Open the named store. Each job type has its own, so different jobs can run concurrently."""
        if self.store is None:
            raise ConfigError("this job needs 'store' in the configuration")
        return Store(spark, f"{self.store.rstrip('/')}/{name}")
