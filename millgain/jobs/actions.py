"""Maintain the latest row per action from a log containing duplicates and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millgain import schemas
from millgain.operators.merge import top_row_per_key, materialize_with_partitions
from millgain.sources.deliveries import FileBatches
from millgain.sources.plant import Plant
from millgain.sources.store import Partitioning, Store

# Keep the latest version. The other columns are tie-breakers, so the result is independent of arrival order.
PRECEDENCE_COLUMNS = (
    "updated_at",
    "val_actual",
    "created_at",
    "n_molino",
    "entre_limites",
    "description",
)

# Consecutive ids share a shard, so a delivery of recent actions rewrites only a few shards.
IDS_PER_RANGE = 65_536
N_SHARDS = 1_024
SHARD_PARTITIONING = Partitioning("shard", f"pmod(id DIV {IDS_PER_RANGE}, {N_SHARDS})")


class CurrentActions:
    """Stores the latest version of each action and quarantines rows with a null id."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self.table = store.table("actions", schemas.ACTIONS, SHARD_PARTITIONING)
        self.quarantine = store.table("rejected_actions", schemas.ACTIONS)

    def merge(self, actions_df: DataFrame, delivery: str) -> None:
        """Upsert a delivery of actions. The merge is idempotent and independent of delivery order."""
        has_id = F.col("id").isNotNull()
        incoming, shards = materialize_with_partitions(
            self.table, actions_df.where(has_id)
        )
        versions_df = self.table.read(shards).unionByName(incoming.frame)
        with self.store.publishing():
            self.table.replace(
                top_row_per_key(versions_df, ["id"], PRECEDENCE_COLUMNS), shards
            )
            if self.store.claim(f"actions:{delivery}"):
                self.quarantine.append(actions_df.where(~has_id))


def upsert_actions(
    spark: SparkSession, data_dir: str, n_deliveries: int = 2
) -> DataFrame:
    """Upsert a plant's action log in several deliveries and return the latest row per action."""
    deliveries = FileBatches(Plant.from_folder(spark, data_dir).actions, n_deliveries)
    current_actions = CurrentActions(Store.scratch(spark, "actions"))
    for delivery_index in range(n_deliveries):
        current_actions.merge(
            deliveries.read(delivery_index), delivery=str(delivery_index)
        )
    return current_actions.table.read()
