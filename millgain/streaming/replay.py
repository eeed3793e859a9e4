"""Replay historical data through a streaming job to test it before deploying it on the live feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from millgain.sources.deliveries import FileBatches
from millgain.sources.folder import Folder
from millgain.sources.plant import INPUTS, Plant, table_path
from millgain.sources.store import Store
from millgain.sources.workspace import new_temp_folder
from millgain.streaming.job import StreamingJob


def replay(
    job_type: type[StreamingJob],
    plant: Plant,
    n_batches: int = 3,
    store_path: str | None = None,
) -> DataFrame:
    """Replay a plant's tables through a job in storage order and return the job's result.

    The job stops after each batch and restarts using only the state in its store. A new store is
    created unless ``store_path`` points to an existing one to resume from.
    """
    spark = plant.spark
    temp_dir = new_temp_folder(spark, "replay")
    input_dir = f"{temp_dir}/inbox"
    store_path = store_path or f"{temp_dir}/store"
    batches_by_role = {
        role: FileBatches(getattr(plant, role), n_batches) for role in job_type.feeds
    }
    for batch_index in range(n_batches):
        for role, batches in batches_by_role.items():
            batches.send(
                batch_index, Folder(spark, table_path(input_dir, INPUTS[role][0]))
            )
        job_type(plant, Store(spark, store_path)).start_on_files(
            input_dir
        ).awaitTermination()
    return job_type(plant, Store(spark, store_path)).read()
