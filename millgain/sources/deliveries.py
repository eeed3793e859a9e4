"""Replay a table as batches of files, in stored row order."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from millgain.sources.folder import Folder
from millgain.sources.workspace import new_temp_folder


class FileBatches:
    """All rows of a table, unchanged, split into ``n_batches`` consecutive batches of files.

    Used to replay historical data through a job that processes its input incrementally.
    """

    def __init__(self, df: DataFrame, n_batches: int) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema
        self._folder = Folder(self._spark, new_temp_folder(self._spark, "deliveries"))
        rows_per_file = math.ceil(df.count() / n_batches)
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(self._folder.path)
        files = self._folder.names()
        boundaries = [
            math.ceil(len(files) * index / n_batches) for index in range(n_batches + 1)
        ]
        self._files = [
            files[boundaries[index] : boundaries[index + 1]]
            for index in range(n_batches)
        ]

    def read(self, batch_index: int) -> DataFrame:
        """Read one batch by its zero-based index."""
        paths = [f"{self._folder.path}/{name}" for name in self._files[batch_index]]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def send(self, batch_index: int, input_folder: Folder) -> None:
        """Move one batch's files into a stream's input folder."""
        input_folder.create()
        for name in self._files[batch_index]:
            self._folder.hand_over(name, input_folder)
