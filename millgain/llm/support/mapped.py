"""Memory-mapped numeric columns of any size that tasks can search without loading them into memory."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from millgain.sources.shipping import ship_library
from millgain.sources.workspace import new_temp_folder

NUMPY_TYPES = {"bigint": "<i8", "double": "<f8"}


@dataclass(frozen=True)
class MappedColumn:
    """A numeric column file that Spark fetches once per executor. Tasks share its memory-mapped pages."""

    file_name: str
    dtype: str

    def open(self) -> np.ndarray:
        return np.asarray(
            np.memmap(SparkFiles.get(self.file_name), self.dtype, mode="r")
        )


def _as_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch(
            {name: [batch[name].to_numpy().tobytes()] for name in batch.schema.names}
        )


def distribute_columns(df: DataFrame) -> list[MappedColumn]:
    """Write each column to a file on shared storage, preserving row order, and distribute it to the executors.

    Rows are streamed through the driver one partition at a time, so partitions must be of bounded size.
    """
    spark = df.sparkSession
    ship_library(spark)
    output_paths = [f"{new_temp_folder(spark, name)}.bin" for name in df.columns]
    serialized = df.mapInArrow(
        _as_bytes, ", ".join(f"{name} binary" for name in df.columns)
    )
    with ExitStack() as stack:
        hadoop_paths = [
            spark._jvm.org.apache.hadoop.fs.Path(output_path)
            for output_path in output_paths
        ]
        fs = hadoop_paths[0].getFileSystem(spark._jsc.hadoopConfiguration())
        streams = [
            stack.enter_context(closing(fs.create(path, False)))
            for path in hadoop_paths
        ]
        for row in serialized.toLocalIterator():
            for stream, content in zip(streams, row, strict=True):
                stream.write(content)
    for output_path in output_paths:
        spark.sparkContext.addFile(output_path)
    file_names = [output_path.rpartition("/")[2] for output_path in output_paths]
    return [
        MappedColumn(name, NUMPY_TYPES[dtype])
        for name, (_, dtype) in zip(file_names, df.dtypes, strict=True)
    ]
