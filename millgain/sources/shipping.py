"""Distribute the library so that tasks can import it even if it is not installed on the executors."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from millgain.sources.workspace import new_temp_folder

_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors through the shared folder, once per application.

    Skipped when running from an archive, since ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).resolve().parents[1]
    sc = spark.sparkContext
    if sc in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    zip_path = f"{new_temp_folder(spark, 'library')}.zip"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(zip_path)
    stream = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).create(
        hadoop_path, False
    )
    try:
        stream.write(buffer.getvalue())
    finally:
        stream.close()
    sc.addPyFile(zip_path)
    _shipped_contexts.add(sc)
