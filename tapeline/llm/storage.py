"""Intermediate tables and files in the cluster's shared folder."""

from __future__ import annotations

import uuid

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeline.sources.store import scratch_path


class Workspace:
    """A new folder under the shared checkpoint folder, for one run of one job.

    Tables written here cut lineage and survive lost executors. ``drop`` removes
    a table that this workspace wrote, once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = scratch_path(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it as read back, also when it is empty."""
        df.write.option("compression", "zstd").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        jvm = self.spark._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


class AtomicFile:
    """A binary file that appears under its name only when it is complete.

    Bytes go to a temporary name of this attempt; ``commit`` renames it. A task
    that runs again after a lost executor, or twice at once, replaces the file
    with the same bytes.
    """

    def __init__(self, folder: str, name: str):
        self.fs, base = pafs.FileSystem.from_uri(folder)
        self.fs.create_dir(base, recursive=True)
        self.name, self.final = name, f"{base}/{name}"
        self.temporary = f"{base}/_{name}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.size = 0

    def write(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def commit(self) -> None:
        self.out.close()
        self.fs.move(self.temporary, self.final)


def one_task_per_file(manifest: DataFrame) -> DataFrame:
    """The rows of a written manifest, each in a partition of its own."""
    number = F.row_number().over(Window.orderBy("file")) - 1
    return (manifest.withColumn("_number", number)
            .repartitionById(max(1, manifest.count()), "_number").drop("_number"))


def open_file(folder: str, name: str):
    """Read a committed file as a stream."""
    fs, base = pafs.FileSystem.from_uri(folder)
    return fs.open_input_stream(f"{base}/{name}", compression=None)
