"""Event tables and the sinks that publish them.

Published tables are Parquet directories partitioned by date. Writes replace
only the partitions (or the batch) they carry, so reruns are idempotent and
other days stay untouched.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.schema import ACCEPTED_SCHEMA, TICK_EVENT_SCHEMA


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Accepted events (the ``tick_events`` layout) with a declared schema."""
    return spark.read.schema(TICK_EVENT_SCHEMA).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A Parquet table or partitioned directory; partition columns come back typed."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_day(spark: SparkSession, path: str, date: str, date_col: str = "trade_dt",
             schema: T.StructType | None = None) -> DataFrame:
    """One date of a date-partitioned table, pruned to that partition by Catalyst."""
    return read_table(spark, path, schema).where(F.col(date_col) == F.lit(date).cast("date"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``, on any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsc.hadoopConfiguration()).exists(location)


def any_file(spark: SparkSession, pattern: str) -> bool:
    """Whether anything matches a path pattern, on any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = location.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(location)
    return found is not None and len(found) > 0


def stored_bytes(spark: SparkSession, pattern: str) -> int:
    """The size of everything stored at a path or path pattern, on any file system that Spark reads."""
    location = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    files = location.getFileSystem(spark._jsc.hadoopConfiguration())
    return sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(location) or [])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path`` in the columns of ``schema``; without rows when nothing was stored yet."""
    if not table_exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema).select(*schema.names)


def read_accepted(spark: SparkSession, root: str, rec_type: str | None = None,
                  schema: T.StructType = ACCEPTED_SCHEMA) -> DataFrame:
    """The accepted-event store written by :func:`write_accepted`, also while it is empty.

    With ``rec_type`` only that record type's partition directories are read.
    """
    df = read_or_empty(spark, root, schema)
    if rec_type is not None:
        df = df.where(F.col("partition") == rec_type)
    return df


def write_accepted(events: DataFrame, root: str, batch_id: str) -> str:
    """Write one ingestion batch under ``root/batch_id=<id>``, split by record type and day.

    The batch directory is overwritten as a whole, so a rerun with the same
    batch id replaces exactly that batch and no other.
    """
    path = f"{root.rstrip('/')}/batch_id={batch_id}"
    (events.hint("rebalance", "partition", "trade_dt").write.mode("overwrite")
     .partitionBy("partition", "trade_dt").parquet(path))
    return path


def write_daily(df: DataFrame, path: str, date_col: str = "trade_dt", few_dates: bool = False) -> None:
    """Write partitioned by ``date_col``, replacing only the dates present in ``df``.

    Rows are first brought together by date, so that a date has few files;
    adaptive execution splits large dates. With ``few_dates`` every task writes the
    rows that it has: a file of each date per task, and no date waits for one task.
    """
    rows = df if few_dates else df.hint("rebalance", date_col)
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(date_col).parquet(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Plain unpartitioned Parquet; by default fails if the path exists."""
    df.write.mode(mode).parquet(path)


def stage_table(df: DataFrame, name: str) -> None:
    """Save ``df`` as a catalog table, replacing any table of that name."""
    df.write.mode("overwrite").saveAsTable(name)


def read_staged(spark: SparkSession, name: str) -> DataFrame:
    """A staged catalog table read back by name."""
    return spark.table(name)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and streaming progress there. Only when the
    session names none (a bare local session) is one set, under the session's
    warehouse folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/tapeline/{label}-{uuid.uuid4().hex[:12]}"


def unique_table_name(label: str) -> str:
    """A catalog table name that no earlier run used."""
    return f"{label}_{uuid.uuid4().hex[:12]}"
