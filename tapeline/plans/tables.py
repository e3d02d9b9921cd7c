"""Where a data folder keeps each input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.sources.feeds import read_feed_lines
from tapeline.sources.store import read_events, stored_bytes

#: Stored bytes of a table whose rows one task should sort or group, about 100,000 events.
BYTES_PER_TASK = 1_500_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def feed_lines(spark: SparkSession, data_dir: str, fmt: str) -> DataFrame:
    """Landed lines of one feed format (``csv`` or ``json``)."""
    return read_feed_lines(spark, table_path(data_dir, f"{fmt}_lines"))


def tick_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The accepted-event store."""
    return read_events(spark, table_path(data_dir, "tick_events"))


def shuffle_partitions(spark: SparkSession, data_dir: str, name: str = "tick_events") -> int | None:
    """How many tasks the rows of a large table should be dealt to, so that none grows with the table.

    None where the session's own number of shuffle partitions is enough.
    """
    wanted = -(-stored_bytes(spark, table_path(data_dir, name)) // BYTES_PER_TASK)
    return wanted if wanted > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
