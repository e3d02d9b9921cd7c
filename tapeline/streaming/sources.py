"""Streaming readers over folders of landed Parquet and text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tapeline.schema import FEED_LINE_SCHEMA, TICK_EVENT_SCHEMA
from tapeline.sources.feeds import FEED_FORMATS, text_glob, text_lines


def _stream(spark: SparkSession, schema: StructType, path: str, files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    if location.getFileSystem(spark._jsc.hadoopConfiguration()).isFile(location):
        # Spark streams folders: a table that is a single file is picked by its name.
        reader, path = reader.option("pathGlobFilter", location.getName()), location.getParent().toString()
    return reader.parquet(path)


def stream_feed_lines(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed lines as a stream, files taken in the order they landed.

    ``path`` is a folder of Parquet files, new ones included, or a single file.
    """
    return _stream(spark, FEED_LINE_SCHEMA, path, files_per_trigger)


def stream_feed_text(spark: SparkSession, root: str, fmt: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """Text files under ``<root>/<fmt>/<date>/<exchange>/*.txt`` as a stream of feed lines.

    Without ``fmt`` the files of both formats are read; ``file_path`` tells them apart.

    Folders of new days and exchanges are found as they appear. ``line_id`` is
    NULL; ingestion numbers the lines of each micro-batch.
    """
    reader = spark.readStream.option("lineSep", "\n")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return text_lines(reader.text(text_glob(root, fmt or f"{{{','.join(FEED_FORMATS)}}}")))


def stream_events(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Accepted events as a stream from a folder or a single file, as :func:`stream_feed_lines`."""
    return _stream(spark, TICK_EVENT_SCHEMA, path, files_per_trigger)


def run_until_caught_up(query) -> None:
    """Wait for a query started with ``trigger(availableNow=True)`` and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
