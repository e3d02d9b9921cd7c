"""Progressive feed ingestion and running reject counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.corrections import accepted_records
from tapeline.operators.decode import ingest_lines, merge_feeds
from tapeline.plans.loads import merge_batch
from tapeline.schema import ACCEPTED_FIELDS, ACCEPTED_SCHEMA
from tapeline.sources.feeds import FEED_FORMATS
from tapeline.sources.store import read_accepted, write_accepted
from tapeline.streaming.sources import run_until_caught_up


def decoded_stream(lines: DataFrame, fmt: str) -> DataFrame:
    """A stream of landed lines decoded and routed exactly as in batch ingestion."""
    routed = ingest_lines(lines, fmt)
    return routed.select(F.lit(fmt).alias("feed"), "line_id", *ACCEPTED_FIELDS)


def ingest_stream(lines: DataFrame, fmt: str, out: str, checkpoint: str,
                  available_now: bool = True):
    """Decode lines as their files land and append them to the accepted store.

    Each micro-batch is written as its own batch folder
    (``<out>/batch_id=<fmt>-<epoch>``), split by record type and trading day,
    with bad lines quarantined under ``partition=B`` with their reason. Lines
    without an id get one that is unique within their batch. A replayed epoch rewrites the same folder, so output is exactly once.
    Returns the started query.
    """
    decoded = decoded_stream(lines, fmt)

    def write(batch: DataFrame, epoch: int) -> None:
        numbered = batch.withColumn("line_id", F.coalesce("line_id", F.monotonically_increasing_id()))
        write_accepted(numbered, out, f"{fmt}-{epoch:010d}")

    writer = decoded.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def text_to_tables_stream(lines: DataFrame, out: str, available_now: bool = True):
    """Carry text feed files of both formats to the trade and quote tables as they land.

    ``lines`` comes from ``stream_feed_text``. Each micro-batch is decoded into a batch
    of its own under ``accepted``, bad lines quarantined, and its events are merged
    into ``trades`` and ``quotes``. The merge keeps each record's latest version,
    whatever the order of files. Progress is kept under ``out`` as well: a restarted
    stream goes on with new files, and a micro-batch that is done again changes nothing.
    Returns the started query.
    """
    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        events = merge_feeds(*[
            ingest_lines(batch.where(F.col("file_path").startswith(f"{fmt}/")), fmt).select(*ACCEPTED_FIELDS)
            for fmt in FEED_FORMATS])
        path = write_accepted(events.withColumn("line_id", F.monotonically_increasing_id())
                              .select(*ACCEPTED_SCHEMA.names), f"{out}/accepted", f"text-{epoch:010d}")
        records = accepted_records(read_accepted(spark, path))
        merge_batch(spark, records.where("rec_type = 'T'"), f"{out}/trades")
        merge_batch(spark, records.where("rec_type = 'Q'"), f"{out}/quotes")

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", f"{out}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def reject_counts_stream(streams: dict[str, DataFrame], out: str, checkpoint: str,
                         available_now: bool = True):
    """Running counts of bad lines per feed and reason, rewritten after every micro-batch.

    ``streams`` maps a feed format to its stream of landed lines. The count
    is a streaming aggregation whose state holds one row per (feed, reason),
    so counts only grow; the full small table is rewritten each trigger.
    """
    parts = [decoded_stream(lines, fmt) for fmt, lines in streams.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = (union.where(F.col("partition") == "B")
              .groupBy("feed", "reject_reason").agg(F.count(F.lit(1)).alias("bad_lines")))

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


__all__ = ["decoded_stream", "ingest_stream", "text_to_tables_stream", "reject_counts_stream", "run_until_caught_up"]
