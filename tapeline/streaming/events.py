"""Incremental jobs over a stream of accepted events.

Corrections and late trades arrive in any order relative to event time, so
jobs whose results depend on neighbouring events (bars, moving averages,
enriched quotes) keep a corrected record table and, per micro-batch,
recompute only the trading days the batch touches. Each day's output
partition is replaced as a whole, so a replayed batch produces the same
tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapeline.operators.analytics import quote_analytics, trade_moving_average
from tapeline.operators.corrections import accepted_records
from tapeline.operators.market import minute_bars
from tapeline.plans.loads import merge_batch, publish_enriched, read_existing
from tapeline.schema import (
    EVENT_FIELDS, EVENT_SCHEMA, EVENT_TYPES, QUOTE_TABLE_FIELDS, RECORD_KEY, TRADE_TABLE_FIELDS, struct_of,
)
from tapeline.sources.store import table_exists, write_daily


def _per_batch(work):
    """A ``foreachBatch`` writer that keeps the micro-batch cached while ``work`` reuses it."""

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            work(batch)
        finally:
            batch.unpersist()

    return write


def _start(df: DataFrame, write, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = (df.writeStream.outputMode(mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


DISTINCT_EVENT_FIELDS = EVENT_FIELDS + ["partition"]
_DISTINCT_SCHEMA = struct_of([(n, EVENT_TYPES.get(n, T.StringType())) for n in DISTINCT_EVENT_FIELDS]
                             + [("epoch", T.LongType())])


def read_distinct(spark: SparkSession, out: str) -> DataFrame:
    """The events stored by :func:`dedup_stream`, with the ``epoch`` that brought them."""
    return spark.read.schema(_DISTINCT_SCHEMA).parquet(out).select(*_DISTINCT_SCHEMA.names)


def dedup_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Emit each distinct accepted event once, when first seen, however late it arrives.

    Rows equal in the 13 event columns and ``partition`` (NULL equal to NULL)
    are one event; ``batch_id`` is ignored. A micro-batch is compared with the
    stored events of the trading days it touches, and its new events go to a
    folder of its own under ``out``. A replayed micro-batch ignores and replaces
    that folder, so output is exactly once.
    """
    accepted = events.where(F.col("partition").isin("T", "Q")).select(*DISTINCT_EVENT_FIELDS)

    def write(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch.distinct()
        if table_exists(spark, out):
            days = batch.select("trade_dt").distinct()
            stored = (read_distinct(spark, out).where(F.col("epoch") != epoch).alias("s")
                      .join(days.alias("d"), F.expr("s.trade_dt <=> d.trade_dt"), "left_semi"))
            same = reduce(lambda a, b: a & b, [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}"))
                                               for c in DISTINCT_EVENT_FIELDS])
            new = new.alias("n").join(stored.alias("s"), same, "left_anti")
        (new.hint("rebalance", "trade_dt").write.mode("overwrite").partitionBy("trade_dt")
         .parquet(f"{out}/epoch={epoch}"))

    return _start(accepted, write, checkpoint, available_now)


def latest_trade_stream(events: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Keep the latest corrected trade of every symbol on every exchange.

    A streaming aggregation per (symbol, exchange) keeps the running maximum
    of (trade day, event time, sequence number, arrival, price, size): the
    newest record wins, and among versions of that record the correction rule
    (latest arrival, then higher price and size) decides. State is one row per
    series; the table is rewritten after each micro-batch.
    """
    trades = accepted_records(events).where(F.col("rec_type") == "T")
    best = trades.groupBy("symbol", "exchange").agg(F.max(F.struct(
        "trade_dt", "event_tm", "event_seq_nb", "arrival_tm", "trade_pr", "trade_size")).alias("_b"))
    table = best.select("symbol", "exchange", "_b.trade_dt", "_b.event_tm", "_b.event_seq_nb",
                        "_b.trade_pr", "_b.trade_size")

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    return _start(table, write, checkpoint, available_now, mode="complete")


def correction_upsert_stream(events: DataFrame, trades_table: str, quotes_table: str,
                             checkpoint: str, available_now: bool = True):
    """Upsert every micro-batch into the trade and quote tables.

    Only the trading days a batch touches are re-corrected and rewritten;
    merging the same batch twice changes nothing, so replays are safe.
    """
    records = accepted_records(events)

    def work(batch: DataFrame) -> None:
        merge_batch(batch.sparkSession, batch.where(F.col("rec_type") == "T"), trades_table)
        merge_batch(batch.sparkSession, batch.where(F.col("rec_type") == "Q"), quotes_table)

    return _start(records, _per_batch(work), checkpoint, available_now)


def _touched(batch: DataFrame, next_day: bool = False) -> DataFrame:
    """The trading days in ``batch`` (and each following day with ``next_day``)."""
    days = batch.select("trade_dt").distinct()
    if next_day:
        days = days.union(days.select(F.date_add("trade_dt", 1).alias("trade_dt"))).distinct()
    return days


def _recompute(batch: DataFrame, trades_table: str, out: str, derive) -> None:
    """Merge the batch's trades, then rebuild ``out`` for the days the batch touched."""
    spark = batch.sparkSession
    merge_batch(spark, batch, trades_table)
    existing = read_existing(spark, trades_table)
    if existing is None:
        return
    trades = existing.join(_touched(batch), "trade_dt", "left_semi")
    write_daily(derive(trades.select(*TRADE_TABLE_FIELDS)), out)


def minute_bars_stream(events: DataFrame, trades_table: str, out: str, checkpoint: str,
                       available_now: bool = True):
    """One-minute bars kept current; late trades and corrections revise their bars."""
    trades = accepted_records(events).where(F.col("rec_type") == "T")

    def work(batch: DataFrame) -> None:
        _recompute(batch, trades_table, out, minute_bars)

    return _start(trades, _per_batch(work), checkpoint, available_now)


def moving_average_stream(events: DataFrame, trades_table: str, out: str, checkpoint: str,
                          available_now: bool = True):
    """30-minute moving averages kept current; averages a change reaches are re-emitted."""
    trades = accepted_records(events).where(F.col("rec_type") == "T")

    def averages(t: DataFrame) -> DataFrame:
        return trade_moving_average(t).select(*RECORD_KEY, "trade_pr", "mov_avg_pr")

    def work(batch: DataFrame) -> None:
        _recompute(batch, trades_table, out, averages)

    return _start(trades, _per_batch(work), checkpoint, available_now)


def quote_enrichment_stream(events: DataFrame, trades_table: str, quotes_table: str, out: str,
                            checkpoint: str, available_now: bool = True):
    """Enriched quotes kept current as trades, quotes and corrections arrive.

    A batch touches its own days and, through the prior close, the day after
    each day it brings trades for; those days are re-enriched from the
    corrected tables and their partitions replaced.
    """
    records = accepted_records(events)

    def work(batch: DataFrame) -> None:
        spark = batch.sparkSession
        trades_batch = batch.where(F.col("rec_type") == "T")
        merge_batch(spark, trades_batch, trades_table)
        merge_batch(spark, batch.where(F.col("rec_type") == "Q"), quotes_table)
        days = _touched(batch).union(_touched(trades_batch, next_day=True)).distinct()
        earlier = days.select(F.date_sub("trade_dt", 1).alias("trade_dt"))
        trades = read_existing(spark, trades_table)
        quotes = read_existing(spark, quotes_table)
        if quotes is not None:
            if trades is None:
                trades = spark.createDataFrame([], EVENT_SCHEMA)
            trade_rows = trades.select(*TRADE_TABLE_FIELDS)
            day_trades = trade_rows.join(days, "trade_dt", "left_semi")
            close_trades = trade_rows.join(earlier, "trade_dt", "left_semi")
            day_quotes = quotes.select(*QUOTE_TABLE_FIELDS).join(days, "trade_dt", "left_semi")
            publish_enriched(quote_analytics(day_trades, day_quotes, close_trades=close_trades), out)

    return _start(records, _per_batch(work), checkpoint, available_now)
