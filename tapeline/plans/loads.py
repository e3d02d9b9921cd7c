"""Publishing jobs: end-of-day load, analytical load, backfills, merges and restatements.

Outputs are date-partitioned Parquet written with dynamic partition
overwrite, so each job replaces only the dates it computes and a rerun
changes nothing. ``out`` names the folder to publish into; by default each
call takes a new folder in the cluster's shared checkpoint folder. Each job
returns what it stored, read back from storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.analytics import quote_analytics, stored_quote_analytics, trade_moving_average
from tapeline.operators.corrections import (
    accepted_records, correct_records, corrected_quotes, corrected_trades,
)
from tapeline.operators.decode import ingest_lines
from tapeline.plans.tables import feed_lines, tick_events
from tapeline.schema import (
    ACCEPTED_FIELDS, ACCEPTED_SCHEMA, ENRICHED_QUOTE_SCHEMA, EVENT_FIELDS, EVENT_SCHEMA,
    QUOTE_TABLE_FIELDS, QUOTE_TABLE_SCHEMA, RECORD_KEY, TRADE_TABLE_FIELDS, TRADE_TABLE_SCHEMA,
)
from tapeline.sources.store import (
    read_staged, read_table, scratch_path, stage_table, table_exists, unique_table_name,
    write_accepted, write_daily,
)

DEFAULT_RUN_DATE = "2024-03-06"
DEFAULT_CUTOFF = "2024-03-18 00:00:00"


def _date(value: str) -> F.Column:
    return F.lit(value).cast("date")


def _prev_day(value: str) -> str:
    return (dt.date.fromisoformat(value) - dt.timedelta(days=1)).isoformat()


def publish_trades(trades: DataFrame, path: str, few_dates: bool = False) -> None:
    """Write corrected trades by ``trade_dt``, with the day also kept in the files as ``date``."""
    write_daily(trades.select(*TRADE_TABLE_FIELDS, F.col("trade_dt").alias("date")), path, few_dates=few_dates)


def publish_quotes(quotes: DataFrame, path: str, few_dates: bool = False) -> None:
    """Write corrected quotes by ``trade_dt``, with the day also kept in the files as ``date``."""
    write_daily(quotes.select(*QUOTE_TABLE_FIELDS, F.col("trade_dt").alias("date")), path, few_dates=few_dates)


def publish_enriched(enriched: DataFrame, path: str, few_dates: bool = False) -> None:
    """Write enriched quotes by ``partition_date`` (a copy of ``trade_dt``)."""
    write_daily(enriched.withColumn("partition_date", F.col("trade_dt")), path, "partition_date", few_dates)


def read_trades(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, TRADE_TABLE_SCHEMA).select(*TRADE_TABLE_FIELDS)


def read_quotes(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, QUOTE_TABLE_SCHEMA).select(*QUOTE_TABLE_FIELDS)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, ENRICHED_QUOTE_SCHEMA).select(*ENRICHED_QUOTE_SCHEMA.names)


def eod_load_trades(spark: SparkSession, data_dir: str, run_date: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Apply late corrections to accepted trades and publish the daily trade table.

    With ``run_date`` only that day is computed and replaced.
    """
    path = out or scratch_path(spark, "trades")
    publish_trades(corrected_trades(tick_events(spark, data_dir), run_date=run_date), path)
    stored = read_trades(spark, path)
    return stored if run_date is None else stored.where(F.col("trade_dt") == _date(run_date))


def eod_load_quotes(spark: SparkSession, data_dir: str, run_date: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Apply late corrections to accepted quotes and publish the daily quote table."""
    path = out or scratch_path(spark, "quotes")
    publish_quotes(corrected_quotes(tick_events(spark, data_dir), run_date=run_date), path)
    stored = read_quotes(spark, path)
    return stored if run_date is None else stored.where(F.col("trade_dt") == _date(run_date))


def write_daily_partitions(spark: SparkSession, data_dir: str, redo_date: str = DEFAULT_RUN_DATE,
                           out: str | None = None) -> DataFrame:
    """Publish all corrected trades, then rewrite one date from the same input.

    The second write replaces that date's partition alone, so the stored
    table equals one full write; it is returned read back from its root,
    ``trade_dt`` recovered from the partition folders.
    """
    path = out or scratch_path(spark, "daily-trades")
    trades = corrected_trades(tick_events(spark, data_dir))
    publish_trades(trades, path)
    publish_trades(trades.where(F.col("trade_dt") == _date(redo_date)), path)
    return read_table(spark, path, TRADE_TABLE_SCHEMA).select(*TRADE_TABLE_SCHEMA.names)


def _require_trades_on(trades: DataFrame, day: str) -> None:
    if trades.where(F.col("trade_dt") == _date(day)).isEmpty():
        raise ValueError(f"no trades on {day}: the prior-day close cannot be computed")


def enriched_for_dates(events: DataFrame, first: str, last: str) -> DataFrame:
    """Enriched quotes for trade dates ``first`` to ``last``, reading one earlier day for closes."""
    in_range = (F.col("trade_dt") >= _date(first)) & (F.col("trade_dt") <= _date(last))
    wanted = events.where((F.col("trade_dt") >= _date(_prev_day(first)))
                          & (F.col("trade_dt") <= _date(last)))
    trades = corrected_trades(wanted)
    quotes = corrected_quotes(wanted).where(in_range)
    return quote_analytics(trades.where(in_range), quotes, close_trades=trades)


def analytical_load(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
                    out: str | None = None) -> DataFrame:
    """Publish one run date's enriched quotes into its ``partition_date`` partition.

    Reads only that date's quotes and trades, plus the previous calendar
    day's trades for the close; fails before writing when that day has no
    trade at all.
    """
    events = tick_events(spark, data_dir)
    prior = _prev_day(run_date)
    _require_trades_on(accepted_records(events).where("rec_type = 'T' AND trade_pr IS NOT NULL"), prior)
    path = out or scratch_path(spark, "enriched")
    publish_enriched(enriched_for_dates(events, run_date, run_date), path)
    return read_enriched(spark, path).where(F.col("partition_date") == _date(run_date))


def analytical_backfill_range(spark: SparkSession, data_dir: str, first: str = "2024-03-04",
                              last: str = "2024-03-29", out: str | None = None) -> DataFrame:
    """Rebuild enriched-quote partitions for every date from ``first`` to ``last`` in one run.

    A date whose previous calendar day has no trades gets close 0 rather
    than failing. Dates outside the range are left untouched.
    """
    events = tick_events(spark, data_dir)
    path = out or scratch_path(spark, "enriched")
    publish_enriched(enriched_for_dates(events, first, last), path)
    stored = read_enriched(spark, path)
    return stored.where((F.col("partition_date") >= _date(first))
                        & (F.col("partition_date") <= _date(last)))


def stage_moving_average_table(spark: SparkSession, data_dir: str,
                               run_date: str = DEFAULT_RUN_DATE,
                               table: str | None = None) -> DataFrame:
    """Save one day's moving-average trades as a catalog table and read it back by name."""
    trades = corrected_trades(tick_events(spark, data_dir), run_date=run_date)
    averaged = trade_moving_average(trades).select(
        F.col("trade_dt").alias("date"), "rec_type", "symbol", "exchange", "event_tm",
        "event_seq_nb", "trade_pr", "mov_avg_pr")
    name = table or unique_table_name("trade_moving_avg")
    stage_table(averaged, name)
    return read_staged(spark, name)


def daily_run(spark: SparkSession, data_dir: str, run_date: str = DEFAULT_RUN_DATE,
              out: str | None = None) -> DataFrame:
    """Run one day end to end, from raw feed lines to enriched quotes.

    1. ingest both feeds into the accepted store (bad lines quarantined);
    2. correct the accepted events and publish trade and quote tables;
    3. enrich the run date's quotes and publish them into its partition.

    Returns the run date's enriched quotes as stored.
    """
    root = out or scratch_path(spark, "daily-run")
    accepted = f"{root}/accepted"
    for fmt in ("csv", "json"):
        routed = ingest_lines(feed_lines(spark, data_dir, fmt), fmt)
        write_accepted(routed.select("line_id", *ACCEPTED_FIELDS), accepted,
                       f"{fmt}-{run_date.replace('-', '')}")
    events = read_table(spark, accepted, ACCEPTED_SCHEMA).select(*EVENT_FIELDS, "partition")
    publish_trades(corrected_trades(events), f"{root}/trades")
    publish_quotes(corrected_quotes(events), f"{root}/quotes")
    return enrich_published_day(spark, root, run_date)


def enrich_published_day(spark: SparkSession, root: str, run_date: str) -> DataFrame:
    """Enrich one day's quotes from the published trade and quote tables under ``root``.

    Reads that day and the previous day's trades, and replaces the day's
    partition of the enriched table beside them.
    """
    trades, quotes = read_trades(spark, f"{root}/trades"), read_quotes(spark, f"{root}/quotes")
    day = F.col("trade_dt") == _date(run_date)
    close_trades = trades.where(F.col("trade_dt") == _date(_prev_day(run_date)))
    publish_enriched(stored_quote_analytics(trades.where(day), quotes.where(day), close_trades=close_trades),
                     f"{root}/enriched", few_dates=True)
    return read_enriched(spark, f"{root}/enriched").where(F.col("partition_date") == _date(run_date))


# --- merges of late corrections ---------------------------------------------------------


def _trading_days(df: DataFrame) -> set[dt.date]:
    """The trade dates in ``df``, at most one per calendar day."""
    return {r[0] for r in df.select("trade_dt").where("trade_dt IS NOT NULL").distinct().collect()}


def _on(df: DataFrame, days: set[dt.date]) -> DataFrame:
    """The rows of these trade dates; of a partitioned table only their folders are read."""
    return df.where(F.col("trade_dt").isin(sorted(days)))


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The records published at ``path``, or None when there is no such table yet.

    A table that exists but cannot be read raises, so that a merge never takes
    its days for empty.
    """
    return read_table(spark, path, EVENT_SCHEMA) if table_exists(spark, path) else None


def merge_batch(spark: SparkSession, batch: DataFrame, table: str) -> None:
    """Upsert ``batch`` records into the date-partitioned record ``table``.

    Only the ``trade_dt`` partitions the batch touches are read, re-corrected
    together with the batch and rewritten. Merging is the same correction
    rule applied again, so merging a batch twice changes nothing.
    """
    if batch.isEmpty():
        return
    rows = batch.select(*EVENT_FIELDS)
    existing = read_existing(spark, table)
    if existing is None:
        write_daily(correct_records(rows), table)
        return
    current = _on(existing.select(*EVENT_FIELDS), _trading_days(batch))
    # The merge reads the partitions that it replaces: Spark swaps them when all tasks are done.
    write_daily(correct_records(current.unionByName(rows)), table)


def merge_late_corrections(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                           out: str | None = None) -> DataFrame:
    """Upsert the records that arrived at or after ``cutoff`` into the trade and quote tables.

    Rows with a NULL arrival belong to the batch. A table that ``out`` does not
    hold yet is first published from the earlier records; one that it holds is
    rewritten only in the dates the batch touches. Both tables are returned,
    read back, one row per record.
    """
    root = out or scratch_path(spark, "records")
    records = accepted_records(tick_events(spark, data_dir))
    before = F.col("arrival_tm") < F.lit(cutoff).cast("timestamp_ntz")
    early = records.where(before)
    batch = records.where(~before | F.col("arrival_tm").isNull())
    for rec_type in ("T", "Q"):
        table = f"{root}/{'trades' if rec_type == 'T' else 'quotes'}"
        if not table_exists(spark, table):
            write_daily(correct_records(early.where(F.col("rec_type") == rec_type)), table)
        merge_batch(spark, batch.where(F.col("rec_type") == rec_type), table)
    trades = read_table(spark, f"{root}/trades", EVENT_SCHEMA).select(*EVENT_FIELDS)
    quotes = read_table(spark, f"{root}/quotes", EVENT_SCHEMA).select(*EVENT_FIELDS)
    return trades.unionByName(quotes)


def _changed_days(before: DataFrame, after: DataFrame) -> set[dt.date]:
    """Trade dates on which two corrected tables, each of distinct rows, differ."""
    sides = before.withColumn("_side", F.lit(1)).unionByName(after.withColumn("_side", F.lit(-1)))
    return _trading_days(sides.groupBy(*before.columns).agg(F.sum("_side").alias("_left")).where("_left != 0"))


def restate(spark: SparkSession, events: DataFrame, late: DataFrame, root: str) -> DataFrame:
    """Bring the trade, quote and enriched tables under ``root`` up to date with ``events``.

    ``late`` holds the events that arrived since the tables were published. A
    day's corrected records depend only on that day's rows, so only the days of
    ``late`` are compared with what is published. Affected are the days whose
    trades or quotes differ, and the day after each whose trades differ (its
    prior close may move). Only their partitions are rewritten; their enriched
    quotes are returned.
    """
    late_days = _trading_days(late)
    candidates = _on(events, late_days)
    changed, tables = {}, {}
    for name, correct, publish, read in (("trades", corrected_trades, publish_trades, read_trades),
                                         ("quotes", corrected_quotes, publish_quotes, read_quotes)):
        # Days are corrected once; the published tables keep their old state until quotes are enriched.
        renewed = scratch_path(spark, f"renewed-{name}")
        publish(correct(candidates.repartition(*RECORD_KEY)), renewed)
        published, fresh = read(spark, f"{root}/{name}"), read(spark, renewed)
        changed[name] = _changed_days(_on(published, late_days), fresh)
        tables[name] = fresh.unionByName(published.where(~F.col("trade_dt").isin(sorted(late_days))))
    one_day = dt.timedelta(days=1)
    affected = changed["trades"] | changed["quotes"] | {d + one_day for d in changed["trades"]}
    trades, quotes = _on(tables["trades"], affected), _on(tables["quotes"], affected)
    closes = _on(tables["trades"], {d - one_day for d in affected})
    publish_enriched(stored_quote_analytics(trades, quotes, close_trades=closes), f"{root}/enriched")
    publish_trades(trades, f"{root}/trades")
    publish_quotes(quotes, f"{root}/quotes")
    return read_enriched(spark, f"{root}/enriched").where(F.col("partition_date").isin(sorted(affected)))


def restate_after_late_corrections(spark: SparkSession, data_dir: str,
                                   cutoff: str = DEFAULT_CUTOFF,
                                   out: str | None = None) -> DataFrame:
    """Republish enriched quotes for every date that events arriving since ``cutoff`` change.

    Tables that ``out`` holds are restated as they are; otherwise they are first
    published from the rows that arrived before the cutoff. See :func:`restate`.
    """
    root = out or scratch_path(spark, "restate")
    events = tick_events(spark, data_dir)
    early_rows = F.col("arrival_tm") < F.lit(cutoff).cast("timestamp_ntz")
    if not table_exists(spark, f"{root}/enriched"):
        early = events.where(early_rows).repartition(*RECORD_KEY)
        publish_trades(corrected_trades(early), f"{root}/trades")
        publish_quotes(corrected_quotes(early), f"{root}/quotes")
        publish_enriched(stored_quote_analytics(read_trades(spark, f"{root}/trades"),
                                                read_quotes(spark, f"{root}/quotes")), f"{root}/enriched")
    return restate(spark, events, events.where(~early_rows | F.col("arrival_tm").isNull()), root)


__all__ = [
    "eod_load_trades", "eod_load_quotes", "write_daily_partitions", "analytical_load",
    "analytical_backfill_range", "stage_moving_average_table", "daily_run",
    "merge_late_corrections", "restate_after_late_corrections", "merge_batch", "restate",
    "enrich_published_day",
]
