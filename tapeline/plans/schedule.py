"""The daily schedule: every run merges what has arrived and publishes what it knows.

Data has two time axes, the trading day and the moment of arrival. A run takes
place at 17:00 and sees only records that had arrived before. It merges them into
the published trade and quote tables and works from these tables alone, so no run
reads the whole history again. Running a day again changes nothing.

``scheduled_daily_loads`` and ``published_quote_changes`` replay the schedule over
a whole event store; a scheduler calls ``daily_load`` or ``publish_changes`` once a day.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections import defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapeline.operators.analytics import stored_quote_analytics
from tapeline.operators.corrections import accepted_records, corrected_quotes, corrected_trades
from tapeline.plans.loads import (
    enrich_published_day, publish_enriched, publish_quotes, publish_trades, read_enriched, read_quotes, read_trades,
)
from tapeline.plans.tables import tick_events
from tapeline.schema import (
    ENRICHED_QUOTE_FIELDS, ENRICHED_QUOTE_SCHEMA, EVENT_FIELDS, EVENT_TYPES, RECORD_KEY, struct_of,
)
from tapeline.sources.store import read_table, scratch_path, table_exists, write_daily

RUN_HOUR = 17
ONE_DAY = dt.timedelta(days=1)
#: A moving average counts as changed when it moves by more than this.
AVERAGE_TOLERANCE = 1e-7

QUOTE_CHANGE_SCHEMA = struct_of(
    [("run_dt", ENRICHED_QUOTE_SCHEMA["trade_dt"].dataType), ("change", ENRICHED_QUOTE_SCHEMA["symbol"].dataType)]
    + [(f.name, f.dataType) for f in ENRICHED_QUOTE_SCHEMA if f.name != "partition_date"])

Days = dict[str, set[dt.date]]


#: Arrived records by the date of the first run that sees them.
ARRIVALS_SCHEMA = struct_of([(c, EVENT_TYPES[c]) for c in EVENT_FIELDS] + [
    ("run_dt", EVENT_TYPES["trade_dt"]), ("partition", EVENT_TYPES["rec_type"])])


def _run_moment(run_dt: dt.date) -> Column:
    return F.lit(dt.datetime.combine(run_dt, dt.time(RUN_HOUR))).cast("timestamp_ntz")


def _first_run() -> Column:
    """The date of the first run after a record's arrival."""
    return F.to_date(F.col("arrival_tm") + F.expr(f"INTERVAL '{24 - RUN_HOUR}' HOUR"))


def arrivals_by_run(events: DataFrame, trading_days_only: bool = False) -> list[tuple[dt.date, Days]]:
    """The runs that the arrivals of an event store call for, in order.

    A record belongs to the first run after its arrival; one that arrives at 17:00
    sharp waits for the next day's. Each run comes with the trade dates of its
    trades (``T``) and quotes (``Q``), which are all that it needs to rewrite. With
    ``trading_days_only`` there is one run per trade date, which also takes what
    arrived on the days before. The driver sees days only.
    """
    found = accepted_records(events).select(_first_run().alias("run_dt"), "rec_type", "trade_dt").distinct().collect()
    trading_days = sorted({r.trade_dt for r in found})
    runs: dict[dt.date, Days] = {}
    if trading_days_only:
        runs = {day: defaultdict(set) for day in trading_days}
    for r in sorted((r for r in found if r.run_dt), key=lambda r: r.run_dt):
        day = r.run_dt
        if trading_days_only:
            at = bisect_left(trading_days, day)
            if at == len(trading_days):
                continue  # arrived after the last run
            day = trading_days[at]
        runs.setdefault(day, defaultdict(set))[r.rec_type].add(r.trade_dt)
    return sorted(runs.items())


def _sorted_by_run(spark: SparkSession, events: DataFrame) -> DataFrame:
    """The records of an event store, stored again by the run that first sees them.

    A replay then reads each record for its own run only, instead of the whole store for every run.
    """
    path = scratch_path(spark, "arrivals")
    arrived = accepted_records(events).withColumns({"run_dt": _first_run(), "partition": F.col("rec_type")})
    (arrived.where("run_dt IS NOT NULL").hint("rebalance", "run_dt", "partition")
     .write.partitionBy("run_dt", "partition").parquet(path))
    return read_table(spark, path, ARRIVALS_SCHEMA)


def _of_run(arrivals: DataFrame, run_dt: dt.date, previous: dt.date | None) -> DataFrame:
    """What is new to a run, of records sorted by run: only its folders are read."""
    seen = arrivals.where(F.col("run_dt") <= F.lit(run_dt))
    return seen if previous is None else seen.where(F.col("run_dt") > F.lit(previous))


def _between_runs(events: DataFrame, run_dt: dt.date, previous: dt.date | None) -> DataFrame:
    """The events that arrived since the previous run, or ever, and before this one."""
    arrived = events.where(F.col("arrival_tm") < _run_moment(run_dt))
    return arrived if previous is None else arrived.where(F.col("arrival_tm") >= _run_moment(previous))


def merge_arrivals(spark: SparkSession, arrivals: DataFrame, root: str, days: Days) -> None:
    """Merge new events into the trade and quote tables under ``root``.

    Only the partitions of ``days`` are read and replaced. The rule that corrects a
    batch also decides between a new version and the published one, so merging
    again changes nothing. Spark stages new partitions beside the old ones and
    swaps them when all tasks are done, so a partition can be read while it is rebuilt.
    """
    for rec_type, name, correct, read, publish in (
            ("T", "trades", corrected_trades, read_trades, publish_trades),
            ("Q", "quotes", corrected_quotes, read_quotes, publish_quotes)):
        path = f"{root}/{name}"
        exists = table_exists(spark, path)
        if exists and not days.get(rec_type):
            continue
        rows = arrivals.where(F.col("partition") == rec_type)
        if exists:
            current = read(spark, path).where(F.col("trade_dt").isin(sorted(days[rec_type])))
            rows = rows.unionByName(current.withColumn("partition", F.lit(rec_type)), allowMissingColumns=True)
        # Few records have several versions: they are dealt out before anything is sorted.
        publish(correct(rows.repartition(*RECORD_KEY)), path, few_dates=exists)


def daily_load(spark: SparkSession, events: DataFrame, root: str, run_dt: dt.date,
               previous: dt.date | None = None, days: Days | None = None) -> DataFrame:
    """One day's run: merge arrivals, then enrich that day's quotes from the published tables.

    ``previous`` is the date of the run before; without it everything that arrived
    so far is merged. ``days`` may name the trade dates of the arrivals. Returns the
    day's enriched quotes, the only partition of that table that is written.
    """
    arrivals = _between_runs(events, run_dt, previous)
    merge_arrivals(spark, arrivals, root, days if days is not None else _days_of(arrivals))
    return enrich_published_day(spark, root, run_dt.isoformat())


def _days_of(arrivals: DataFrame) -> Days:
    days: Days = defaultdict(set)
    for r in accepted_records(arrivals).select("rec_type", "trade_dt").distinct().collect():
        days[r.rec_type].add(r.trade_dt)
    return days


def scheduled_daily_loads(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Every trading day's enriched quotes as they were known at 17:00 that day.

    Replays the schedule in date order over the tables in ``out``. What arrives
    after a day's run changes later runs, not what that day has published: a quote
    that arrives late has no row. Records without an arrival time belong to no run.
    """
    root = out or scratch_path(spark, "scheduled")
    events = tick_events(spark, data_dir)
    previous = None
    runs = arrivals_by_run(events, trading_days_only=True)
    arrivals = _sorted_by_run(spark, events) if runs else events
    for run_dt, days in runs:
        daily_load(spark, _of_run(arrivals, run_dt, previous), root, run_dt, previous, days)
        previous = run_dt
    if previous is None:
        return spark.createDataFrame([], ENRICHED_QUOTE_SCHEMA)
    return read_enriched(spark, f"{root}/enriched")


def changed_quotes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that differ from ``before``, with ``change``: ``added`` or ``changed``.

    Both are enriched quotes, one row per record. NULL equals NULL.
    """
    old = {c: F.col(f"_old_{c}") for c in ENRICHED_QUOTE_FIELDS}
    compared = [c for c in ENRICHED_QUOTE_FIELDS if c not in RECORD_KEY + ["rec_type", "last_mov_avg_pr"]]
    moved = F.abs(F.col("last_mov_avg_pr") - old["last_mov_avg_pr"]) > AVERAGE_TOLERANCE
    differs = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(old[c]) for c in compared]) | F.coalesce(
        moved, F.col("last_mov_avg_pr").isNull() != old["last_mov_avg_pr"].isNull())
    known = before.select(*RECORD_KEY, *[F.col(c).alias(f"_old_{c}") for c in ENRICHED_QUOTE_FIELDS])
    joined = after.join(known, RECORD_KEY, "left")
    change = F.when(old["rec_type"].isNull(), "added").when(differs, "changed")
    return joined.select(change.alias("change"), *ENRICHED_QUOTE_FIELDS).where("change IS NOT NULL")


def publish_changes(spark: SparkSession, events: DataFrame, root: str, run_dt: dt.date,
                    previous: dt.date | None = None, days: Days | None = None) -> DataFrame:
    """One day's run that restates all published quotes and returns what has changed.

    New arrivals reach the quotes of their own days and, as closing prices, those of
    the day after. Only these days are enriched again. Changes go to the run's own
    partition of ``changes``; then the enriched partitions with changed quotes are
    rewritten, and no others.
    """
    arrivals = _between_runs(events, run_dt, previous)
    days = days if days is not None else _days_of(arrivals)
    merge_arrivals(spark, arrivals, root, days)
    reached = sorted(days["T"] | days["Q"] | {d + ONE_DAY for d in days["T"]})
    trades, quotes = read_trades(spark, f"{root}/trades"), read_quotes(spark, f"{root}/quotes")
    after = stored_quote_analytics(
        trades.where(F.col("trade_dt").isin(reached)), quotes.where(F.col("trade_dt").isin(reached)),
        close_trades=trades.where(F.col("trade_dt").isin([d - ONE_DAY for d in reached])))
    if not table_exists(spark, f"{root}/enriched"):
        publish_enriched(after.limit(0), f"{root}/enriched")
    published = read_enriched(spark, f"{root}/enriched")
    before = published.where(F.col("partition_date").isin(reached))
    found = Observation()
    counted = [F.count(F.when(F.col("trade_dt") == F.lit(day), 1)).alias(day.isoformat()) for day in reached]
    new = changed_quotes(before, after).withColumn("run_dt", F.lit(run_dt))
    write_daily(new.observe(found, *counted) if counted else new, f"{root}/changes", "run_dt", few_dates=True)
    changes = read_changes(spark, root).where(F.col("run_dt") == F.lit(run_dt))
    # A repeated run finds nothing new: the published quotes hold its changes already.
    touched = [day for day in reached if found.get.get(day.isoformat())]
    if touched:
        rebuilt = [day for day in touched if table_exists(spark, f"{root}/enriched/partition_date={day}")]
        kept = published.where(F.col("partition_date").isin(rebuilt)).join(
            changes.where(F.col("trade_dt").isin(rebuilt)), RECORD_KEY, "left_anti")
        publish_enriched(kept.select(*ENRICHED_QUOTE_FIELDS).unionByName(changes.select(*ENRICHED_QUOTE_FIELDS)),
                         f"{root}/enriched", few_dates=True)
    return changes


def read_changes(spark: SparkSession, root: str) -> DataFrame:
    """All changes published under ``root``, by run."""
    return read_table(spark, f"{root}/changes", QUOTE_CHANGE_SCHEMA).select(*QUOTE_CHANGE_SCHEMA.names)


def published_quote_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """What each daily run changed in the published quotes, so that copies elsewhere can follow.

    Replays one run per day with arrivals. Applying the changes in the order of
    their runs gives the enriched quotes of everything that has arrived.
    """
    root = out or scratch_path(spark, "quote-changes")
    events = tick_events(spark, data_dir)
    previous = None
    runs = arrivals_by_run(events)
    arrivals = _sorted_by_run(spark, events) if runs else events
    for run_dt, days in runs:
        publish_changes(spark, _of_run(arrivals, run_dt, previous), root, run_dt, previous, days)
        previous = run_dt
    return spark.createDataFrame([], QUOTE_CHANGE_SCHEMA) if previous is None else read_changes(spark, root)


__all__ = ["daily_load", "publish_changes", "scheduled_daily_loads", "published_quote_changes", "merge_arrivals"]
