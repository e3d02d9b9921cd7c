import os

import pytest
from pyspark.sql import functions as F

from tapeline.operators.corrections import accepted_records, corrected_trades
from tapeline.plans import loads
from tapeline.plans.tables import tick_events
from tapeline.sources.store import read_table, shared_root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_write_replaces_one_date_and_rerun_changes_nothing(spark, small_dir, scratch):
    path = os.path.join(scratch, "trades")
    trades = corrected_trades(tick_events(spark, small_dir))
    loads.publish_trades(trades, path)
    first = _rows(loads.read_trades(spark, path))
    loads.publish_trades(trades, path)
    assert _rows(loads.read_trades(spark, path)) == first

    day = F.col("trade_dt") == F.lit("2024-03-06").cast("date")
    bumped = trades.where(day).withColumn("trade_size", F.col("trade_size") + 1)
    loads.publish_trades(bumped, path)
    after = loads.read_trades(spark, path)
    assert _rows(after.where(~day)) == _rows(loads.read_trades(spark, path).where(~day))
    assert _rows(after.where(~day)) == [r for r in first if str(r[0]) != "2024-03-06"]
    sizes = after.where(day).agg(F.sum("trade_size")).first()[0]
    assert sizes == trades.where(day).agg(F.sum("trade_size")).first()[0] + bumped.count()


def test_merging_the_same_batch_twice_changes_nothing(spark, small_dir, scratch):
    root = os.path.join(scratch, "records")
    merged = _rows(loads.merge_late_corrections(spark, small_dir, out=root))
    records = accepted_records(tick_events(spark, small_dir))
    late = records.where(F.col("arrival_tm") >= F.lit(loads.DEFAULT_CUTOFF).cast("timestamp_ntz"))
    loads.merge_batch(spark, late.where(F.col("rec_type") == "T"), f"{root}/trades")
    loads.merge_batch(spark, late.where(F.col("rec_type") == "Q"), f"{root}/quotes")
    again = read_table(spark, f"{root}/trades").unionByName(read_table(spark, f"{root}/quotes"))
    assert _rows(again.select(*loads.EVENT_FIELDS)) == merged


def test_analytical_load_fails_before_writing_without_prior_trades(spark, small_dir, scratch):
    out = os.path.join(scratch, "enriched")
    with pytest.raises(ValueError):
        loads.analytical_load(spark, small_dir, run_date="2024-03-04", out=out)
    assert not os.path.exists(out)


def test_backfill_leaves_other_dates_untouched(spark, small_dir, scratch):
    out = os.path.join(scratch, "enriched")
    full = _rows(loads.analytical_backfill_range(spark, small_dir, out=out))
    part = loads.analytical_backfill_range(spark, small_dir, "2024-03-11", "2024-03-12", out=out)
    assert part.select("partition_date").distinct().count() == 2
    assert _rows(loads.read_enriched(spark, out)) == full


def _files(root):
    return {os.path.join(folder, f) for folder, _, files in os.walk(root) for f in files if f.endswith(".parquet")}


def test_restatement_rewrites_affected_dates_only(spark, small_dir, scratch):
    out = os.path.join(scratch, "restate")
    restated = loads.restate_after_late_corrections(spark, small_dir, out=out)
    from tapeline.plans.market import quote_analytics

    affected = {r[0] for r in restated.select("trade_dt").distinct().collect()}
    assert affected
    full = quote_analytics(spark, small_dir)
    assert _rows(restated.drop("partition_date")) == _rows(full.where(F.col("trade_dt").isin(list(affected))))
    assert _rows(loads.read_enriched(spark, out + "/enriched").drop("partition_date")) == _rows(full)

    # A later price for one trade of the tables as they stand, made up for this test.
    events = tick_events(spark, small_dir)
    trade = corrected_trades(events, run_date="2024-03-06").orderBy("symbol", "event_tm").limit(1)
    late = trade.withColumns({"arrival_tm": F.expr("TIMESTAMP_NTZ'2030-01-01 00:00:00'"), "partition": F.lit("T"),
                              "trade_pr": (F.col("trade_pr") + 1).cast("decimal(18,4)")})
    late = spark.createDataFrame(late.collect(), late.schema)
    before = _files(out)
    loads.restate(spark, events.unionByName(late, allowMissingColumns=True), late, out)
    changed = {f.split("=")[1][:10] for f in before ^ _files(out)}
    assert changed == {"2024-03-06", "2024-03-07"}


def test_merge_rewrites_touched_days_and_leaves_no_copy(spark, small_dir, scratch):
    loads.merge_late_corrections(spark, small_dir, out=scratch)
    before = _files(scratch)
    copies = os.path.join(shared_root(spark).removeprefix("file:"), "tapeline")
    left = set(os.listdir(copies)) if os.path.exists(copies) else set()
    batch = accepted_records(tick_events(spark, small_dir)).where("rec_type = 'T' AND trade_dt = DATE'2024-03-06'")
    loads.merge_batch(spark, batch, f"{scratch}/trades")
    assert {f.split("=")[1][:10] for f in before ^ _files(scratch)} == {"2024-03-06"}
    assert not os.path.exists(copies) or set(os.listdir(copies)) == left
