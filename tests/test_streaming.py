import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeline.operators.corrections import accepted_records, correct_records
from tapeline.plans import loads
from tapeline.plans.tables import tick_events
from tapeline.sources.store import read_table
from tapeline.streaming import events as ev
from tapeline.streaming.sources import run_until_caught_up, stream_events


def _land(df, order, folder, first, count, total):
    """Land rows of ``df`` as files ``first`` .. ``first + count - 1`` of ``total`` slices."""
    ranked = df.withColumn("_slice", F.ntile(total).over(
        Window.orderBy(F.col(order).asc_nulls_first())))
    for i in range(first, first + count):
        path = os.path.join(folder, f"slice-{i:03d}")
        ranked.where(F.col("_slice") == i + 1).drop("_slice").coalesce(1).write.parquet(path)
        for name in os.listdir(path):
            stamp = 1_700_000_000 + 60 * i
            os.utime(os.path.join(path, name), (stamp, stamp))


def _files(folder):
    return os.path.join(folder, "*")


def test_correction_upsert_resumes_after_stop(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    events = tick_events(spark, small_dir)
    trades, quotes, ckpt = (os.path.join(scratch, n) for n in ("trades", "quotes", "progress"))
    _land(events, "arrival_tm", landing, 0, 2, 4)
    run_until_caught_up(ev.correction_upsert_stream(
        stream_events(spark, _files(landing), 1), trades, quotes, ckpt))
    _land(events, "arrival_tm", landing, 2, 2, 4)
    run_until_caught_up(ev.correction_upsert_stream(
        stream_events(spark, _files(landing), 1), trades, quotes, ckpt))
    stored = read_table(spark, trades).unionByName(read_table(spark, quotes))
    expected = correct_records(accepted_records(events))
    cols = loads.EVENT_FIELDS
    assert sorted(map(tuple, stored.select(*cols).collect())) == sorted(
        map(tuple, expected.select(*cols).collect()))


def test_latest_trade_and_dedup_streams(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    events = tick_events(spark, small_dir)
    _land(events, "arrival_tm", landing, 0, 3, 3)
    latest = os.path.join(scratch, "latest")
    run_until_caught_up(ev.latest_trade_stream(stream_events(spark, _files(landing), 1), latest,
                                               os.path.join(scratch, "p1")))
    got = read_table(spark, latest)
    from tapeline.operators.corrections import corrected_trades

    w = Window.partitionBy("symbol", "exchange").orderBy(
        F.col("trade_dt").desc(), F.col("event_tm").desc(), F.col("event_seq_nb").desc())
    expected = (corrected_trades(events).withColumn("_r", F.row_number().over(w))
                .where("_r = 1").select(*got.columns))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))

    distinct = os.path.join(scratch, "distinct")
    run_until_caught_up(ev.dedup_stream(stream_events(spark, _files(landing), 1), distinct,
                                        os.path.join(scratch, "p2")))
    cols = loads.EVENT_FIELDS + ["partition"]
    want = events.where(F.col("partition").isin("T", "Q")).select(*cols).distinct()
    assert read_table(spark, distinct).count() == want.count()


def _resume(spark, events, scratch, start):
    """Land half the events, run, land the rest, run again from the same checkpoint."""
    landing = os.path.join(scratch, "landing")
    _land(events, "arrival_tm", landing, 0, 2, 4)
    run_until_caught_up(start(stream_events(spark, _files(landing), 1)))
    _land(events, "arrival_tm", landing, 2, 2, 4)
    run_until_caught_up(start(stream_events(spark, _files(landing), 1)))


def _same(a, b):
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.select(*a.columns).collect()))


def test_minute_bars_and_averages_resume(spark, small_dir, scratch):
    from tapeline.operators.analytics import trade_moving_average
    from tapeline.operators.corrections import corrected_trades
    from tapeline.operators.market import minute_bars

    events = tick_events(spark, small_dir)
    p = {n: os.path.join(scratch, n) for n in ("t1", "t2", "bars", "avg", "c1", "c2")}

    def both(stream):
        return ev.minute_bars_stream(stream, p["t1"], p["bars"], p["c1"])

    _resume(spark, events, os.path.join(scratch, "a"), both)
    _same(read_table(spark, p["bars"]), minute_bars(corrected_trades(events)))

    def averages(stream):
        return ev.moving_average_stream(stream, p["t2"], p["avg"], p["c2"])

    _resume(spark, events, os.path.join(scratch, "b"), averages)
    expected = trade_moving_average(corrected_trades(events))
    got = read_table(spark, p["avg"]).select("trade_dt", "symbol", "exchange", "event_tm",
                                              "event_seq_nb", "trade_pr", "mov_avg_pr")
    key = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
    exp = {tuple(r[k] for k in key): r["mov_avg_pr"] for r in expected.collect()}
    rows = got.collect()
    assert len(rows) == len(exp)
    for r in rows:
        assert abs(r["mov_avg_pr"] - exp[tuple(r[k] for k in key)]) < 1e-9


def test_dedup_resumes_without_repeating_events(spark, small_dir, scratch):
    events = tick_events(spark, small_dir)
    out, progress = os.path.join(scratch, "distinct"), os.path.join(scratch, "progress")
    _resume(spark, events, scratch, lambda s: ev.dedup_stream(s, out, progress))
    cols = loads.EVENT_FIELDS + ["partition"]
    want = events.where(F.col("partition").isin("T", "Q")).select(*cols).distinct()
    got = read_table(spark, out).select(*cols)
    assert got.count() == want.count()
    assert got.subtract(want).count() == 0 and want.subtract(got).count() == 0
