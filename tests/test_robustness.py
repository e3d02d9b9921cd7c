"""Odd input that jobs must take: unusual JSON, late files, empty feeds, damaged tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tapeline.functions.timecols import minute_start
from tapeline.operators.corrections import latest_versions_documented_key
from tapeline.operators.decode import decode_json
from tapeline.operators.quality import correction_audit
from tapeline.plans import loads
from tapeline.schema import FEED_LINE_SCHEMA, TICK_EVENT_SCHEMA
from tapeline.sources.store import write_daily
from tapeline.streaming import events as ev
from tapeline.streaming.sources import run_until_caught_up, stream_events

# Feed lines made up for this test.
TRADE = '"trade_dt":"2024-03-05","event_type":"T"'
JSON_LINES = [
    ('{%s,"price":12.50}' % TRADE, "12.50"),
    ('{%s,"price":"12.50","x":{"price":9.75}}' % TRADE, "12.50"),
    ('{"meta":{"price":1.50},%s,"price":2.50}' % TRADE, "2.50"),
    ('{%s,"price":2.50,"meta":[{"price":1.50}]}' % TRADE, "2.50"),
    ('{%s,"price":1.10,"price":2.20}' % TRADE, "2.20"),
    ('{%s,"note":"{\\"price\\": 7.70} }{","price":3.30}' % TRADE, "3.30"),
    ('  {%s,"price":7}\r' % TRADE, "7"),
]
BAD_JSON = ['{%s,"price":1}{"x":1}' % TRADE, '{%s,"price":1} junk }' % TRADE, "{'price':1}",
            '{%s,"price":NaN}' % TRADE, '{"price":1},{"price":2}', '[{"price":1}]', "null", "", "5"]


def _lines(spark, values):
    return spark.createDataFrame([(i, "json/2024-03-05/SVX/a.txt", i, None, v)
                                  for i, v in enumerate(values)], FEED_LINE_SCHEMA)


def test_json_numbers_stay_as_written_and_come_from_the_top_level(spark):
    rows = decode_json(_lines(spark, [line for line, _ in JSON_LINES])).orderBy("line_id").collect()
    assert [r.trade_pr for r in rows] == [price for _, price in JSON_LINES]
    assert all(r.is_object for r in rows)


def test_only_one_json_object_is_accepted(spark):
    assert not any(r.is_object for r in decode_json(_lines(spark, BAD_JSON)).collect())


def _event(day, symbol, price, exchange="NRX", arrival=None, size=1, bid=None):
    at = dt.datetime.combine(day, dt.time(10))
    return (day, arrival or at, "T", symbol, at, 1, exchange, price, size, bid, None, None, None, "T", "b")


def test_late_events_are_not_lost(spark, scratch):
    from decimal import Decimal

    landing, out, progress = (os.path.join(scratch, n) for n in ("landing", "distinct", "progress"))
    days = [dt.date(2024, 3, 29), dt.date(2024, 3, 4), dt.date(2024, 3, 20)]  # out of order, weeks apart
    for i, day in enumerate(days):
        rows = [_event(day, f"S{n}", Decimal(n)) for n in range(20)]
        if i:
            rows += [_event(days[0], f"S{n}", Decimal(n)) for n in range(5)]  # seen before
        spark.createDataFrame(rows, TICK_EVENT_SCHEMA).coalesce(1).write.parquet(f"{landing}/{i}")
        run_until_caught_up(ev.dedup_stream(stream_events(spark, f"{landing}/*", 1), out, progress))
    assert ev.read_distinct(spark, out).count() == 60


def test_a_merge_into_an_unreadable_table_changes_nothing(spark, scratch):
    from decimal import Decimal

    table = os.path.join(scratch, "trades")
    os.makedirs(os.path.join(table, "trade_dt=2024-03-05"))
    damaged = os.path.join(table, "trade_dt=2024-03-05", "part-0.parquet")
    with open(damaged, "w") as f:
        f.write("not a Parquet file")
    batch = spark.createDataFrame([_event(dt.date(2024, 3, 5), "A", Decimal(1))], TICK_EVENT_SCHEMA)
    with pytest.raises(Exception):
        loads.merge_batch(spark, batch, table)
    assert os.path.exists(damaged)


def test_minutes_do_not_depend_on_the_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:  # this local time does not exist in New York
        row = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:15.123456' t").select(minute_start("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row[0] == dt.datetime(2024, 3, 10, 2, 30)


def test_kept_versions_have_all_columns_and_audits_prefer_real_prices(spark):
    from decimal import Decimal

    day = dt.date(2024, 3, 5)
    late = dt.datetime(2024, 3, 5, 11)
    events = spark.createDataFrame(
        [_event(day, "A", Decimal(2), bid=Decimal(9)), _event(day, "A", None), _event(day, "A", Decimal(3), arrival=late)],
        TICK_EVENT_SCHEMA)
    kept = latest_versions_documented_key(events.where("bid_pr IS NOT NULL")).first()
    assert kept.bid_pr == 9
    assert correction_audit(events).first().first_pr == 2


def test_a_date_has_few_files(spark, scratch):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions",
                                             "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 16)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(4000).select("id", F.expr("date_add(DATE'2024-03-04', CAST(id % 5 AS int))").alias("trade_dt"))
        write_daily(df.repartition(16), f"{scratch}/t")
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for day in (d for d in os.listdir(f"{scratch}/t") if d.startswith("trade_dt=")):
        assert len([f for f in os.listdir(f"{scratch}/t/{day}") if f.endswith(".parquet")]) <= 2
