"""Large tables are dealt to as many tasks as their size calls for, with the same results."""

import datetime as dt
from decimal import Decimal

import pytest

from tapeline.plans import market, signals, tables
from tapeline.schema import TICK_EVENT_SCHEMA
from tests.frames import assert_same

DAY = dt.date(2024, 3, 5)


@pytest.fixture
def events_dir(spark, scratch):
    """Made-up trades and quotes of two symbols on two exchanges, some corrected and some stored twice."""
    rows = []
    for i in range(240):
        at = dt.datetime(2024, 3, 5, 10) + dt.timedelta(seconds=37 * i)
        kind, price = "TQQ"[i % 3], Decimal(100 + i * 7 % 11)
        row = {"trade_dt": DAY, "arrival_tm": at + dt.timedelta(hours=1), "rec_type": kind, "symbol": "AB"[i // 3 % 2],
               "event_tm": at, "event_seq_nb": i, "exchange": "XY"[i // 6 % 2], "partition": kind, "batch_id": "b"}
        row |= ({"trade_pr": price, "trade_size": 5} if kind == "T" else
                {"bid_pr": price, "bid_size": 1, "ask_pr": price + i % 5 - 2, "ask_size": 1})
        rows += [row] * (1 + (i % 20 == 0))
        if i % 15 == 0:
            rows.append(row | {"arrival_tm": at + dt.timedelta(hours=2), "bid_size": 9 if kind == "Q" else None})
    data = [tuple(r.get(c) for c in TICK_EVENT_SCHEMA.names) for r in rows]
    spark.createDataFrame(data, TICK_EVENT_SCHEMA).write.parquet(f"{scratch}/tick_events.parquet")
    return scratch


@pytest.mark.parametrize("query", [
    market.national_best_bid_offer,
    market.trade_vs_nbbo,
    signals.crossed_market_episodes,
    market.exact_duplicate_report,
])
def test_tasks_follow_the_size_of_the_table(spark, events_dir, monkeypatch, query):
    assert tables.shuffle_partitions(spark, events_dir) is None
    expected = query(spark, events_dir).toPandas()
    assert len(expected) > 0
    monkeypatch.setattr(tables, "BYTES_PER_TASK", 100)
    tasks = tables.shuffle_partitions(spark, events_dir)
    assert tasks > 50
    large = query(spark, events_dir)
    plan = large._jdf.queryExecution().executedPlan().toString()
    assert f", {tasks}), REPARTITION_BY_NUM" in plan
    assert_same(expected, large.toPandas())
