"""Enriching stored tables in one pass gives what the scans by buckets of time give."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from tapeline.operators import analytics
from tapeline.plans import loads
from tapeline.schema import EVENT_TYPES, QUOTE_TABLE_FIELDS, TRADE_TABLE_FIELDS, struct_of
from tests.frames import assert_same


@pytest.fixture(scope="module")
def tables(spark):
    """Made-up trades and quotes on two days: simultaneous ones, and trades exactly 30 minutes before others."""
    rng = random.Random(5)
    rows = {"T": [], "Q": []}
    for i in range(600):
        day = dt.date(2024, 3, 5 + i % 2)
        at = dt.datetime.combine(day, dt.time(10)) + dt.timedelta(minutes=5 * rng.randrange(30), microseconds=i % 2)
        kind = "TQ"[rng.randrange(2)]
        price = Decimal(rng.randrange(10**6)) / 10**4
        rows[kind].append({
            "trade_dt": day, "rec_type": kind, "symbol": rng.choice("AAB"), "exchange": "X", "event_tm": at,
            "event_seq_nb": i, "arrival_tm": at, "trade_pr": price, "trade_size": 1,
            "bid_pr": price, "bid_size": 1, "ask_pr": price + 1, "ask_size": 1})
    return [spark.createDataFrame([tuple(r[c] for c in fields) for r in rows[kind]],
                                  struct_of([(c, EVENT_TYPES[c]) for c in fields]))
            for kind, fields in (("T", TRADE_TABLE_FIELDS), ("Q", QUOTE_TABLE_FIELDS))]


@pytest.mark.parametrize("most_rows", [1_000_000, 150, 1])
def test_one_pass_equals_buckets_of_time(tables, monkeypatch, most_rows):
    monkeypatch.setattr(analytics, "SERIES_DAY_ROWS", most_rows)
    expected = analytics.quote_analytics(*tables).toPandas()
    assert expected["last_mov_avg_pr"].nunique() > 50
    assert_same(expected, analytics.stored_quote_analytics(*tables).toPandas())


def test_one_pass_shuffles_rows_once(tables):
    trades, quotes = tables
    plan = analytics.stored_quote_analytics(trades, quotes, close_trades=trades.limit(0))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning(trade_dt") <= 2  # the rows, and the closes


def test_restatement_corrects_each_day_once(spark, small_dir, scratch, monkeypatch):
    loads.restate_after_late_corrections(spark, small_dir, out=scratch)
    calls = []
    correct = loads.corrected_trades
    monkeypatch.setattr(loads, "corrected_trades", lambda *args, **more: calls.append(1) or correct(*args, **more))
    loads.restate_after_late_corrections(spark, small_dir, out=scratch)
    assert len(calls) == 1
