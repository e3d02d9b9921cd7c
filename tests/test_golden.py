from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapeline.operators.analytics import quote_analytics, trade_moving_average
from tapeline.operators.corrections import (
    corrected_quotes, corrected_trades, latest_versions_keep_ties,
)
from tests.golden import golden_events

D = Decimal


@pytest.fixture(scope="module")
def events(spark):
    return golden_events(spark).cache()


def test_routing_counts(events):
    counts = {r["partition"]: r["count"] for r in events.groupBy("partition").count().collect()}
    assert counts == {"T": 9, "Q": 5, "B": 7}


def test_corrections(events):
    assert corrected_trades(events).count() == 7
    assert corrected_quotes(events).count() == 5
    ties = latest_versions_keep_ties(events).where(F.col("rec_type") == "T")
    assert ties.count() == 8
    fixed = corrected_trades(events).where(F.col("event_seq_nb") == 3).where(
        F.col("trade_dt") == "2020-08-06").collect()
    assert [r["trade_pr"] for r in fixed] == [D("33.0000")]


@pytest.mark.parametrize("window,resolution,expected", [
    (1800, "us", [29.50, 29.95, 29.95, 31.00, 32.00, 35.00, 10.25]),
    (43200, "s", [29.50, 29.80, 29.80, 31.00, 32.00, 33.00, 10.25]),
])
def test_moving_average(events, window, resolution, expected):
    averaged = trade_moving_average(corrected_trades(events), window, resolution)
    rows = averaged.orderBy("symbol", "trade_dt", "event_seq_nb").collect()
    assert [round(r["mov_avg_pr"], 6) for r in rows] == pytest.approx(expected)


def _enriched(events, **options):
    out = quote_analytics(corrected_trades(events), corrected_quotes(events), **options)
    return out.orderBy("trade_dt", "symbol", "event_seq_nb").collect()


def test_quote_analytics_defaults(events):
    rows = _enriched(events)
    got = [(str(r["trade_dt"]), r["symbol"], r["event_seq_nb"], r["close_pr"], r["last_trade_pr"],
            r["last_mov_avg_pr"], r["bid_pr_mv"], r["ask_pr_mv"]) for r in rows]
    assert got == [
        ("2020-08-06", "SYMA", 1, D("30.0000"), None, None, D("0.4500"), D("0.5500")),
        ("2020-08-06", "SYMA", 4, D("30.0000"), D("33.0000"), 32.0, D("2.9000"), D("3.1000")),
        ("2020-08-06", "SYMA", 6, D("30.0000"), D("35.0000"), 35.0, D("4.9000"), D("5.1000")),
        ("2020-08-06", "SYMB", 2, D("0.0000"), D("10.2500"), 10.25, D("10.2000"), D("10.3000")),
        ("2020-08-10", "SYMA", 1, D("0.0000"), None, None, D("35.5000"), D("35.7500")),
    ]


def test_quote_analytics_session_close(events):
    rows = _enriched(events, prior="session")
    last = rows[-1]
    assert (last["close_pr"], last["bid_pr_mv"], last["ask_pr_mv"]) == (
        D("35.0000"), D("0.5000"), D("0.7500"))
    assert [r["close_pr"] for r in rows[:-1]] == [r["close_pr"] for r in _enriched(events)[:-1]]


def test_quote_analytics_as_coded(events):
    rows = _enriched(events, window_seconds=43200, resolution="s", direction="forward")
    got = [(r["last_trade_pr"], r["last_mov_avg_pr"]) for r in rows]
    assert got == [(D("31.0000"), 31.0), (D("35.0000"), 33.0), (D("35.0000"), 33.0),
                   (None, None), (None, None)]


def test_missing_close_as_null(events):
    rows = _enriched(events, missing_close=None)
    assert rows[-1]["close_pr"] is None and rows[-1]["bid_pr_mv"] is None
