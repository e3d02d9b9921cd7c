import datetime as dt
import os

from pyspark.sql import functions as F

from tapeline.operators.analytics import quote_analytics
from tapeline.operators.corrections import corrected_quotes, corrected_trades, latest_version
from tapeline.plans.tables import tick_events
from tapeline.schema import RECORD_KEY, TRADE_TIEBREAK
from tapeline.sources.store import read_day, read_table, write_daily, write_table


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_corrections_are_idempotent(spark, odd_dir):
    trades = corrected_trades(tick_events(spark, odd_dir))
    again = latest_version(trades, RECORD_KEY, TRADE_TIEBREAK)
    assert _rows(again) == _rows(trades)


def test_enrichment_ignores_input_order_and_partitioning(spark, odd_dir):
    events = tick_events(spark, odd_dir)
    base = quote_analytics(corrected_trades(events), corrected_quotes(events))
    shuffled = events.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=4))
    other = quote_analytics(corrected_trades(shuffled), corrected_quotes(shuffled))
    assert _rows(other) == _rows(base)


def test_a_later_trade_never_changes_an_earlier_quote(spark, small_dir):
    events = tick_events(spark, small_dir)
    trades, quotes = corrected_trades(events), corrected_quotes(events)
    base = quote_analytics(trades, quotes)
    # A made-up trade one hour after each series day's last quote.
    last = quotes.groupBy("trade_dt", "symbol", "exchange").agg(F.max("event_tm").alias("t"))
    extra = last.select("trade_dt", F.lit("T").alias("rec_type"), "symbol", "exchange",
                        (F.col("t") + F.expr("INTERVAL 1 HOUR")).alias("event_tm"),
                        F.lit(10 ** 9).cast("long").alias("event_seq_nb"),
                        F.lit(None).cast("timestamp_ntz").alias("arrival_tm"),
                        F.lit(1).cast("decimal(18,4)").alias("trade_pr"),
                        F.lit(1).cast("long").alias("trade_size"))
    more = quote_analytics(trades.unionByName(extra), quotes)
    # The next calendar day's close may move; every quote's own-day fields may not.
    own = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "last_trade_pr",
           "last_mov_avg_pr"]
    assert _rows(more.select(*own)) == _rows(base.select(*own))


def test_plain_sink_refuses_to_overwrite_and_day_reader_prunes(spark, small_dir, scratch):
    trades = corrected_trades(tick_events(spark, small_dir))
    path = os.path.join(scratch, "plain")
    write_table(trades, path)
    try:
        write_table(trades, path)
        raise AssertionError("second write should fail")
    except Exception as exc:
        assert "already exists" in str(exc).lower() or "exists" in str(exc).lower()
    assert read_table(spark, path).count() == trades.count()

    daily = os.path.join(scratch, "daily")
    write_daily(trades, daily)
    day = read_day(spark, daily, "2024-03-06")
    assert day.count() == trades.where(F.col("trade_dt") == dt.date(2024, 3, 6)).count()
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_dt" in plan


def test_results_do_not_depend_on_the_session_time_zone(spark, small_dir):
    from tapeline.plans import market

    jobs = (market.quote_analytics, market.intraday_minute_bars, market.late_arrival_report,
            market.trade_moving_average_12h)
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = [_rows(job(spark, small_dir)) for job in jobs]
        # The data spans a daylight-saving change in this zone.
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        other = [_rows(job(spark, small_dir)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert other == base


def test_quote_book_on_empty_input(spark, small_dir):
    from tapeline.operators import market

    events = tick_events(spark, small_dir)
    none = corrected_quotes(events).limit(0)
    assert market.national_best_bid_offer(none).count() == 0
    trades = corrected_trades(events)
    out = market.trade_vs_nbbo(trades, none).collect()
    assert len(out) == trades.count()
    assert all(r["n_exchanges"] == 0 and r["position"] is None for r in out)


def test_best_prices_across_hundreds_of_exchanges(spark):
    from tapeline.operators import market

    # Made-up quotes: exchange n quotes at second n, with a lower bid and a higher ask than those before.
    rows = [(f"X{n:03d}", n) for n in range(300)]
    quotes = spark.createDataFrame(rows, "exchange string, n int").selectExpr(
        "DATE'2024-03-04' AS trade_dt", "'AAA' AS symbol", "exchange",
        "TIMESTAMP_NTZ'2024-03-04 10:00:00' + make_dt_interval(0, 0, 0, n) AS event_tm",
        "CAST(n AS long) AS event_seq_nb", "CAST(500 - n AS decimal(18,4)) AS bid_pr",
        "CAST(IF(n = 0, 0, 5) AS long) AS bid_size", "CAST(600 + n div 2 AS decimal(18,4)) AS ask_pr",
        "5L AS ask_size")
    found = market.national_best_bid_offer(quotes).orderBy("event_tm").collect()
    assert [r["n_exchanges"] for r in found] == list(range(1, 301))
    assert found[0]["best_bid_pr"] is None and found[0]["best_bid_exchange"] is None
    assert all((r["best_bid_pr"], r["best_bid_exchange"]) == (499, "X001") for r in found[1:])
    assert all((r["best_ask_pr"], r["best_ask_exchange"]) == (600, "X000") for r in found)
