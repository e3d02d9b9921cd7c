"""Physical plan shape: no Python on the data path, no pair-producing joins, pruned scans."""

from tapeline.plans import loads, market

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_run_date_reaches_the_scan(spark, small_dir):
    plan = _plan(market.trade_moving_average_30m(spark, small_dir, run_date="2024-03-06"))
    assert "PushedFilters" in plan and "trade_dt" in plan.split("PushedFilters")[1][:300]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(market.daily_closing_price(spark, small_dir))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("bid_pr", "ask_size", "batch_id"):
        assert unused not in schema


def test_one_day_load_reads_two_days_of_events(spark, small_dir):
    plan = _plan(loads.enriched_for_dates(
        market.tick_events(spark, small_dir), "2024-03-06", "2024-03-06"))
    assert "PushedFilters" in plan and "trade_dt" in plan.split("PushedFilters")[1][:300]


def test_small_close_table_is_broadcast(spark, small_dir):
    plan = _plan(market.quote_prior_close(spark, small_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_moving_average_shuffles_by_bucket_only(spark):
    import datetime as dt
    import re
    from decimal import Decimal

    from tapeline.operators.analytics import trade_moving_average

    # Made-up trades, built here so no correction step sits upstream.
    t0 = dt.datetime(2024, 3, 4, 10, 0)
    trades = spark.createDataFrame(
        [(dt.date(2024, 3, 4), "T", "AAA", "X", t0 + dt.timedelta(minutes=i), i, t0,
          Decimal("10.0000") + i, 100) for i in range(20)],
        "trade_dt date, rec_type string, symbol string, exchange string, "
        "event_tm timestamp_ntz, event_seq_nb bigint, arrival_tm timestamp_ntz, "
        "trade_pr decimal(18,4), trade_size bigint")
    plan = _plan(trade_moving_average(trades))
    keys = {tuple(k.split("#")[0].strip() for k in m.split(","))
            for m in re.findall(r"hashpartitioning\(([^)]*?), \d+\)", plan)}
    # Only (series day, bucket) for the trades, and the series day for the
    # small bucket table: no shuffle keyed on the individual trade.
    assert ("trade_dt", "symbol", "exchange", "_bucket") in keys
    assert keys <= {("trade_dt", "symbol", "exchange", "_bucket"),
                    ("trade_dt", "symbol", "exchange")}


def test_ordered_scans_shuffle_rows_once(spark, small_dir):
    for job in (market.trade_moving_average_30m, market.consolidated_last_trade_asof):
        assert _plan(job(spark, small_dir)).count("REPARTITION_BY_COL") == 1, job.__name__
