"""Jobs over the accepted-event store: corrections, enrichment and market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeline.operators import market, quality
from tapeline.operators.analytics import quote_analytics as enrich_quotes
from tapeline.operators.analytics import trade_moving_average
from tapeline.operators.closes import attach_prior_close, daily_close, price_movement
from tapeline.operators import corrections
from tapeline.operators.corrections import accepted_of_type, corrected_quotes, corrected_trades
from tapeline.operators.scan import asof_join
from tapeline.plans.tables import shuffle_partitions, tick_events
from tapeline.schema import RECORD_KEY, SERIES_DAY


def _corrected(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events = tick_events(spark, data_dir)
    partitions = shuffle_partitions(spark, data_dir)
    return tuple(correct(events, partitions=partitions) for correct in (corrected_trades, corrected_quotes))


def _day(df: DataFrame, run_date: str | None) -> DataFrame:
    if run_date is None:
        return df
    return df.where(F.col("trade_dt") == F.lit(run_date).cast("date"))


def accepted_events_by_type(spark: SparkSession, data_dir: str, rec_type: str = "T") -> DataFrame:
    """Accepted events of one record type, every version and duplicate kept."""
    return accepted_of_type(tick_events(spark, data_dir), rec_type)


def corrected_trade_table(spark: SparkSession, data_dir: str,
                          run_date: str | None = None) -> DataFrame:
    """Corrected trades (latest version per record), optionally of one day."""
    events = tick_events(spark, data_dir)
    return _day(corrected_trades(events, partitions=shuffle_partitions(spark, data_dir)), run_date)


def corrected_quote_table(spark: SparkSession, data_dir: str,
                          run_date: str | None = None) -> DataFrame:
    """Corrected quotes (latest version per record), optionally of one day."""
    events = tick_events(spark, data_dir)
    return _day(corrected_quotes(events, partitions=shuffle_partitions(spark, data_dir)), run_date)


def quote_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every corrected quote with the last trade, its 30-minute average and the prior-day movement."""
    trades, quotes = _corrected(spark, data_dir)
    return enrich_quotes(trades, quotes)


def quote_analytics_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched quotes with a 12-hour average on whole seconds and the next trade at or after."""
    trades, quotes = _corrected(spark, data_dir)
    return enrich_quotes(trades, quotes, window_seconds=43200, resolution="s",
                         direction="forward")


def quote_analytics_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched quotes measured from the series' previous trading session's close."""
    trades, quotes = _corrected(spark, data_dir)
    return enrich_quotes(trades, quotes, prior="session")


def trade_moving_average_30m(spark: SparkSession, data_dir: str,
                             run_date: str | None = None) -> DataFrame:
    """Every corrected trade with its mean price over the preceding 30 minutes, inclusive."""
    events = tick_events(spark, data_dir)
    trades = corrected_trades(events, run_date=run_date)
    return trade_moving_average(trades).select(*RECORD_KEY, "trade_pr", "mov_avg_pr")


def trade_moving_average_12h(spark: SparkSession, data_dir: str) -> DataFrame:
    """The moving average over 12 hours of whole-second event times."""
    trades = corrected_trades(tick_events(spark, data_dir))
    return trade_moving_average(trades, window_seconds=43200, resolution="s").select(
        *RECORD_KEY, "trade_pr", "mov_avg_pr")


def daily_closing_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last corrected trade price of each series day."""
    return daily_close(corrected_trades(tick_events(spark, data_dir)))


def event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged trade-and-quote tape per series day with the last trade carried forward."""
    trades, quotes = _corrected(spark, data_dir)
    return market.event_timeline(trade_moving_average(trades), quotes)


def _asof(spark: SparkSession, data_dir: str, direction: str, prefix: str) -> DataFrame:
    trades, quotes = _corrected(spark, data_dir)
    averaged = trade_moving_average(trades)
    matched = asof_join(quotes, averaged, SERIES_DAY, ["trade_pr", "mov_avg_pr"],
                        direction=direction, prefix=prefix)
    return matched.select(*RECORD_KEY, "bid_pr", "ask_pr",
                          F.col(f"{prefix}trade_pr"), F.col(f"{prefix}event_tm").alias(
                              f"{prefix}trade_tm"), F.col(f"{prefix}mov_avg_pr"))


def quote_last_trade_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected quote's latest trade at or before it in its series day, with its average."""
    return _asof(spark, data_dir, "backward", "last_")


def quote_next_trade_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected quote's first trade at or after it in its series day, with its average."""
    return _asof(spark, data_dir, "forward", "next_")


def quote_prior_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected quote with its series' close on the previous calendar day, or 0."""
    trades, quotes = _corrected(spark, data_dir)
    return attach_prior_close(quotes, trades, prior="calendar").select(
        *RECORD_KEY, "has_close", "close_pr")


def quote_prior_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected quote with its series' latest earlier close at any distance, or 0."""
    trades, quotes = _corrected(spark, data_dir)
    return attach_prior_close(quotes, trades, prior="session").select(
        *RECORD_KEY, "close_dt", "close_pr")


def quote_price_movement(spark: SparkSession, data_dir: str,
                         missing_close: float | None = 0) -> DataFrame:
    """Signed bid and ask movement of each corrected quote from the prior calendar day's close."""
    trades, quotes = _corrected(spark, data_dir)
    moved = price_movement(attach_prior_close(quotes, trades, missing_close=missing_close))
    return moved.select(*RECORD_KEY, "bid_pr", "ask_pr", "close_pr", "bid_pr_mv", "ask_pr_mv")


def latest_versions_keep_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections ranked on arrival alone, keeping every version tied on the latest arrival."""
    return corrections.latest_versions_keep_ties(tick_events(spark, data_dir))


def latest_versions_documented_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrections on the record key without the exchange."""
    return corrections.latest_versions_documented_key(tick_events(spark, data_dir))


def top_symbols_by_volume(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most traded symbols of each day across exchanges, by share volume."""
    trades, _ = _corrected(spark, data_dir)
    return market.top_symbols_by_volume(trades, k)


def approx_daily_symbol_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct symbols per day and exchange."""
    return market.approx_daily_symbol_count(tick_events(spark, data_dir))


def approx_spread_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile bid-ask spread per series day."""
    _, quotes = _corrected(spark, data_dir)
    return market.approx_spread_quantiles(quotes)


def batch_ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion batch: rows, trades, quotes, bad rows, days and arrival span."""
    return quality.batch_ingest_summary(tick_events(spark, data_dir))


def consolidated_last_trade_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected quote's latest trade of its symbol on any exchange, that day."""
    trades, quotes = _corrected(spark, data_dir)
    return market.consolidated_last_trade(quotes, trades)


def national_best_bid_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each corrected quote, the best bid and offer across exchanges' standing quotes."""
    _, quotes = _corrected(spark, data_dir)
    return market.national_best_bid_offer(quotes, listings=accepted_events_by_type(spark, data_dir, "Q"),
                                          partitions=shuffle_partitions(spark, data_dir))


def crossed_locked_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected quotes whose bid is at or above their ask."""
    _, quotes = _corrected(spark, data_dir)
    return market.crossed_locked_quotes(quotes)


def quote_spread_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote count and bid-ask spread statistics per series day."""
    _, quotes = _corrected(spark, data_dir)
    return market.quote_spread_stats(quotes)


def daily_ohlcv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily open, high, low, close, volume, trade count and VWAP per series."""
    trades, _ = _corrected(spark, data_dir)
    return market.daily_ohlcv(trades)


def daily_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-over-day change of each series' close against its previous session's close."""
    trades, _ = _corrected(spark, data_dir)
    return market.daily_close_change(trades)


def trade_price_outliers(spark: SparkSession, data_dir: str, threshold: float = 0.02) -> DataFrame:
    """Corrected trades straying from their 30-minute average by more than ``threshold``."""
    trades, _ = _corrected(spark, data_dir)
    return market.trade_price_outliers(trade_moving_average(trades), threshold)


def exchange_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per exchange: symbols, trades, quotes, volume and notional."""
    trades, quotes = _corrected(spark, data_dir)
    return market.exchange_day_activity(trades, quotes)


def intraday_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV bars per series from corrected trades."""
    trades, _ = _corrected(spark, data_dir)
    return market.minute_bars(trades)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected records: version count, arrival span, first and final price."""
    return quality.correction_audit(tick_events(spark, data_dir))


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rows stored more than once, identical in every column, with copy counts."""
    events = tick_events(spark, data_dir)
    return quality.exact_duplicate_report(events, shuffle_partitions(spark, data_dir))


def cross_exchange_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record keys that occur on more than one exchange."""
    return quality.cross_exchange_key_overlap(tick_events(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that reached the store after their trading day, per day, exchange and type."""
    return quality.late_arrival_report(tick_events(spark, data_dir))


def trade_vs_nbbo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each corrected trade against the best bid and offer standing across exchanges."""
    trades, quotes = _corrected(spark, data_dir)
    return market.trade_vs_nbbo(trades, quotes, listings=accepted_events_by_type(spark, data_dir, "Q"),
                                partitions=shuffle_partitions(spark, data_dir))


def quote_mid_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute bars of corrected quotes' mid prices per series, with mean spread."""
    _, quotes = _corrected(spark, data_dir)
    return market.quote_mid_price_bars(quotes)


def quote_time_weighted_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series day, the bid-ask spread weighted by how long each corrected quote stood."""
    _, quotes = _corrected(spark, data_dir)
    return market.quote_time_weighted_spread(quotes)
