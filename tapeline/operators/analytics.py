"""The quote enrichment at the heart of the analytical load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.closes import attach_prior_close, price_movement
from tapeline.operators.scan import DEFAULT_BUCKET_SECONDS, asof_join, last_trade_average, moving_average
from tapeline.schema import ENRICHED_QUOTE_FIELDS, SERIES_DAY

#: Records of one series on one day that a single task may sort.
SERIES_DAY_ROWS = 1_000_000


def trade_moving_average(trades: DataFrame, window_seconds: int = 1800, resolution: str = "us",
                         bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Corrected trades with ``mov_avg_pr``: mean price over ``[t - window, t]`` of their series day."""
    return moving_average(trades, SERIES_DAY, window_seconds=window_seconds,
                          resolution=resolution, bucket_seconds=bucket_seconds)


def quote_analytics(trades: DataFrame, quotes: DataFrame, window_seconds: int = 1800,
                    resolution: str = "us", direction: str = "backward", prior: str = "calendar",
                    missing_close: float | None = 0, close_trades: DataFrame | None = None,
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Enrich corrected quotes with the latest trade, its moving average and the price movement.

    * ``last_trade_pr`` / ``last_mov_avg_pr``: the series day's trade at or
      before the quote (``direction='forward'``: at or after), highest
      sequence number among simultaneous trades, with its moving average;
    * ``close_pr``: the prior close (``prior='calendar'`` or ``'session'``),
      ``missing_close`` when there is none;
    * ``bid_pr_mv`` / ``ask_pr_mv``: bid and ask minus ``close_pr``.

    ``trades`` and ``quotes`` are corrected tables (one row per record key).
    ``close_trades`` supplies the trades closes are taken from when they are
    not among ``trades`` (a one-day load reads the previous day only for it).
    The defaults give a 30-minute average and the trade at or before the
    quote; ``window_seconds=43200, resolution='s', direction='forward'`` gives
    the 12-hour, whole-second average of the first trade at or after it.
    """
    averaged = trade_moving_average(trades, window_seconds, resolution, bucket_seconds)
    matched = asof_join(quotes, averaged, SERIES_DAY, ["trade_pr", "mov_avg_pr"], direction=direction,
                        prefix="last_", bucket_seconds=bucket_seconds)
    return _with_movement(matched, trades if close_trades is None else close_trades, prior, missing_close)


def _with_movement(matched: DataFrame, close_trades: DataFrame, prior: str = "calendar",
                   missing_close: float | None = 0) -> DataFrame:
    with_close = attach_prior_close(matched, close_trades, prior=prior, missing_close=missing_close)
    return price_movement(with_close).select(
        *[F.lit("Q").alias(c) if c == "rec_type" else F.col(c) for c in ENRICHED_QUOTE_FIELDS])


def stored_quote_analytics(trades: DataFrame, quotes: DataFrame, close_trades: DataFrame | None = None) -> DataFrame:
    """:func:`quote_analytics` with its defaults, for tables that are stored and so cheap to count.

    Series days are counted first. Those of up to ``SERIES_DAY_ROWS`` records take one
    shuffle and one ordered pass; only larger ones are cut into buckets of time. The
    driver sees the larger ones' keys, at most one for so many records.
    """
    closes = trades if close_trades is None else close_trades
    keys = trades.select(*SERIES_DAY).unionByName(quotes.select(*SERIES_DAY))
    large = keys.groupBy(*SERIES_DAY).count().where(F.col("count") > SERIES_DAY_ROWS).select(*SERIES_DAY)
    found = large.collect()
    if not found:
        return _with_movement(last_trade_average(quotes, trades, SERIES_DAY), closes)
    listed = F.broadcast(quotes.sparkSession.createDataFrame(found, large.schema))
    small_trades, small_quotes = (df.join(listed, SERIES_DAY, "left_anti") for df in (trades, quotes))
    large_trades, large_quotes = (df.join(listed, SERIES_DAY, "left_semi") for df in (trades, quotes))
    return _with_movement(last_trade_average(small_quotes, small_trades, SERIES_DAY), closes).unionByName(
        quote_analytics(large_trades, large_quotes, close_trades=closes))
