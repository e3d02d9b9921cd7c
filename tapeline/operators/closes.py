"""Closing prices and their attachment to quotes.

A close is one row per series day, so the tables here grow with the number
of symbols and days, not with the number of trades. Closes come from a
grouped aggregate with map-side partial aggregation, which a hot symbol cannot
skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.schema import PRICE, SERIES, SERIES_DAY


def daily_close(trades: DataFrame) -> DataFrame:
    """The last trade of each series day, by ``(event_tm, event_seq_nb)``.

    Returns ``trade_dt, symbol, exchange, close_pr, close_tm, close_seq_nb``.
    Trades at one instant are ordered by sequence number, so there is exactly
    one close per series day.
    """
    last = F.max(F.struct("event_tm", "event_seq_nb", "trade_pr")).alias("_last")
    return trades.groupBy(*SERIES_DAY).agg(last).select(
        *SERIES_DAY,
        F.col("_last.trade_pr").alias("close_pr"),
        F.col("_last.event_tm").alias("close_tm"),
        F.col("_last.event_seq_nb").alias("close_seq_nb"),
    )


def calendar_prior_close(closes: DataFrame) -> DataFrame:
    """Each close re-dated to the next calendar day, the day it serves as prior close."""
    return closes.select(F.date_add("trade_dt", 1).alias("trade_dt"), *SERIES, "close_pr")


def session_prior_close(closes: DataFrame, days: DataFrame) -> DataFrame:
    """For each series day in ``days``, the close of the series' latest earlier day with one.

    Returns ``trade_dt, symbol, exchange, close_dt, close_pr`` (NULL close
    when the series has no earlier close). Works at day grain: a window per
    series over its closes and requested days, whatever the gap (weekends,
    holidays).
    """
    candidates = closes.select(*SERIES_DAY, F.struct(F.col("trade_dt").alias("close_dt"),
                                                     "close_pr").alias("_c"))
    wanted = days.select(*SERIES_DAY).distinct().withColumn("_c", F.lit(None).cast(
        candidates.schema["_c"].dataType))
    rows = candidates.unionByName(wanted.select(*SERIES_DAY, "_c"))
    earlier = (Window.partitionBy(*SERIES).orderBy(F.unix_date("trade_dt"))
               .rangeBetween(Window.unboundedPreceding, -1))
    carried = rows.withColumn("_prev", F.max("_c").over(earlier))
    return carried.where(F.col("_c").isNull()).select(
        *SERIES_DAY, F.col("_prev.close_dt").alias("close_dt"),
        F.col("_prev.close_pr").alias("close_pr"))


def attach_prior_close(quotes: DataFrame, trades: DataFrame, prior: str = "calendar",
                       missing_close: float | None = 0) -> DataFrame:
    """Add ``has_close``, ``close_dt`` and ``close_pr`` to every quote.

    ``prior='calendar'`` uses the close of the previous calendar day (none
    after a weekend or holiday); ``'session'`` the series' latest earlier
    close at any distance. A quote without a close gets ``missing_close``
    (0 by default, or NULL). The close table is one row per series day; the
    join is a left equi-join that adaptive execution broadcasts when the
    measured table is small and otherwise runs as a skew-aware shuffle join.
    """
    closes = daily_close(trades)
    if prior == "calendar":
        table = calendar_prior_close(closes).withColumn("close_dt", F.date_sub("trade_dt", 1))
    elif prior == "session":
        table = session_prior_close(closes, quotes)
    else:
        raise ValueError(f"prior must be 'calendar' or 'session', not {prior!r}")
    table = table.select(*SERIES_DAY, F.col("close_dt"), F.col("close_pr").alias("_close"))
    joined = quotes.join(table, on=SERIES_DAY, how="left")
    fallback = F.lit(None).cast(PRICE) if missing_close is None else F.lit(missing_close).cast(PRICE)
    has = F.col("_close").isNotNull()
    return joined.select(
        *quotes.columns,
        has.alias("has_close"),
        F.when(has, F.col("close_dt")).alias("close_dt"),
        F.coalesce(F.col("_close"), fallback).alias("close_pr"),
    )


def price_movement(quotes: DataFrame) -> DataFrame:
    """Signed ``bid_pr_mv`` and ``ask_pr_mv`` from ``close_pr``, exact decimals."""
    return quotes.withColumns({
        "bid_pr_mv": F.col("bid_pr") - F.col("close_pr"),
        "ask_pr_mv": F.col("ask_pr") - F.col("close_pr"),
    })
