"""Market reports over corrected trades and quotes.

Grouped reports use Spark aggregates with map-side partial aggregation, so a
hot symbol is pre-aggregated inside every map task before anything shuffles.
Ordered scans (timeline, consolidated trade, quote book) use the bucketed
:func:`~tapeline.operators.scan.prefix_aggregate`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.timecols import minute_start
from tapeline.operators.closes import daily_close
from tapeline.operators.scan import (
    DEFAULT_BUCKET_SECONDS, asof_join, carry_forward, prefix_aggregate, time_position,
)
from tapeline.schema import MOVE, RECORD_KEY, SERIES, SERIES_DAY


def trade_bars(trades: DataFrame, by: list[str]) -> DataFrame:
    """Open, high, low, close, volume and trade count per ``by`` group.

    Open and close are the first and last trades by ``(event_tm, event_seq_nb)``.
    """
    order = F.struct("event_tm", "event_seq_nb", "trade_pr")
    return trades.groupBy(*by).agg(
        F.min(order).alias("_first"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        F.max(order).alias("_last"),
        F.sum("trade_size").alias("volume"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(F.col("trade_pr") * F.col("trade_size")).alias("_notional"),
    ).select(*by, F.col("_first.trade_pr").alias("open_pr"), "high_pr", "low_pr",
             F.col("_last.trade_pr").alias("close_pr"), "volume", "trades", "_notional")


def daily_ohlcv(trades: DataFrame) -> DataFrame:
    """Daily bars per series with the volume-weighted average price (NULL without volume)."""
    bars = trade_bars(trades, SERIES_DAY)
    vwap = F.when(F.col("volume") != 0, F.col("_notional").cast("double") / F.col("volume"))
    return bars.select(*SERIES_DAY, "open_pr", "high_pr", "low_pr", "close_pr", "volume",
                       "trades", vwap.alias("vwap"))


def minute_bars(trades: DataFrame) -> DataFrame:
    """One-minute bars per series; minutes without trades give no row."""
    keyed = trades.withColumn("minute_tm", minute_start("event_tm"))
    bars = trade_bars(keyed, SERIES_DAY + ["minute_tm"])
    return bars.select(*SERIES_DAY, "minute_tm", "open_pr", "high_pr", "low_pr", "close_pr",
                       "volume", "trades")


def quote_spread_stats(quotes: DataFrame) -> DataFrame:
    """Quote count, crossed count and spread statistics per series day.

    Spreads are taken over quotes with ask at or above bid.
    """
    spread = F.when(F.col("ask_pr") >= F.col("bid_pr"), F.col("ask_pr") - F.col("bid_pr"))
    return quotes.withColumn("_spread", spread).groupBy(*SERIES_DAY).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count(F.when(F.col("bid_pr") > F.col("ask_pr"), 1)).alias("crossed"),
        (F.sum("_spread").cast("double") / F.count("_spread")).alias("avg_spread"),
        F.min("_spread").cast(MOVE).alias("min_spread"),
        F.max("_spread").cast(MOVE).alias("max_spread"),
    )


def approx_spread_quantiles(quotes: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile spread per series day.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial
    aggregation bounds memory however many quotes a group holds; the rank
    error is about ``1/accuracy`` of the group size.
    """
    spread = (F.col("ask_pr") - F.col("bid_pr")).cast("double")
    q = F.percentile_approx(spread, [0.5, 0.95], accuracy)
    return (quotes.where(F.col("ask_pr") >= F.col("bid_pr"))
            .groupBy(*SERIES_DAY)
            .agg(F.count(F.lit(1)).alias("n_quotes"), q.alias("_q"))
            .select(*SERIES_DAY, "n_quotes", F.col("_q")[0].alias("spread_p50"),
                    F.col("_q")[1].alias("spread_p95")))


def crossed_locked_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes whose bid is at or above their ask, labelled ``crossed`` or ``locked``."""
    state = F.when(F.col("bid_pr") > F.col("ask_pr"), "crossed").otherwise("locked")
    return quotes.where(F.col("bid_pr") >= F.col("ask_pr")).select(
        "trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr", "bid_size",
        "ask_pr", "ask_size", state.alias("state"))


def top_symbols_by_volume(trades: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` symbols with the greatest share volume per day, across exchanges.

    Volume is pre-aggregated per (day, symbol) before ranking, so the ranking
    window sees one row per symbol and the top-``k`` filter runs map-side.
    """
    per_symbol = trades.groupBy("trade_dt", "symbol").agg(
        F.sum("trade_size").alias("volume"), F.count(F.lit(1)).alias("trades"))
    w = Window.partitionBy("trade_dt").orderBy(F.col("volume").desc_nulls_last(),
                                               F.col("symbol").asc())
    ranked = per_symbol.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("trade_dt", F.col("rank").cast("int"), "symbol", "volume", "trades")


def exchange_day_activity(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Per day and exchange: active symbols, trades, quotes, share volume and notional."""
    rows = (trades.select("trade_dt", "exchange", "symbol", F.lit(True).alias("_trade"),
                          "trade_pr", "trade_size")
            .unionByName(quotes.select("trade_dt", "exchange", "symbol",
                                       F.lit(False).alias("_trade")),
                         allowMissingColumns=True))
    return rows.groupBy("trade_dt", "exchange").agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count(F.when(F.col("_trade"), 1)).alias("trades"),
        F.count(F.when(~F.col("_trade"), 1)).alias("quotes"),
        F.coalesce(F.sum("trade_size"), F.lit(0)).cast("long").alias("volume"),
        F.coalesce(F.sum(F.col("trade_pr") * F.col("trade_size")), F.lit(0))
        .cast("decimal(38,4)").alias("notional"),
    )


def daily_close_change(trades: DataFrame) -> DataFrame:
    """Each series' close against its previous trading session's close.

    Works on the close table (one row per series day), so the per-series
    window holds one row per trading day.
    """
    closes = daily_close(trades)
    w = Window.partitionBy(*SERIES).orderBy("trade_dt")
    prev = closes.select(*SERIES_DAY, "close_pr",
                         F.lag("trade_dt").over(w).alias("prev_dt"),
                         F.lag("close_pr").over(w).alias("prev_close_pr"))
    change = (F.col("close_pr") - F.col("prev_close_pr")).cast(MOVE)
    pct = F.when(F.col("prev_close_pr") != 0,
                 F.lit(100.0) * change.cast("double") / F.col("prev_close_pr").cast("double"))
    return prev.select(*SERIES_DAY, "close_pr", "prev_dt", "prev_close_pr",
                       change.alias("change"), pct.alias("change_pct"))


def trade_price_outliers(averaged: DataFrame, threshold: float = 0.02) -> DataFrame:
    """Trades whose price deviates from their moving average by more than ``threshold``."""
    mov = F.col("mov_avg_pr")
    deviation = (F.col("trade_pr").cast("double") - mov) / mov
    return (averaged.where((mov > 0) & (F.abs(deviation) > F.lit(threshold)))
            .select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb", "trade_pr",
                    "trade_size", "mov_avg_pr", deviation.alias("deviation")))


def event_timeline(averaged: DataFrame, quotes: DataFrame,
                   bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One trade-and-quote tape per series day with the last trade carried forward.

    Rows are ordered by time, then trades before quotes, then sequence
    number; ``last_trade_pr`` and ``last_mov_avg_pr`` come from the latest
    trade at or before each row, so a trade carries its own.
    """
    t = averaged.select("trade_dt", F.lit("T").alias("rec_type"), "symbol", "exchange",
                        "event_tm", "event_seq_nb", "trade_pr", "mov_avg_pr")
    q = quotes.select("trade_dt", F.lit("Q").alias("rec_type"), "symbol", "exchange", "event_tm",
                      "event_seq_nb", "bid_pr", "bid_size", "ask_pr", "ask_size")
    rows = t.unionByName(q, allowMissingColumns=True).withColumn(
        "_side", F.when(F.col("rec_type") == "T", 0).otherwise(1))
    carried = carry_forward(rows, SERIES_DAY, ["trade_pr", "mov_avg_pr"],
                            tiebreak=["_side", "event_seq_nb"], when=F.col("rec_type") == "T",
                            bucket_seconds=bucket_seconds)
    return carried.select(
        "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "bid_pr",
        "bid_size", "ask_pr", "ask_size", "trade_pr", "mov_avg_pr", "last_trade_pr",
        "last_mov_avg_pr")


def consolidated_last_trade(quotes: DataFrame, trades: DataFrame,
                            bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each quote, the latest trade of its symbol on any exchange at or before it that day.

    Simultaneous trades resolve to the highest sequence number, then the
    greatest exchange code.
    """
    right = trades.select("trade_dt", "symbol", "event_tm", "event_seq_nb", "trade_pr",
                          F.col("exchange").alias("trade_exchange"))
    matched = asof_join(quotes, right, ["trade_dt", "symbol"], ["trade_pr", "trade_exchange"],
                        prefix="cons_", tiebreak=[("trade_exchange", True)],
                        bucket_seconds=bucket_seconds)
    return matched.select("trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb",
                          "cons_trade_pr", F.col("cons_trade_exchange"),
                          F.col("cons_event_tm").alias("cons_trade_tm"))


def best_prices(rows: DataFrame, quotes: DataFrame, listings: DataFrame | None,
                 bucket_seconds: float, partitions: int | None = None) -> DataFrame:
    """``rows`` with the best bid and offer across exchanges at each row's time.

    Each row asks every exchange that quotes its symbol that day for the
    standing quote: the latest (by time, then sequence number) at or before the
    row. So work follows the exchanges of a symbol, however many there are in
    all. Rows must be distinct. ``partitions`` is as in ``prefix_aggregate``.
    """
    listed = (quotes if listings is None else listings).groupBy("trade_dt", "symbol").agg(
        F.collect_set("exchange").alias("_venues"))
    asked = rows.join(listed, ["trade_dt", "symbol"], "left").select(
        *rows.columns, F.explode_outer("_venues").alias("_venue"))
    prices = ["bid_pr", "bid_size", "ask_pr", "ask_size"]
    standing = asof_join(asked, quotes.withColumnRenamed("exchange", "_venue"),
                         ["trade_dt", "symbol", "_venue"], prices, prefix="_", bucket_seconds=bucket_seconds,
                         partitions=partitions)
    # The smallest struct holds the best price, ties to the smallest exchange code.
    bid = F.when((F.col("_bid_size") > 0) & F.col("_bid_pr").isNotNull(),
                 F.struct((-F.col("_bid_pr")).alias("pr"), "_venue"))
    ask = F.when((F.col("_ask_size") > 0) & F.col("_ask_pr").isNotNull(),
                 F.struct(F.col("_ask_pr").alias("pr"), "_venue"))
    best = standing.groupBy(*rows.columns).agg(
        F.count("_event_tm").alias("n_exchanges"), F.min(bid).alias("_bid"), F.min(ask).alias("_ask"))
    return best.select(*rows.columns, "n_exchanges", (-F.col("_bid.pr")).alias("best_bid_pr"),
                       F.col("_bid._venue").alias("best_bid_exchange"), F.col("_ask.pr").alias("best_ask_pr"),
                       F.col("_ask._venue").alias("best_ask_exchange"))


def national_best_bid_offer(quotes: DataFrame, listings: DataFrame | None = None,
                            bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
                            partitions: int | None = None) -> DataFrame:
    """At every quote, the best bid and offer across the standing quotes of all exchanges.

    Best bid needs a positive bid size, best ask a positive ask size; ties go
    to the smallest exchange code. ``quotes`` holds each record key once.
    ``listings`` may name a cheaper source than ``quotes`` for the exchanges of
    each ``(trade_dt, symbol)``, such as quotes before corrections.
    """
    return best_prices(quotes.select(*RECORD_KEY), quotes, listings, bucket_seconds, partitions)


def trade_vs_nbbo(trades: DataFrame, quotes: DataFrame, listings: DataFrame | None = None,
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS, partitions: int | None = None) -> DataFrame:
    """Each trade against the best bid and offer standing across exchanges at its time.

    Quotes at the trade's instant count as standing. ``position`` is
    ``inside`` (strictly between bid and ask), ``at_bid``, ``at_ask``,
    ``outside`` (beyond either side), or NULL without both sides. ``trades``,
    ``listings`` and ``partitions`` are as in :func:`national_best_bid_offer`.
    """
    best = best_prices(trades.select(*RECORD_KEY, "trade_pr", "trade_size"), quotes, listings, bucket_seconds,
                       partitions)
    bid, ask, pr = F.col("best_bid_pr"), F.col("best_ask_pr"), F.col("trade_pr")
    position = (F.when(bid.isNull() | ask.isNull(), F.lit(None).cast("string"))
                .when((pr > bid) & (pr < ask), "inside")
                .when(pr == bid, "at_bid").when(pr == ask, "at_ask")
                .otherwise("outside"))
    return best.withColumn("position", position)


def quote_mid_price_bars(quotes: DataFrame) -> DataFrame:
    """One-minute bars of quote mid prices per series, with quote count and mean spread.

    Mid is ``(bid_pr + ask_pr) / 2``; open and close follow ``(event_tm,
    event_seq_nb)``. The spread mean covers quotes with ask at or above bid.
    """
    mid = ((F.col("bid_pr") + F.col("ask_pr")) / 2).cast("decimal(19,5)")
    keyed = quotes.withColumns({"minute_tm": minute_start("event_tm"), "_mid": mid,
                                "_spread": F.when(F.col("ask_pr") >= F.col("bid_pr"),
                                                  F.col("ask_pr") - F.col("bid_pr"))})
    order = F.struct("event_tm", "event_seq_nb", "_mid")
    bars = keyed.groupBy(*SERIES_DAY, "minute_tm").agg(
        F.min(order).alias("_first"), F.max("_mid").alias("high_mid"),
        F.min("_mid").alias("low_mid"), F.max(order).alias("_last"),
        F.count(F.lit(1)).alias("quotes"),
        (F.sum("_spread").cast("double") / F.count("_spread")).alias("avg_spread"))
    return bars.select(*SERIES_DAY, "minute_tm", F.col("_first._mid").alias("open_mid"),
                       "high_mid", "low_mid", F.col("_last._mid").alias("close_mid"), "quotes",
                       "avg_spread")


def approx_daily_symbol_count(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct symbols per day and exchange, all accepted rows."""
    rows = events.where(F.col("partition").isin("T", "Q") & F.col("trade_dt").isNotNull()
                        & F.col("symbol").isNotNull())
    return rows.groupBy("trade_dt", "exchange").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"))


def next_event_time(rows: DataFrame, by: list[str],
                    bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``next_event_tm``: the time of the next row of the group in ``(event_tm, event_seq_nb)``.

    NULL for the group's last row. Each row is scanned twice, as a source and
    as a probe sorted just before its own source, so a probe sees every later
    row but not itself; the scan runs backwards in time over buckets.
    """
    emitted = F.explode(F.array(F.lit(1), F.lit(0))).alias("_kind")
    staged = rows.select("*", emitted).withColumns({
        "_pos": time_position("event_tm"), "_neg_seq": -F.col("event_seq_nb")})
    source = F.when(F.col("_kind") == 1, F.struct(F.col("_pos"), F.col("event_seq_nb"),
                                                  F.col("event_tm").alias("tm")))
    scanned = prefix_aggregate(staged, by, "_pos", {"_next": ("min", source)},
                               tiebreak=["_neg_seq", "_kind"], descending=True,
                               bucket_seconds=bucket_seconds)
    return scanned.where(F.col("_kind") == 0).select(
        *rows.columns, F.col("_next.tm").alias("next_event_tm"))


def quote_time_weighted_spread(quotes: DataFrame,
                               bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per series day, the bid-ask spread weighted by how long each quote stood.

    A quote stands from its time until the series day's next quote; the last
    quote of the day has no end and carries no weight. Quotes with ask below
    bid are left out of the average (their time still ends the quote before).
    ``standing_seconds`` is the total weight; the average is NULL when it is 0.
    """
    timed = next_event_time(quotes, SERIES_DAY, bucket_seconds)
    seconds = F.timestamp_diff("MICROSECOND", F.col("event_tm"), F.col("next_event_tm")) / F.lit(
        1_000_000.0)
    valid = F.col("ask_pr") >= F.col("bid_pr")
    weight = F.when(valid & F.col("next_event_tm").isNotNull(), seconds)
    spread = (F.col("ask_pr") - F.col("bid_pr")).cast("double")
    out = timed.groupBy(*SERIES_DAY).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum(weight).alias("standing_seconds"),
        F.sum(weight * spread).alias("_weighted"))
    return out.select(*SERIES_DAY, "quotes", "standing_seconds", F.when(
        F.col("standing_seconds") > 0, F.col("_weighted") / F.col("standing_seconds"))
        .alias("time_weighted_spread"))
