"""Trading signals, costs and volatility from corrected trades and quotes.

Scans over time run in buckets (see :mod:`tapeline.operators.scan`), so one hot
symbol is spread over many tasks. Money is added up in exact decimals and only the
final means are floating-point numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.timecols import MICROS_PER_SECOND, epoch_micros, minute_start
from tapeline.operators.market import best_prices
from tapeline.operators.scan import asof_join, moving_average, prefix_aggregate, previous_row, time_position
from tapeline.schema import MOVE, RECORD_KEY, SERIES_DAY


def crossed_market_episodes(quotes: DataFrame, listings: DataFrame | None = None,
                            partitions: int | None = None) -> DataFrame:
    """Unbroken periods in which a symbol's best bid across exchanges stood above its best offer.

    The market is judged at every instant with a quote of the symbol. An episode
    starts at its first crossed instant and ends at the next one that is not crossed
    (``end_tm`` is NULL when the day ends first). ``instants`` counts the crossed ones,
    ``max_gap_pr`` is the widest gap. ``listings`` and ``partitions`` are as in
    ``national_best_bid_offer``.
    """
    instants = quotes.select("trade_dt", "symbol", "event_tm").distinct()
    gap = F.col("best_bid_pr") - F.col("best_ask_pr")
    states = best_prices(instants, quotes, listings, bucket_seconds=300, partitions=partitions).select(
        "trade_dt", "symbol", "event_tm", time_position("event_tm").alias("_pos"),
        F.when(gap > 0, gap).alias("_gap"))
    crossed = F.col("_gap").isNotNull()
    counted = prefix_aggregate(states, ["trade_dt", "symbol"], "_pos", {"_calm": ("count", F.when(~crossed, 1))},
                               partitions=partitions)
    # Instants with equally many calm ones before them: an episode, and the calm instant that ends it.
    episode = F.col("_calm") - F.when(crossed, 0).otherwise(1)
    found = counted.groupBy("trade_dt", "symbol", episode.alias("_episode")).agg(
        F.min(F.when(crossed, F.col("event_tm"))).alias("start_tm"),
        F.min(F.when(~crossed, F.col("event_tm"))).alias("end_tm"),
        F.count("_gap").alias("instants"), F.max("_gap").cast(MOVE).alias("max_gap_pr"))
    return found.where("instants > 0").drop("_episode")


def moving_average_crossings(trades: DataFrame, window_seconds: int = 1800) -> DataFrame:
    """Trades at which a series' price crosses its moving average, ``up`` or ``down``.

    A trade counts when it lies on the other side of its average than the nearest
    earlier trade that isn't exactly at its own. Prices are compared exactly.
    """
    averaged = moving_average(trades.select(*RECORD_KEY, "trade_pr"), SERIES_DAY, window_seconds=window_seconds,
                              side="_side").where("_side != 0").withColumn("_pos", time_position("event_tm"))
    known = previous_row(averaged, SERIES_DAY, "_pos", ["_side"], tiebreak=["event_seq_nb"])
    return known.where("prev__side != _side").select(
        *RECORD_KEY, "trade_pr", "mov_avg_pr", F.when(F.col("_side") > 0, "up").otherwise("down").alias("direction"))


def _with_twice_mid(quotes: DataFrame) -> DataFrame:
    """Quotes with the sum of bid and ask, which is exact where their mean may not be."""
    return quotes.select(*RECORD_KEY, (F.col("bid_pr") + F.col("ask_pr")).alias("twice_mid"))


def _side(price: Column, twice_mid: Column) -> Column:
    """1, 0 or -1 as a price is above, at or below the midpoint."""
    return F.signum(2 * price - twice_mid).cast("int")


def trade_sign_imbalance(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Volume per series and minute by who started the trade, judged by the standing quote.

    A trade above the midpoint of its series' latest quote is the buyer's, one below
    it the seller's; one at the midpoint or without a quote is unsigned. ``imbalance``
    is the buyers' surplus as a share of signed volume, NULL without any.
    """
    signed = asof_join(trades, _with_twice_mid(quotes), SERIES_DAY, ["twice_mid"]).select(
        *SERIES_DAY, minute_start("event_tm").alias("minute_tm"), F.coalesce("trade_size", F.lit(0)).alias("_size"),
        F.coalesce(_side(F.col("trade_pr"), F.col("last_twice_mid")), F.lit(0)).alias("_side"))

    def volume(side: int) -> Column:
        return F.sum(F.when(F.col("_side") == side, F.col("_size")).otherwise(0))

    out = signed.groupBy(*SERIES_DAY, "minute_tm").agg(
        volume(1).alias("buy_volume"), volume(-1).alias("sell_volume"), volume(0).alias("unsigned_volume"))
    total = F.col("buy_volume") + F.col("sell_volume")
    return out.withColumn("imbalance", F.when(
        total != 0, (F.col("buy_volume") - F.col("sell_volume")).cast("double") / total))


def trade_cost_breakdown(trades: DataFrame, quotes: DataFrame, horizon_seconds: int = 300) -> DataFrame:
    """What trading cost per series day: the effective spread, price impact and the rest.

    The effective spread is twice a trade's distance from the midpoint. The part that
    the midpoint has moved in the trade's direction after ``horizon_seconds`` is price
    impact; the liquidity provider keeps the other part, the realized spread. Means
    are weighted by size. Trades without a quote before them or without a size are
    left out.
    """
    # Each trade asks for the standing quote twice, at its own time and later, in one scan.
    moments = F.explode(F.array(F.lit(0), F.lit(horizon_seconds))).alias("_later")
    asked = trades.where("trade_size > 0").select(*RECORD_KEY, "trade_pr", "trade_size", moments).select(
        *SERIES_DAY, F.struct("event_tm", "event_seq_nb").alias("_trade"), "trade_pr", "trade_size", "_later",
        (F.col("event_tm") + F.make_dt_interval(secs=F.col("_later").cast("decimal(18,6)"))).alias("event_tm"))
    mid = asof_join(asked, _with_twice_mid(quotes), SERIES_DAY, ["twice_mid"])
    pairs = mid.groupBy(*SERIES_DAY, "_trade", "trade_pr", "trade_size").agg(
        F.max(F.when(F.col("_later") == 0, F.col("last_twice_mid"))).alias("now"),
        F.max(F.when(F.col("_later") != 0, F.col("last_twice_mid"))).alias("later")).where("now IS NOT NULL")
    side = _side(F.col("trade_pr"), F.col("now"))
    costs = pairs.select(*SERIES_DAY, "trade_size",
                         (side * (2 * F.col("trade_pr") - F.col("now")) * F.col("trade_size")).alias("effective"),
                         (side * (F.col("later") - F.col("now")) * F.col("trade_size")).alias("impact"))

    def mean(total: Column) -> Column:
        return total.cast("double") / F.sum("trade_size")

    return costs.groupBy(*SERIES_DAY).agg(
        F.count("*").alias("trades"), F.sum("trade_size").alias("volume"),
        mean(F.sum("effective")).alias("effective_spread"), mean(F.sum("impact")).alias("price_impact"),
        mean(F.sum("effective") - F.sum("impact")).alias("realized_spread"))


def realized_volatility(trades: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Root of the summed squared log returns between intervals, per series day.

    An interval's price is that of its last trade. Intervals without trades are
    skipped, so a return spans them. NULL without returns. Rows are reduced to one
    per interval before any ordering.
    """
    interval = F.floor(epoch_micros("event_tm") / F.lit(interval_seconds * MICROS_PER_SECOND)).alias("_interval")
    prices = trades.where("trade_pr > 0").groupBy(*SERIES_DAY, interval).agg(
        F.max(F.struct("event_tm", "event_seq_nb", "trade_pr")).alias("_last")).select(
        *SERIES_DAY, "_interval", F.col("_last.trade_pr").cast("double").alias("_price"))
    before = F.lag("_price").over(Window.partitionBy(*SERIES_DAY).orderBy("_interval"))
    returns = prices.select(*SERIES_DAY, F.log(F.col("_price") / before).alias("_return"))
    return returns.groupBy(*SERIES_DAY).agg(
        F.count("_return").alias("returns"), F.sqrt(F.sum(F.col("_return") * F.col("_return"))).alias("volatility"))
