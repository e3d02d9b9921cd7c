"""Jobs that derive trading signals, costs and volatility from the accepted-event store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tapeline.operators import signals
from tapeline.plans.market import accepted_events_by_type, corrected_quote_table, corrected_trade_table
from tapeline.plans.tables import shuffle_partitions


def crossed_market_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a symbol's best bid across all exchanges stood above its best offer."""
    return signals.crossed_market_episodes(corrected_quote_table(spark, data_dir),
                                           listings=accepted_events_by_type(spark, data_dir, "Q"),
                                           partitions=shuffle_partitions(spark, data_dir))


def moving_average_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades at which a series' price crosses its 30-minute moving average."""
    return signals.moving_average_crossings(corrected_trade_table(spark, data_dir))


def trade_sign_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer- and seller-initiated volume per series and minute."""
    return signals.trade_sign_imbalance(corrected_trade_table(spark, data_dir), corrected_quote_table(spark, data_dir))


def trade_cost_breakdown(spark: SparkSession, data_dir: str, horizon_seconds: int = 300) -> DataFrame:
    """Effective spread, price impact and realized spread per series day."""
    return signals.trade_cost_breakdown(corrected_trade_table(spark, data_dir),
                                        corrected_quote_table(spark, data_dir), horizon_seconds)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility of each series day from five-minute returns."""
    return signals.realized_volatility(corrected_trade_table(spark, data_dir))
