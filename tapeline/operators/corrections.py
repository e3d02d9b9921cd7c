"""Late corrections: keep the latest version of every record.

A correction re-sends a record key with new values and a later arrival time.
Per key the latest ``arrival_tm`` wins (a NULL arrival loses to any other),
then the higher payload values, so exact duplicates collapse and the pick is
deterministic.

The ranking window is partitioned by the full record key. Keys are
fine-grained, so no task holds more than one record's versions even when one
symbol carries a large share of the data, and Spark applies the rank-1
filter on the map side before the shuffle (a partial window group limit).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.schema import (
    EVENT_FIELDS, EVENT_TYPES, QUOTE_PAYLOAD, QUOTE_TABLE_FIELDS, QUOTE_TIEBREAK, RECORD_KEY,
    TRADE_PAYLOAD, TRADE_TABLE_FIELDS, TRADE_TIEBREAK,
)


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def version_order(tiebreak: list[str]) -> list[Column]:
    """Sort order from the winning version down: latest arrival, then higher values."""
    return [F.col("arrival_tm").desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tiebreak]


def latest_version(df: DataFrame, key: list[str], tiebreak: list[str],
                   keep_ties: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per ``key``: the latest arrival, ties to higher ``tiebreak`` values.

    With ``keep_ties`` every row tied on the latest arrival survives,
    duplicates included (a key whose arrivals are all NULL keeps all rows).
    ``partitions`` deals the records to that many tasks before anything is sorted,
    for tables of which a whole input split would be too much to sort.
    """
    if partitions is not None:
        df = df.repartition(partitions, *key)
    if keep_ties:
        w = Window.partitionBy(*key).orderBy(F.col("arrival_tm").desc_nulls_last())
        return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")
    w = Window.partitionBy(*key).orderBy(*version_order(tiebreak))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def accepted_of_type(events: DataFrame, rec_type: str) -> DataFrame:
    """Accepted events of one record type, all versions and duplicates kept."""
    return events.where(F.col("partition") == rec_type).select(*EVENT_FIELDS)


def corrected_trades(events: DataFrame, key: list[str] = RECORD_KEY, run_date: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Corrected trades: accepted ``T`` rows with a full key and a price, latest version each."""
    rows = events.where((F.col("partition") == "T") & _not_null(key + ["trade_pr"]))
    if run_date is not None:
        rows = rows.where(F.col("trade_dt") == F.lit(run_date).cast("date"))
    best = latest_version(rows, key, TRADE_TIEBREAK, partitions=partitions)
    return best.select(*[F.lit("T").alias(c) if c == "rec_type" else F.col(c)
                         for c in TRADE_TABLE_FIELDS])


def corrected_quotes(events: DataFrame, key: list[str] = RECORD_KEY, run_date: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Corrected quotes: accepted ``Q`` rows with a full key and both prices, latest version each."""
    rows = events.where((F.col("partition") == "Q") & _not_null(key + ["bid_pr", "ask_pr"]))
    if run_date is not None:
        rows = rows.where(F.col("trade_dt") == F.lit(run_date).cast("date"))
    best = latest_version(rows, key, QUOTE_TIEBREAK, partitions=partitions)
    return best.select(*[F.lit("Q").alias(c) if c == "rec_type" else F.col(c)
                         for c in QUOTE_TABLE_FIELDS])


def accepted_records(events: DataFrame) -> DataFrame:
    """Accepted trades and quotes with a full record key and their prices, all versions kept.

    Returns the 13 event columns with ``rec_type`` taken from ``partition``.
    """
    priced = ((F.col("partition") == "T") & F.col("trade_pr").isNotNull()) | (
        (F.col("partition") == "Q") & F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull())
    rows = events.where(F.col("partition").isin("T", "Q") & _not_null(RECORD_KEY) & priced)
    return rows.select(*[F.col("partition").alias(c) if c == "rec_type" else F.col(c)
                         for c in EVENT_FIELDS])


def correct_records(records: DataFrame) -> DataFrame:
    """Latest version per (record type, record key), in the 13-column event layout.

    The other type's payload is set NULL, so trades and quotes share one
    table. Applying it again changes nothing, which makes merges idempotent.
    """
    trades = latest_version(records.where(F.col("rec_type") == "T"), RECORD_KEY, TRADE_TIEBREAK)
    quotes = latest_version(records.where(F.col("rec_type") == "Q"), RECORD_KEY, QUOTE_TIEBREAK)

    def layout(df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*[F.col(c) if c not in TRADE_PAYLOAD + QUOTE_PAYLOAD or c in keep
                           else F.lit(None).cast(EVENT_TYPES[c]).alias(c) for c in EVENT_FIELDS])

    return layout(trades, TRADE_PAYLOAD).unionByName(layout(quotes, QUOTE_PAYLOAD))


def latest_versions_keep_ties(events: DataFrame) -> DataFrame:
    """Corrections ranked on arrival alone: every version tied on the latest arrival stays.

    Key is the record key plus the record type; duplicates survive.
    """
    rows = events.where(F.col("partition").isin("T", "Q") & _not_null(RECORD_KEY))
    kept = latest_version(rows, ["partition"] + RECORD_KEY, [], keep_ties=True)
    return kept.select(*[F.col("partition").alias(c) if c == "rec_type" else F.col(c)
                         for c in EVENT_FIELDS])


def latest_versions_documented_key(events: DataFrame) -> DataFrame:
    """Corrections on the key without ``exchange``: equal keys on two exchanges replace each other.

    Ties after the payload go to the greater exchange code.
    """
    key = ["partition", "trade_dt", "symbol", "event_tm", "event_seq_nb"]
    trades = events.where((F.col("partition") == "T") & _not_null(key + ["trade_pr"]))
    quotes = events.where((F.col("partition") == "Q") & _not_null(key + ["bid_pr", "ask_pr"]))
    t = latest_version(trades, key, TRADE_TIEBREAK + ["exchange"])
    q = latest_version(quotes, key, QUOTE_TIEBREAK + ["exchange"])
    return t.unionByName(q).select(*[F.col("partition").alias(c) if c == "rec_type" else F.col(c)
                                     for c in EVENT_FIELDS])
