"""Data-quality reports over feed lines and accepted events.

All of them are single grouped aggregates (partial aggregation on the map
side), so their cost is one pass over the input plus a shuffle of one small
row per group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.operators.scan import previous_row
from tapeline.schema import EVENT_FIELDS, QUOTE_TIEBREAK, RECORD_KEY, REJECT_REASONS, TRADE_TIEBREAK
from tapeline.sources.feeds import with_lineage


def classify_bad_records(routed: DataFrame) -> DataFrame:
    """The lines routed to ``B``, each with its raw text and first reject reason."""
    return routed.where(F.col("partition") == "B").select(
        "feed", "line_id", "file_path", "line_no", "raw", "reject_reason")


def reject_reason_summary(routed: DataFrame) -> DataFrame:
    """Bad lines per feed, folder date, exchange folder and reason, against all lines there.

    One aggregation counts all lines and each reason per folder; the reason
    columns are then unpivoted, so no join is needed.
    """
    per_folder = with_lineage(routed).groupBy("feed", "feed_date", "feed_exchange").agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count(F.when(F.col("reject_reason") == r, 1)).alias(f"_n_{r}") for r in REJECT_REASONS])
    unpivoted = per_folder.select(
        "feed", "feed_date", "feed_exchange", "lines",
        F.explode(F.array(*[F.struct(F.lit(r).alias("reject_reason"),
                                     F.col(f"_n_{r}").alias("bad_lines"))
                            for r in REJECT_REASONS])).alias("_r"))
    return unpivoted.where(F.col("_r.bad_lines") > 0).select(
        "feed", "feed_date", "feed_exchange", "_r.reject_reason", "_r.bad_lines", "lines")


def feed_file_quality(routed: DataFrame) -> DataFrame:
    """Per landed file: lines, accepted trades and quotes, bad lines and repeated lines."""
    return routed.groupBy("file_path", "feed").agg(
        F.max("landed_tm").alias("landed_tm"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("partition") == "T", 1)).alias("trades"),
        F.count(F.when(F.col("partition") == "Q", 1)).alias("quotes"),
        F.count(F.when(F.col("partition") == "B", 1)).alias("bad_lines"),
        F.count_distinct("value").alias("_distinct"),
    ).select("file_path", "feed", "landed_tm", "lines", "trades", "quotes", "bad_lines",
             (F.col("lines") - F.col("_distinct")).alias("duplicate_lines"))


def late_arrival_report(events: DataFrame) -> DataFrame:
    """Rows that arrived after their trading day, per day, exchange and record type."""
    rows = events.where(F.col("partition").isin("T", "Q") & F.col("trade_dt").isNotNull()
                        & F.col("arrival_tm").isNotNull() & F.col("event_tm").isNotNull())
    late = F.to_date("arrival_tm") > F.col("trade_dt")
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("event_tm"), F.col("arrival_tm"))
                    / F.lit(1_000_000)).cast("long")
    out = rows.groupBy("trade_dt", "exchange", F.col("partition").alias("rec_type")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(F.when(late, delay)).alias("max_delay_s"))
    return out.where(F.col("late_rows") > 0)


def batch_ingest_summary(events: DataFrame) -> DataFrame:
    """Per ingestion batch: rows, trades, quotes, bad rows, trading days and arrival span."""
    return events.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("partition") == "T", 1)).alias("trades"),
        F.count(F.when(F.col("partition") == "Q", 1)).alias("quotes"),
        F.count(F.when(F.col("partition") == "B", 1)).alias("bad"),
        F.count_distinct("trade_dt").alias("trade_dates"),
        F.min("arrival_tm").alias("first_arrival_tm"),
        F.max("arrival_tm").alias("last_arrival_tm"))


def _keyed_records(events: DataFrame) -> DataFrame:
    """Accepted T and Q rows with a full record key, ``rec_type`` taken from the partition."""
    cond = F.col("partition").isin("T", "Q")
    for c in RECORD_KEY:
        cond = cond & F.col(c).isNotNull()
    return events.where(cond).select(
        *[F.col("partition").alias(c) if c == "rec_type" else F.col(c) for c in EVENT_FIELDS])


def correction_audit(events: DataFrame) -> DataFrame:
    """Records with two or more distinct versions: count, arrival span, first and final price.

    The first price is the version with the least arrival (lower price on
    ties); the final price is the version the correction rule keeps (latest
    arrival, then higher prices and sizes). Price means ``trade_pr`` for
    trades and ``bid_pr`` for quotes.
    """
    versions = _keyed_records(events).distinct()
    is_trade = F.col("rec_type") == "T"
    price = F.when(is_trade, F.col("trade_pr")).otherwise(F.col("bid_pr"))
    # Version order as structs: max picks the kept version, since a NULL
    # arrival sorts below any time; min picks the earliest arrival.
    kept_trade = F.when(is_trade & F.col("trade_pr").isNotNull(), F.struct(
        *[F.col(c) for c in ["arrival_tm"] + TRADE_TIEBREAK], price.alias("p")))
    kept_quote = F.when(~is_trade & F.col("bid_pr").isNotNull() & F.col("ask_pr").isNotNull(),
                        F.struct(*[F.col(c) for c in ["arrival_tm"] + QUOTE_TIEBREAK],
                                 price.alias("p")))
    first = F.struct(F.col("arrival_tm").isNull().alias("_no_arrival"), F.col("arrival_tm"),
                     price.isNull().alias("_no_price"), price.alias("p"))
    key = ["rec_type"] + RECORD_KEY
    out = versions.groupBy(*key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("arrival_tm").alias("first_arrival_tm"),
        F.max("arrival_tm").alias("last_arrival_tm"),
        F.min(first).alias("_first"),
        F.max(kept_trade).alias("_kept_t"),
        F.max(kept_quote).alias("_kept_q"),
    )
    return out.where(F.col("versions") >= 2).select(
        *key, "versions", "first_arrival_tm", "last_arrival_tm",
        F.col("_first.p").alias("first_pr"),
        F.coalesce(F.col("_kept_t.p"), F.col("_kept_q.p")).alias("final_pr"))


def exact_duplicate_report(events: DataFrame, partitions: int | None = None) -> DataFrame:
    """Groups of accepted rows identical in every column (NULL equal to NULL), with their size.

    Most rows are unique, so counting within an input split would hold all of it in
    memory. ``partitions`` deals the rows to that many tasks first. The copies in one
    split stay together and those of other splits apart, so no task gets all copies of a row.
    """
    cols = EVENT_FIELDS + ["partition", "batch_id"]
    rows = events.where(F.col("partition").isin("T", "Q"))
    if partitions is not None:
        rows = rows.repartition(partitions, F.spark_partition_id(), *cols)
    return (rows.groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2))


def cross_exchange_key_overlap(events: DataFrame) -> DataFrame:
    """Record keys seen on two or more exchanges, with the sorted exchange codes."""
    key = ["rec_type", "trade_dt", "symbol", "event_tm", "event_seq_nb"]
    return (_keyed_records(events).groupBy(*key)
            .agg(F.array_sort(F.collect_set("exchange")).alias("exchanges"))
            .withColumn("n_exchanges", F.size("exchanges").cast("long"))
            .where(F.col("n_exchanges") >= 2)
            .select(*key, "n_exchanges", "exchanges"))


def sequence_gaps(events: DataFrame, numbers_per_range: int = 100_000) -> DataFrame:
    """Sequence numbers that never arrived, per trading day and exchange.

    One row per two successive numbers among accepted events with others missing
    between them, with the latest time at the lower and the earliest at the higher.
    Numbers are first reduced to one row each; an exchange's day is then searched in
    ranges of ``numbers_per_range``, so that no task holds all of it.
    """
    numbers = events.where(F.col("partition").isin("T", "Q")).groupBy("trade_dt", "exchange", "event_seq_nb").agg(
        F.max("event_tm").alias("last_tm"), F.min("event_tm").alias("first_tm"))
    pairs = previous_row(numbers, ["trade_dt", "exchange"], "event_seq_nb", ["event_seq_nb", "first_tm"],
                         width=numbers_per_range, prefix="next_", descending=True)
    missing = F.col("next_event_seq_nb").cast("decimal(20,0)") - F.col("event_seq_nb") - 1
    return pairs.select(
        "trade_dt", "exchange", F.col("event_seq_nb").alias("last_seq_nb"),
        F.col("next_event_seq_nb").alias("next_seq_nb"), missing.cast("decimal(20,0)").alias("missing"), "last_tm",
        F.col("next_first_tm").alias("next_tm")).where("missing > 0")
