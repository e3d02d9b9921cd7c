"""Schemas, record keys and the feed layouts shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
MOVE = T.DecimalType(19, 4)

# The common event fields, in feed order.
EVENT_FIELDS = [
    "trade_dt", "arrival_tm", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange",
    "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size",
]
HEADER_FIELDS = EVENT_FIELDS[:7]
TRADE_PAYLOAD = ["trade_pr", "trade_size"]
QUOTE_PAYLOAD = ["bid_pr", "bid_size", "ask_pr", "ask_size"]

# How each event field is typed.
FIELD_KIND = {
    "trade_dt": "date",
    "arrival_tm": "timestamp",
    "rec_type": "text",
    "symbol": "text",
    "event_tm": "timestamp",
    "event_seq_nb": "integer",
    "exchange": "text",
    "trade_pr": "price",
    "trade_size": "integer",
    "bid_pr": "price",
    "bid_size": "integer",
    "ask_pr": "price",
    "ask_size": "integer",
}
KIND_TYPE = {
    "date": T.DateType(),
    "timestamp": T.TimestampNTZType(),
    "text": T.StringType(),
    "integer": T.LongType(),
    "price": PRICE,
}
EVENT_TYPES = {name: KIND_TYPE[kind] for name, kind in FIELD_KIND.items()}

# JSON feed keys and the event field each one fills, in feed order.
JSON_KEY_TO_FIELD = {
    "trade_dt": "trade_dt",
    "file_tm": "arrival_tm",
    "event_type": "rec_type",
    "symbol": "symbol",
    "event_tm": "event_tm",
    "event_seq_nb": "event_seq_nb",
    "exchange": "exchange",
    "price": "trade_pr",
    "size": "trade_size",
    "bid_pr": "bid_pr",
    "bid_size": "bid_size",
    "ask_pr": "ask_pr",
    "ask_size": "ask_size",
}

# Record identity: one event on one exchange. Versions of a record share it.
RECORD_KEY = ["trade_dt", "symbol", "exchange", "event_tm", "event_seq_nb"]
# The key as documented for the feeds, which leaves out the exchange.
DOCUMENTED_KEY = ["trade_dt", "symbol", "event_tm", "event_seq_nb"]
# A series day: one symbol on one exchange on one trading day.
SERIES_DAY = ["trade_dt", "symbol", "exchange"]
SERIES = ["symbol", "exchange"]

# Correction order: the latest arrival wins, then the higher payload values.
TRADE_TIEBREAK = ["trade_pr", "trade_size"]
QUOTE_TIEBREAK = ["bid_pr", "ask_pr", "bid_size", "ask_size"]

REJECT_REASONS = ["malformed", "unknown_type", "missing_field", "bad_value"]


def struct_of(fields: list[tuple[str, T.DataType]], nullable: bool = True) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t in fields])


FEED_LINE_SCHEMA = struct_of([
    ("line_id", T.LongType()),
    ("file_path", T.StringType()),
    ("line_no", T.IntegerType()),
    ("landed_tm", T.TimestampNTZType()),
    ("value", T.StringType()),
])

EVENT_SCHEMA = struct_of([(n, EVENT_TYPES[n]) for n in EVENT_FIELDS])

TICK_EVENT_SCHEMA = struct_of(
    [(n, EVENT_TYPES[n]) for n in EVENT_FIELDS]
    + [("partition", T.StringType()), ("batch_id", T.StringType())]
)

# Decoded feed line: typed event, routing tag, and the raw line for rejects.
ACCEPTED_FIELDS = EVENT_FIELDS + ["partition", "raw", "reject_reason"]

TRADE_TABLE_FIELDS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "trade_pr", "trade_size",
]
QUOTE_TABLE_FIELDS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "arrival_tm",
    "bid_pr", "bid_size", "ask_pr", "ask_size",
]
TRADE_TABLE_SCHEMA = struct_of([(n, EVENT_TYPES[n]) for n in TRADE_TABLE_FIELDS] + [("date", T.DateType())])
QUOTE_TABLE_SCHEMA = struct_of([(n, EVENT_TYPES[n]) for n in QUOTE_TABLE_FIELDS] + [("date", T.DateType())])
ACCEPTED_SCHEMA = struct_of(
    [("line_id", T.LongType())] + [(n, EVENT_TYPES.get(n, T.StringType())) for n in ACCEPTED_FIELDS])
# Events read from text files, with the parts of the file's path.
TEXT_EVENT_SCHEMA = struct_of(
    [("feed", T.StringType()), ("feed_date", T.DateType()), ("feed_exchange", T.StringType()), ("file_name", T.StringType())]
    + [(f.name, f.dataType) for f in ACCEPTED_SCHEMA if f.name != "line_id"])
ENRICHED_QUOTE_FIELDS = [
    "trade_dt", "rec_type", "symbol", "exchange", "event_tm", "event_seq_nb", "close_pr",
    "bid_pr", "bid_size", "ask_pr", "ask_size", "last_trade_pr", "last_mov_avg_pr",
    "bid_pr_mv", "ask_pr_mv",
]
ENRICHED_QUOTE_SCHEMA = struct_of(
    [(n, EVENT_TYPES.get(n, PRICE)) for n in ENRICHED_QUOTE_FIELDS[:12]]
    + [("last_mov_avg_pr", T.DoubleType()), ("bid_pr_mv", MOVE), ("ask_pr_mv", MOVE),
       ("partition_date", T.DateType())])
