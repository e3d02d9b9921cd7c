"""A hand-written feed covering corrections, ties, window edges, a weekend and bad lines.

All symbols, exchanges, prices and times below are made up for the tests.
"""

import datetime as dt

from pyspark.sql import SparkSession

from tapeline.operators.decode import ingest_lines
from tapeline.schema import FEED_LINE_SCHEMA

CSV_LINES = [
    "2020-08-05,2020-08-05 16:30:00,T,SYMA,2020-08-05 15:00:00,1,NYSE,29.50,100",
    "2020-08-05,2020-08-05 16:30:00,T,SYMA,2020-08-05 15:59:00,2,NYSE,29.90,100",
    "2020-08-05,2020-08-05 16:30:00,T,SYMA,2020-08-05 15:59:00,3,NYSE,30.00,200",
    "2020-08-06,2020-08-06 16:30:00,Q,SYMA,2020-08-06 09:30:00,1,NYSE,30.45,100,30.55,200",
    "2020-08-06,2020-08-06 16:30:00,T,SYMA,2020-08-06 09:31:00,2,NYSE,31.00,100",
    "2020-08-06,2020-08-06 16:30:00,T,SYMA,2020-08-06 10:01:00,3,NYSE,99.00,100",
    "2020-08-06,2020-08-06 16:45:00,T,SYMA,2020-08-06 10:01:00,3,NYSE,33.00,100",
    "2020-08-06,2020-08-06 16:30:00,Q,SYMA,2020-08-06 10:05:00,4,NYSE,32.90,100,33.10,100",
    "2020-08-06,2020-08-06 16:30:00,T,SYMA,2020-08-06 10:40:00,5,NYSE,35.00,300",
    "2020-08-06,2020-08-06 16:30:00,T,SYMA,2020-08-06 10:40:00,5,NYSE,35.00,300",
    "2020-08-06,2020-08-06 16:30:00,Q,SYMA,2020-08-06 10:40:00,6,NYSE,34.90,100,35.10,100",
    "2020-08-10,2020-08-10 16:30:00,Q,SYMA,2020-08-10 09:30:00,1,NYSE,35.50,100,35.75,100",
    "2020-08-06,2020-08-06 16:30:00,X,SYMA,2020-08-06 11:00:00,7,NYSE,1.00,1",
    "2020-08-06,2020-08-06 16:30:00,Q,SYMA,2020-08-06 11:01:00,8,NYSE,34.00",
    "2020-08-06,2020-08-06 16:30:00,T,SYMA,2020-08-06 11:02:00,9,NYSE,abc,100",
    "garbage",
]

JSON_LINES = [
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 16:30:00","event_type":"T","symbol":"SYMB",'
    '"event_tm":"2020-08-06 09:45:00.250","event_seq_nb":1,"exchange":"NASDAQ","price":10.25,'
    '"size":50}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 16:30:00","event_type":"Q","symbol":"SYMB",'
    '"event_tm":"2020-08-06 09:50:00","event_seq_nb":2,"exchange":"NASDAQ","bid_pr":10.20,'
    '"bid_size":10,"ask_pr":10.30,"ask_size":20}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 16:30:00","event_type":"X","symbol":"SYMB",'
    '"event_tm":"2020-08-06 09:51:00","event_seq_nb":3,"exchange":"NASDAQ"}',
    '{"trade_dt":"2020-08-06","file_tm":"2020-08-06 16:30:00","event_type":"T","symbol":"SYMB",'
    '"event_tm":"2020-08-06 09:52:00","event_seq_nb":4,"exchange":"NASDAQ","size":50}',
    '{"trade_dt":"2020-08-06","event_type":',
]


def lines_frame(spark: SparkSession, lines: list[str], fmt: str, first_id: int = 0):
    landed = dt.datetime(2020, 8, 6, 17, 0, 0)
    rows = [(first_id + i, f"{fmt}/2020-08-06/TEST/part-0.txt", i + 1, landed, v)
            for i, v in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def golden_events(spark: SparkSession):
    """The golden feed decoded into the accepted-event layout (``partition`` and ``batch_id``)."""
    from pyspark.sql import functions as F

    csv = ingest_lines(lines_frame(spark, CSV_LINES, "csv"), "csv")
    jsn = ingest_lines(lines_frame(spark, JSON_LINES, "json", 1000), "json")
    cols = ["trade_dt", "arrival_tm", "rec_type", "symbol", "event_tm", "event_seq_nb", "exchange",
            "trade_pr", "trade_size", "bid_pr", "bid_size", "ask_pr", "ask_size", "partition"]
    return csv.select(*cols).unionByName(jsn.select(*cols)).withColumn("batch_id", F.lit("golden"))
