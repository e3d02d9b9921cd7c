"""The bucketed scans against brute-force evaluation on small random series."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from tapeline.operators.scan import asof_join, moving_average

SCHEMA = T.StructType([
    T.StructField("trade_dt", T.DateType()), T.StructField("symbol", T.StringType()),
    T.StructField("exchange", T.StringType()), T.StructField("event_tm", T.TimestampNTZType()),
    T.StructField("event_seq_nb", T.LongType()), T.StructField("trade_pr", T.DecimalType(18, 4)),
])


def _series(seed: int, n: int):
    rng = random.Random(seed)
    day = dt.date(2024, 3, 4)
    start = dt.datetime(2024, 3, 4, 9, 30)
    rows, seq = [], 0
    for _ in range(n):
        seq += 1
        sym = rng.choice(["AAA", "BBB"])
        # Coarse offsets make equal instants and exact window edges common.
        offset = rng.choice([0, 30, 60, 1800, 1801, 3600]) * rng.randint(0, 3) + rng.choice(
            [0, 0, 0.000001, 0.5])
        rows.append((day, sym, "X", start + dt.timedelta(seconds=offset), seq,
                     Decimal(rng.randint(100, 200)) / 4))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_moving_average_matches_brute_force(spark, seed):
    rows = _series(seed, 60)
    df = spark.createDataFrame(rows, SCHEMA)
    out = moving_average(df, ["trade_dt", "symbol", "exchange"], window_seconds=1800,
                         bucket_seconds=7)
    got = {(r["symbol"], r["event_seq_nb"]): r["mov_avg_pr"] for r in out.collect()}
    assert len(got) == len(rows)
    for d, sym, ex, t, seq, pr in rows:
        window = [p for (d2, s2, e2, t2, q2, p) in rows
                  if s2 == sym and t - dt.timedelta(seconds=1800) <= t2 <= t]
        assert got[(sym, seq)] == pytest.approx(float(sum(window)) / len(window))


@pytest.mark.parametrize("direction", ["backward", "forward"])
def test_asof_matches_brute_force(spark, direction):
    trades = _series(7, 40)
    quotes = [(d, s, e, t + dt.timedelta(seconds=15), 1000 + q, p)
              for (d, s, e, t, q, p) in _series(8, 30)]
    left = spark.createDataFrame(quotes, SCHEMA).withColumnRenamed("trade_pr", "bid_pr")
    right = spark.createDataFrame(trades, SCHEMA)
    out = asof_join(left, right, ["trade_dt", "symbol", "exchange"], ["trade_pr"],
                    direction=direction, bucket_seconds=11)
    got = {r["event_seq_nb"]: (r["last_trade_pr"], r["last_event_tm"]) for r in out.collect()}
    for d, sym, ex, t, seq, _ in quotes:
        if direction == "backward":
            cands = [r for r in trades if r[1] == sym and r[3] <= t]
            best = max(cands, key=lambda r: (r[3], r[4]), default=None)
        else:
            cands = [r for r in trades if r[1] == sym and r[3] >= t]
            best = min(cands, key=lambda r: (r[3], -r[4]), default=None)
        assert got[seq] == ((best[5], best[3]) if best else (None, None))


def test_buckets_sized_by_row_count_match_brute_force(spark):
    from pyspark.sql import functions as F

    from tapeline.operators.scan import prefix_aggregate, time_position

    rows = _series(11, 80)
    df = spark.createDataFrame(rows, SCHEMA).withColumn("_pos", time_position("event_tm"))
    out = prefix_aggregate(df, ["trade_dt", "symbol", "exchange"], "_pos",
                           {"n": ("count", F.col("trade_pr")), "s": ("sum", F.col("trade_pr")),
                            "hi": ("max", F.col("trade_pr"))},
                           rows_per_bucket=3)
    got = {(r["symbol"], r["event_seq_nb"]): (r["n"], r["s"], r["hi"]) for r in out.collect()}
    for d, sym, ex, t, seq, pr in rows:
        seen = [p for (d2, s2, e2, t2, q2, p) in rows if s2 == sym and t2 <= t]
        assert got[(sym, seq)] == (len(seen), sum(seen), max(seen))


def test_next_event_time_matches_brute_force(spark):
    from tapeline.operators.market import next_event_time

    rows = _series(21, 70)
    df = spark.createDataFrame(rows, SCHEMA)
    out = next_event_time(df, ["trade_dt", "symbol", "exchange"], bucket_seconds=13)
    got = {(r["symbol"], r["event_seq_nb"]): r["next_event_tm"] for r in out.collect()}
    assert len(got) == len(rows)
    for d, sym, ex, t, seq, _ in rows:
        later = [(t2, q2) for (_, s2, _, t2, q2, _) in rows if s2 == sym and (t2, q2) > (t, seq)]
        assert got[(sym, seq)] == (min(later)[0] if later else None)
