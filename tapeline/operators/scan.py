"""Ordered scans over a series, split by time so that no group lands in one task.

Spark's ordered windows put a whole partition key into one task. Here the key
is a series day, and one hot symbol may hold a large share of all rows, so a
plain ``Window.partitionBy(series_day).orderBy(time)`` would funnel that share
through a single task. :func:`prefix_aggregate` instead evaluates a running
aggregate in two levels:

1. rows are bucketed by time and a window runs within each (group, bucket),
   which bounds a task by the rows of one time bucket (optionally, widths
   are sized per group from its row count);
2. per-bucket totals (one row per non-empty bucket) are carried across the
   buckets of a group with a second, tiny window, and joined back.

Only associative aggregates are needed: sums and counts add, maxima and
minima combine with ``greatest``/``least``. The as-of join, the
carried-forward timeline and the consolidated quote book are built on it;
:func:`moving_average` uses the same bucketing with halo rows, so a trade's
whole window is in its own partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.functions.timecols import MICROS_PER_SECOND, epoch_micros, floor_to_seconds

# Time bucket width. A series day is cut into buckets of this width, so a hot
# symbol's day is spread over ~200 tasks' worth of buckets (16 trading hours).
DEFAULT_BUCKET_SECONDS = 300

_BUCKET = "_bucket"


def _aggregate(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}[kind](c)


def _carry(kind: str, c: Column) -> Column:
    return {"sum": F.sum, "count": F.sum, "max": F.max, "min": F.min}[kind](c)


def _combine(kind: str, local: Column, prior: Column) -> Column:
    if kind in ("sum", "count"):
        return F.coalesce(local, F.lit(0)) + F.coalesce(prior, F.lit(0))
    if kind == "max":
        return F.greatest(local, prior)
    return F.least(local, prior)


def deal(df: DataFrame, keys: list, partitions: int | None) -> DataFrame:
    """Shuffle ``df`` by ``keys``, into ``partitions`` tasks or as many as the session sees fit."""
    return df.repartition(*keys) if partitions is None else df.repartition(partitions, *keys)


def prefix_aggregate(df: DataFrame, by: list[str], pos: str, measures: dict[str, tuple[str, Column]],
                     tiebreak: list[str] = (), descending: bool = False,
                     bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
                     rows_per_bucket: int | None = None, partitions: int | None = None) -> DataFrame:
    """Add running aggregates over each ``by`` group in ``(pos, *tiebreak)`` order.

    ``pos`` is a long position in microseconds. For every row, measure
    ``name: (kind, expr)`` aggregates ``expr`` (kind ``sum``, ``count``,
    ``max`` or ``min``) over the rows of its group whose ``(pos, *tiebreak)``
    is at or before its own (at or after when ``descending``); rows equal on
    all of them see each other. Sums and counts of nothing are 0. ``by``
    columns must be non-NULL.

    Buckets are ``bucket_seconds`` wide. With ``rows_per_bucket`` they are
    instead sized per group to hold about that many rows (a thin group stays
    one bucket, a very hot one is cut finely); that costs one extra counting
    pass over the input, worth it only when a single group can dwarf what a
    fixed width bounds. ``partitions`` is the number of tasks that share the
    buckets, for inputs too large for the session's number.
    """
    part = list(by) + [_BUCKET]
    if rows_per_bucket is None:
        width = F.lit(int(bucket_seconds * MICROS_PER_SECOND))
        sized = df.withColumns({"_origin": F.lit(0).cast("long"), "_width": width})
    else:
        # One small row per group: its row count and time span set its bucket width.
        stats = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"),
                                    F.min(pos).alias("_origin"), F.max(pos).alias("_end"))
        buckets = F.ceil(F.col("_rows") / F.lit(rows_per_bucket))
        span = F.col("_end") - F.col("_origin") + F.lit(1)
        widths = stats.select(*by, "_origin",
                              F.greatest(F.ceil(span / buckets), F.lit(1)).cast("long").alias("_width"))
        sized = df.join(widths, on=list(by), how="inner")
    bucket = F.floor((F.col(pos) - F.col("_origin")) / F.col("_width")).cast("long")
    bucketed = sized.withColumn(_BUCKET, bucket).drop("_origin", "_width")
    first = F.col(pos).desc() if descending else F.col(pos).asc()
    order = [first] + [F.col(t).asc() for t in tiebreak]
    within = Window.partitionBy(*part).orderBy(*order)
    # Rows are shuffled once, by group and bucket, also where the input is already
    # partitioned by group. Totals are summed up before their shuffle.
    local = deal(bucketed, part, partitions).select(
        "*", *[_aggregate(kind, expr).over(within).alias(f"_local_{name}")
               for name, (kind, expr) in measures.items()])
    per_bucket = bucketed.groupBy(*part).agg(
        *[_aggregate(kind, expr).alias(f"_bucket_{name}") for name, (kind, expr) in measures.items()])
    bucket_order = F.col(_BUCKET).desc() if descending else F.col(_BUCKET).asc()
    earlier = Window.partitionBy(*by).orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(
        *part, *[_carry(kind, F.col(f"_bucket_{name}")).over(earlier).alias(f"_prior_{name}")
                 for name, (kind, _) in measures.items()])
    joined = local.join(prior, on=part, how="left")
    return joined.select(
        *[c for c in df.columns],
        *[_combine(kind, F.col(f"_local_{name}"), F.col(f"_prior_{name}")).alias(name)
          for name, (kind, _) in measures.items()])


def previous_row(df: DataFrame, by: list[str], pos: str, values: list[str], tiebreak: list[str] = (),
                 width: int = DEFAULT_BUCKET_SECONDS * MICROS_PER_SECOND, prefix: str = "prev_",
                 descending: bool = False) -> DataFrame:
    """Add ``prefix + c`` for each of ``values``: from the row just before in ``(pos, *tiebreak)`` order.

    ``descending`` gives the row just after. NULL for the first row of a ``by``
    group. Each group is cut into ranges of ``pos``, ``width`` wide, that are worked on
    apart; a small table of each range's last row links them. ``df`` should hold only
    the columns needed, so that both steps share one shuffle.
    """
    part = list(by) + [_BUCKET]
    rows = df.withColumn(_BUCKET, F.floor(F.col(pos) / F.lit(width)).cast("long")).repartition(*part)

    def order(c: str) -> Column:
        return F.col(c).desc() if descending else F.col(c).asc()

    within = Window.partitionBy(*part).orderBy(*map(order, [pos, *tiebreak]))
    near = rows.select("*", F.lag(F.struct(*values)).over(within).alias("_near"))
    last = F.min if descending else F.max
    others = [c for c in df.columns if c not in (*by, pos, *tiebreak)]
    ends = rows.groupBy(*part).agg(last(F.struct(pos, *tiebreak, *others)).alias("_end"))
    across = Window.partitionBy(*by).orderBy(order(_BUCKET))
    before = ends.select(*part, F.lag("_end").over(across).alias("_far")).where("_far IS NOT NULL")
    return near.join(before, part, "left").select(*df.columns, *[
        F.when(F.col("_near").isNotNull(), F.col(f"_near.{c}")).otherwise(F.col(f"_far.{c}")).alias(prefix + c)
        for c in values])


def time_position(time: str, resolution: str = "us") -> Column:
    """Position of a zone-free timestamp in microseconds, floored to whole seconds for ``s``."""
    micros = epoch_micros(time)
    if resolution == "s":
        return floor_to_seconds(micros)
    if resolution != "us":
        raise ValueError(f"resolution must be 'us' or 's', not {resolution!r}")
    return micros


def _dividing_width(window_us: int, bucket_us: int) -> tuple[int, int]:
    """The bucket count ``k`` per window and width ``window_us // k``, no wider than asked."""
    k = max(1, -(-window_us // max(1, bucket_us)))
    while window_us % k:
        k += 1
    return k, window_us // k


def moving_average(trades: DataFrame, by: list[str], time: str = "event_tm",
                   value: str = "trade_pr", window_seconds: int = 1800,
                   resolution: str = "us", out: str = "mov_avg_pr",
                   bucket_seconds: float = DEFAULT_BUCKET_SECONDS, side: str | None = None) -> DataFrame:
    """Add the mean of ``value`` over ``[t - window, t]`` within each ``by`` group.

    Both ends are inclusive and rows at the same position see each other;
    NULL values are left out of the mean. ``resolution='s'`` floors times to
    whole seconds first. ``side`` names a further column: 1, 0 or -1 as the value is
    above, at or below its mean, compared exactly.

    Time is cut into buckets whose width divides the window exactly
    (``window = k * width``), so ``t - window`` always falls in the bucket
    ``k`` before ``t``'s. Each trade is sent to its own bucket and, as a halo
    row, to the bucket ``k`` ahead; one window pass over each (group, bucket)
    then sees everything a trade's mean needs:

    * the bucket's trades at or before ``t`` (a running sum),
    * the halo trades before ``t - window`` (a running sum with a range
      offset), to subtract,
    * the totals of the ``k`` buckets before, from a small per-bucket table.

    Each trade is shuffled once, with a halo row that holds only its price.
    Totals are summed up before their shuffle. Work is linear, sums are exact
    decimals, and no group is processed by one task.
    """
    window_us = int(window_seconds * MICROS_PER_SECOND)
    k, width = _dividing_width(window_us, int(bucket_seconds * MICROS_PER_SECOND))
    pos = time_position(time, resolution)
    own = F.floor(pos / F.lit(width)).cast("long")
    # Each trade goes to its bucket (kind 1) and, as halo, to the bucket k ahead (kind 0).
    emitted = F.explode(F.array(
        F.struct(F.lit(1).alias("_kind"), own.alias(_BUCKET)),
        F.struct(F.lit(0).alias("_kind"), (own + F.lit(k)).alias(_BUCKET)),
    )).alias("_e")
    part = list(by) + [_BUCKET]
    is_trade = F.col("_kind") == 1
    rows = trades.select("*", pos.alias("_pos"), emitted).select(
        "*", "_e._kind", F.col(f"_e.{_BUCKET}").alias(_BUCKET)
    ).select(
        *[F.col(c) if c in (*by, value) else F.when(is_trade, F.col(c)).alias(c) for c in trades.columns],
        "_pos", "_kind", _BUCKET
    ).repartition(*part)
    ordered = Window.partitionBy(*part).orderBy("_pos")
    upto = ordered.rangeBetween(Window.unboundedPreceding, 0)
    before = ordered.rangeBetween(Window.unboundedPreceding, -window_us - 1)
    halo = ~is_trade
    scanned = rows.select(
        "*",
        F.sum(F.when(is_trade, F.col(value))).over(upto).alias("_s_upto"),
        F.count(F.when(is_trade, F.col(value))).over(upto).alias("_n_upto"),
        F.sum(F.when(halo, F.col(value))).over(before).alias("_s_before"),
        F.count(F.when(halo, F.col(value))).over(before).alias("_n_before"),
    ).where(is_trade)
    totals = trades.withColumn(_BUCKET, own).groupBy(*part).agg(
        F.sum(value).alias("_s_bucket"), F.count(value).alias("_n_bucket"))
    previous = (Window.partitionBy(*by).orderBy(_BUCKET)
                .rangeBetween(-k, -1))
    between = totals.select(*part, F.sum("_s_bucket").over(previous).alias("_s_mid"),
                            F.sum("_n_bucket").over(previous).alias("_n_mid"))
    joined = scanned.join(between, on=part, how="left")
    zero = F.lit(0)
    total = (F.coalesce(F.col("_s_mid"), zero) + F.col("_s_upto")
             - F.coalesce(F.col("_s_before"), zero))
    count = (F.coalesce(F.col("_n_mid"), zero) + F.col("_n_upto") - F.col("_n_before"))
    sides = [] if side is None else [F.signum(F.col(value) * count - total).cast("int").alias(side)]
    return joined.select(*trades.columns, (total.cast("double") / count).alias(out), *sides)


def asof_join(left: DataFrame, right: DataFrame, by: list[str], values: list[str],
              time: str = "event_tm", seq: str = "event_seq_nb", direction: str = "backward",
              prefix: str = "last_", bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
              tiebreak: list[tuple[str, bool]] = (), partitions: int | None = None) -> DataFrame:
    """Give each ``left`` row the values of its nearest ``right`` row in time.

    ``backward`` takes the right row with the greatest ``time`` at or before
    the left row's, ``forward`` the smallest at or after it; equal times match,
    and among right rows at one instant the highest ``seq`` wins, then the
    ``tiebreak`` columns (``(name, True)`` prefers the greater value). Adds
    ``prefix + c`` for each of ``values`` and ``time``; NULL when nothing
    matches. Left rows stay one each. ``partitions`` is as in :func:`prefix_aggregate`.

    Built as a union of both sides scanned with :func:`prefix_aggregate`:
    running ``max`` (``min`` going forward) of a struct whose leading fields
    are the ordering, with right rows sorted before left rows at an instant.
    No join between the sides and no per-group task.
    """
    if direction not in ("backward", "forward"):
        raise ValueError(f"direction must be 'backward' or 'forward', not {direction!r}")
    forward = direction == "forward"
    extra = [name for name, _ in tiebreak]
    for c in [time, seq] + extra + values:
        if c not in right.columns:
            raise ValueError(f"right side lacks column {c!r}")

    def rank_field(c: str, greater_wins: bool) -> Column:
        col = F.col(c)
        if not forward:
            return col if greater_wins else -col
        return -col if greater_wins else col

    # Leading struct fields order the candidates: time, then seq and tiebreaks so
    # that max (backward) or min (forward) picks the winner among one instant.
    order_fields = [F.col("_pos").alias("_o0"), rank_field(seq, True).alias("_o1")]
    for i, (name, greater) in enumerate(tiebreak):
        if right.schema[name].dataType.simpleString() == "string":
            # Text cannot be negated: it ranks as is, which suits only one preference.
            if greater == forward:
                raise ValueError(f"text tiebreak {name!r} must prefer the "
                                 f"{'smaller' if forward else 'greater'} value here")
            order_fields.append(F.col(name).alias(f"_o{i + 2}"))
        else:
            order_fields.append(rank_field(name, greater).alias(f"_o{i + 2}"))
    payload = F.struct(*order_fields, *[F.col(c).alias(f"_p_{c}") for c in [time] + values])
    pos = epoch_micros(time)
    right_rows = right.select(*by, pos.alias("_pos"), F.lit(0).alias("_side"),
                              payload.alias("_match"))
    left_rows = left.withColumns({"_pos": pos, "_side": F.lit(1)})
    rows = left_rows.unionByName(right_rows, allowMissingColumns=True)
    kind = "min" if forward else "max"
    scanned = prefix_aggregate(rows, by, "_pos", {"_best": (kind, F.col("_match"))},
                               tiebreak=["_side"], descending=forward,
                               bucket_seconds=bucket_seconds, partitions=partitions)
    result = scanned.where(F.col("_side") == 1)
    return result.select(*left.columns,
                         *[F.col(f"_best._p_{c}").alias(prefix + c) for c in values + [time]])


def last_trade_average(quotes: DataFrame, trades: DataFrame, by: list[str], window_seconds: int = 1800,
                       time: str = "event_tm", seq: str = "event_seq_nb", value: str = "trade_pr") -> DataFrame:
    """Give each quote its latest trade's price and that trade's moving average, in one shuffle.

    Adds ``last_trade_pr`` and ``last_mov_avg_pr``: what :func:`moving_average` followed by a
    backward :func:`asof_join` gives. Each trade enters a running sum at its time and leaves it
    just after the window, so one ordered pass over a group answers both. A group is worked
    on by one task: for groups that may be too large for that, use the two functions.
    """
    pos = epoch_micros(time)
    enters, leaves = (F.struct(F.lit(sign).alias("_sign"), F.lit(shift).cast("long").alias("_shift"))
                      for sign, shift in ((1, 0), (-1, int(window_seconds * MICROS_PER_SECOND) + 1)))
    sign = F.col("_e._sign")
    moves = trades.select(*by, pos.alias("_at"), F.col(seq).alias("_seq"), F.col(value).alias("_value"),
                          F.explode(F.array(enters, leaves)).alias("_e")).select(
        *by, (F.col("_at") + F.col("_e._shift")).alias("_pos"), "_seq", "_value", sign.alias("_sign"))
    rows = quotes.withColumn("_pos", pos).unionByName(moves, allowMissingColumns=True)
    upto = Window.partitionBy(*by).orderBy("_pos").rangeBetween(Window.unboundedPreceding, 0)
    priced = F.when(F.col("_value").isNotNull(), F.col("_sign"))
    signed = F.when(F.col("_sign") == 1, F.col("_value")).otherwise(-F.col("_value"))
    summed = rows.withColumns({"_sum": F.sum(signed).over(upto), "_count": F.sum(priced).over(upto)})
    average = F.when(F.col("_count") > 0, F.col("_sum").cast("double") / F.col("_count"))
    trade = F.when(F.col("_sign") == 1, F.struct("_pos", "_seq", "_value", average.alias("_average")))
    matched = summed.withColumn("_last", F.max(trade).over(upto)).where(F.col("_sign").isNull())
    return matched.select(*quotes.columns, F.col("_last._value").alias("last_trade_pr"),
                          F.col("_last._average").alias("last_mov_avg_pr"))


def carry_forward(df: DataFrame, by: list[str], cols: list[str], time: str = "event_tm",
                  tiebreak: list[str] = (), when: Column | None = None, prefix: str = "last_",
                  bucket_seconds: float = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Carry the latest values of ``cols`` forward along each ``by`` group.

    Rows are ordered by ``time`` then ``tiebreak``. Each row gets, as
    ``prefix + c``, the values of the latest row at or before it (itself
    included) for which ``when`` holds (default: the first of ``cols`` is not
    NULL). All carried values come from that one row.
    """
    source = F.col(cols[0]).isNotNull() if when is None else when
    staged = df.withColumn("_pos", time_position(time))
    order = [F.col("_pos")] + [F.col(t) for t in tiebreak]
    carried = F.when(source, F.struct(*order, *[F.col(c).alias(f"_c_{c}") for c in cols]))
    scanned = prefix_aggregate(staged, by, "_pos", {"_carry": ("max", carried)},
                               tiebreak=list(tiebreak), bucket_seconds=bucket_seconds)
    return scanned.select(*df.columns, *[F.col(f"_carry._c_{c}").alias(prefix + c) for c in cols])
