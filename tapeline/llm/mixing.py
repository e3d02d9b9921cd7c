"""Mixing sources to target weights by Pfair scheduling.

The text of each source is cut into blocks of equal length. With target weight
w, the k-th turn of a source (from 0) is released at slot floor(k / w) and due
by slot ceil((k + 1) / w). Each slot goes to the released turn that is due
first. So at every point of the mix each source is less than one block away
from its weight, however long the mix is. Weights are whole billionths.

The order is worked out in segments, all at the same time. Each segment starts
from an estimate of the turns that every source has had. Where the segment
before ends otherwise, it runs again from that end, until all segments fit
together. Orders from different starts soon agree, so few segments run again.

Sources that run out before the mix ends start again. Each document occurs at
least once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.running import running_totals
from tapeline.llm.storage import Workspace

BLOCK_CHARS = 65_536
SEGMENT_SLOTS = 1_024
#: Segments that one task works out.
TASK_SEGMENTS = 32
#: Weights are the sources' shares of the text to this power, which favours small sources.
TEMPER = 0.7
#: Tempered weights repeat no source more often than this, compared with the largest one.
MOST_PASSES = 4.0
#: Weights below this share of the largest one count as none.
LEAST_WEIGHT = 1e-6
#: Parts of the documents of a source that are laid end to end at the same time.
SLICES = 4_096

# The order of one segment from the turns that each source has `had`. `g` lists the sources' shares of `total`.
_ORDER = """
    aggregate(sequence(segment * {length}, least((segment + 1) * {length}, {slots}) - 1),
      named_struct('had', {had}, 'chosen', CAST(array() AS array<struct<i: int, turn: bigint>>)),
      (state, slot) -> transform(array(array_min(transform(
          filter(sequence(0, size(g) - 1), i -> state.had[i] * total div g[i] <= slot),
          i -> named_struct('due', ((state.had[i] + 1) * total + g[i] - 1) div g[i], 'i', i))).i),
        i -> named_struct('had', transform(state.had, (n, j) -> n + IF(j = i, 1L, 0L)),
                          'chosen', array_append(state.chosen, named_struct('i', i, 'turn', state.had[i]))))[0])"""


def tempered_weights(volumes: DataFrame, power: float = TEMPER, most_passes: float = MOST_PASSES) -> DataFrame:
    """Target weights from numbers of blocks: ``(source, blocks)`` to ``(source, weight)``."""
    largest = F.max("blocks").over(Window.partitionBy(F.lit(0)))
    passes = F.least(F.pow(largest / F.col("blocks"), F.lit(1 - power)), F.lit(most_passes))
    return volumes.select("source", (F.col("blocks") * passes).alias("weight"))


def source_shares(volumes: DataFrame, weights: DataFrame) -> DataFrame:
    """``(i, source, blocks, share, total, slots)``: weights as billionths, and the length of the mix.

    ``i`` numbers the sources from 0. The mix ends when every source has had all
    its blocks once. A source without a weight gets the turns for one pass.
    """
    every = Window.partitionBy(F.lit(0))
    given = weights.select(F.col("source").alias("s"), "weight")
    known = (volumes.join(given, F.col("source").eqNullSafe(F.col("s")), "left").drop("s")
             .withColumn("weight", F.when(F.col("weight") >= F.max("weight").over(every) * LEAST_WEIGHT,
                                          F.nullif("weight", F.lit(0.0))))
             .withColumn("weight", F.when(F.col("weight") > 0, F.col("weight") / F.sum(F.greatest(
                 "weight", F.lit(0.0))).over(every))))
    length = F.coalesce(F.max(F.col("blocks") / F.col("weight")).over(every), F.sum("blocks").over(every))
    return (known.withColumn("share", F.coalesce("weight", F.col("blocks") / length))
            .withColumn("share", F.greatest(F.lit(1), F.round(F.col("share") * 1e9)).cast("long"))
            .withColumn("total", F.sum("share").over(every))
            .withColumn("slots", F.max(F.expr("(blocks * total + share - 1) div share")).over(every))
            .withColumn("i", F.row_number().over(every.orderBy("source")) - 1)
            .select("i", "source", "blocks", "share", "total", "slots"))


def deadline_order(shares: DataFrame, work: Workspace, segment_slots: int = SEGMENT_SLOTS) -> DataFrame:
    """The earliest-deadline-first order of the whole mix: ``(i, turn, slot)``.

    A segment holds one number per source, so this is made for thousands of
    sources, not for millions.
    """
    slots = shares.agg(F.max("slots")).first()[0] or 0
    segments = max(1, -(-slots // segment_slots))
    tasks = -(-segments // TASK_SEGMENTS)

    def order(had: str) -> str:
        return _ORDER.format(length=segment_slots, slots=slots, had=had)

    # Estimate: all turns that are due, then started ones, those due first.
    rows = (shares.agg(F.sort_array(F.collect_list(F.struct("i", "share")))["share"].alias("g"),
                       F.max("total").alias("total")).where("total IS NOT NULL")
            .withColumn("segment", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))))
            .repartition(tasks, "segment")
            .withColumn("slot", F.col("segment") * segment_slots)
            .withColumn("past", F.expr("transform(g, x -> x * slot div total)"))
            .withColumn("begun", F.expr("""
                slice(array_sort(transform(filter(sequence(0, size(g) - 1), i -> g[i] * slot % total > 0),
                                           i -> named_struct('due', ((past[i] + 1) * total + g[i] - 1) div g[i], 'i', i))),
                      1, CAST(slot - aggregate(past, 0L, (a, x) -> a + x) AS int)).i"""))
            .withColumn("had", F.expr("transform(past, (n, i) -> n + IF(array_contains(begun, i), 1L, 0L))"))
            .select("g", "total", "segment", "had"))
    current, run = work.keep(rows.withColumn("ran", F.expr(order("had"))), "order_0"), 0
    while True:
        ends = current.select((F.col("segment") + 1).alias("segment"), F.col("ran.had").alias("reached"))
        joined = current.join(ends, "segment", "left").withColumn("again", F.expr("coalesce(reached <> had, false)"))
        if joined.where("again").isEmpty():
            break
        run += 1
        current = work.keep(
            joined.repartition(tasks, "segment")
            .withColumn("ran", F.expr(f"CASE WHEN again THEN {order('reached')} ELSE ran END"))
            .select("g", "total", "segment", F.coalesce("reached", "had").alias("had"), "ran"), f"order_{run}")
        work.drop(f"order_{run - 1}")
    return (current.select("segment", F.posexplode("ran.chosen").alias("place", "turn"))
            .select("turn.i", "turn.turn", (F.col("segment") * segment_slots + F.col("place")).alias("slot")))


def mix_sources(docs: DataFrame, chars: Column, weights: DataFrame | None = None,
                block_chars: int = BLOCK_CHARS, segment_slots: int = SEGMENT_SLOTS) -> DataFrame:
    """The documents in the order of the mix, as ``(row, slot, block, pass, released, due)``.

    ``docs`` has ``doc_id`` and ``source``; ``row`` is a struct of all its columns.
    ``chars`` is the length of a document; NULL and 0 count as 1. ``weights`` has
    ``source``, each once, and ``weight``; without it weights are tempered shares.
    A document belongs to the block in which its text starts. ``pass`` counts how
    often the source has started again. Sources without a positive weight get the
    turns for one pass, as no document is dropped. NULL is a source of its own.
    """
    work = Workspace(docs.sparkSession, "mix")
    rows = docs.select(F.struct(*docs.columns).alias("row"), docs["source"].alias("source"),
                       docs["doc_id"].alias("doc_id"),
                       F.greatest(chars, F.lit(1)).cast("long").alias("chars"))
    volumes = rows.groupBy("source").agg(F.ceil(F.sum("chars") / block_chars).alias("blocks"))
    shares = work.keep(source_shares(volumes, tempered_weights(volumes) if weights is None else weights), "shares")
    order = deadline_order(shares, work, segment_slots)
    placed = (running_totals(rows, "source", "chars", ["doc_id", "chars"], "start", SLICES)
              .join(shares.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
              .withColumn("block", F.expr(f"start div {block_chars}"))
              .withColumn("pass", F.expr(
                  "explode(sequence(0L, ((slots * share + total - 1) div total - 1 - block) div blocks))"))
              .withColumn("turn", F.expr("pass * blocks + block")))
    return (placed.join(order, ["i", "turn"])
            .select("row", "slot", "block", "pass", F.expr("turn * total div share").alias("released"),
                    F.expr("((turn + 1) * total + share - 1) div share").alias("due")))


def in_mixed_order(docs: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """The columns of ``docs``, with rows repeated and sorted as the mix demands.

    Only ids and lengths are mixed; the rows join their places at the end.
    Repeated rows share a place and stay repeated.
    """
    keyed = docs.withColumn("_key", F.xxhash64(*docs.columns))
    places = (keyed.groupBy("doc_id", "source", "_key")
              .agg(F.sum(F.greatest(F.length("text"), F.lit(1))).alias("chars")))
    mixed = (mix_sources(places, F.col("chars"), weights)
             .select(F.col("row._key").alias("_place"), F.col("row.doc_id").alias("_id"), F.col("slot").alias("_slot")))
    return (keyed.join(mixed, (F.col("_key") == F.col("_place")) & F.col("doc_id").eqNullSafe(F.col("_id")))
            .repartitionByRange("_slot").sortWithinPartitions("_slot").select(*docs.columns))
