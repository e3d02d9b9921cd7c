"""Exact nearest vectors by inner product: ball trees, branch and bound.

Vectors are cut into shards of bounded size. A block of queries meets them in
spans of a few shards, so that no task reads the whole table. Every span begins
with the first shard, whose k-th scores are what each query must beat from the
start; further shards raise them. The best of all spans are merged at the end.
In a shard, vectors form a ball tree. The inner product of a query
with anything in a ball is at most its product with the centre plus its length
times the radius. Balls are visited in descending order of this bound and are
skipped when it is below the query's current k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
BLOCK_QUERIES = 4_096
SPAN_SHARDS = 16
LEAF = 256
_NONE = np.iinfo(np.int64).max


class Ball:
    """A node of a ball tree over the rows ``index`` of ``vectors``."""

    def __init__(self, vectors: np.ndarray, index: np.ndarray):
        own = vectors[index]
        self.centre = own.mean(axis=0)
        away = np.linalg.norm(own - self.centre, axis=1)
        self.radius, self.index, self.children = away.max(), index, ()
        if len(index) > LEAF and self.radius > 0:
            a = own[away.argmax()]
            b = own[np.linalg.norm(own - a, axis=1).argmax()]
            order = np.argsort(own @ (b - a), kind="stable")
            half = len(order) // 2
            self.children = Ball(vectors, index[order[:half]]), Ball(vectors, index[order[half:]])


class Search:
    """The best ``k`` vectors so far for a block of queries."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, vectors, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        self.scores = np.full((len(ids), k), -np.inf)
        self.found = np.full((len(ids), k), _NONE)
        self.least = np.full(len(ids), -np.inf)

    def add_shard(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self._visit(Ball(vectors, np.arange(len(ids))), np.arange(len(self.ids)), ids, vectors)

    def keep_only_scores_to_beat(self) -> None:
        """Forget the vectors found so far, which another task reports."""
        self.least = self.scores[:, -1].copy()
        self.scores[:], self.found[:] = -np.inf, _NONE

    def _to_beat(self, rows: np.ndarray) -> np.ndarray:
        return np.maximum(self.scores[rows, -1], self.least[rows])

    def _bound(self, ball: Ball, rows: np.ndarray) -> np.ndarray:
        bound = self.queries[rows] @ ball.centre + self.lengths[rows] * ball.radius
        return bound + 1e-6 * (1 + np.abs(bound))  # more than the rounding error

    def _visit(self, ball: Ball, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        rows = rows[self._bound(ball, rows) >= self._to_beat(rows)]
        if not len(rows):
            return
        if ball.children:
            left, right = ball.children
            nearer = self._bound(left, rows) >= self._bound(right, rows)
            for part, order in ((rows[nearer], (left, right)), (rows[~nearer], (right, left))):
                for child in order:
                    self._visit(child, part, ids, vectors)
            return
        scores = self.queries[rows] @ vectors[ball.index].T
        there = ids[ball.index]
        scores[self.ids[rows][:, None] == there] = -np.inf
        better = scores.max(axis=1) >= self._to_beat(rows)
        rows, scores = rows[better], scores[better]
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(there, (len(rows), len(there)))])
        best = np.lexsort((found, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)

    def result(self, block: int) -> pa.RecordBatch:
        row, rank = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(row), block, np.int32)), pa.array(row.astype(np.int32)), pa.array(self.ids[row]),
             pa.array(self.found[row, rank]), pa.array(self.scores[row, rank].astype(np.int64))],
            ["block", "place", "query_id", "vec_id", "score"])


def _packed(vectors: DataFrame, rows: int, label: str) -> DataFrame:
    """One row for about ``rows`` vectors: their number, ids and components."""
    groups = max(1, -(-vectors.count() // rows))

    def pack(group: pa.Table) -> pa.Table:
        order = np.argsort(np.array(group.column("vec_id")), kind="stable")
        group = group.take(pa.array(order))
        values = group.column("vector").to_pylist()
        width = max(map(len, values))
        matrix = np.array([v + [0] * (width - len(v)) for v in values], "<f8")
        return pa.table({label: group.column("part")[:1].combine_chunks(),
                         f"{label}_ids": [np.array(group.column("vec_id"), "<i8").tobytes()],
                         f"{label}_vectors": [matrix.tobytes()]})

    return (vectors.withColumn("part", F.expr(f"CAST(pmod(xxhash64(vec_id), {groups}) AS int)"))
            .groupBy("part").applyInArrow(
                pack, f"{label} int, {label}_ids binary, {label}_vectors binary"))


def _matrices(ids: bytes, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(vectors, "<f8").reshape(len(numbers), -1)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest inner products of each query: ``(query_id, rank, vec_id, score)``.

    Both tables have ``vec_id`` (long) and ``vector``, an array of whole numbers;
    products must stay below 2**53 to be exact. Missing trailing components count
    as 0. Rows with the query's own id are left out; ties go to the smaller id.
    Rows without an id or a vector take no part. A repeated query gives repeated
    results.
    """
    usable = "vec_id IS NOT NULL AND size(vector) > 0"
    shards = _packed(vectors.where(usable), SHARD_ROWS, "shard")
    blocks = _packed(queries.where(usable), BLOCK_QUERIES, "block")
    last = shards.agg(F.max("shard")).first()[0] or 0
    spans = shards.withColumn("span", F.explode(F.expr(
        f"IF(shard = 0, sequence(0, {last // SPAN_SHARDS}), array(shard div {SPAN_SHARDS}))").cast("array<int>")))
    # Every block of queries meets every span of shards.
    pairs = (blocks.withColumn("all", F.lit(0)).join(spans.withColumn("all", F.lit(0)), "all").drop("all")
             .repartition("block", "span").sortWithinPartitions("block", "span", "shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                block, ids, values, shard, shard_ids, shard_values, span = (c[i].as_py() for c in batch.columns)
                if (block, span) != current:
                    if state:
                        yield state.result(current[0])
                    current, state = (block, span), Search(*_matrices(ids, values), k)
                numbers, there = _matrices(shard_ids, shard_values)
                width = max(there.shape[1], state.queries.shape[1])
                state.queries = np.pad(state.queries, ((0, 0), (0, width - state.queries.shape[1])))
                state.add_shard(numbers, np.pad(there, ((0, 0), (0, width - there.shape[1]))))
                if shard == 0 and span > 0:
                    state.keep_only_scores_to_beat()
        if state:
            yield state.result(current[0])

    best = Window.partitionBy("block", "place").orderBy(F.desc("score"), "vec_id")
    return (pairs.mapInArrow(search, "block int, place int, query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def whole_components(embeddings: DataFrame, scale: int = 64, *others: str) -> DataFrame:
    """``(vec_id, *others, vector)`` with components floor(scale * x), without NULL or non-finite ones."""
    return (embeddings.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(
                "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity'))")
            .select(F.col("vec_id").cast("long"), *others,
                    F.expr(f"transform(embedding, x -> floor({scale} * double(x)))").alias("vector")))
