"""Hard negatives for contrastive training, found exactly.

For each anchor the nearest vectors of its own label are positives. A positive's
hard negatives are the vectors of other labels that come closest to the anchor
without coming as close as the positive.

Anchors are clustered by direction. For a cluster whose members lie within an
angle t of its centre, no member's product with a candidate v can exceed its own
length times |v| cos(max(0, angle(centre, v) - t)). Candidates are sorted by this
bound once for a cluster. Each member walks the shared list from the top and
stops as soon as the bound proves that nothing further down can enter its result.

Anchors come in blocks and candidates in shards of bounded size. A task takes one
block through a bounded run of shards; the best finds of all runs are then merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeline.llm.storage import Workspace

SHARD_ROWS = 8_192
RUN_SHARDS = 16
BLOCK_ANCHORS = 4_096
CLUSTER_ANCHORS = 64
STEP = 512


def _packed(rows: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    """``rows`` as one row for about ``size`` of them, and the number of these.

    ``rows`` is a written table of whole numbers and a ``vector``.
    """
    parts = max(1, -(-rows.count() // size))
    numbers = [c for c in rows.columns if c != "vector"]

    def pack(group: pa.Table) -> pa.Table:
        values = group.column("vector").combine_chunks()
        widths = np.diff(values.offsets.to_numpy())
        matrix = np.zeros((len(group), widths.max()), "<i4")
        matrix[np.arange(matrix.shape[1]) < widths[:, None]] = values.flatten().to_numpy()
        data = np.array([group.column(c).to_numpy() for c in numbers], "<i8")
        return pa.table({name: group.column(name)[:1].combine_chunks(), f"{name}_rows": pa.array([len(group)]),
                         f"{name}_numbers": [data.tobytes()], f"{name}_vectors": [matrix.tobytes()]})

    part = F.expr(f"CAST(pmod(xxhash64({', '.join(numbers)}), {parts}) AS int)")
    packed = rows.withColumn(name, part).groupBy(name).applyInArrow(
        pack, f"{name} int, {name}_rows long, {name}_numbers binary, {name}_vectors binary")
    return packed, parts


def _unpacked(row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
    n = row[f"{name}_rows"]
    return (np.frombuffer(row[f"{name}_numbers"], "<i8").reshape(-1, n),
            np.frombuffer(row[f"{name}_vectors"], "<i4").reshape(n, -1).astype(float))


def _clusters(vectors: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of similar direction, ``CLUSTER_ANCHORS`` at most, by halving along the widest spread."""
    stack = [np.arange(len(vectors))]
    while stack:
        rows = stack.pop()
        if len(rows) <= CLUSTER_ANCHORS:
            yield rows
            continue
        own = vectors[rows]
        far = own[np.argmin(own @ own.sum(axis=0))]
        other = own[np.argmin(own @ far)]
        order = np.argsort(own @ (far - other), kind="stable")
        stack += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(lengths, lengths, 1)[:, None], lengths


class Best:
    """For each row the ``k`` highest scores so far within its limits, ties to smaller ids."""

    def __init__(self, rows: int, k: int, low: np.ndarray, high: np.ndarray):
        self.k, self.low, self.high = k, low, high
        self.scores = np.full((rows, k), -np.inf)
        self.ids = np.full((rows, k), np.iinfo(np.int64).max)

    def needed(self, rows: np.ndarray) -> np.ndarray:
        """The score below which nothing can enter a row's result any more."""
        return np.maximum(self.scores[rows, -1], self.low[rows])

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        fits = (scores >= self.needed(rows)[:, None]) & (scores <= self.high[rows][:, None])
        some = fits.any(axis=1)
        rows, scores = rows[some], np.where(fits[some], scores[some], -np.inf)
        scores = np.hstack([self.scores[rows], scores])
        ids = np.hstack([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((ids, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.ids[rows] = np.take_along_axis(ids, best, 1)


class Search:
    """The ``k`` best candidates so far of each anchor row, ties to smaller ids.

    An anchor row holds an anchor's id and label, an optional target, and the
    lowest and highest score that count. ``same_label`` says whether candidates
    share the anchor's label or have another one.
    """

    def __init__(self, numbers: np.ndarray, vectors: np.ndarray, k: int, same_label: bool):
        self.ids, self.labels, self.targets = numbers[0], numbers[1], numbers[2:4]
        self.low, self.high = numbers[4:].astype(float)
        self.vectors, self.k, self.same_label = vectors, k, same_label
        self.scores = np.full((len(self.ids), k), -np.inf)
        self.found = np.full((len(self.ids), k), np.iinfo(np.int64).max)
        unit, self.lengths = _directions(vectors)
        self.clusters = []
        for rows in _clusters(unit):
            centre = _directions(unit[rows].sum(axis=0)[None])[0][0]
            spread = np.arccos(np.clip(unit[rows] @ centre, -1, 1)).max()
            known = centre.any() and self.lengths[rows].all()  # else only lengths bound a product
            self.clusters.append((rows, centre, spread if known else np.pi))

    def _needed(self, rows: np.ndarray) -> np.ndarray:
        """The score below which nothing can enter a row's result any more."""
        return np.maximum(self.scores[rows, -1], self.low[rows])

    def add_shard(self, numbers: np.ndarray, vectors: np.ndarray) -> None:
        """Let the members of each cluster walk the shard in the order of the cluster's bound."""
        unit, lengths = _directions(vectors)
        for rows, centre, spread in self.clusters:
            apart = np.arccos(np.clip(unit @ centre, -1, 1))
            bound = lengths * np.cos(np.maximum(0, apart - spread - 1e-6))
            order = np.argsort(-bound, kind="stable")
            for at in range(0, len(order), STEP):
                reach = self.lengths[rows] * bound[order[at]]
                # More than the rounding error, as products are whole numbers.
                rows = rows[reach + 1e-6 * (1 + np.abs(reach)) >= self._needed(rows)]
                if not len(rows):
                    break
                part = order[at:at + STEP]
                self._add(rows, numbers[:, part], self.vectors[rows] @ vectors[part].T)

    def _add(self, rows: np.ndarray, numbers: np.ndarray, scores: np.ndarray) -> None:
        ids, labels = numbers
        fits = (self.labels[rows][:, None] == labels) == self.same_label
        fits &= (scores >= self._needed(rows)[:, None]) & (scores <= self.high[rows][:, None])
        fits &= self.ids[rows][:, None] != ids
        some = fits.any(axis=1)
        rows, scores = rows[some], np.where(fits[some], scores[some], -np.inf)
        scores = np.hstack([self.scores[rows], scores])
        found = np.hstack([self.found[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
        best = np.lexsort((found, -scores), axis=-1)[:, :self.k]
        self.scores[rows] = np.take_along_axis(scores, best, 1)
        self.found[rows] = np.take_along_axis(found, best, 1)

    def result(self) -> pa.RecordBatch:
        row, at = np.nonzero(np.isfinite(self.scores))
        return pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (self.ids[row], *self.targets[:, row], self.found[row, at],
                                   self.scores[row, at].astype(np.int64))],
            ["anchor_id", "target_id", "target_score", "vec_id", "score"])


def _best(anchors: DataFrame, shards: DataFrame, n_shards: int, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best candidates of each anchor row, as ``(anchor_id, target_id, target_score, vec_id, score, rank)``."""
    blocks, n_blocks = _packed(anchors, BLOCK_ANCHORS, "block")
    runs = -(-n_shards // RUN_SHARDS)
    # Every block of anchors meets every run of shards, as each anchor is compared with the whole table.
    left = blocks.withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    right = (shards.withColumn("run", F.expr(f"shard div {RUN_SHARDS}").cast("int"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
    work = (left.join(right, ["block", "run"]).repartition(n_blocks * runs, "block", "run")
            .sortWithinPartitions("block", "run", "shard"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if (row["block"], row["run"]) != current:
                    if state:
                        yield state.result()
                    current = row["block"], row["run"]
                    state = Search(*_unpacked(row, "block"), k, same_label)
                numbers, vectors = _unpacked(row, "shard")
                width = max(vectors.shape[1], state.vectors.shape[1])
                state.vectors = np.pad(state.vectors, ((0, 0), (0, width - state.vectors.shape[1])))
                state.add_shard(numbers, np.pad(vectors, ((0, 0), (0, width - vectors.shape[1]))))
        if state:
            yield state.result()

    found = work.mapInArrow(
        search, "anchor_id long, target_id long, target_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "target_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3,
                   lowest: int = 50, highest: int = 95) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Both tables have ``vec_id``, ``label`` (whole numbers) and ``vector``, an array
    of whole numbers below 2**31 whose products stay below 2**46. Scores are inner
    products with the anchor. Each anchor has its ``positives`` best vectors of
    equal label, and each of these the ``negatives`` best vectors of other labels
    that reach ``lowest`` to ``highest`` percent of its score; fewer where there
    are no more. Ties go to the smaller id. A positive with a score below 0 has
    none. Rows with a NULL or an empty vector take no part; missing trailing
    components count as 0. ``vec_id`` identifies a row: of repeated rows one counts.
    """
    spark = vectors.sparkSession
    usable = "vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0"
    columns = [F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<int>")]
    work = Workspace(spark, "hard-negatives")
    candidates = work.keep(vectors.where(usable).select(*columns).dropDuplicates(["vec_id"]), "candidates")
    packed, n_shards = _packed(candidates, SHARD_ROWS, "shard")
    shards = work.keep(packed, "shards")
    chosen = work.keep(anchors.where(usable).select(*columns).dropDuplicates(["vec_id"]), "anchors")
    no_limit = 1 << 62
    seekers = chosen.select("vec_id", "label", F.lit(0).cast("long").alias("target_id"),
                            F.lit(0).cast("long").alias("target_score"), F.lit(-no_limit).alias("low"),
                            F.lit(no_limit).alias("high"), "vector")
    near = _best(seekers, shards, n_shards, positives, True).select(
        F.col("anchor_id").alias("vec_id"), F.col("vec_id").alias("target_id"), F.col("score").alias("target_score"))
    limits = near.select("*", F.ceil(F.col("target_score") * lowest / 100).alias("low"),
                         F.floor(F.col("target_score") * highest / 100).alias("high"))
    targets = work.keep(chosen.join(limits, "vec_id").select(*seekers.columns), "targets")
    return _best(targets, shards, n_shards, negatives, False).select(
        "anchor_id", F.col("target_id").alias("positive_id"), F.col("rank").cast("int").alias("rank"),
        F.col("vec_id").alias("negative_id"), F.col("target_score").alias("positive_score"),
        F.col("score").alias("negative_score"))
