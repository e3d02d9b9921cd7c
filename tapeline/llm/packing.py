"""Packing token pieces into as few sequences as possible.

Only the number of pieces of each length matters for the plan, so the plan is
made from a histogram with at most one row per length, whatever the size of the
corpus. Exact complements come first: taking the longest length still open, the
gap that it leaves is filled by one piece, a pair or a triple whose lengths sum
to it exactly, as often as the counts allow. Sums of pairs are found in a hash
table, triples as one length plus a pair. What has no exact complement is packed
best fit: from the longest on, each piece goes where it leaves the least room.
Exact fills can use up short pieces that other gaps need. So the histogram is also
packed best fit throughout, and the plan with fewer sequences is taken.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.running import running_totals
from tapeline.llm.tokens import token_ids

CAPACITY = 2_048
#: Bytes of token ids that a task passes on at once.
BATCH_BYTES = 1 << 21


def piece_batches(pieces: Iterator[tuple[int | None, int, int, int, bytes]]) -> Iterator[pa.RecordBatch]:
    """Record batches of ``pieces`` with about ``BATCH_BYTES`` of ids each, so that a task holds few of them."""
    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (
                pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
            ["doc_id", "piece", "start", "length", "ids"])

    rows, size = [], 0
    for row in pieces:
        rows.append(row)
        size += len(row[-1])
        if size >= BATCH_BYTES:
            yield batch(rows)
            rows, size = [], 0
    yield batch(rows)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of whole documents in pieces: ``(doc_id, piece, start, length, ids)``.

    Each document ends with ``end_id``. Only documents longer than ``capacity``
    are cut. ``ids`` holds unsigned 32-bit integers, little-endian. An empty or
    NULL text has one piece with the end id alone. ``tokenizer`` is a file.
    """
    end = np.array([end_id], "<u4").tobytes()
    step = 4 * capacity

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple[int | None, int, int, int, bytes]]:
        for doc, ids in zip(batch.column(0), token_ids((t.as_py() for t in batch.column(1)), tokenizer)):
            ids += end
            for at in range(0, len(ids), step):
                piece = ids[at:at + step]
                yield doc.as_py(), at // step, at // 4, len(piece) // 4, piece

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from piece_batches(pieces(batch))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


def _exact_fill(gap: int, lengths: list[int], counts: dict[int, int],
                pairs: dict[int, tuple[int, int] | None]) -> tuple[int, ...] | None:
    """One, two or three available lengths that sum to ``gap``."""
    def available(fill: tuple[int, ...]) -> bool:
        return all(counts.get(x, 0) >= fill.count(x) for x in fill)

    def new_pair(total: int, *others: int) -> tuple[int, int] | None:
        return next(((b, total - b) for b in reversed(lengths)
                     if b < total and counts[b] and available((*others, b, total - b))), None)

    if available((gap,)):
        return (gap,)
    if pairs.get(gap) and available(pairs[gap]):
        return pairs[gap]
    for a in reversed(lengths):  # a pair that is used up is looked for anew
        if a < gap and available((a, gap - a)):
            pairs[gap] = (a, gap - a)
            return pairs[gap]
    for a in reversed(lengths):
        if a < gap and counts[a]:
            pair = pairs.get(gap - a)
            if pair and not available(pair):  # none is left for this sum if none is found
                pair = pairs[gap - a] = new_pair(gap - a)
            if pair and not available((a, *pair)):
                pair = new_pair(gap - a, a)
            if pair:
                return (a, *pair)
    return None


Plan = list[tuple[tuple[int, ...], int]]


def best_fit(counts: dict[int, int], capacity: int) -> Plan:
    """Best-fit decreasing for all pieces of a length, and all sequences with equal content, at once."""
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms: list[int] = []

    def put(room: int, pattern: tuple[int, ...], times: int) -> None:
        if times:
            if not open_.get(room):
                open_[room] = []
                bisect.insort(rooms, room)
            open_[room].append((pattern, times))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect.bisect_left(rooms, length)
            if at == len(rooms):
                room, pattern, times = capacity, (), left  # as many new sequences as could be needed
            else:
                room = rooms[at]
                pattern, times = open_[room].pop()
                if not open_[room]:
                    del rooms[at]
            each = room // length  # once chosen, a sequence stays the best fit until it is full
            full, rest = min(times, left // each), 0
            put(room - each * length, pattern + (length,) * each, full)
            left -= full * each
            if full < times and left:
                rest, left = left, 0
                put(room - rest * length, pattern + (length,) * rest, 1)
            if pattern:
                put(room, pattern, times - full - bool(rest))
    return [group for room in rooms for group in open_[room]]


def exact_fills(histogram: dict[int, int], capacity: int) -> Plan:
    """Fill gaps exactly as long as lengths allow, then pack the rest best fit."""
    counts = {length: n for length, n in histogram.items() if n}
    lengths = sorted(counts)
    pairs: dict[int, tuple[int, int] | None] = {}
    for i, a in enumerate(lengths):
        for b in lengths[i:]:
            if a + b <= capacity:
                pairs.setdefault(a + b, (a, b))
    plan, rest = [], {}

    def use(pattern: tuple[int, ...]) -> int:
        times = min(counts[x] // pattern.count(x) for x in pattern)
        for x in pattern:
            counts[x] -= times
        return times

    for longest in reversed(lengths):
        while counts[longest]:
            if longest == capacity:
                plan.append(((longest,), use((longest,))))
                continue
            counts[longest] -= 1
            fill = _exact_fill(capacity - longest, lengths, counts, pairs)
            counts[longest] += 1
            if fill is None:
                rest[longest] = counts[longest]
                counts[longest] = 0
            else:
                plan.append(((longest, *fill), use((longest, *fill))))
    return plan + best_fit(rest, capacity)


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> Plan:
    """Patterns of lengths, each with the number of sequences that use it; never more than best fit needs."""
    plans = exact_fills(histogram, capacity), best_fit(histogram, capacity)
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, filling sequences without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` from 1 to ``capacity`` and
    is read several times, so it should be a written table. A piece is numbered
    among those of its length, and its number finds its place in the plan.
    """
    histogram = dict(pieces.groupBy("length").count().collect())  # at most ``capacity`` rows
    slots: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for pattern, times in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern:
            first = used.get(length, 0)
            slots.setdefault(length, []).append((first, sequence, offset, times))
            used[length] = first + times
            offset += length
        sequence += times
    tables = {length: np.array(rows, np.int64) for length, rows in slots.items()}

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        out = np.empty((len(length), 2), np.int64)
        for value, rows in length.groupby(length).indices.items():
            table, n = tables[value], number.to_numpy()[rows]
            row = table[np.searchsorted(table[:, 0], n, "right") - 1]
            out[rows, 0], out[rows, 1] = row[:, 1] + n - row[:, 0], row[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    numbered = running_totals(pieces.withColumn("_one", F.lit(1)), "length", "_one",
                              ["doc_id", "piece"], "_number")
    return (numbered.withColumn("_place", place("length", "_number"))
            .select(*pieces.columns, "_place.*"))
