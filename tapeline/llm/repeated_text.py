"""Removal of long strings that occur more than once, by suffix arrays.

Two places that share a string of 200 bytes must be compared wherever they are.
So text is dealt to shards by content: every 200-byte string belongs to its
anchor, the smallest hash among its 32-byte substrings. Equal strings have equal
anchors. Neighbouring strings mostly share theirs, so a document falls into
segments of about 85 starting places each.

1. An anchor that occurs once has no repeats. Where all segments of an anchor are
   equal, they are repeated as a whole. Hashes settle both cases.
2. The different segments of the other anchors go to shards of bounded size. A
   shard builds a suffix array by Larsson-Sadakane refinement: places are ranked
   by their first bytes, and the ranks of places further on double the length
   that counts, only for places that are still tied. Kasai's rule gives the common
   prefixes of neighbours: where both neighbours move on by one byte, they share
   one byte less.
3. An anchor with very many different segments is spread over several shards.
   Their sorted strings are merged by binary search: what one shard holds once may
   occur in another.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeline.llm.storage import Workspace

LENGTH = 200
#: Length of the substrings that anchors are chosen from; a multiple of 8.
GRAM = 32
#: Starting places worked on at once, and in a segment.
BLOCK, MOST_STARTS = 1 << 20, 1 << 10
#: Segments in a shard, and different segments of one anchor in a shard.
SHARD_SEGMENTS, ANCHOR_SEGMENTS = 4_000, 1_000
#: Merges of an anchor's strings, for each shard that it is spread over.
MERGES_PER_PART = 4
_FIRST_BYTES = 5
#: A string that other shards may hold: whether it is still to be found twice, and where it starts.
_STRING = np.dtype([("hash", "<i8"), ("open", "?"), ("id", "<i8"), ("content", "<i8"), ("first", "<i8")])


def _words(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as a number, zeros following the end."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded, (len(data), 8), (1, 1)).copy().view("<u8").ravel()


def _hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` bytes from each place on."""
    mixed = words * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    n = len(words) - length + 1
    out = np.zeros(n, np.uint64)
    for at in range(0, length, 8):
        out ^= out >> np.uint64(31)
        out *= np.uint64(0x94D049BB133111EB)
        out += mixed[at:at + n]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return out ^ (out >> np.uint64(32))


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` successive values."""
    rows = np.pad(values, (0, -len(values) % width), constant_values=np.iinfo(values.dtype).max).reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    after = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:len(values) - width + 1], upto[width - 1:len(values)])


@lru_cache(1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    base = 0xF1357AEA2E62A9C5
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, b, np.uint64)]))
                 for b in (base, pow(base, -1, 1 << 64)))


def _segments(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of starting places with one anchor: ``(first, starts, anchor, whole, weight)``.

    ``data`` holds texts one after the other, ``ends`` where each of them ends.
    ``whole`` is a hash of all bytes of a segment. ``weight`` is 2 where a string
    may occur twice within the segment, else 1.
    """
    grams = _hashes(_words(data), GRAM)
    width = length - GRAM + 1
    anchors = _window_minimum(grams, width)
    n = len(anchors)
    ends = ends[(ends > 0) & (ends < n + length)]
    beyond = np.zeros(n + 1, np.int64)  # ends of texts within the string that starts here
    np.add.at(beyond, np.clip(ends - length + 1, 0, n), 1)
    np.add.at(beyond, np.minimum(ends, n), -1)
    inside = np.cumsum(beyond[:n]) == 0
    new = np.ones(n, bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(new)
    starts = np.diff(first, append=n)
    pieces = -(-starts // MOST_STARTS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = np.repeat(first, pieces) + nth * MOST_STARTS
    starts = np.minimum(np.repeat(starts, pieces) - nth * MOST_STARTS, MOST_STARTS)

    # The hash of a segment: its substrings' hashes as digits of a number, modulo 2**64.
    power, inverse = _powers(BLOCK + LENGTH if len(grams) <= BLOCK + LENGTH else len(grams))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(grams * power[:len(grams)])])
    whole = (total[first + starts + width - 1] - total[first]) * inverse[first]

    # A string repeated within a segment has its anchor at two places there.
    opens, closes = grams[:n] == anchors, grams[width - 1:] == anchors
    counted = np.add.reduceat(np.stack([opens, closes]).astype(np.int64), first, axis=1)
    # Only one place: it enters with the first window and leaves with the last one.
    once = (counted == 1).all(axis=0) & (starts == width) & opens[first + starts - 1] & closes[first]
    weight = np.where((counted.sum(axis=0) <= 1) | once, 1, 2)
    keep = inside[first]
    return tuple(c[keep] for c in (first, starts, anchors[first].view(np.int64), whole.view(np.int64), weight))


def _binary(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column one after the other, and where each value starts and ends."""
    large = column.cast(pa.large_binary())
    offsets = np.frombuffer(large.buffers()[1], np.int64)[large.offset:large.offset + len(large) + 1]
    data = np.frombuffer(large.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def _all_segments(rows: DataFrame, length: int) -> DataFrame:
    """The segments of all texts: ``(id, content, first, starts, anchor, whole, weight)``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _binary(batch.column(2))
            for at in range(0, max(0, len(data) - length + 1), BLOCK):
                first, starts, *rest = _segments(data[at:at + BLOCK + length - 1], offsets[1:] - at, length)
                text = np.searchsorted(offsets, first + at, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
                     pa.array(first + at - offsets[text]), pa.array(starts), *map(pa.array, rest)],
                    ["id", "content", "first", "starts", "anchor", "whole", "weight"])

    return rows.select("id", "content", "text").mapInArrow(
        cut, "id long, content long, first long, starts long, anchor long, whole long, weight long")


def _order(keys: np.ndarray, bits: int) -> np.ndarray:
    """The stable order of ``keys``, which are below ``2**bits``."""
    room = len(keys).bit_length()
    if bits + room > 64:
        return np.argsort(keys, kind="stable")
    # Sorting numbers that carry their place is several times faster.
    places = np.arange(len(keys), dtype=np.uint64)
    return (np.sort(keys << np.uint64(room) | places) & np.uint64((1 << room) - 1)).astype(np.int64)


def suffix_ranks(data: np.ndarray, depth: int) -> np.ndarray:
    """The rank of each place by its next ``depth`` bytes; equal strings have equal ranks.

    Larsson-Sadakane refinement: a rank is the number of places in smaller groups.
    Strings that reach beyond the end are ordered as if zeros followed.
    """
    rank = np.zeros(len(data), np.int64)
    places, tied = np.arange(len(data)), rank
    key, known, bits = _words(data).byteswap() >> np.uint64(64 - 8 * _FIRST_BYTES), _FIRST_BYTES, 8 * _FIRST_BYTES
    room = len(data).bit_length()
    while len(places):
        order = _order(key, bits)
        key, tied = key[order], tied[order]
        at = np.arange(len(order))
        new = np.concatenate([[True], key[1:] != key[:-1]])
        group = np.concatenate([[True], tied[1:] != tied[:-1]])
        rank[places[order]] = tied + np.maximum.accumulate(at * new) - np.maximum.accumulate(at * group)
        if known >= depth:
            break
        open_ = np.ones(len(order), bool)
        open_[order[new & np.append(new[1:], True)]] = False  # these have a rank of their own
        places = places[open_]
        step = min(known, depth - known)
        tied = rank[places]
        key = (tied << room | rank[np.minimum(places + step, len(data) - 1)]).view(np.uint64)
        known, bits = known + step, 2 * room
    return rank


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """For each place of the suffix array ``order``, the bytes shared with the one before it, up to ``most``.

    Kasai's rule: if place i and its neighbour j share l bytes, i + 1 and j + 1
    share l - 1. Bytes are compared only where the next place has another neighbour.
    """
    neighbour = np.full(len(data) + 1, -2)
    neighbour[order[1:]] = order[:-1]
    place = np.sort(order)
    before = neighbour[place]
    follows = np.zeros(len(place), bool)
    follows[1:] = (place[1:] == place[:-1] + 1) & (before[1:] == before[:-1] + 1) & (before[:-1] >= 0)
    heads = np.flatnonzero(~follows)
    words = np.concatenate([_words(data), np.zeros(most + 8, np.uint64)])
    shared = np.zeros(len(place), np.int64)
    active = heads[before[heads] >= 0]
    for at in range(0, most, 8):
        differ = words[place[active] + at] ^ words[before[active] + at]
        low = differ & (~differ + np.uint64(1))
        shared[active] += np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
        active = active[differ == 0]
        if not len(active):
            break
    head = np.maximum.accumulate(np.where(follows, 0, np.arange(len(place))))
    shared = np.maximum(shared[head] - (place - place[head]), 0)
    out = np.zeros(len(data) + 1, np.int64)
    out[place] = shared
    return out[order]


def _search_shard(shard: pa.Table, length: int) -> pa.Table:
    """Repeated strings of one shard, and the strings that other shards may hold as well."""
    data, offsets = _binary(shard.column("bytes").combine_chunks())
    starts = shard.column("starts").to_numpy()
    segment = np.repeat(np.arange(len(starts)), starts)
    places = np.arange(len(segment)) + np.repeat(offsets[:-1] - np.cumsum(starts) + starts, starts)
    rank = suffix_ranks(data, length)
    by_rank = _order(rank[places].view(np.uint64), len(data).bit_length())
    order = places[by_rank]
    equal = common_prefixes(data, order, length + MOST_STARTS) >= length
    repeated = np.zeros(len(order), bool)
    repeated[by_rank] = equal | np.append(equal[1:], False)

    copies = shard.column("copies").to_numpy()
    first = shard.column("first").to_numpy()
    inner = places - offsets[segment]
    marked = np.flatnonzero(repeated & (copies[segment] == 1))
    run = np.ones(len(marked), bool)
    run[1:] = (marked[1:] != marked[:-1] + 1) | (segment[marked[1:]] != segment[marked[:-1]])
    heads = np.flatnonzero(run)
    at, runs = marked[heads], np.diff(heads, append=len(marked))

    runs = {"id": shard.column("id").take(pa.array(segment[at])), "content": shard.column("content").take(
        pa.array(segment[at])), "first": first[segment[at]] + inner[at], "starts": runs}

    # One of each string whose anchor has segments in other shards, in a sorted list for each merge.
    parts = shard.column("parts").to_numpy()
    distinct = by_rank[~equal]
    distinct = distinct[parts[segment[distinct]] > 1]
    strings = np.zeros(len(distinct), _STRING)
    of = segment[distinct]
    if len(distinct):
        strings["hash"] = _hashes(_words(data), length).view(np.int64)[places[distinct]]
    strings["open"] = ~repeated[distinct] & (copies[of] == 1)
    strings["id"], strings["content"] = (shard.column(c).to_numpy()[of] for c in ("id", "content"))
    strings["first"] = first[of] + inner[distinct]
    anchor, part = shard.column("anchor").to_numpy()[of], strings["hash"] % (MERGES_PER_PART * parts[of])
    order = np.lexsort((strings["hash"], part, anchor))
    strings, anchor, part = strings[order], anchor[order], part[order]
    new = np.flatnonzero(np.diff(anchor, prepend=anchor[:1] - 1).astype(bool) | np.diff(part, prepend=-1).astype(bool))
    lists = {"anchor": anchor[new], "part": part[new],
             "strings": pa.array([a.tobytes() for a in np.split(strings, new[1:])] if len(new) else [], pa.binary())}
    schema = pa.schema([(c, pa.int64()) for c in (*runs, "anchor", "part")] + [("strings", pa.binary())])

    def table(columns: dict, rows: int) -> pa.Table:
        return pa.table([columns.get(f.name, pa.nulls(rows, f.type)) for f in schema], schema=schema)

    return pa.concat_tables([table(runs, len(at)), table(lists, len(new))]).combine_chunks()


def _merge_shards(lists: pa.Table) -> pa.Table:
    """The places whose string another shard holds as well, by binary search in the merged lists."""
    strings = np.concatenate([np.frombuffer(s.as_py(), _STRING) for s in lists.column("strings")])
    known = np.sort(strings["hash"])
    copies = np.searchsorted(known, strings["hash"], "right") - np.searchsorted(known, strings["hash"])
    shared = strings[(copies > 1) & strings["open"]]
    return pa.table({"id": shared["id"], "content": shared["content"], "first": shared["first"],
                     "starts": np.ones(len(shared), np.int64)})


_RUNS = "id long, content long, first long, starts long"


def repeated_runs(rows: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where strings begin that occur more than once: ``(id, content, first, starts)``.

    ``rows`` has ``id``, ``content`` (a hash of the text) and ``text``. ``starts``
    places from byte ``first`` on begin a string of ``length`` bytes that also
    begins elsewhere. Runs may touch and repeat.
    """
    work = Workspace(rows.sparkSession, "repeated-text")
    segments = work.keep(_all_segments(rows, length), "segments")
    anchors = (segments.groupBy("anchor").agg(F.sum("weight").alias("weight"), F.count("*").alias("n"),
                                              (F.min("whole") != F.max("whole")).alias("differ"))
               .where("weight > 1").select("anchor", (F.col("differ") | (F.col("n") == 1)).alias("compare")))
    # Written tables on both sides let Spark split a join where one anchor has very many rows.
    shared = work.keep(segments.join(work.keep(anchors, "anchors"), "anchor"), "shared")
    work.drop("segments")
    different = (shared.where("compare").groupBy("anchor", "whole")
                 .agg(F.count("*").alias("copies"), F.min(F.struct("id", "content", "first", "starts")).alias("place")))
    different = work.keep(different.select("anchor", "whole", "copies", "place.*"), "different")
    equal = shared.where("NOT compare").select("id", "content", "first", "starts").unionByName(
        shared.where("compare").join(different.where("copies > 1").select("anchor", "whole"), ["anchor", "whole"])
        .select("id", "content", "first", "starts"))

    parts = different.groupBy("anchor").agg(F.ceil(F.count("*") / ANCHOR_SEGMENTS).alias("parts"))
    shards = max(1, -(-different.count() // SHARD_SEGMENTS))
    placed = different.join(parts, "anchor").withColumn(
        "shard", F.expr(f"pmod(xxhash64(anchor, pmod(whole, parts)), {shards})"))
    columns = ["shard", "anchor", "parts", "copies", "first", "starts"]
    by_text = placed.groupBy("id", "content").agg(F.collect_list(F.struct(*columns)).alias("segments"))
    bytes_of = f"substring(text, CAST(s.first + 1 AS int), CAST(s.starts + {length - 1} AS int))"
    texts = (rows.select("id", "content", F.col("text").cast("binary").alias("text"))
             .join(by_text, ["id", "content"])
             .select("id", "content", F.expr(
                 f"inline(transform(segments, s -> struct({', '.join(f's.{c}' for c in columns)}, {bytes_of} AS bytes)))")))
    found = work.keep(texts.groupBy("shard").applyInArrow(
        lambda shard: _search_shard(shard, length),
        _RUNS + ", anchor long, part long, strings binary"), "found")
    merged = found.where("strings IS NOT NULL").groupBy("anchor", "part").applyInArrow(_merge_shards, _RUNS)
    within = found.where("strings IS NULL").select("id", "content", "first", "starts")
    return equal.unionByName(within).unionByName(merged)


def _without(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
    rows = []
    for data, starts, ends in zip(text, first, last):
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        new = np.concatenate([[True], starts[1:] > ends[:-1]])
        starts, ends = starts[new], ends[np.append(new[1:], True)]
        gaps = zip([0, *ends.tolist()], [*starts.tolist(), len(data)])
        rows.append((b"".join(data[a:b] for a, b in gaps),
                     [{"start": a, "end": b} for a, b in zip(starts.tolist(), ends.tolist())]))
    return pd.DataFrame(rows, columns=["kept", "removed"])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without their repeated passages: ``(row, kept, removed)``.

    ``docs`` has ``doc_id`` and ``text``; ``row`` is a struct of all its columns,
    whatever their names. Every byte of a string of ``length`` bytes (32 or more)
    that also starts anywhere else, in another document or the same one, is taken
    out. Strings are judged as they stand in the input, and none crosses the end of
    a document. ``removed`` lists the gaps as byte positions, ends exclusive; ``kept``
    holds the other bytes, which may end within a character. A NULL text counts as
    empty. Of a repeated row nothing is left if it is long enough.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"),
                       F.xxhash64("doc_id", "text").alias("content"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_runs(rows.drop("row"), length).groupBy("id", "content").agg(
        F.collect_list("first").alias("first"), F.collect_list(F.col("first") + F.col("starts") + length - 1).alias("last"))
    without = F.pandas_udf(_without, "kept binary, removed array<struct<start: long, end: long>>")
    text = F.col("text").cast("binary")
    joined = rows.join(runs, ["id", "content"], "left")
    cut = joined.where("first IS NOT NULL").select("row", without(text, "first", "last").alias("cut")).select("row", "cut.*")
    whole = joined.where("first IS NULL").select("row", text.alias("kept"), F.expr(
        "CAST(array() AS array<struct<start: bigint, end: bigint>>)").alias("removed"))
    return cut.unionByName(whole)
