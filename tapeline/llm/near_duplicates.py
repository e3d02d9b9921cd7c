"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75. The job runs in four steps, none of which brings a
group of copies into one task or lists its pairs:

1. Each document gets a signature. Every random permutation of the shingle
   hashes gives two values, its minimum and its maximum, so 120 permutations
   fill 40 bands of six values. Documents with equal sets become one class.
2. Classes that share a band with the same six values meet in a bucket. Each
   is compared, by signature only, with one member of the bucket. Similar ones
   form families: connected components over these candidate links.
3. The texts of a family meet in blocks of bounded size, where links are decided
   exactly. One member stands in all blocks of its family. Members that it does
   not connect are then compared with all others, two bounded chunks at a time,
   so that no link is lost.
4. Connected components over the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tapeline.llm.components import connected_components
from tapeline.llm.storage import Workspace

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_VALUES = 40, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
#: Estimated similarity from which two members of a bucket belong to a family.
FAMILY_SIMILARITY = 0.5
#: Shingles that meet in one block, about 16 MB of hashes.
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(20_240_301)
_MULTIPLIERS = _random.integers(1, 1 << 63, PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
_MIX = _random.integers(1, 1 << 63, max(SHINGLE_WORDS, BAND_VALUES), np.uint64) * np.uint64(2) + np.uint64(1)


def _scramble(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ h >> np.uint64(33)


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the five-word shingles of a UTF-8 text.

    A to Z count as lower case; words are separated by ASCII white space. A text
    with one to four words has one shingle, all of them. A text without words,
    or NULL, has none.
    """
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), len(words))], np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(h) - SHINGLE_WORDS + 1
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS):
        total += h[i:i + n] * _MIX[i]
    return np.unique(_scramble(total))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum and maximum of the set under each permutation, interleaved."""
    least = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    most = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = _MULTIPLIERS[:, None] * shingles[None, start:start + 4096]
        np.minimum(least, values.min(axis=1), out=least)
        np.maximum(most, values.max(axis=1), out=most)
    return np.stack([least, most], axis=1).ravel()


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a signature."""
    bands = (values.reshape(BANDS, BAND_VALUES) * _MIX[:BAND_VALUES]).sum(axis=1, dtype=np.uint64)
    return _scramble(bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, sketches, bands = [], [], [], []
        for text in batch.column(1):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if len(shingles):
                values = signature(shingles)
                sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                sketches.append((values >> np.uint64(24)).astype(np.uint8).tobytes())
                bands.append(band_keys(values).view(np.int64))
            else:
                sets.append(None), sketches.append(None), bands.append(None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_key", "sketch", "bands"])


@F.pandas_udf(DoubleType())
def sketch_similarity(a: pd.Series, b: pd.Series) -> pd.Series:
    """The share of equal signature values, an unbiased estimate of the Jaccard similarity."""
    if not len(a):
        return pd.Series([], dtype="float64")
    x, y = (np.frombuffer(b"".join(s), np.uint8).reshape(len(s), -1) for s in (a, b))
    return pd.Series((x == y).mean(axis=1))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The whole numbers of several ranges, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def link_members(ids: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Exact links that connect each component among ``sets``: one per member and its root.

    Similar sets share at least one of their rarest shingles, those in the first
    quarter by frequency. An index of these gives the members to compare, so
    different documents with a common template are not compared. Members that
    have been reached leave the index once they make up most of what it returns.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(len(sets)), sizes)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    by_rarity = np.empty(len(counts), np.int64)
    by_rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    codes = by_rarity[codes]
    codes = codes[np.lexsort((codes, owners))]

    rare = sizes - -(-SIMILAR_PERCENT * sizes // 100) + 1
    places = _ranges(starts, rare)
    places = places[np.argsort(codes[places], kind="stable")]
    keys, holders = codes[places], owners[places]
    present = np.zeros(len(counts), bool)
    waiting, left, stale, links = np.ones(len(sets), bool), len(sets), 0, []
    for root in np.argsort(ids, kind="stable"):
        if not waiting[root]:
            continue
        waiting[root], left = False, left - 1
        reached = [root]
        while reached and left:
            member = reached.pop()
            own = codes[starts[member]:starts[member] + sizes[member]]
            first = np.searchsorted(keys, own[:rare[member]], "left")
            found = holders[_ranges(first, np.searchsorted(keys, own[:rare[member]], "right") - first)]
            near = found[waiting[found]]
            stale += len(found) - len(near)
            near = np.unique(near)
            if len(near):
                present[own] = True
                shared = np.add.reduceat(present[codes[_ranges(starts[near], sizes[near])]],
                                         np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
                present[own] = False
                near = near[100 * shared >= SIMILAR_PERCENT * (sizes[member] + sizes[near] - shared)]
                links += [(int(ids[i]), int(ids[root])) for i in near]
                reached += list(near)
                waiting[near], left = False, left - len(near)
            if stale > len(keys):
                keys, holders, stale = keys[waiting[holders]], holders[waiting[holders]], 0
    return links


def _link_block(block: pa.Table) -> pa.Table:
    sets = [shingle_set(t.as_py()) for t in block.column("text")]
    links = link_members(np.array(block.column("id")), sets)
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()),
                     "b": pa.array([y for _, y in links], pa.int64())})


def _confirmed(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact links among the members ``(id, family, block)`` of each block."""
    return (members.join(texts, "id").groupBy("family", "block")
            .applyInArrow(_link_block, "a long, b long"))


def _pairs_of_chunks(members: DataFrame, block_shingles: int) -> DataFrame:
    """``(id, family, block)``: blocks in which each member apart meets all others of its family.

    Members apart and the others are cut into chunks of about ``block_shingles``,
    those apart first. A block holds two chunks, at least one of them apart.
    """
    def chunks(which: str):
        return F.ceil(F.expr(f"coalesce(sum(n_shingles) FILTER (WHERE {which}), 0)") / block_shingles)

    counts = members.groupBy("family").agg(chunks("apart").alias("n_apart"), chunks("NOT apart").alias("n_other"))
    return (members.join(counts.where("n_apart > 0"), "family")
            .withColumn("chunk", F.expr("IF(apart, pmod(xxhash64(id), n_apart), "
                                        "n_apart + pmod(xxhash64(id), n_other))"))
            .withColumn("other", F.expr("explode(sequence(0L, IF(apart, n_apart + n_other, n_apart) - 1))"))
            .selectExpr("id", "family", "least(chunk, other) * (n_apart + n_other) + greatest(chunk, other) AS block"))


def duplicate_groups(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``docs`` has ``doc_id`` (long) and ``text``. ``component_id`` is the smallest
    ``doc_id`` that confirmed links reach from the document; ``kept`` marks that
    document. Documents without words link with nothing. A row with a NULL
    ``doc_id`` has a NULL component and is kept. Repeated rows stay repeated.
    """
    spark = docs.sparkSession
    work = Workspace(spark, "near-duplicates")
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    signed = work.keep(docs.mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_key binary, sketch binary, bands array<long>"),
        "signatures")

    # A class is a distinct shingle set; its smallest document stands for it.
    named = signed.where("doc_id IS NOT NULL AND set_key IS NOT NULL")
    classes = work.keep(
        named.groupBy("set_key").agg(F.min("doc_id").alias("id")), "classes")
    standing = (named.join(classes.withColumnRenamed("set_key", "k"),
                           F.expr("set_key = k AND doc_id = id"), "left_semi")
                .dropDuplicates(["doc_id", "set_key"]))

    # Each bucket has a centre, chosen at random but alike in every run.
    in_buckets = standing.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    centres = (in_buckets.groupBy("bucket")
               .agg(F.min(F.struct(F.xxhash64("bucket", "id").alias("h"), "id"))["id"].alias("centre"),
                    F.count("*").alias("n"))
               .where("n > 1").drop("n"))
    pairs = (in_buckets.join(centres, "bucket").where("id <> centre")
             .selectExpr("least(id, centre) a", "greatest(id, centre) b").distinct())
    sketches = standing.select("doc_id", "sketch")
    candidates = (pairs.join(sketches.toDF("a", "sketch_a"), "a").join(sketches.toDF("b", "sketch_b"), "b")
                  .where(sketch_similarity("sketch_a", "sketch_b") >= FAMILY_SIMILARITY)
                  .select("a", "b"))
    families = connected_components(candidates, work, "families").withColumnRenamed("root", "family")

    # Blocks of a family; its first member is in all of them.
    sizes = standing.select(F.col("doc_id").alias("id"), "n_shingles")
    blocks = (families.join(sizes, "id").groupBy("family")
              .agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks")))
    members = work.keep(families.join(blocks, "family"), "members")
    texts = (docs.withColumnRenamed("doc_id", "id")
             .join(members.select("id"), "id", "left_semi").dropDuplicates(["id"]))
    own_block = F.expr("IF(id = family, sequence(0, blocks - 1), "
                       "array(CAST(pmod(xxhash64(id), blocks) AS int)))")
    links = work.keep(_confirmed(
        members.select("id", "family", F.explode(own_block).alias("block")), texts), "links")

    # In families of several blocks, members apart from the first one meet all others.
    large = members.where("blocks > 1")
    if not large.isEmpty():
        reached = connected_components(links, work, "first")
        standings = (large.join(reached, "id", "left").join(sizes, "id")
                     .selectExpr("id", "family", "n_shingles", "coalesce(root, id) <> family AS apart"))
        links = work.keep(links.union(_confirmed(_pairs_of_chunks(standings, block_shingles), texts)), "all_links")

    joined = connected_components(links, work, "components")
    roots = (classes.join(joined, "id", "left")
             .select("set_key", F.coalesce("root", "id").alias("component_id")))
    result = (signed.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left")
              .withColumn("component_id", F.expr(
                  "IF(doc_id IS NULL, NULL, coalesce(component_id, doc_id))"))
              .withColumn("kept", F.expr("coalesce(doc_id = component_id, true)"))
              .select("doc_id", "n_shingles", "component_id", "kept"))
    return result


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates; all columns stay.

    Repeated rows of the document that stays count as copies too: one remains.
    """
    kept = duplicate_groups(docs).where("kept").select(F.col("doc_id").alias("_kept_id")).distinct()
    return (docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept_id"]), "left_semi")
            .dropDuplicates(["doc_id", "text"]))
