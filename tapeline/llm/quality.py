"""Quality rules: plain text measures and a likelihood ratio against a trusted corpus.

A document's character n-grams are hashed into a fixed number of buckets. Two
multinomials over the buckets are estimated, one from trusted documents and one
from the whole corpus. The score of a document is the mean log ratio of the two
over its n-grams. Text that looks like the trusted part scores about 0 or more;
symbol noise, shouting and tables are common in the raw corpus but rare in the
trusted part and score far below. Each document is judged by a fixed threshold.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
MIN_SCORE = -0.4
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, "
            "n_repeat_words long, score double, base_failed boolean, kept boolean")


def ngram_buckets(text: bytes) -> np.ndarray:
    """The hash bucket of every 4-byte window of ``text``."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    if len(b) < 4:
        return np.empty(0, np.uint32)
    grams = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
    return grams * np.uint32(2654435761) >> np.uint32(16)


def bucket_weights(docs: DataFrame, trusted: DataFrame, sample: int = 20_000) -> np.ndarray:
    """The log ratio of trusted to raw probability for every n-gram bucket.

    ``docs`` has ``doc_id`` and ``text``; every row counts as raw corpus.
    ``trusted`` has the ``doc_id`` of trusted documents; at most ``sample`` of
    them, those with the lowest hashes, form the trusted corpus. Without trusted
    text all weights are 0, so that no document is rejected by its score.
    """
    ids = np.sort(np.array([r[0] for r in (
        trusted.where("doc_id IS NOT NULL").select("doc_id").distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect())], np.int64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
        for batch in batches:
            known = np.isin(np.array(batch.column(0).fill_null(-1)), ids)
            for text, is_trusted in zip(batch.column(1), known):
                found = np.bincount(ngram_buckets(text.as_py() or b""), minlength=BUCKETS)
                raw += found
                if is_trusted:
                    good += found
        seen = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen.astype(np.int32)), pa.array(raw[seen]), pa.array(good[seen])],
            ["bucket", "raw", "good"])

    rows = (docs.select("doc_id", F.col("text").cast("binary"))
            .mapInArrow(count, "bucket int, raw long, good long")
            .groupBy("bucket").agg(F.sum("raw"), F.sum("good")).collect())
    raw, good = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, r, g in rows:
        raw[bucket] += r
        good[bucket] += g
    if good.sum() == BUCKETS:
        return np.zeros(BUCKETS, np.float32)
    return (np.log(good / good.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a 3-word window that occurs more than once."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered = end = 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: bytes | None, weights: np.ndarray, min_score: float = MIN_SCORE) -> tuple:
    """The values of ``MEASURES`` for one text in UTF-8; NULL counts as empty."""
    text = text or b""
    words = text.split()  # on the ASCII white space characters
    lines = [line for line in text.split(b"\n") if line.strip()]
    grams = ngram_buckets(text)
    score = float(weights[grams].mean(dtype=np.float64)) if len(grams) else 0.0
    repeats = repeated_words(words)
    failed = len(words) < 50 or 100 * repeats > 50 * len(words)
    return (len(words), len(b"".join(words).decode("utf-8", "replace")),
            sum(text.count(s) for s in SYMBOLS), len(lines) - len(set(lines)), repeats,
            score, failed, not failed and score >= min_score)


def quality_measures(text: Column, weights: np.ndarray, min_score: float = MIN_SCORE) -> Column:
    """A struct of ``MEASURES`` for each whole text.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated 3-word windows. ``kept``: not failed, and ``score`` is at least
    ``min_score``. NULL and empty texts have no words and fail.
    """
    @F.pandas_udf(MEASURES)
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t, weights, min_score) for t in texts],
                            columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measures(text.cast("binary"))


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """``docs`` without the documents that the quality rules reject; all columns stay."""
    weights = bucket_weights(docs, trusted)
    return docs.where(quality_measures(docs["text"], weights)["kept"])
