"""Toxicity of documents, also where words are disguised.

Disguised words are restored first: a noisy channel may have replaced letters by
look-alike digits and signs, spread a word by spaces or marks, or repeated
letters. Each such word becomes a lattice of the letters it may stand for, and
the Viterbi path under a character model of the whole corpus is the word meant.

Then words, and beginnings that several words share, are looked up in a decision
list learned from labelled documents. The first entry is the word that tells
toxic documents best; each further entry is the best for the documents that no
earlier one covers. Words found in toxic documents only follow. A document scores
as the best entry that it has. Only words are considered that stand in more toxic
documents than chance explains, whatever the number of labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeline.llm.storage import Workspace

#: Letters that a sign may stand for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
SIZE = 27  # 0 is the edge of a word, then a to z
_SIGN = r"[a-z0134578 9@$!|+]".replace(" ", "")
#: Words with signs between letters, letters three times in a row, and single letters spread out.
DISGUISED = re.compile(
    rf"(?<![^\W_])(?:{_SIGN}[ .*_-]){{3,}}{_SIGN}(?![^\W_])"
    r"|(?<!\S)(?=[^\s]*[a-z])[a-z@$|+0-9]+[0-9@$!|+][a-z0-9@$!|+]*[a-z](?![^\W_])"
    r"|(?<!\S)[0-9@$!|+][a-z0-9@$!|+]*[a-z][a-z0-9@$!|+]*"
    r"|(?<![^\W_])[a-z]*([a-z])\1\1[a-z]*(?![^\W_])"
    r"|(?<![^\W_])[a-z]+(?:[.*_-][a-z]+){2,}(?![^\W_])")
WORD = re.compile(r"[^\W\d_]+")


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from all words of all texts."""
    codes = np.zeros(256, np.int64)
    codes[ord("a"):ord("z") + 1] = codes[ord("A"):ord("Z") + 1] = np.arange(1, SIZE)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SIZE ** 3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                c = codes[np.frombuffer(b"  " + (text.as_py() or b"") + b"  ", np.uint8)]
                total += np.bincount(c[:-2] * SIZE ** 2 + c[1:-1] * SIZE + c[2:], minlength=SIZE ** 3)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(SIZE ** 3)), pa.array(total)], ["gram", "n"])

    rows = (docs.select(F.col("text").cast("binary")).mapInArrow(count, "gram long, n long")
            .groupBy("gram").agg(F.sum("n")).collect())
    counts = np.full(SIZE ** 3, 0.1)
    for gram, n in rows:
        counts[gram] += n
    counts = counts.reshape(SIZE, SIZE, SIZE)
    return np.log(counts / counts.sum(axis=2, keepdims=True)).astype(np.float32)


def restore(word: str, model: np.ndarray) -> str:
    """The most likely word behind a disguised one, in lower case."""
    lattice: list[tuple[str, ...]] = []
    signs = [c for c in word if c in LOOK_ALIKES or "a" <= c <= "z"]
    i = 0
    while i < len(signs):
        run = i
        while run < len(signs) and signs[run] == signs[i]:
            run += 1
        letters = LOOK_ALIKES.get(signs[i], signs[i])
        lattice.append(tuple(letters) + (tuple(2 * x for x in letters) if run - i > 1 else ()))
        i = run
    # Best path for each pair of last letters; a word starts and ends at an edge.
    paths = {(0, 0): (0.0, "")}
    for options in [*lattice, ("`",)]:
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (score, text) in paths.items():
            for option in options:
                x, y, new = a, b, score
                for letter in option:
                    z = ord(letter) - 96
                    new += float(model[x, y, z])
                    x, y = y, z
                if (x, y) not in following or new > following[x, y][0]:
                    following[x, y] = new, text + option
        paths = following
    return max(paths.values())[1].rstrip("`")


def features(text: str | None, model: np.ndarray, restored: dict[str, str]) -> set[str]:
    """Distinct words in lower case after restoration, and beginnings of four or five letters.

    A beginning counts once, and again when two and when three words share it.
    """
    text = (text or "").lower()
    words = set(WORD.findall(text))
    for found in DISGUISED.finditer(text):
        word = found[0]
        if word not in restored:
            if len(restored) > 100_000:
                restored.clear()
            restored[word] = restore(word, model)
        words.add(restored[word])
    starts = Counter([w[:5] for w in words if len(w) > 5] + [w[:4] for w in words if len(w) > 4])
    return words.union(*({f"{s}-{i}" for s, n in starts.items() if n >= i} for i in (1, 2, 3)))


def telling_words(docs: DataFrame, labels: DataFrame, model: np.ndarray,
                  toxic_sample: int = 5_000, clean_sample: int = 15_000, prior: float = 5.0) -> dict[str, float]:
    """The decision list: features and the share of toxic documents among those they decide.

    ``labels`` has ``doc_id`` and ``toxic`` and holds only rows to learn from. At
    most ``toxic_sample`` toxic and ``clean_sample`` clean ones are used, those with
    the lowest hashes; clean ones are weighted to keep the shares of all labels. The
    share of toxic documents is drawn towards the overall share as by ``prior``
    documents.
    """
    labels = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id")
              .agg((F.max("toxic") > 0).cast("int").alias("toxic")))
    totals = dict(labels.groupBy("toxic").count().collect())
    if not totals.get(1):
        return {}
    rows = [r for value, most in ((1, toxic_sample), (0, clean_sample))
            for r in labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).collect()]
    share = totals[1] / sum(totals.values())
    sampled = sum(r[1] for r in rows)
    clean_weight = totals.get(0, 0) / max(1, len(rows) - sampled) * sampled / totals[1]
    known = docs.sparkSession.createDataFrame(
        pd.DataFrame(rows, columns=["doc_id", "toxic"]), "doc_id long, toxic int")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, all_, restored = Counter(), Counter(), {}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = features(text, model, restored)
                all_.update(found)
                if label:
                    toxic.update(found)
        names = list(toxic)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([toxic[n] for n in names], pa.int64()),
             pa.array([all_[n] for n in names], pa.int64())], ["word", "toxic", "n"])
        clean = [n for n in all_ if n not in toxic]
        yield pa.RecordBatch.from_arrays(
            [pa.array(clean, pa.string()), pa.array(np.zeros(len(clean), np.int64)),
             pa.array([all_[n] for n in clean], pa.int64())], ["word", "toxic", "n"])

    learning = docs.join(F.broadcast(known), "doc_id").select("text", "toxic").repartition(12)
    work = Workspace(docs.sparkSession, "toxicity")
    counts = work.keep(learning.mapInArrow(count, "word string, toxic long, n long")
                       .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")), "words")
    least = least_telling(dict(counts.groupBy("n").count().collect()), sampled / len(rows))
    bounds = docs.sparkSession.createDataFrame(list(least.items()), "n long, least long")
    found = (counts.join(F.broadcast(bounds), "n")
             .where(F.expr("toxic >= least") & (F.col("toxic") >= 0.3 * (
                 F.col("toxic") + clean_weight * (F.col("n") - F.col("toxic")))))
             .collect())  # the sample of labelled rows bounds the number of words
    # A beginning that stands for one word only says no more than the word.
    whole = {(r["word"][:k], r["n"]) for r in found if "-" not in r["word"] for k in (4, 5)}
    candidates = {r["word"] for r in found
                  if "-" not in r["word"] or (r["word"].split("-")[0], r["n"]) not in whole}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored: dict[str, str] = {}
        for batch in batches:
            has = [sorted(candidates & features(t.as_py(), model, restored)) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(has, pa.list_(pa.string())), batch.column(1)],
                                             ["has", "toxic"])

    groups = (learning.mapInArrow(present, "has array<string>, toxic int").where("size(has) > 0")
              .groupBy("has").agg(F.sum("toxic"), F.count("*")).collect())  # at most one row per sampled document
    return decision_list([(frozenset(has), toxic, toxic + clean_weight * (n - toxic)) for has, toxic, n in groups],
                         share, prior)


def least_telling(words: dict[int, int], share: float) -> dict[int, int]:
    """For words in ``n`` documents, the least number of toxic ones that chance doesn't explain.

    ``words`` has the number of words for each ``n``. If toxicity had nothing to do
    with words, at most one word in as many documents or more would reach the bound.
    Numbers of documents for which no bound can do that are left out.
    """
    if not 0 < share < 1:
        return {}
    factorials = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, max(words, default=0) + 1)))])
    least, total = {}, 0
    for n in sorted(words, reverse=True):
        total += words[n]
        k = np.arange(n, -1, -1)
        chance = np.exp(factorials[n] - factorials[k] - factorials[n - k]
                        + k * np.log(share) + (n - k) * np.log1p(-share)).cumsum()
        if enough := int(np.searchsorted(chance * total, 1.0, "right")):
            least[n] = n - enough + 1
    return least


def decision_list(groups: list[tuple[frozenset[str], int, float]], share: float, prior: float,
                  least: float = 0.3) -> dict[str, float]:
    """Features in the order of their share of toxic documents among those not yet decided.

    ``groups`` lists sets of features with the numbers of toxic and all documents.
    Features that only toxic documents have are kept as well when others decide
    those documents, as they may stand alone elsewhere.
    """
    decided: dict[str, float] = {}
    toxic, total = Counter(), Counter()
    for has, t, n in groups:
        for word in has:
            toxic[word] += t
            total[word] += n
    pure = {w: (toxic[w] + share * prior) / (total[w] + prior) for w in total if toxic[w] == total[w]}
    while groups:
        toxic, total = Counter(), Counter()
        for has, t, n in groups:
            for word in has:
                toxic[word] += t
                total[word] += n
        score, word = max(((toxic[w] + share * prior) / (total[w] + prior), w) for w in total)
        if score < least:
            break
        decided[word] = score
        groups = [g for g in groups if word not in g[0]]
    return {w: score for w, score in pure.items() if score >= least} | decided


def toxicity(text: Column, words: dict[str, float], model: np.ndarray) -> Column:
    """The score of each whole text, from 0 to 1; 0 for NULL, empty and harmless texts."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        restored: dict[str, str] = {}
        telling = words.keys()
        return pd.Series([max((words[w] for w in telling & features(t, model, restored)), default=0.0)
                          for t in texts], dtype="float64")

    return score(text)
