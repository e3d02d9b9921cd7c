"""Fill-in-middle transformation: move the middle of a text to its end.

A text is a row of units: runs of ASCII letters, and every other character by
itself. Cuts fall only between units, so no word is split. The places where
units end form a set of numbers, which is kept in compressed containers of
65,536 places each, as an array, a bitmap or a list of runs, whichever is
smallest. The end of the n-th unit is found from the containers' cumulative
sizes and by a search inside one container. So cuts in a text of millions of
characters need a few kilobytes and no list of units.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class Container:
    """Some of the numbers 0 to 65,535; ``select(n)`` gives the n-th of them (from 0)."""

    def __init__(self, present: np.ndarray):
        self.size = int(np.count_nonzero(present))
        edges = np.flatnonzero(np.diff(present, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        if 4 * len(starts) <= min(2 * self.size, SPAN // 8):
            self.kind, self.values = "runs", starts.astype(np.uint16)
            self.before = np.concatenate([[0], np.cumsum(ends - starts)])
        elif 2 * self.size <= SPAN // 8:
            self.kind, self.values = "array", np.flatnonzero(present).astype(np.uint16)
        else:
            self.kind = "bitmap"
            bits = np.packbits(present, bitorder="little")
            self.values = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
            self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.values), dtype=np.int64)])

    def select(self, n: int) -> int:
        if self.kind == "array":
            return int(self.values[n])
        part = int(np.searchsorted(self.before, n, "right")) - 1
        if self.kind == "runs":
            return int(self.values[part]) + n - int(self.before[part])
        bits = np.unpackbits(self.values[part:part + 1].view(np.uint8), bitorder="little")
        return 64 * part + int(np.flatnonzero(bits)[n - self.before[part]])


class BoundarySet:
    """Where the units of a text end, as numbers of characters from its start."""

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        self.containers = list(self._containers(codes))
        self.before = np.concatenate([[0], np.cumsum([c.size for c in self.containers], dtype=np.int64)])

    @staticmethod
    def _containers(codes: np.ndarray) -> Iterator[Container]:
        for at in range(0, len(codes), SPAN):
            part = codes[at:at + SPAN + 1]
            letter = ((part | 32) - np.uint32(97)) < 26
            if len(part) <= SPAN:
                letter = np.append(letter, False)  # the text ends here, and so does its last unit
            yield Container(~(letter[:-1] & letter[1:]))

    def __len__(self) -> int:
        return int(self.before[-1])

    def end_of(self, units: int) -> int:
        """The length of the first ``units`` units in characters."""
        if not units:
            return 0
        part = int(np.searchsorted(self.before, units - 1, "right")) - 1
        return SPAN * part + self.containers[part].select(units - 1 - int(self.before[part])) + 1


def _cuts(text: pd.Series, a: pd.Series, b: pd.Series) -> pd.DataFrame:
    rows = []
    for value, x, y in zip(text, a, b):
        ends = BoundarySet(value)
        units = len(ends)
        x, y = sorted((int(x) % (units + 1), int(y) % (units + 1)))
        rows.append((units, ends.end_of(x), ends.end_of(y)))
    return pd.DataFrame(rows, columns=["units", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = 90, suffix_first: int = 20) -> DataFrame:
    """Texts with their middle moved to the end: ``(row, units, form, prefix_chars, middle_chars, output)``.

    ``docs`` has ``doc_id`` and ``text``; ``row`` is a struct of all its columns,
    whatever their names. Two cuts between units are drawn from a hash of ``seed``
    and ``doc_id``, so a rerun gives the same result. ``rate`` percent of the texts
    are transformed, ``suffix_first`` percent of these in form ``spm`` (suffix,
    prefix, middle), the others as ``psm`` (prefix, suffix, middle). The others
    stay ``plain``, with NULL lengths, and so do empty texts and texts that
    contain one of the three marks. A NULL text counts as empty, a NULL id as
    empty text in the hash. Repeated rows give repeated results.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(n: int) -> Column:
        return F.conv(F.substring("digest", 8 * n + 1, 8), 16, 10).cast("long")

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text"),
                       digest.alias("digest"))
    cuts = F.pandas_udf(_cuts, "units long, first long, second long")
    cut = rows.select("row", "text", "digest", cuts("text", draw(0), draw(1)).alias("cut"))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    form = (F.when((F.col("text") == "") | marked | (draw(2) % 100 >= rate), "plain")
            .when(draw(3) % 100 < suffix_first, "spm").otherwise("psm"))
    first, second = F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    moved = F.col("form") != "plain"
    parts = cut.select("row", "text", "cut", form.alias("form")).select(
        "*", F.substring("text", F.lit(1), first).alias("prefix"),
        F.substring("text", first + 1, second - first).alias("middle"),
        F.substring("text", second + 1, F.length("text")).alias("suffix"))
    output = (F.when(F.col("form") == "psm", F.concat(
                  F.lit(PREFIX), "prefix", F.lit(SUFFIX), "suffix", F.lit(MIDDLE), "middle"))
              .when(F.col("form") == "spm", F.concat(
                  F.lit(SUFFIX), "suffix", F.lit(PREFIX), "prefix", F.lit(MIDDLE), "middle"))
              .otherwise(F.col("text")))
    return parts.select("row", F.col("cut.units").alias("units"), "form",
                        F.when(moved, F.col("cut.first")).alias("prefix_chars"),
                        F.when(moved, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"),
                        output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The original text, from an ``output`` of :func:`fill_in_middle` and its ``form``."""
    parts = F.split(output, "<[PSM]>", -1)  # nothing, then the three parts in the order of the form
    return (F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output))
