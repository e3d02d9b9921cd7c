"""Fill-in-middle against a plain list of units, and the exact round trip. All texts are made up."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from tapeline.llm import fill_in_middle
from tapeline.llm.fill_in_middle import BoundarySet

TEXTS = [None, "", "a", "one word-split é́ 漢字 😀 x_y", "has <P> inside", "<S", "ends with <", "> begins", " \n\t\r\n ",
         "!" * 70_000 + "word " * 30_000, "letters" * 20_000, "a1" * 40_000, "漢" * 66_000 + "end"]


def _units(text):
    return re.findall(r"[A-Za-z]+|[^A-Za-z]", text)


def test_boundaries_of_long_texts_match_a_list_of_units():
    kinds = set()
    sparse = "".join("word" * 50 + "." for _ in range(2_000))
    for text in [t or "" for t in TEXTS] + [sparse]:
        ends = np.cumsum([0] + [len(u) for u in _units(text)])
        found = BoundarySet(text)
        assert len(found) == len(ends) - 1
        for n in {0, 1, len(found) // 3, len(found) // 2, max(len(found) - 1, 0), len(found)} & set(range(len(ends))):
            assert found.end_of(n) == ends[n]
        kinds |= {c.kind for c in found.containers}
    assert kinds == {"runs", "array", "bitmap"}


def test_forms_cuts_and_round_trip(spark):
    texts = TEXTS + [f"text number {i}, with some words." for i in range(150)]
    rows = [(i if i != 6 else None, t, "x", 1) for i, t in enumerate(texts)] + [(20, texts[20], "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, form int").repartition(3)
    out = fill_in_middle.fill_in_middle(docs)
    found = out.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(found) == len(rows)
    forms = set()
    for r in found:
        text = r.row.text or ""
        units = _units(text)
        name = "" if r.row.doc_id is None else r.row.doc_id
        digest = hashlib.sha256(f"1:{name}".encode()).hexdigest()
        h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            expected = "plain", None, None, text
        elif h[3] % 100 < 20:
            expected = "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
        else:
            expected = "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == expected
        assert r.units == len(units) and r.restored == text
        forms.add(r.form)
    assert forms == {"plain", "spm", "psm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0
