"""Removal of repeated passages against a table of all strings. All texts are made up."""

import numpy as np
import pytest

from tapeline.llm import repeated_text


def _without_repeats(texts, length=200):
    count = {}
    for t in texts:
        for i in range(len(t) - length + 1):
            count[t[i:i + length]] = count.get(t[i:i + length], 0) + 1
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if count[t[i:i + length]] > 1:
                gone[i:i + length] = True
        yield (np.frombuffer(t, np.uint8)[~gone].tobytes(),
               int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1)))


def _texts():
    random = np.random.default_rng(5)
    words = ["".join(chr(97 + c) for c in random.integers(0, 26, random.integers(2, 9))) for _ in range(300)]

    def passage(n):
        return " ".join(words[i] for i in random.integers(0, 300, n))

    common = [passage(45) for _ in range(6)]
    texts = [None, "", "short", "é" * 150, "é" * 99 + "x", "a" * 5000, "ab" * 150, "xyz" * 67 + "q", "a" * 200, "a" * 201]
    for i in range(120):
        parts = [passage(random.integers(3, 60))]
        for _ in range(random.integers(0, 3)):
            parts += [common[random.integers(6)], passage(random.integers(1, 40))]
        if i % 10 == 0:  # a phrase that repeats within the text
            parts += [passage(random.integers(1, 12))] * random.integers(2, 20)
        texts.append(" ".join(parts))
    texts += texts[20:30] + [t.replace("e", "é", 1) for t in texts[40:60]]
    # One passage whose surroundings all differ.
    return texts + ["p" * random.integers(1, 30) + common[0][:random.integers(190, 260)] + passage(2) for _ in range(40)]


@pytest.mark.parametrize("segments", [1_000, 7])
def test_matches_a_table_of_all_strings(spark, monkeypatch, segments):
    monkeypatch.setattr(repeated_text, "ANCHOR_SEGMENTS", segments)
    monkeypatch.setattr(repeated_text, "SHARD_SEGMENTS", 4 * segments)
    texts = _texts()
    docs = spark.createDataFrame([(i if i != 5 else None, t, 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, row int").repartition(5)
    found = {r.row.doc_id: r for r in repeated_text.remove_repeats(docs).collect()}
    assert len(found) == len(texts)
    for i, (kept, spans) in enumerate(_without_repeats([(t or "").encode() for t in texts])):
        r = found[i if i != 5 else None]
        assert (bytes(r.kept), len(r.removed)) == (kept, spans), i
        assert len(kept) + sum(s.end - s.start for s in r.removed) == len((texts[i] or "").encode())


def test_repeated_rows_and_empty_tables(spark):
    text = "".join(map(str, range(500)))
    docs = spark.createDataFrame([(1, text), (1, text), (2, "kept")], "doc_id long, text string")
    assert sorted(len(r.kept) for r in repeated_text.remove_repeats(docs).collect()) == [0, 0, 4]
    assert repeated_text.remove_repeats(docs.limit(0)).count() == 0


def test_suffix_ranks_order_places_by_their_strings():
    random = np.random.default_rng(2)
    for depth in (5, 23, 64):
        data = random.integers(97, 99, 300).astype(np.uint8)
        rank, text = repeated_text.suffix_ranks(data, depth), data.tobytes()
        places = range(len(data) - depth)
        assert sorted(places, key=lambda i: (rank[i], i)) == sorted(places, key=lambda i: (text[i:i + depth], i))
