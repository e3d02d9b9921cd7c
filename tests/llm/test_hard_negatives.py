"""Hard negatives against a full comparison of all vectors."""

import numpy as np
import pytest

from tapeline.llm import hard_negatives


def _expected(rows, anchors):
    known = {i: (label, np.array(v)) for i, label, v in rows if i is not None and label is not None and v}
    width = max(len(v) for _, v in known.values())
    known = {i: (label, np.pad(v, (0, width - len(v)))) for i, (label, v) in known.items()}
    out = []
    for a in anchors:
        if a not in known:
            continue
        label, vector = known[a]
        ranked = sorted((-int(vector @ v), i, other) for i, (other, v) in known.items() if i != a)
        for score, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score][:3]
            out += [(a, positive, n + 1, i, -score, -s) for n, (s, i, _) in enumerate(fits)]
    return sorted(out)


@pytest.mark.parametrize("shard, step", [(8_192, 512), (40, 7)])
def test_matches_full_comparison(spark, monkeypatch, shard, step):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", shard)
    monkeypatch.setattr(hard_negatives, "RUN_SHARDS", 2)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 30 if shard < 100 else 4_096)
    random = np.random.default_rng(7)
    centres = random.normal(size=(6, 8)) * 60
    rows = [(i, i % 4, [int(x) for x in centres[i % 6] + random.normal(size=8) * 25]) for i in range(600)]
    rows += [(1000 + i, 1, rows[3][2]) for i in range(20)]  # ties
    rows += [(2000, 0, [0] * 8), (2001, None, [1] * 8), (2002, 1, None), (None, 1, [1] * 8), (2003, 1, []),
             (2004, 2, [5, 6]), (2005, 3, [-9] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>").repartition(3)
    anchors = [*range(0, 600, 9), 1000, 2000, 2001, 2002, 2004, 2005]
    found = hard_negatives.hard_negatives(vectors.unionByName(vectors.where("vec_id = 5")),
                                          vectors.where(vectors.vec_id.isin(anchors)))
    assert sorted(map(tuple, found.collect())) == _expected(rows, anchors)


def test_empty_tables(spark):
    vectors = spark.createDataFrame([(1, 1, [1])], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(vectors, vectors.limit(0)).count() == 0
    assert hard_negatives.hard_negatives(vectors.limit(0), vectors.limit(0)).count() == 0
