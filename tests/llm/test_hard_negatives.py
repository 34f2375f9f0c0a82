"""Hard negatives against a plain search over all pairs of small made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitas.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank int, row_block string"


def plain(rows, every):
    good = {}
    for vec_id, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[0], r[2], r[1])):
        good.setdefault(vec_id, (np.floor(np.array(vector, np.float32).astype(float) * 256).astype(int), label))
    out = set()
    for anchor in (a for a in good if a % every == 0):
        scores = sorted((-int(good[anchor][0] @ x), other, label) for other, (x, label) in good.items() if other != anchor)
        for score, positive, _ in [s for s in scores if s[2] == good[anchor][1]][:5]:
            fits = [s for s in scores if s[2] != good[anchor][1] and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out |= {(anchor, positive, rank, other, -score, -s) for rank, (s, other, _) in enumerate(fits[:3], 1)}
    return out


@pytest.mark.parametrize("scale, labels", [(1.0, 3), (0.01, 2), (3000.0, 5), (1.0, 1)])
def test_equals_a_search_over_all_pairs(spark, monkeypatch, scale, labels):
    monkeypatch.setattr(hard_negatives, "BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "TOGETHER", 7)
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((4, 8))
    # few distinct entries, so that many scores are equal
    vectors = np.round((centres[rng.integers(0, 4, 400)] + rng.standard_normal((400, 8)) / 2) * 4) / 4 * scale
    rows = [(n, v.tolist(), int(rng.integers(0, labels))) for n, v in enumerate(vectors)]
    rows += [rows[3], rows[10], (10, rows[11][1], 0), (10, rows[12][1], 0), (1000, None, 1), (1010, rows[1][1], None)]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    found = hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == plain(rows, 5)
    assert found or labels == 1


def test_odd_vectors_take_no_part_and_small_tables_work(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.5], 1), (2, [0.75, 0.0], 2), (3, [nan, 0.0], 2), (4, [inf, 0.0], 2), (5, [None, 1.0], 2),
            (6, [], 2), (None, [0.75, 0.0], 2), (7, [0.75], 2)]
    df = spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)
    assert [tuple(r) for r in hard_negatives.mine(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    for few in (df.limit(0), df.where("vec_id = 0"), df.where("vec_id > 2")):
        assert hard_negatives.mine(few, F.col("vec_id") % 5 == 0).count() == 0


def test_search_stops_before_all_rows_are_scored():
    rng = np.random.default_rng(6)
    # one entry of each vector is far larger than the others
    entries = rng.integers(-5, 5, (4000, 16))
    entries[np.arange(4000), rng.integers(0, 16, 4000)] = rng.integers(1, 3000, 4000)
    block = hard_negatives.Block(np.arange(4000), np.zeros(4000, int), entries)
    low, high = np.full((10, 1), -(2**62)), np.full((10, 1), 2**62)
    found = list(block.search(np.arange(10), np.zeros(10, int), entries[:10], low, high, True, 5))
    scores = entries[:10] @ entries.T
    scores[np.arange(10), np.arange(10)] = -(2**62)
    assert found == [(a, 0, row, scores[a, row]) for a in range(10) for row in np.lexsort((np.arange(4000), -scores[a]))[:5]]
    assert block.scored < 0.5 * scores.size
