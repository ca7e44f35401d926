"""Best matches equal those of comparing every query with every candidate."""

from __future__ import annotations

import numpy as np
import pytest

from cowatch.llm import queries, top_k

SCHEMA = "vec_id long, vector array<long>, rank int"


def brute_force(asking, rows, k):
    out = set()
    distinct = {(i, tuple(v)) for i, v in rows if v is not None and None not in v}
    for q, a in {(i, tuple(v)) for i, v in asking if i is not None and v is not None and None not in v}:
        scores = [(-max(min(sum(x * y for x, y in zip(a, b, strict=False)), 2**63 - 1), 1 - 2**63), i is None, i) for i, b in distinct if i != q]
        out |= {(q, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:k], 1)}
    return out


@pytest.mark.parametrize("largest", [4, 300, 2**30, 2**45])
def test_equals_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(top_k, "CANDIDATES", 16)
    monkeypatch.setattr(top_k, "QUERIES", 7)
    monkeypatch.setattr(top_k, "SHARD", 400)
    rng = np.random.default_rng(3)
    rows = [(i, [int(x) for x in rng.integers(-largest, largest, 8)]) for i in range(200)]
    rows += [rows[10], rows[10], (300, None), (301, [None, 1]), (302, []), (303, [5]), (None, [largest] * 8), (305, rows[3][1]), (310, [largest] * 9)]
    frame = spark.createDataFrame([(*r, 0) for r in rows], SCHEMA).repartition(5)
    got = top_k.top_matches(frame.where("vec_id % 10 = 0"), frame).collect()
    assert len(got) == len({tuple(r) for r in got}) and got[0].__fields__ == ["query_id", "rank", "vec_id", "score"]
    assert {tuple(r) for r in got} == brute_force([r for r in rows if r[0] is not None and r[0] % 10 == 0], rows, 5)


def test_few_or_no_rows(spark):
    frame = spark.createDataFrame([(0, [1], 1), (1, [2], 1)], SCHEMA)
    assert [tuple(r) for r in top_k.top_matches(frame.where("vec_id = 0"), frame).collect()] == [(0, 1, 1, 2)]
    assert top_k.top_matches(frame.where("vec_id = 0"), frame.where("vec_id = 0")).count() == 0
    assert top_k.top_matches(frame.limit(0), frame).count() == 0
    assert top_k.top_matches(frame, frame.limit(0)).count() == 0


def test_fixed_point(spark):
    rows = [(1, [0.5, -0.001]), (2, None), (3, [float("nan")]), (4, [None, 1.0]), (5, [float("inf")]), (6, [1e30]), (7, [])]
    got = queries.fixed_point(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 256, 10).collect()
    assert {r.vec_id: r.vector for r in got} == {1: [138, 9], 6: [2**39 + 10], 7: []}
