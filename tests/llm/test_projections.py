"""Linked vectors equal those of a brute-force comparison."""

from __future__ import annotations

import numpy as np

from cowatch.llm import projections

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows):
    def unit(v):
        if v is None or any(x is None or not np.isfinite(x) for x in v) or not any(v):
            return None
        v = np.array(v, np.float32).astype(float)
        return v / np.linalg.norm(v)
    vectors = [(i, unit(v), label) for i, v, label in rows]
    near = {i: {j for j, b, m in vectors if j != i and None not in (label, m) and label == m and a is not None and b is not None and a @ b >= 0.93}
            for i, a, label in vectors}
    out = {}
    for i in near:
        seen, todo = {i}, [i]
        while todo:
            todo += (new := near[todo.pop()] - seen)
            seen |= new
        out[i] = (len(near[i]), min(seen), min(seen) == i)
    return out


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((40, 32))
    rows = []
    for i in range(600):
        noise = rng.choice([0, 0.1, 0.25, 0.4]) * rng.standard_normal(32)
        rows.append((i, [float(np.float32(x)) for x in (base[i % 40] + noise) * rng.choice([1, 5])], int(i % 80 // 40)))
    rows += [(600, None, 0), (601, [0.0] * 32, 0), (602, [float("nan")] * 32, 0), (603, [None, 1.0], 0), (604, rows[0][1], None), (605, rows[0][1], None),
             (606, rows[0][1], 0), (607, rows[0][1], 1), (608, [], 0), (609, [1e30] * 32, 0), (610, [2e30] * 32, 0)]
    for block in (2_000, 70):
        monkeypatch.setattr(projections, "BLOCK", block)
        got = projections.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
        assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == brute_force(rows)


def test_empty_table(spark):
    assert projections.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
