"""Audiences cost little more than the best of many restarts, and users belong to the nearest one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cowatch.operators import segments
from cowatch.plans import movielog


def cost_of(points, labels):
    return sum(((points[labels == s] - points[labels == s].mean(0))**2).sum() for s in np.unique(labels))


@pytest.mark.parametrize("sample", [20_000, 300])
def test_cost_and_nearest_centres(spark, data_root, scratch_dir, monkeypatch, sample):
    monkeypatch.setattr(segments, "SAMPLE", sample)
    found = movielog.viewer_segments(spark, f"{data_root}/sf0.01", out_dir=f"{scratch_dir}/out").toPandas()
    vectors = spark.read.parquet(f"{scratch_dir}/out/vectors").toPandas().merge(found, on="user_id")
    assert len(vectors) == len(found) and found["user_id"].is_unique and set(found["segment"]) == set(range(8))
    points, labels = np.array(vectors["vector"].tolist()), vectors["segment"].to_numpy()
    assert np.allclose(points.sum(1), 1)
    best = min(segments.improved(points, 8, np.random.default_rng(1000 + i))[0] for i in range(150))
    assert cost_of(points, labels) <= 1.1 * best
    centres = np.array([points[labels == s].mean(0) for s in range(8)])
    apart = segments.distances(points, centres)
    assert (apart.min(1) < apart[np.arange(len(points)), labels] - 1e-12).mean() <= 0.01
    table = spark.read.parquet(f"{scratch_dir}/out/segments").toPandas()
    assert table.groupby("segment")["users"].first().sum() == len(found) and np.allclose(table.groupby("segment")["share"].sum(), 1)


def test_few_users(spark):
    rows = spark.createDataFrame([(i, [float(i % 3), 1.0]) for i in range(9)], "user_id bigint, vector array<double>")
    found = {(r.user_id % 3, r.segment) for r in segments.segment_users(rows, 3).collect()}
    assert len(found) == 3 and len({s for _, s in found}) == 3
    assert len(segments.segment_users(rows, 8).collect()) == 9
    assert segments.segment_users(rows.limit(0), 8).collect() == []


def test_sample_is_sought_among_few_users(spark, monkeypatch):
    monkeypatch.setattr(segments, "SAMPLE", 100)
    rows = spark.range(0, 5000, 1, 20).selectExpr("id as user_id", "array(1D) as vector")
    few = {r.user_id for r in segments.candidates(rows).collect()}
    first = {r.user_id for r in rows.orderBy(F.xxhash64("user_id")).limit(100).collect()}
    assert first <= few and len(few) < 300
    repeated = rows.selectExpr("0L as user_id", "vector")
    assert segments.candidates(repeated).count() == 5000
