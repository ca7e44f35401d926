"""Distributed ranking equals a plain sort, on both of its paths."""

from __future__ import annotations

from pyspark.sql import functions as F

from cowatch.functions import ranking


def test_global_rank_matches_sorted_order(spark):
    df = spark.range(0, 50_000).select(
        (F.col("id") % 7).alias("grp"), ((F.col("id") * 7919) % 50_021).alias("first"), F.col("id").alias("key"))
    got = {(r.grp, r.key): r.rank for r in
           ranking.global_rank(df, ["first", "key"], "rank", buckets=17, by=["grp"]).collect()}
    rows = sorted(df.collect(), key=lambda r: (r.grp, r.first, r.key))
    want, last, n = {}, None, 0
    for r in rows:
        n = n + 1 if r.grp == last else 1
        last = r.grp
        want[(r.grp, r.key)] = n
    assert got == want


def test_first_by_position_large_cap_and_ties(spark):
    df = spark.range(0, 30_000).select((F.col("id") % 12_000).alias("user_id"), (100_000 - F.col("id")).alias("seq"))
    got = {r.user_id: r.position for r in ranking.first_by_position(df, "user_id", "seq", 11_000).collect()}
    firsts = sorted(((100_000 - max(i for i in (u, u + 12_000, u + 24_000) if i < 30_000), u)
                     for u in range(12_000)))
    want = {u: i + 1 for i, (_, u) in enumerate(firsts[:11_000])}
    assert got == want
    small = {r.user_id: r.position for r in ranking.first_by_position(df, "user_id", "seq", 5).collect()}
    assert small == {u: p for u, p in want.items() if p <= 5}


def test_count_below_is_a_binary_search(spark):
    for n in (0, 1, 2, 3, 7, 8, 100):
        bounds = [float(2 * i) for i in range(n)]
        values = spark.range(0, 2 * n + 3).select((F.col("id") - 1).cast("double").alias("x"))
        got = values.select("x", ranking.count_below(bounds, F.col("x")).alias("n")).collect()
        assert all(r.n == sum(b < r.x for b in bounds) for r in got)
