"""Cheaper estimates of supports for screens over very large logs.

* Item supports use HyperLogLog++ (``approx_count_distinct``) with a 1%
  relative standard deviation, so a 5% error is a five-sigma event.
* Pair supports sample users by a hash of the user id and scale sampled
  counts by the inverse rate.  The rate is set from the error target: a pair
  of true support ``s`` sampled at rate ``p`` has relative error about
  ``1 / sqrt(p * s)``, so ``p = min(1, z^2 / (eps^2 * s_min))``.  Below a few
  hundred thousand users the rate is 1 and the counts are exact; above it
  pair work shrinks with the rate.
* The top pairs over a whole catalog are found exactly with Apriori
  pruning: the 20th best pair among the most popular items bounds the
  threshold from below, and only items at or above it are paired.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.operators import mining

HASH_BUCKETS = 1_000_000


def approx_item_supports(edges_or_log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``item_id, est_users``: estimated distinct users per item."""
    return edges_or_log.groupBy("item_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("est_users"))


def sample_rate(num_users: int, min_support_fraction: float, eps: float = 0.05, z: float = 4.0) -> float:
    """Sampling rate that keeps pairs of support ``>= fraction * N`` within ``eps`` at ``z`` sigma."""
    s_min = max(num_users * min_support_fraction, 1.0)
    return min(1.0, (z * z) / (eps * eps * s_min))


def user_sample(df: DataFrame, rate: float, seed: int = 17) -> DataFrame:
    """Rows of a deterministic sample of users: the same users on every recomputation."""
    if rate >= 1.0:
        return df
    cut = int(math.floor(rate * HASH_BUCKETS))
    bucket = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(HASH_BUCKETS))
    return df.where(bucket < cut)


def approx_pair_supports(edges: DataFrame, report_fraction: float = 1 / 150,
                         guarantee_fraction: float = 1 / 200) -> DataFrame:
    """``item_a, item_b, est_support`` for pairs whose estimate reaches ``report_fraction * N``.

    Items below ``guarantee_fraction * N`` users cannot be in a reported
    pair and are pruned before pairing.
    """
    n = edges.select("user_id").distinct().count()
    rate = sample_rate(n, guarantee_fraction)
    sampled = user_sample(edges, rate)
    supports = mining.item_supports(sampled)
    floor_count = math.floor(rate * n * guarantee_fraction * 0.9)
    pairs = mining.pair_counts(sampled, min_support=floor_count, supports=supports)
    est = F.col("support").cast("double") / F.lit(rate)
    return (pairs.select("item_a", "item_b", est.alias("est_support"))
                 .where(F.col("est_support") >= F.lit(n * report_fraction)))


def top_pairs(edges: DataFrame, k: int = 20, probe_items: int = 64) -> DataFrame:
    """``item_a, item_b, est_support`` of the ``k`` pairs with the greatest support (exact)."""
    supports = mining.item_supports(edges)
    probe = supports.orderBy(F.desc("support"), "item_id").limit(probe_items)
    probe_edges = edges.join(F.broadcast(probe.select("item_id")), "item_id", "left_semi")
    probe_pairs = mining.count_pairs(mining.edge_pairs(probe_edges))
    kth = probe_pairs.orderBy(F.desc("support")).limit(k).agg(F.min("support"), F.count(F.lit(1))).first()
    threshold = int(kth[0]) if kth[1] == k else 1
    pairs = mining.pair_counts(edges, min_support=threshold, min_pair_support=threshold, supports=supports)
    ranked = pairs.orderBy(F.desc("support"), "item_a", "item_b").limit(k)
    return ranked.select("item_a", "item_b", F.col("support").cast("double").alias("est_support"))
