"""Communities are nearly as modular as the best of many greedy splits, and named after their largest item."""

from __future__ import annotations
from itertools import combinations

import numpy as np
import pytest
from cowatch.plans import movielog


def modularity(weights: np.ndarray, split: np.ndarray) -> float:
    degree, whole = weights.sum(1), weights.sum()
    same = split[:, None] == split[None, :]
    return (weights[same].sum() - np.outer(degree, degree)[same].sum() / whole) / whole


def greedy_best(weights: np.ndarray, starts: int = 40) -> float:
    """Best modularity of many starts, each moving one item at a time until none gains."""
    degree, whole, best = weights.sum(1), weights.sum(), -1.0
    for start in range(starts):
        draw = np.random.default_rng(start)
        split = draw.integers(2 + start % 12, size=len(weights))
        moved = True
        while moved:
            moved = False
            for i in draw.permutation(len(weights)):
                totals = np.bincount(split, degree, 14)
                totals[split[i]] -= degree[i]
                gain = np.bincount(split, weights[i], 14) - degree[i] * totals / whole
                if gain.max() > gain[split[i]] + 1e-9 * whole:
                    split[i], moved = gain.argmax(), True
        best = max(best, modularity(weights, split))
    return best


@pytest.mark.parametrize("folder, min_support", [("sf0.01", 100), ("sf0.001", 12), ("odd", 20)])
def test_near_the_best_split(spark, data_root, folder, min_support):
    path = f"{data_root}/{folder}"
    got = movielog.film_communities(spark, path, min_support).collect()
    at = {r.movie_id: i for i, r in enumerate(got)}
    weights = np.zeros((len(at), len(at)))
    for pair in movielog.pair_counts(spark, path, num_items=None, min_support=min_support).collect():
        weights[at[pair.item_a], at[pair.item_b]] = weights[at[pair.item_b], at[pair.item_a]] = pair.support
    found, best = modularity(weights, np.array([r.community for r in got])), greedy_best(weights)
    assert len(at) == len(got) > 20 and found >= 0.97 * best
    for name in {r.community for r in got}:
        assert name == min((-r.users, r.movie_id) for r in got if r.community == name)[1]
