"""Pairs counted in blocks equal those of a plain count, however the blocks are cut."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from cowatch.operators import mining, pair_blocks


@pytest.mark.parametrize(("cells", "at_once", "share_edges"), [(16_000_000, 2_000_000, 500_000_000), (50, 7, 300)])
def test_pairs_counted_in_blocks(spark, monkeypatch, cells, at_once, share_edges):
    for name, value in (("CELLS", cells), ("AT_ONCE", at_once), ("SHARE_EDGES", share_edges)):
        monkeypatch.setattr(pair_blocks, name, value)
    draw = random.Random(3)
    held = {user: draw.sample(range(100, 160), draw.choice([1, 2, 5, 60])) for user in range(60)}
    edges = spark.createDataFrame([(u, i) for u, items in held.items() for i in items], "user_id long, item_id long")
    supports = Counter(i for items in held.values() for i in items)
    frequent = {i for i, n in supports.items() if n >= 20}
    want = Counter(p for items in held.values() for p in combinations(sorted(frequent & set(items)), 2))
    for least in (1, 18):
        found = mining.pair_counts(edges, 20, least, method="blocks").collect()
        assert len(found) == len({(r.item_a, r.item_b) for r in found})
        assert {(r.item_a, r.item_b): r.support for r in found} == {p: n for p, n in want.items() if n >= least}


def test_no_pairs_without_edges(spark):
    edges = spark.createDataFrame([], "user_id long, item_id long")
    assert mining.pair_counts(edges, 1, method="blocks").collect() == []


def test_blocks_hold_all_items_once():
    for items, cells in ((0, 5), (1, 5), (10, 1), (1000, 5000)):
        starts = pair_blocks.block_starts(items, cells).tolist()
        assert starts[0] == 0 and starts[-1] == items and starts == sorted(set(starts))
        assert all((b - a) * (items - a) <= max(cells, items) for a, b in zip(starts, starts[1:]))
