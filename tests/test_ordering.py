"""Viewing orders counted in blocks of pairs equal a plain count, also for very small blocks."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from cowatch.operators import mining, ordering, pair_blocks


def test_orders_are_counted_without_a_row_for_each_pair(spark, monkeypatch):
    monkeypatch.delattr(mining, "array_pairs")
    monkeypatch.setattr(pair_blocks, "CELLS", 20)
    monkeypatch.setattr(pair_blocks, "AT_ONCE", 7)
    draw = random.Random(5)
    held = {user: {item: draw.randrange(item, item + 9) for item in draw.sample(range(10, 30), draw.choice([1, 4, 20]))} for user in range(40)}
    uses = spark.createDataFrame([(u, i, at) for u, items in held.items() for i, at in items.items()], "user_id long, item_id long, at long")
    earlier = Counter((a, b) for items in held.values() for a, b in permutations(items, 2) if items[a] < items[b])
    want = {(a, b, n, n / (n + earlier[b, a])) for (a, b), n in earlier.items() if n >= 8 and n / (n + earlier[b, a]) >= 0.6}
    found = [tuple(r) for r in ordering.order_rules(uses, 8, 0.6).collect()]
    assert want and len(found) == len(want) and set(found) == want
