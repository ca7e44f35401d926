"""Months in which rules hold, counted in blocks of pairs, equal rules mined anew for each month."""

from __future__ import annotations

import datetime
import random
from itertools import permutations

from cowatch.operators import mining, pair_blocks
from cowatch.plans import history


def test_months_are_counted_without_a_row_for_each_pair(spark, monkeypatch):
    monkeypatch.delattr(mining, "array_pairs")
    monkeypatch.setattr(pair_blocks, "CELLS", 80)
    monkeypatch.setattr(pair_blocks, "AT_ONCE", 7)
    draw, months = random.Random(2), [datetime.date(2020, m, 1) for m in (1, 2, 5, 6, 9)]
    held = {user: {item: draw.randrange(5) for item in draw.sample(range(12), draw.choice([1, 5, 9, 12]))} for user in range(40)}
    uses = spark.createDataFrame([(u, i, months[m]) for u, items in held.items() for i, m in items.items()], "user_id long, item_id long, month date")
    want = set()
    for a, b in permutations(range(12), 2):
        run = None
        for month in range(6):
            users = [sum(i in items and items[i] <= month for items in held.values()) for i in (a, b)]
            both = sum(a in items and b in items and max(items[a], items[b]) <= month for items in held.values())
            kept = month < 5 and min(users) >= 10 and both / users[0] >= 0.75
            if run and not kept:
                last = None if month == 5 else (months[month] - datetime.timedelta(days=1)).replace(day=1)
                want.add((a, b, run[0], last, *run[1:]))
            run = (run[0] if run else months[month], both / users[0], both) if kept else None
    found = [tuple(r) for r in history.rule_history(uses, spark.createDataFrame([(m,) for m in months], "month date"), 10, 1, 0.75).collect()]
    assert any(r[3] for r in want) and len(found) == len(want) and set(found) == want
