"""The stored supports through batches that hold no row, no pair or no rule."""

from __future__ import annotations

import pytest

from frame_rows import rows_of
from cowatch.streaming.state import SupportStore

RULES = {"min_support": 2, "min_pair_support": 1, "min_confidence": 0.5}
BATCHES = {
    "no row": [],
    "no pair": [(1, 10), (2, 20)],
    "no rule": [(3, 10), (3, 20)],
    "rules": [(1, 20), (2, 10), (4, 30)],
}


@pytest.mark.parametrize("rules", [None, RULES])
def test_early_batches_may_be_empty(spark, scratch_dir, rules):
    store = SupportStore(spark, f"{scratch_dir}/store")
    for number, rows in enumerate(BATCHES.values()):
        assert store.apply(spark.createDataFrame(rows, "user_id bigint, item_id bigint"), number, rules)
    assert rows_of(store.items()) == [(10, 3), (20, 3), (30, 1)]
    assert rows_of(store.pairs()) == [(10, 20, 3)]
    assert rows_of(store.rules()) == ([(10, 20, 1.0, 3), (20, 10, 1.0, 3)] if rules else [])


def test_storage_does_not_grow_with_batches(spark, scratch_dir):
    store = SupportStore(spark, f"{scratch_dir}/store")
    for number in range(4):
        store.apply(spark.createDataFrame([(number, 10), (number, 20)], "user_id bigint, item_id bigint"), number, RULES)
    assert rows_of(store.pairs()) == [(10, 20, 4)]
    for name in ("items", "pairs", "rules"):
        assert {r.v for r in spark.read.parquet(f"{store.root}/{name}").select("v").distinct().collect()} == {2, 3}
    assert spark.read.parquet(f"{store.root}/edges").count() == 8
