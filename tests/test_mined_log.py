"""Users leave a stored log exactly once, whatever happens on the way."""

from __future__ import annotations

import random

import pytest

from frame_rows import rows_of
from cowatch.operators import mining
from cowatch.streaming.mined_log import MinedLog

PARAMS = {"min_support": 4, "min_pair_support": 1, "min_confidence": 0.5}


@pytest.fixture(scope="module")
def log_rows():
    draw = random.Random(2)
    rows = [(u, draw.randrange(12), 1.5) for u in range(40) for _ in range(draw.randrange(1, 9))]
    return [*rows, *rows[:5], (7, 99, None), (7, None, None), (None, 3, 1.0)]


def expected(spark, rows, gone):
    edges = spark.createDataFrame(sorted({(u, i) for u, i, _ in rows if None not in (u, i) and i < 99 and u not in gone}), "user_id bigint, item_id bigint")
    return rows_of(mining.mine_pair_rules(edges, **PARAMS))


def mined(spark, rows, folder):
    store = MinedLog(spark, folder, buckets=5, **PARAMS)
    store.build(spark.createDataFrame(rows, "user_id bigint, item_id bigint, rating double"), spark.range(12).withColumnRenamed("id", "item_id"))
    return store


def users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id bigint")


def test_together_one_by_one_and_again(spark, scratch_dir, log_rows):
    together, single = (mined(spark, log_rows, f"{scratch_dir}/{name}") for name in ("together", "single"))
    assert rows_of(together.rules()) == expected(spark, log_rows, ())
    together.forget(users(spark, 7, 8, 1234))
    version = together.version()
    together.forget(users(spark, 8, 8, None))
    assert together.version() == version
    for user in (8, 7):
        single.forget(users(spark, user))
    for store in (together, single):
        assert rows_of(store.rules()) == expected(spark, log_rows, (7, 8))
        assert rows_of(store.log()) == rows_of(spark.createDataFrame([r for r in log_rows if r[0] not in (7, 8, None)], store.log().schema))
        everything = spark.read.parquet(f"{store.root}/log")
        assert everything.where("user_id in (7, 8)").isEmpty()


@pytest.mark.parametrize("step", ["_write_supports", "_commit", "_note", "_empty_replaced"])
def test_a_stopped_run_is_finished_by_the_next(spark, scratch_dir, log_rows, monkeypatch, step):
    store = mined(spark, log_rows, f"{scratch_dir}/{step}")
    calls = []

    def stop(self, *args):
        calls.append(args)
        if step != "_empty_replaced" or len(calls) == 2:
            raise RuntimeError("stopped")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MinedLog, step, stop)
        store.forget(users(spark, 3, 4))
    store.forget(users(spark, 3, 4))
    assert rows_of(store.rules()) == expected(spark, log_rows, (3, 4))
    assert spark.read.parquet(f"{store.root}/log").where("user_id in (3, 4)").isEmpty()


def test_all_users_may_leave(spark, scratch_dir, log_rows):
    store = mined(spark, log_rows, f"{scratch_dir}/all")
    store.forget(users(spark, *range(40)))
    assert store.log().isEmpty() and store.rules().isEmpty() and store.pairs().isEmpty()
