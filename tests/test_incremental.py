"""Incremental supports equal a full recount, also across a stop and resume."""

from __future__ import annotations

from frame_rows import rows_of
from cowatch.operators import mining
from cowatch.plans import movielog
from cowatch.sources.tables import movie_catalog, rating_log
from cowatch.streaming import incremental
from cowatch.streaming.state import SupportStore


def _exact_pairs(spark, sf):
    edges = movielog.watch_edges(spark, sf).withColumnRenamed("movie_id", "item_id")
    return rows_of(mining.count_pairs(mining.edge_pairs(edges)))


def test_batches_equal_full_recount_after_stop_and_resume(spark, data_root, scratch_dir):
    sf = f"{data_root}/sf0.01"
    catalog, log = movie_catalog(spark, sf), rating_log(spark, sf)
    rules = {"min_support": 100, "min_pair_support": 1, "min_confidence": 0.7}
    store = incremental.incremental_supports(spark, catalog, log, scratch_dir, rows_per_batch=12_000,
                                             rule_params=rules, stop_after=2)
    assert store.last_commit() == 1
    store = incremental.incremental_supports(spark, catalog, log, scratch_dir, rows_per_batch=12_000,
                                             rule_params=rules)
    assert store.last_commit() == 5
    assert rows_of(store.pairs()) == _exact_pairs(spark, sf)
    assert rows_of(store.items()) == rows_of(movielog.item_supports(spark, sf))
    assert rows_of(store.rules()) == rows_of(movielog.association_rules(spark, sf))
    changes = spark.read.parquet(f"{scratch_dir}/rule_changes")
    assert changes.where("op = 'upsert'").count() >= store.rules().count()


def test_replayed_batch_is_skipped(spark, scratch_dir):
    store = SupportStore(spark, scratch_dir)
    rows = spark.createDataFrame([(1, 10), (1, 20), (2, 10)], "user_id bigint, item_id bigint")
    assert store.apply(rows, 0)
    assert not store.apply(rows, 0)
    more = spark.createDataFrame([(1, 30), (2, 20), (2, 20), (1, 10)], "user_id bigint, item_id bigint")
    assert store.apply(more, 1)
    assert rows_of(store.pairs()) == [(10, 20, 2), (10, 30, 1), (20, 30, 1)]
    assert rows_of(store.items()) == [(10, 2), (20, 2), (30, 1)]
