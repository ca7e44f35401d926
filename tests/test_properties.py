"""Laws of the mining jobs on the real tables and on repeated-row variants."""

from __future__ import annotations

from pyspark.sql import functions as F

from frame_rows import rows_of
from cowatch.plans import mine, movielog
from cowatch.plans import requests as req
from cowatch.sources.tables import movie_catalog, rating_log, table


def test_support_and_confidence_laws(spark, data_root):
    sf = f"{data_root}/odd"
    supports = {r.item_id: r.support for r in movielog.item_supports(spark, sf).collect()}
    for r in movielog.pair_counts(spark, sf).collect():
        assert r.support <= min(supports[r.item_a], supports[r.item_b])
    for r in movielog.association_rules(spark, sf).collect():
        assert 0 < r.confidence <= 1
    pruned = movielog.prune_baskets(spark, sf).collect()
    total = sum(len(r.items) * (len(r.items) - 1) // 2 for r in pruned)
    assert movielog.pair_counts(spark, sf).agg(F.sum("support")).first()[0] == total


def test_repeats_and_partitioning_change_nothing(spark, data_root):
    sf = f"{data_root}/sf0.01"
    catalog, log = movie_catalog(spark, sf), rating_log(spark, sf)
    base = rows_of(mine.mine_rules(catalog, log))
    doubled = log.unionByName(log).repartition(13)
    assert rows_of(mine.mine_rules(catalog.repartition(3), doubled)) == base


def test_raising_thresholds_only_removes_rows(spark, data_root):
    sf = f"{data_root}/sf0.01"
    base = {(r.antecedent, r.consequent) for r in movielog.mine_rules(spark, sf).collect()}
    for params in [dict(min_support=150), dict(min_confidence=0.8), dict(min_pair_support=120)]:
        tighter = {(r.antecedent, r.consequent) for r in movielog.mine_rules(spark, sf, **params).collect()}
        assert tighter <= base


def test_matrix_inverts_to_baskets(spark, data_root):
    sf = f"{data_root}/odd"
    idx = {r.item_idx: r.item_id for r in movielog.item_dense_index(spark, sf).collect()}
    baskets = {r.user_id: r.items for r in movielog.baskets(spark, sf).collect()}
    width = len(idx)
    for r in movielog.watch_matrix(spark, sf).collect():
        assert len(r.watched) == width and sum(r.watched) >= 1
    for r in movielog.baskets_from_matrix(spark, sf).collect():
        assert sorted(idx[p] for p in r.positions) == baskets[r.user_id]


def test_each_cohort_equals_capped_mining(spark, data_root):
    sf = f"{data_root}/sf0.01"
    sweep = movielog.cohort_sweep(spark, sf, sizes=(250, 1000, 5000))
    for n in (250, 1000, 5000):
        want = rows_of(movielog.mine_rules(spark, sf, num_items=20, num_users=n, min_support=10)
                       .select("antecedent", "consequent", "confidence", "support"))
        assert rows_of(sweep.where(F.col("num_users") == n).drop("num_users")) == want


def test_request_batch_equals_one_run_per_request(spark, data_root):
    sf = f"{data_root}/sf0.01"
    requests = table(spark, sf, "mining_requests")
    batch = req.batch_rules(requests, movie_catalog(spark, sf), rating_log(spark, sf))
    picked = [r.asDict() for r in requests.where("request_id in (106, 108, 109, 116)").collect()]
    for p in picked:
        want = rows_of(movielog.mine_rules(
            spark, sf, num_items=p["num_items"], num_users=p["num_users"], min_support=p["min_support"],
            min_pair_support=p["min_pair_support"] or 1, min_confidence=p["min_confidence"])
            .select("antecedent", "consequent", "confidence", "support"))
        got = rows_of(batch.where(F.col("request_id") == p["request_id"]).drop("request_id"))
        assert got == want, p["request_id"]
    invalid = {r.request_id for r in movielog.validate_requests(spark, sf).where("not valid").collect()}
    assert batch.where(F.col("request_id").isin(list(invalid))).count() == 0


def test_request_batch_resumes_without_redoing(spark, data_root, scratch_dir):
    sf = f"{data_root}/sf0.01"
    first = rows_of(movielog.request_batch_rules(spark, sf, out_dir=scratch_dir))
    done = spark.read.parquet(f"{scratch_dir}/completed").count()
    again = rows_of(movielog.request_batch_rules(spark, sf, out_dir=scratch_dir))
    assert again == first
    assert spark.read.parquet(f"{scratch_dir}/completed").count() == done
    rejected = spark.read.parquet(f"{scratch_dir}/rejected").collect()
    assert rejected and all(r.reason for r in rejected)
