"""Requests with the same film range share one count of each user."""

from __future__ import annotations

from frame_rows import rows_of
from pyspark.sql import functions as F

from cowatch.plans import mine, requests

CAPS = [5, 20, 12_000, None]


def _tables(spark):
    catalog = spark.range(12).selectExpr("id as item_id", "cast(id as string) as title", "11 - id as seq")
    log = spark.range(600).selectExpr("id * 7 % 40 as user_id", "id * id % 13 as item_id", "id as seq")
    return catalog, log.union(log.limit(50))


def test_each_user_is_counted_once_for_a_film_range(spark):
    firsts = requests._first_watches(*_tables(spark), 10)
    cohorts = [{"cohort_id": i, "num_items": 10, "num_users": cap} for i, cap in enumerate(CAPS[:3])]
    edges = requests._first_user_edges(firsts, cohorts)
    assert edges.count() == edges.select("user_id", "item_id").distinct().count() == firsts.count()
    users = {r.cohort_id: r.n for r in edges.groupBy("cohort_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    assert users[0] == 5 and users[1] == 15


def test_shared_counts_give_the_rules_of_single_runs(spark):
    catalog, log = _tables(spark)
    asked = [(10 * n + i, cap, n, least, conf) for n in (4, 10) for i, cap in enumerate(CAPS) for least, conf in [(i, i / 4)]]
    batch = spark.createDataFrame([(*a[:4], None, a[4]) for a in asked],
                                  "request_id long, num_users long, num_items long, min_support long, min_pair_support long, min_confidence double")
    found = requests.batch_rules(batch, catalog, log).cache()
    for request, users, items, least, confidence in asked:
        alone = mine.mining_run(catalog, log, num_items=items, num_users=users, min_support=least, min_confidence=confidence).rules
        assert rows_of(found.where(F.col("request_id") == request).drop("request_id")) == rows_of(alone), request
    found.unpersist()
