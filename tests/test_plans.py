"""Physical plans: no Python in the hot path, pruned scans, pushed filters."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cowatch.operators import cohort
from cowatch.plans import movielog, orders

JOBS = ["named_rules", "pair_counts", "cohort_sweep", "request_batch_rules", "genre_rules",
        "parse_rating_uploads", "validate_ratings", "recommend_from_rules", "first_users"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_evaluation(spark, data_root, name):
    plan = _plan(getattr(movielog, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_rating_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(movielog.named_rules(spark, f"{data_root}/sf0.001"))
    scans = [line for line in plan.splitlines() if "ratings.parquet" in line]
    assert scans
    for line in scans:
        assert "rating:" not in line.split("ReadSchema:")[1] and "rated_at" not in line.split("ReadSchema:")[1]


def test_year_split_filter_reaches_the_scan(spark, data_root):
    plan = _plan(movielog.rule_holdout_hit_rate(spark, f"{data_root}/sf0.001"))
    assert any("PushedFilters" in line and "rated_at" in line for line in plan.splitlines())


def test_brand_job_prunes_order_columns(spark, data_root):
    plan = _plan(orders.brand_co_purchase_rules(spark, f"{data_root}/sf0.001"))
    for line in plan.splitlines():
        if "orders.parquet" in line:
            assert "o_totalprice" not in line.split("ReadSchema:")[1]


def _single_partition_inputs(plan: str) -> list[str]:
    """For each single-partition exchange, the first aggregate, limit or scan below it."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        for below in lines[i + 1:]:
            if any(k in below for k in ("HashAggregate", "TakeOrderedAndProject", "GlobalLimit", "LocalLimit",
                                        "FileScan", "Scan ")):
                found.append(below.strip())
                break
    return found


@pytest.mark.parametrize("name,params", [
    ("first_users", {"num_users": 20_000}),
    ("user_dense_index", {}),
    ("named_rules", {"num_users": 20_000}),
    ("cohort_sweep", {}),
    ("request_batch_rules", {}),
    ("top_rules", {}),
])
def test_no_single_task_step_over_raw_rows(spark, data_root, name, params):
    df = getattr(movielog, name)(spark, f"{data_root}/sf0.01", **params)
    df.collect()
    for below in _single_partition_inputs(_plan(df)):
        small = ("TakeOrderedAndProject" in below or "Limit" in below
                 or "HashAggregate(keys=[_bucket" in below or "HashAggregate(keys=[]" in below)
        assert small, below


def test_a_longer_log_is_dealt_to_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(cohort, "USER_ROWS", 100)
    log = spark.range(6000).selectExpr("id % 1500 as user_id", "id as item_id")
    parts = cohort.dealt_by_user(log).groupBy(F.spark_partition_id().alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("users")).collect()
    assert len(parts) > 50 and max(r.n for r in parts) < 250
    assert sum(r.n for r in parts) == 6000 and sum(r.users for r in parts) == 1500
