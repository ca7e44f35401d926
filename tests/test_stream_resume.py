"""Stream jobs stopped half way and restarted give the same result as one run."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from frame_rows import rows_of
from cowatch.plans import movielog
from cowatch.sources.tables import movie_catalog
from cowatch.streaming import jobs

UPLOADS = "upload_id bigint, file_name string, line_no int, line string, received_at timestamp"


def _land(ratings, landing, lo, hi, parts):
    step = (hi - lo) // parts + 1
    for i in range(parts):
        ratings.where((F.col("file_seq") >= lo + i * step) & (F.col("file_seq") < lo + (i + 1) * step)) \
               .coalesce(1).write.mode("append").parquet(landing)


def test_supports_and_dedupe_resume_after_a_stop(spark, data_root, scratch_dir):
    sf = f"{data_root}/sf0.01"
    ratings = spark.read.parquet(f"{sf}/ratings.parquet")
    lo, hi = ratings.agg(F.min("file_seq"), F.max("file_seq")).first()
    mid = (lo + hi) // 2
    landing = f"{scratch_dir}/landing"
    catalog = movie_catalog(spark, sf)
    rules = {"min_support": 100, "min_pair_support": 1, "min_confidence": 0.7}

    _land(ratings, landing, lo, mid, 2)
    jobs.item_pair_stream(spark, jobs.rating_stream(spark, landing), catalog, f"{scratch_dir}/pairs",
                          rule_params=rules)
    jobs.dedupe_stream(spark, jobs.rating_stream(spark, landing), f"{scratch_dir}/dedupe")

    _land(ratings, landing, mid, hi + 1, 2)
    store = jobs.item_pair_stream(spark, jobs.rating_stream(spark, landing), catalog, f"{scratch_dir}/pairs",
                                  rule_params=rules)
    clean = jobs.dedupe_stream(spark, jobs.rating_stream(spark, landing), f"{scratch_dir}/dedupe")

    assert store.last_commit() == 3
    assert rows_of(store.items()) == rows_of(movielog.item_supports(spark, sf))
    assert rows_of(store.rules()) == rows_of(movielog.association_rules(spark, sf))
    assert rows_of(clean) == rows_of(ratings.dropDuplicates(["file_seq"]))


def _upload(spark, upload_id, name, *lines):
    # Files made up for the test.
    at = datetime.datetime(2024, 1, upload_id)
    return spark.createDataFrame([(upload_id, name, i, line, at) for i, line in enumerate(("userId,movieId,rating,timestamp", *lines), 1)], UPLOADS)


def test_upload_ingest_takes_a_file_sent_again_once(spark, scratch_dir):
    landing = f"{scratch_dir}/landing"

    def ingested():
        found, bad = jobs.upload_ingest_stream(spark, jobs.upload_stream(spark, landing), f"{scratch_dir}/state")
        return rows_of(found.select("upload_id", "line_no", "user_id", "movie_id", "rating")), rows_of(bad.select("upload_id", "line_no"))

    _upload(spark, 1, "a.csv", "1,10,4.5,1700000000", "1,x,4.5,1700000000").coalesce(1).write.mode("append").parquet(landing)
    assert ingested() == ([(1, 2, 1, 10, 4.5)], [(1, 3)])
    # The first file comes again, in the same batch as a new one.
    again = _upload(spark, 2, "a.csv", "1,10,4.5,1700000000", "1,x,4.5,1700000000")
    again.union(_upload(spark, 3, "b.csv", "2,10,3.0,1700000000")).coalesce(1).write.mode("append").parquet(landing)
    assert ingested() == ([(1, 2, 1, 10, 4.5), (3, 2, 2, 10, 3.0)], [(1, 3)])
