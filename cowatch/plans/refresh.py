"""From partner uploads, catalog and log to fresh rules over the whole catalog.

The job chains four steps on one output folder: parse the uploads and set bad
records aside, merge new ratings into the log, bring the catalog up to date,
and mine.  The first three know what they have done, so a run that stopped
repeats nothing that is complete.  The rules belong to a state of log and
catalog; ``refreshed/`` lists the states whose rules are written, and a run that
finds its state there only reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.checks import check_mining_params
from cowatch.operators import mining
from cowatch.operators.cohort import watch_edges
from cowatch.operators.reporting import named_rules
from cowatch.plans import ingest
from cowatch.sources.sinks import overwrite_partitions, read_parquet_or_none

RULES = "antecedent bigint, consequent bigint, antecedent_title string, consequent_title string, confidence double, support bigint"


def refresh_rules(spark: SparkSession, movies: DataFrame, ratings: DataFrame, lines: DataFrame, out_dir: str, *,
                  min_support: int = 100, min_pair_support: int = 1, min_confidence: float = 0.7) -> DataFrame:
    """Take in the uploads and return the named rules, from ``out_dir/rules``.

    All films of the refreshed catalog and all users count; log rows without a
    user or of unknown films do not.
    """
    check_mining_params(min_support=min_support, min_pair_support=min_pair_support, min_confidence=min_confidence)
    records = ingest.classify_uploads(lines, out_dir)
    log = ingest.merge_uploaded_ratings(spark, ratings, lines, out_dir, records)
    catalog = ingest.upsert_catalog(spark, movies, lines, out_dir, records)
    state = f"{ingest.taken_in(spark, out_dir)}-{min_support}-{min_pair_support}-{min_confidence}"
    done = read_parquet_or_none(spark, f"{out_dir}/refreshed", "state string")
    if done is None or done.where(F.col("state") == state).isEmpty():
        known = catalog.select(F.col("movie_id").alias("item_id"), "title")
        edges = watch_edges(log.where(F.col("user_id").isNotNull()).withColumnRenamed("movie_id", "item_id").join(known, "item_id", "left_semi"))
        rules = mining.mine_pair_rules(edges, min_support=min_support, min_pair_support=min_pair_support, min_confidence=min_confidence,
                                       method="blocks")
        overwrite_partitions(named_rules(rules, known).withColumn("state", F.lit(state)), f"{out_dir}/rules", "state")
        spark.createDataFrame([(state,)], "state string").write.mode("append").parquet(f"{out_dir}/refreshed")
    return spark.read.schema(f"{RULES}, state string").parquet(f"{out_dir}/rules").where(F.col("state") == state).drop("state")
