"""Replay the past to compare recommenders: learn before a moment, count what users took after it.

Recommendations are ranked per user among the items that the user does not hold.
For the most popular items this needs no join of users with items: from the popularity
ranks of the items held follows which ranks are the first that the user lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.checks import check_count
from cowatch.functions.ranking import global_rank
from cowatch.operators import mining
from cowatch.plans import mine


def popularity_ranks(items: DataFrame, supports: DataFrame) -> DataFrame:
    """``item_id, place``: items by users, falling, then by id; items without users come last."""
    counted = items.select("item_id").distinct().join(supports, "item_id", "left")
    return global_rank(counted.select("item_id", (-F.coalesce("support", F.lit(0))).alias("less")), ["less", "item_id"], "place").select("item_id", "place")


def popular_unseen(edges: DataFrame, places: DataFrame, k: int) -> DataFrame:
    """``user_id, rank, item_id``: each user's ``k`` most popular items that are not in ``edges``.

    In the order of popularity, the i-th item held has ``place - i`` missing
    ones before it.  So the j-th missing item has the place ``j`` plus the number
    of items held with fewer than ``j`` missing before them.
    """
    in_order = Window.partitionBy("user_id").orderBy("place")
    held = edges.join(places, "item_id").select("user_id", (F.col("place") - F.row_number().over(in_order)).alias("missing"))
    before = held.groupBy("user_id").agg(*[F.count_if(F.col("missing") < j).alias(f"_{j}") for j in range(1, k + 1)])
    wanted = before.select("user_id", F.inline(F.array(*[F.struct(F.lit(j).alias("rank"), (F.col(f"_{j}") + j).alias("place")) for j in range(1, k + 1)])))
    return wanted.join(places, "place").select("user_id", "rank", "item_id")


def backtest(items: DataFrame, train: DataFrame, later: DataFrame, *, k: int = 5, min_support: int = 100,
             min_pair_support: int = 1, min_confidence: float = 0.7) -> DataFrame:
    """``recommender, k, users, recommended, hits, precision, recall`` for rules and popularity, and 1 to ``k`` films.

    ``train`` and ``later`` hold distinct ``user_id, item_id``.  Users with items
    in both count; targets are their later items that they did not hold in
    training.  There are always two rows for each number of films; ratios
    without a divisor are null.
    """
    check_count("k", k)
    supports = mining.item_supports(train)
    targets = later.join(train, ["user_id", "item_id"], "left_anti").join(train.select("user_id").distinct(), "user_id", "left_semi")
    known = train.join(targets.select("user_id").distinct(), "user_id", "left_semi")
    least = mining.least_rule_support(min_support, min_pair_support, min_confidence)
    pairs = mining.pair_counts(train, min_support, least, supports=supports, method="blocks")
    rules = mining.association_rules(pairs, supports, min_confidence)
    by_rules = mine.recommend_from(rules, known, k).select("user_id", "rank", F.col("movie_id").alias("item_id"))
    by_popularity = popular_unseen(known, popularity_ranks(items, supports), k)
    given = (by_rules.withColumn("recommender", F.lit("rules")).unionByName(by_popularity.withColumn("recommender", F.lit("popular")))
                     .join(targets.withColumn("hit", F.lit(1)), ["user_id", "item_id"], "left")
                     .groupBy("recommender", "rank").agg(F.count(F.lit(1)).alias("recommended"), F.count("hit").alias("hits")))
    totals = targets.agg(F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("targets"))
    wanted = train.sparkSession.createDataFrame([(name, n) for name in ("rules", "popular") for n in range(1, k + 1)], "recommender string, k int")
    # All that follow have at most two rows for each number of films.
    found = (wanted.join(F.broadcast(given), (wanted["recommender"] == given["recommender"]) & (given["rank"] <= wanted["k"]), "left")
                   .groupBy(wanted["recommender"], "k").agg(F.coalesce(F.sum("recommended"), F.lit(0)).alias("recommended"), F.coalesce(F.sum("hits"), F.lit(0)).alias("hits")))
    hits = F.col("hits").cast("double")
    return found.join(F.broadcast(totals)).select(
        "recommender", "k", "users", "recommended", "hits", F.try_divide(hits, F.col("recommended").cast("double")).alias("precision"),
        F.try_divide(hits, F.col("targets").cast("double")).alias("recall"))
