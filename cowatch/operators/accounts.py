"""Accounts that stand out, and how rules please the users they lead on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.ranking import global_rank
from cowatch.operators import mining


def unusual_accounts(edges: DataFrame, min_items: int = 20, fence: float = 1.5) -> DataFrame:
    """``user_id, items, rarity`` of users whose items are far rarer than those of others.

    An item's rarity is the binary logarithm of all users over its users; a
    user's is the mean over the items held.  Of the users with ``min_items`` or
    more, those are returned whose rarity exceeds the upper quartile by more
    than ``fence`` times the distance of the quartiles.  Quartiles are exact: they
    are read from a distributed ranking, so no task holds all users.
    """
    users = edges.agg(F.countDistinct("user_id").alias("n"))
    supports = mining.item_supports(edges).select("item_id", F.log2(users.scalar() / F.col("support")).alias("rare"))
    rated = (edges.join(supports, "item_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("items"), F.avg("rare").alias("rarity"))
                  .where(F.col("items") >= min_items))
    places = global_rank(rated, ["rarity", "user_id"], "place")
    compared = rated.count()
    if not compared:
        return rated
    wanted = [1 + part * (compared - 1) / 4 for part in (1, 3)]
    near = {int(at) + i for at in wanted for i in (0, 1)}
    values = {r.place: r.rarity for r in places.where(F.col("place").isin(sorted(near))).select("place", "rarity").collect()}
    low, high = (values[int(at)] + (at % 1) * (values.get(int(at) + 1, values[int(at)]) - values[int(at)]) for at in wanted)
    return rated.where(F.col("rarity") > high + fence * (high - low))


def rule_satisfaction(rules: DataFrame, edges: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add to each rule how users of both items rate the consequent, and how those without the antecedent do.

    ``ratings`` has one valid ``rating`` for each ``user_id, item_id``.  The others'
    sums are those of all raters less those of both items' users, so
    no rule is joined to the users that it does not concern.
    """
    rated = ratings.join(rules.select(F.col("consequent").alias("item_id")).distinct(), "item_id", "left_semi")
    total = rated.groupBy(F.col("item_id").alias("consequent")).agg(F.count(F.lit(1)).alias("all_n"), F.sum("rating").alias("all_sum"))
    led = (edges.withColumnRenamed("item_id", "antecedent").join(rules.select("antecedent", "consequent"), "antecedent")
                .join(rated.withColumnRenamed("item_id", "consequent"), ["user_id", "consequent"])
                .groupBy("antecedent", "consequent").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("sum")))
    n, of_all = F.coalesce("n", F.lit(0)), F.coalesce("all_n", F.lit(0))
    others, rest = of_all - n, F.coalesce("all_sum", F.lit(0.0)) - F.coalesce("sum", F.lit(0.0))
    return (rules.join(led, ["antecedent", "consequent"], "left").join(total, "consequent", "left")
                 .select("antecedent", "consequent", "confidence", "support", n.alias("raters"), F.try_divide("sum", "n").alias("mean_rating"),
                         others.alias("other_raters"), F.try_divide(rest, others).alias("other_mean_rating")))
