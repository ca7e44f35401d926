"""Whole mining jobs, each one lazy plan from catalog and log to rules.

``mine_rules`` is the project's job: cohort selection, both Apriori passes,
rules by confidence and titles.  The other jobs reuse the same operators with
an extra grouping column, so that several cohorts, years or requests are
mined by one distributed plan instead of a loop of jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.checks import check_count, check_mining_params
from cowatch.functions.ranking import top_k_per_group
from cowatch.operators import cohort, mining
from cowatch.operators.encoding import current_titles
from cowatch.operators.reporting import named_rules

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "support"]
# Rule tables up to this many rows (about 30 bytes each) are shipped to every task.
RULE_BROADCAST_LIMIT = 1_000_000


@dataclass
class MiningRun:
    """The intermediate frames of one run; all lazy, none computed yet."""

    items: DataFrame      # item_id, position
    cut_log: DataFrame    # user_id, item_id, seq (+ any extra log columns)
    edges: DataFrame      # user_id, item_id, distinct
    supports: DataFrame   # item_id, support
    frequent: DataFrame   # item_id, support
    pairs: DataFrame      # item_a, item_b, support
    rules: DataFrame      # antecedent, consequent, confidence, support
    titles: DataFrame     # item_id, title of the selected items
    num_items: int | None = None  # the cap on items, which bounds every per-item table


def mining_run(catalog: DataFrame, log: DataFrame, *, num_items: int | None = 100,
               num_users: int | None = None, min_support: int = 100, min_pair_support: int = 1,
               min_confidence: float = 0.7, method: str = "explode") -> MiningRun:
    """Build every frame of a run; parameters are checked before any read."""
    check_mining_params(num_items=num_items, num_users=num_users, min_support=min_support,
                        min_pair_support=min_pair_support, min_confidence=min_confidence)
    items = cohort.first_items(catalog, num_items)
    cut = cohort.restrict_items(log, items, bounded=num_items)
    if num_users is not None:
        cut = cohort.restrict_users(cut, cohort.first_users(cut, num_users))
    edges = cohort.watch_edges(cut)
    supports = mining.item_supports(edges)
    frequent = mining.frequent_items(supports, min_support)
    pairs = mining.pair_counts(edges, min_support, min_pair_support, supports=supports, method=method,
                               longest=num_items)
    rules = mining.association_rules(pairs, supports, min_confidence)
    titles = current_titles(catalog.join(items.select("item_id"), "item_id", "left_semi"))
    return MiningRun(items, cut, edges, supports, frequent, pairs, rules, titles, num_items)


def mine_rules(catalog: DataFrame, log: DataFrame, *, num_items: int | None = 100,
               num_users: int | None = None, min_support: int = 100, min_pair_support: int = 1,
               min_confidence: float = 0.7) -> DataFrame:
    """Catalog and log to named co-watch rules ``a -> b`` kept by confidence.

    ``num_users=None`` means no cap; ``num_items=None`` takes the whole
    catalog.  Raising any threshold only removes rows.
    """
    run = mining_run(catalog, log, num_items=num_items, num_users=num_users, min_support=min_support,
                     min_pair_support=min_pair_support, min_confidence=min_confidence)
    return named_rules(run.rules, run.titles)


def cohort_sweep(catalog: DataFrame, log: DataFrame, user_counts: Sequence[int], *,
                 num_items: int | None = 20, min_support: int = 10, min_pair_support: int = 1,
                 min_confidence: float = 0.7) -> DataFrame:
    """Rules for several nested cohort sizes in one table keyed by ``num_users``.

    Users are ranked once; a user of rank ``r`` belongs to every cohort of
    size at least ``r``, so its edges are copied only into those cohorts and
    every later aggregate and join carries ``num_users`` in its key.
    """
    sizes = sorted(set(user_counts))
    for n in sizes:
        check_count("user count", n)
    check_mining_params(num_items=num_items, min_support=min_support,
                        min_pair_support=min_pair_support, min_confidence=min_confidence)
    items = cohort.first_items(catalog, num_items)
    cut = cohort.restrict_items(log, items, bounded=num_items)
    ranks = cohort.first_users(cut, max(sizes) if sizes else 0)
    member_of = F.filter(F.array(*[F.lit(n).cast("long") for n in sizes]),
                         lambda s: s >= F.col("position"))
    edges = (cohort.watch_edges(cut).join(ranks, "user_id")
                   .select(F.explode(member_of).alias("num_users"), "user_id", "item_id"))
    return mining.mine_pair_rules(edges, min_support=min_support, min_pair_support=min_pair_support,
                                  min_confidence=min_confidence, by=["num_users"])


def rules_with_lift(run: MiningRun) -> DataFrame:
    """Kept rules with lift; N is the number of users with at least one edge."""
    n = run.edges.agg(F.countDistinct("user_id").alias("n"))
    return mining.rule_lift(run.rules, run.supports, n).select(*RULE_COLUMNS, "lift")


def similar_items(run: MiningRun, k: int = 10) -> DataFrame:
    """For each frequent item, its ``k`` partners most often held by the same users."""
    check_count("k", k)
    p = run.pairs
    both = p.select(F.col("item_a").alias("movie_id"), F.col("item_b").alias("other_id"), "support") \
            .unionByName(p.select(F.col("item_b").alias("movie_id"), F.col("item_a").alias("other_id"),
                                  "support"))
    sup = run.supports.select(F.col("item_id").alias("movie_id"), F.col("support").alias("_own"))
    ranked = top_k_per_group(both, ["movie_id"], [F.desc("support"), F.asc("other_id")], k)
    return (ranked.join(sup, "movie_id")
                  .select("movie_id", F.col("rank").cast("int").alias("rank"), "other_id", "support",
                          F.try_divide(F.col("support").cast("double"), F.col("_own").cast("double")).alias("confidence")))


def recommend_from(rules: DataFrame, edges: DataFrame, k: int) -> DataFrame:
    """Per user of ``edges``, the best ``k`` consequents of rules whose antecedent the user holds and not yet watched.

    A candidate's score is its best rule confidence, and its support that of
    the best-scoring rule (the greatest if several tie).
    """
    rules = rules.select(F.col("antecedent").alias("item_id"), "consequent", "confidence", "support")
    cand = (edges.join(rules, "item_id")
                 .select("user_id", F.col("consequent").alias("movie_id"), "confidence", "support"))
    cand = cand.join(edges.select("user_id", F.col("item_id").alias("movie_id")), ["user_id", "movie_id"], "left_anti")
    best = (cand.groupBy("user_id", "movie_id")
                .agg(F.max(F.struct("confidence", "support")).alias("_best"))
                .select("user_id", "movie_id", F.col("_best.confidence").alias("score"),
                        F.col("_best.support").alias("support")))
    ranked = top_k_per_group(best, ["user_id"], [F.desc("score"), F.desc("support"), F.asc("movie_id")], k)
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score", "support")


def recommend(run: MiningRun, k: int = 5) -> DataFrame:
    """Recommendations for every user of a run.

    The rules table is at most ``num_items^2`` rows; it is broadcast to the
    edges when that bound is small, and joined by Spark's own choice otherwise.
    """
    check_count("k", k)
    small = run.num_items is not None and run.num_items ** 2 <= RULE_BROADCAST_LIMIT
    return recommend_from(F.broadcast(run.rules) if small else run.rules, run.edges, k)


def grouped_rules(catalog: DataFrame, log: DataFrame, group: F.Column, group_name: str, *,
                  num_items: int | None = 100, min_support: int = 20, min_pair_support: int = 1,
                  min_confidence: float = 0.7, with_lift: bool = False) -> DataFrame:
    """Rules mined separately per value of ``group`` over one item selection.

    ``group`` is an expression over log columns (for example the year of
    rating time); edges are distinct within a group.  ``with_lift`` adds the
    lift of each rule within its group, against the group's users.
    """
    check_mining_params(num_items=num_items, min_support=min_support,
                        min_pair_support=min_pair_support, min_confidence=min_confidence)
    items = cohort.first_items(catalog, num_items)
    cut = cohort.restrict_items(log, items, bounded=num_items).withColumn(group_name, group)
    edges = cohort.watch_edges(cut, by=[group_name])
    supports = mining.item_supports(edges, [group_name])
    pairs = mining.pair_counts(edges, min_support, min_pair_support, [group_name], supports=supports)
    rules = mining.association_rules(pairs, supports, min_confidence, [group_name])
    if not with_lift:
        return rules
    users = edges.groupBy(group_name).agg(F.countDistinct("user_id").alias("n"))
    return mining.rule_lift(rules, supports, users, by=[group_name]) \
        .select(group_name, *RULE_COLUMNS, "lift")


def compare_rules(before: DataFrame, after: DataFrame) -> DataFrame:
    """Which rules appeared, vanished or stayed between two rule sets."""
    b = before.select("antecedent", "consequent", F.col("confidence").alias("confidence_before"))
    a = after.select("antecedent", "consequent", F.col("confidence").alias("confidence_after"))
    out = b.join(a, ["antecedent", "consequent"], "full_outer")
    status = (F.when(F.col("confidence_before").isNotNull() & F.col("confidence_after").isNotNull(), "kept")
               .when(F.col("confidence_after").isNotNull(), "new").otherwise("gone"))
    return out.select("antecedent", "consequent", "confidence_before", "confidence_after",
                      status.alias("status"))


def holdout_hit_rate(train: MiningRun, test_log: DataFrame) -> DataFrame:
    """How often a training rule ``a -> b`` comes true later.

    Eligible users hold ``a`` and not ``b`` in training; a hit is an eligible
    user with a test row of ``b``.  Hits are counted like pairs: per user,
    every training item crossed with every consequent the user first
    watches in the test rows, so no rule is ever joined to whole user lists.
    """
    rules = train.rules
    consequents = rules.select(F.col("consequent").alias("item_id")).distinct()
    antecedents = rules.select(F.col("antecedent").alias("item_id")).distinct()
    fresh = (test_log.select("user_id", "item_id").distinct()
                     .join(consequents, "item_id", "left_semi")
                     .join(train.edges, ["user_id", "item_id"], "left_anti")
                     .select("user_id", F.col("item_id").alias("consequent")))
    held = train.edges.join(antecedents, "item_id", "left_semi") \
                      .select("user_id", F.col("item_id").alias("antecedent"))
    hits = (held.join(fresh, "user_id").groupBy("antecedent", "consequent")
                .agg(F.count(F.lit(1)).alias("hits")))
    ante = train.supports.select(F.col("item_id").alias("antecedent"), F.col("support").alias("_ante"))
    out = (rules.join(ante, "antecedent")
                .join(hits, ["antecedent", "consequent"], "left")
                .withColumn("eligible", F.col("_ante") - F.col("support"))
                .withColumn("hits", F.coalesce("hits", F.lit(0)).cast("long")))
    rate = F.when(F.col("eligible") > 0, F.try_divide(F.col("hits").cast("double"), F.col("eligible").cast("double")))
    return out.select("antecedent", "consequent", F.col("confidence").alias("train_confidence"),
                      "eligible", "hits", rate.alias("hit_rate"))
