"""The two Apriori passes and rule derivation.

Pass 1 counts users per item and keeps the frequent items.  Pass 2 removes
infrequent items from every basket (the Apriori pruning step, which must
come before pairing), emits every unordered pair once with the smaller id
first and counts users per pair.  Pairs are *not* thresholded by the item
support; ``min_pair_support`` (default 1) is the only pair cut, and setting
it to ``min_support`` gives the textbook algorithm.  Rules try both
directions of each pair and keep those whose confidence, pair support over
antecedent support, reaches the threshold.

Every function takes ``by``: extra grouping columns carried through every
aggregate and join key.  With ``by`` one plan mines many independent
groups at once (cohort sizes, years, requests) without a loop on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators import pair_blocks

Threshold = int | float | Column
# Longer baskets are cut into blocks of so many items before pairing.
BLOCK_ITEMS = 256


def item_supports(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Users per item over distinct edges; an item nobody holds has no row."""
    return edges.groupBy(*by, "item_id").agg(F.count(F.lit(1)).alias("support"))


def item_supports_from_baskets(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """As :func:`item_supports`, from ``items`` arrays of distinct items."""
    flat = baskets.select(*by, F.explode("items").alias("item_id"))
    return item_supports(flat, by)


def frequent_items(supports: DataFrame, min_support: Threshold = 100) -> DataFrame:
    """Items with ``support >= min_support`` (inclusive)."""
    return supports.where(F.col("support") >= min_support)


def prune_edges(edges: DataFrame, frequent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Drop edges to infrequent items: the Apriori step before pairing."""
    return edges.join(frequent.select(*by, "item_id"), [*by, "item_id"], "left_semi")


def baskets(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Each user's distinct items in ascending order, as ``items``."""
    return edges.groupBy(*by, "user_id").agg(
        F.sort_array(F.collect_set("item_id")).alias("items"))


def prune_baskets(edges: DataFrame, frequent: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Baskets holding only frequent items; users left with none have no row."""
    return baskets(prune_edges(edges, frequent, by), by)


def array_pairs(rows: DataFrame, column: str, first: str, second: str, *, longest: int | None = None) -> DataFrame:
    """Every two elements of an array, the earlier as ``first`` and the later as ``second``.

    An array of more than ``BLOCK_ITEMS`` elements is cut into blocks, and each
    two blocks meet in a group of their own.  So a very long array is paired
    by many tasks, and each element is sent once for each block it meets.
    ``longest`` is a proven bound on the lengths; a small one leaves out that step.
    """
    keep, size = [c for c in rows.columns if c != column], F.size(column)
    met = rows.where((size >= 2) & (size <= BLOCK_ITEMS)).select(
        *keep, F.col(column).alias("_left"), F.col(column).alias("_right"), F.lit(True).alias("_same"))
    if longest is None or longest > BLOCK_ITEMS:
        last = F.ceil(size / BLOCK_ITEMS).cast("int") - 1
        blocks = F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            i.alias("_block"), last.alias("_last"), F.slice(column, i * BLOCK_ITEMS + 1, BLOCK_ITEMS).alias("_part")))
        meeting = F.transform(F.sequence(F.lit(0), F.col("_last")), lambda i: F.struct(
            F.least(i, "_block").alias("_low"), F.greatest(i, "_block").alias("_high")))
        cut = (rows.where(size > BLOCK_ITEMS).select(*keep, F.inline(blocks))
                   .select(*keep, "_block", "_part", F.inline(meeting))
                   .groupBy(*keep, "_low", "_high")
                   .agg(F.min_by("_part", "_block").alias("_left"), F.max_by("_part", "_block").alias("_right")))
        met = met.unionByName(cut.select(*keep, "_left", "_right", (F.col("_low") == F.col("_high")).alias("_same")))
    later = F.when(F.col("_same"), F.slice("_right", F.col("_at") + 2, F.size("_right"))).otherwise(F.col("_right"))
    return (met.select(*keep, "_right", "_same", F.posexplode("_left").alias("_at", first))
               .select(*keep, first, F.explode(later).alias(second)))


def basket_pairs(basket_df: DataFrame, by: Sequence[str] = (), *, longest: int | None = None) -> DataFrame:
    """Every unordered pair in each basket once, ``item_a < item_b``; ``longest`` as in :func:`array_pairs`."""
    return array_pairs(basket_df.select(*by, "user_id", "items"), "items", "item_a", "item_b", longest=longest)


def edge_pairs(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The same pairs as :func:`basket_pairs`, by a self-join of edges on the user.

    A sort-merge join on the user lets adaptive execution split a user with
    a very long basket across tasks.
    """
    left = edges.select(*by, "user_id", F.col("item_id").alias("item_a"))
    right = edges.select(*by, "user_id", F.col("item_id").alias("item_b"))
    return left.join(right, [*by, "user_id"]).where(F.col("item_a") < F.col("item_b"))


def count_pairs(pairs: DataFrame, min_pair_support: Threshold = 1,
                by: Sequence[str] = ()) -> DataFrame:
    """Users per pair; partial counts are combined before the shuffle."""
    counted = pairs.groupBy(*by, "item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
    if not (isinstance(min_pair_support, int) and min_pair_support <= 1):
        counted = counted.where(F.col("support") >= min_pair_support)
    return counted


def pair_counts(edges: DataFrame, min_support: Threshold = 100, min_pair_support: Threshold = 1,
                by: Sequence[str] = (), *, supports: DataFrame | None = None,
                method: str = "explode", longest: int | None = None) -> DataFrame:
    """Users per pair of frequent items, from distinct edges.

    ``method`` is ``"explode"`` (baskets, then pairs), ``"join"`` (a
    self-join of pruned edges) or ``"blocks"`` (:func:`pair_blocks.count_pairs`,
    for a whole catalog with numeric ids, without ``by``); all give the same
    counts.  ``longest`` is a proven bound on the items of a basket.
    """
    if supports is None:
        supports = item_supports(edges, by)
    if method == "blocks":
        if by:
            raise ValueError("pairs of groups are not counted in blocks")
        return pair_blocks.count_pairs(edges, frequent_items(supports, min_support), min_pair_support)
    pruned = prune_edges(edges, frequent_items(supports, min_support), by)
    if method == "join":
        pairs = edge_pairs(pruned, by)
    elif method == "explode":
        pairs = basket_pairs(baskets(pruned, by), by, longest=longest)
    else:
        raise ValueError(f"unknown pair method {method!r}")
    return count_pairs(pairs, min_pair_support, by)


def association_rules(pairs: DataFrame, supports: DataFrame, min_confidence: Threshold = 0.7,
                      by: Sequence[str] = ()) -> DataFrame:
    """Rules ``antecedent -> consequent`` from pair counts and item supports.

    Both directions of each pair are tried.  Confidence is one double
    division of the pair support by the antecedent support; a direction
    whose antecedent support is missing or zero is skipped alone.  The
    reported support is the pair's.
    """
    both = pairs.select(*by, F.inline(F.array(
        F.struct(F.col("item_a").alias("antecedent"), F.col("item_b").alias("consequent"),
                 F.col("support").alias("support")),
        F.struct(F.col("item_b").alias("antecedent"), F.col("item_a").alias("consequent"),
                 F.col("support").alias("support")))))
    ante = supports.select(*by, F.col("item_id").alias("antecedent"),
                           F.col("support").alias("_ante_support"))
    rules = (both.join(ante, [*by, "antecedent"])
                 .where(F.col("_ante_support") > 0)
                 .withColumn("confidence",
                             F.try_divide(F.col("support").cast("double"), F.col("_ante_support").cast("double"))))
    if isinstance(min_confidence, Column) or min_confidence > 0:
        rules = rules.where(F.col("confidence") >= min_confidence)
    return rules.select(*by, "antecedent", "consequent", "confidence", "support")


def least_rule_support(min_support: int, min_pair_support: int, min_confidence: float) -> int:
    """No pair with fewer users makes a rule: its antecedent has ``min_support`` users at least."""
    return max(min_pair_support, int(min_support * min_confidence * (1 - 1e-9)))


def rule_lift(rules: DataFrame, supports: DataFrame, num_users: DataFrame,
              by: Sequence[str] = ()) -> DataFrame:
    """Add ``lift = confidence / (supp(consequent) / N)`` in double.

    ``num_users`` holds N in column ``n``: one row per ``by`` group, joined
    on the group, or a single row read as a scalar subquery when ``by`` is
    empty.
    """
    cons = supports.select(*by, F.col("item_id").alias("consequent"),
                           F.col("support").alias("_cons_support"))
    out = rules.join(cons, [*by, "consequent"])
    if by:
        out = out.join(num_users.select(*by, "n"), list(by))
        n = F.col("n")
    else:
        n = num_users.select("n").scalar()
    return out.withColumn(
        "lift", F.try_divide(F.col("confidence"), F.try_divide(F.col("_cons_support").cast("double"), n.cast("double")))
    ).drop("_cons_support", "n")


def mine_pair_rules(edges: DataFrame, *, min_support: Threshold = 100, min_pair_support: Threshold = 1,
                    min_confidence: Threshold = 0.7, by: Sequence[str] = (),
                    method: str = "explode") -> DataFrame:
    """Distinct edges to kept rules, both passes in one plan."""
    supports = item_supports(edges, by)
    if method == "blocks":
        min_pair_support = least_rule_support(min_support, min_pair_support, min_confidence)
    pairs = pair_counts(edges, min_support, min_pair_support, by, supports=supports, method=method)
    return association_rules(pairs, supports, min_confidence, by)
