"""Naming, ranking and wording of pairs and rules.

Titles are attached after the confidence cut, so only kept rows pay for
the lookup.  A null title is written as the item id wherever text is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EM_DASH = "—"   # separates a pair from its count in pair sentences
ARROW = "→"     # joins antecedent and consequent in chart labels


def _name(title: str, item: str) -> F.Column:
    return F.coalesce(F.col(title), F.col(item).cast("string"))


def named_pairs(pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Add ``title_a`` and ``title_b`` to each pair."""
    ta = titles.select(F.col("item_id").alias("item_a"), F.col("title").alias("title_a"))
    tb = titles.select(F.col("item_id").alias("item_b"), F.col("title").alias("title_b"))
    return (pairs.join(ta, "item_a", "left").join(tb, "item_b", "left")
                 .select("item_a", "item_b", "title_a", "title_b", "support"))


def named_rules(rules: DataFrame, titles: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``antecedent_title`` and ``consequent_title`` to each rule."""
    ta = titles.select(F.col("item_id").alias("antecedent"), F.col("title").alias("antecedent_title"))
    tc = titles.select(F.col("item_id").alias("consequent"), F.col("title").alias("consequent_title"))
    return (rules.join(ta, "antecedent", "left").join(tc, "consequent", "left")
                 .select(*by, "antecedent", "consequent", "antecedent_title", "consequent_title",
                         "confidence", "support"))


def pair_sentence() -> F.Column:
    """``'<A> & <B> — watched together by <n> users'``."""
    return F.concat(_name("title_a", "item_a"), F.lit(" & "), _name("title_b", "item_b"),
                    F.lit(f" {EM_DASH} watched together by "), F.col("support").cast("string"),
                    F.lit(" users"))


def rule_sentence() -> F.Column:
    """``"If a user watches 'A', they also watch 'B' with confidence 0.75 (support=3)"``.

    The confidence is rounded half to even from its exact binary value, as
    ``format_number`` does, and always shows two decimals.
    """
    return F.concat(F.lit("If a user watches '"), _name("antecedent_title", "antecedent"),
                    F.lit("', they also watch '"), _name("consequent_title", "consequent"),
                    F.lit("' with confidence "), F.format_number("confidence", 2),
                    F.lit(" (support="), F.col("support").cast("string"), F.lit(")"))


def describe_pairs(named: DataFrame) -> DataFrame:
    """One sentence per named pair."""
    return named.select("item_a", "item_b", pair_sentence().alias("sentence"))


def describe_rules(named: DataFrame) -> DataFrame:
    """One sentence per named rule."""
    return named.select("antecedent", "consequent", rule_sentence().alias("sentence"))


def pair_report(named: DataFrame) -> DataFrame:
    """Named pairs with their sentence."""
    return named.withColumn("sentence", pair_sentence())


def _check_n(name: str, n: int) -> None:
    if isinstance(n, bool) or not isinstance(n, int) or n < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {n!r}")


def top_rules(named: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most confident rules with a chart label ``'A → B'``.

    Order: confidence, then support, both descending, then antecedent and
    consequent ascending, so ties are stable.  Spark runs the order-and-limit
    as a per-partition top-k merged in one step.
    """
    _check_n("k", k)
    order = [F.desc("confidence"), F.desc("support"), F.asc("antecedent"), F.asc("consequent")]
    top = named.orderBy(*order).limit(k)
    label = F.concat(_name("antecedent_title", "antecedent"), F.lit(f" {ARROW} "),
                     _name("consequent_title", "consequent"))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "antecedent", "consequent", label.alias("label"), "confidence", "support")


def preview(df: DataFrame, n: int = 10, keys: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows ordered by ``keys`` (default: the first two columns, the ids).

    A quick look, not a ranking.
    """
    _check_n("n", n)
    return df.orderBy(*(keys or df.columns[:2])).limit(n)
