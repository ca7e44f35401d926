"""The same rule mining over an order schema: which part brands customers buy.

Customers are the users and part brands the items.  The catalog is the
``part`` table (item = the number after ``#`` in ``p_brand``, title =
``p_brand``, position = ``p_partkey``); the log is ``lineitem`` joined to
``orders`` and ``part`` (user = ``o_custkey``, position = ``o_orderkey``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.plans import mine
from cowatch.sources.tables import table


def brand_catalog(part: DataFrame) -> DataFrame:
    brand_no = F.regexp_extract("p_brand", r"#(\d+)", 1)
    return part.select(F.when(brand_no != "", brand_no.cast("long")).alias("item_id"),
                       F.col("p_brand").alias("title"), F.col("p_partkey").cast("long").alias("seq"))


def purchase_log(part: DataFrame, orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    brands = brand_catalog(part).select(F.col("seq").alias("l_partkey"), "item_id")
    lines = lineitem.select("l_orderkey", "l_partkey")
    buyers = orders.select(F.col("o_orderkey").alias("l_orderkey"), "o_custkey")
    return (lines.join(buyers, "l_orderkey").join(brands, "l_partkey")
                 .select(F.col("o_custkey").cast("long").alias("user_id"), "item_id",
                         F.col("l_orderkey").cast("long").alias("seq"))
                 .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                        & F.col("seq").isNotNull()))


def brand_co_purchase_rules(spark: SparkSession, data_dir: str, num_items: int = 100,
                            min_support: int = 100, min_confidence: float = 0.7) -> DataFrame:
    """Named brand rules ``a -> b`` at the mining defaults."""
    part = table(spark, data_dir, "part")
    catalog = brand_catalog(part).where(F.col("item_id").isNotNull())
    log = purchase_log(part, table(spark, data_dir, "orders"), table(spark, data_dir, "lineitem"))
    return mine.mine_rules(catalog, log, num_items=num_items, min_support=min_support,
                           min_confidence=min_confidence)
