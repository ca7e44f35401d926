"""Pairs of items that users take in a set order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.operators import mining, pair_blocks


class _Orders(pair_blocks.Tally):
    """Users who had the lower item first (``up``), and those who had the higher one first (``down``)."""

    columns = "up long, down long"

    def begin(self, cells):
        self.up, self.down = np.zeros(cells, np.int32), np.zeros(cells, np.int32)

    def add(self, again, cell, low, high):
        np.add.at(self.up, cell[low < high], np.int32(1))
        np.add.at(self.down, cell[low > high], np.int32(1))

    def found(self, items):
        cells = np.flatnonzero(np.maximum(self.up, self.down) >= max(self.least, 1))
        yield cells, self.up[cells].astype(np.int64), self.down[cells].astype(np.int64)


def first_uses(log: DataFrame) -> DataFrame:
    """``user_id, item_id, at``: when each user first had each item; copies and later uses don't matter."""
    return log.groupBy("user_id", "item_id").agg(F.min("at").alias("at"))


def order_rules(uses: DataFrame, min_support: int = 100, min_confidence: float = 0.7) -> DataFrame:
    """``first_item, next_item, support, confidence`` of pairs that users mostly take in this order.

    ``support`` counts users who had the first item strictly earlier; equal
    times count for neither direction.  Confidence is that count over the users
    of both directions.  Items held by fewer than ``min_support`` users cannot
    reach it and are dropped before pairing.  Both directions of a pair are
    counted together, by the smaller id, in blocks of pairs.
    """
    frequent = mining.frequent_items(mining.item_supports(uses), min_support)
    ids, _ = pair_blocks.item_numbers(frequent)
    # Only the order of a user's times matters, so their ranks stand for them.
    ranked = uses.select("user_id", "item_id", F.dense_rank().over(Window.partitionBy("user_id").orderBy("at")).alias("mark"))
    counted = pair_blocks.tally_pairs(ranked, ids, _Orders(min_support)).withColumnsRenamed({"item_a": "low", "item_b": "high"})
    both = counted.select((F.col("up") + F.col("down")).alias("users"), F.inline(F.array(
        F.struct(F.col("low").alias("first_item"), F.col("high").alias("next_item"), F.col("up").alias("support")),
        F.struct(F.col("high").alias("first_item"), F.col("low").alias("next_item"), F.col("down").alias("support")))))
    return (both.withColumn("confidence", F.try_divide(F.col("support").cast("double"), F.col("users").cast("double")))
                .where((F.col("support") >= min_support) & (F.col("confidence") >= min_confidence))
                .select("first_item", "next_item", "support", "confidence"))
