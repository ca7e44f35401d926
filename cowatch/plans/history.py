"""Since when rules hold: supports that accumulate month by month, and the runs of months in which a rule is kept.

A user counts for a pair from the month in which the second of both films came.
So one count of pairs by that month, summed up over time, gives the supports of
every month; nothing is mined twice.  Only pairs with enough users at the end are
counted by month.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.checks import check_mining_params
from cowatch.operators import mining, pair_blocks


class _NewUsers(pair_blocks.Tally):
    """The users that came to a pair in each month, for pairs with ``least`` users or more."""

    columns, rounds = "new array<int>", 2

    def __init__(self, least: int, months: int):
        self.least, self.months = least, months

    def begin(self, cells):
        super().begin(cells)
        self.pairs = None

    def add(self, again, cell, low, high):
        if not again:
            return super().add(again, cell, low, high)
        if self.pairs is None:
            self.pairs = np.flatnonzero(self.users >= self.least)
            self.place = np.full(len(self.users), -1, np.int32)
            self.place[self.pairs] = np.arange(len(self.pairs))
            self.new = np.zeros(len(self.pairs) * self.months, np.int32)
        place, month = self.place[cell].astype(np.int64), np.maximum(low, high)
        kept = place >= 0
        np.add.at(self.new, place[kept] * self.months + month[kept], np.int32(1))

    def found(self, items):
        step = max(1, pair_blocks.AT_ONCE // self.months)
        for at in range(0, 0 if self.pairs is None else len(self.pairs), step):
            part = self.pairs[at:at + step]
            ends = np.arange(len(part) + 1, dtype=np.int32) * self.months
            yield part, pa.ListArray.from_arrays(ends, self.new[at * self.months:(at + step) * self.months])


def _kept_rules(months: int, min_support: int, min_pair_support: int, min_confidence: float):
    """Each month in which a pair makes a rule, from the new users of each month."""
    def run(batches):
        for batch in batches:
            pair, of_a, of_b = (np.cumsum(batch[name].flatten().to_numpy().reshape(-1, months), 1, dtype=np.int64) for name in ("new", "new_a", "new_b"))
            counted = (of_a >= min_support) & (of_b >= min_support) & (pair >= min_pair_support)
            items = [batch[name].to_numpy() for name in ("item_a", "item_b")]
            for (antecedent, consequent), users in ((items, of_a), (items[::-1], of_b)):
                confidence = pair / np.maximum(users, 1)
                row, month = np.nonzero(counted & (users > 0) & (confidence >= min_confidence))
                yield pa.RecordBatch.from_arrays([antecedent[row], consequent[row], (month + 1).astype(np.int32), confidence[row, month], pair[row, month]],
                                                 names=["antecedent", "consequent", "number", "confidence", "support"])
    return run


def rule_history(uses: DataFrame, months: DataFrame, min_support: int = 100, min_pair_support: int = 1, min_confidence: float = 0.7) -> DataFrame:
    """``antecedent, consequent, first_month, last_month, confidence, support``: each unbroken run of a rule.

    ``uses`` has ``user_id, item_id`` and the first day of the ``month`` in which
    the user first had the item; ``months`` lists all months with rows.  Nothing
    changes in months between them.  ``last_month`` is null where a run lasts until
    the end; confidence and support are those at the end of the run.
    """
    check_mining_params(min_support=min_support, min_pair_support=min_pair_support, min_confidence=min_confidence)
    months = months.select("month").distinct().withColumn("number", F.row_number().over(Window.orderBy("month")))
    many = months.count()
    frequent = mining.frequent_items(mining.item_supports(uses), min_support)
    ids, _ = pair_blocks.item_numbers(frequent)
    kept = mining.prune_edges(uses, frequent).join(F.broadcast(months), "month")
    # Supports only grow, so a pair that ends below this never made a rule.
    tally = _NewUsers(max(1, mining.least_rule_support(min_support, min_pair_support, min_confidence)), many)
    pairs = pair_blocks.tally_pairs(kept.select("user_id", "item_id", (F.col("number") - 1).alias("mark")), ids, tally, cells=pair_blocks.CELLS // 4)
    by_month = (kept.groupBy("item_id", "number").agg(F.count(F.lit(1)).cast("int").alias("n"))
                    .groupBy("item_id").agg(F.map_from_entries(F.collect_list(F.struct("number", "n"))).alias("n")))
    items = by_month.select("item_id", F.transform(F.sequence(F.lit(1), F.lit(many)), lambda m: F.coalesce(F.try_element_at("n", m), F.lit(0))).alias("new"))
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("item_id").alias(f"item_{side}"), F.col("new").alias(f"new_{side}")), f"item_{side}")
    rules = pairs.mapInArrow(_kept_rules(many, min_support, min_pair_support, min_confidence),
                             "antecedent long, consequent long, number int, confidence double, support long")
    in_order = Window.partitionBy("antecedent", "consequent").orderBy("number")
    runs = (rules.withColumn("run", F.col("number") - F.row_number().over(in_order)).groupBy("antecedent", "consequent", "run")
                 .agg(F.min("number").alias("first"), F.max(F.struct("number", "confidence", "support")).alias("end")))
    # A run ends before the next month with rows.
    following = months.select((F.col("number") - 1).alias("ended"), F.add_months("month", -1).alias("last_month"))
    began = months.select(F.col("number").alias("first"), F.col("month").alias("first_month"))
    return runs.join(F.broadcast(began), "first").join(F.broadcast(following), F.col("end.number") == F.col("ended"), "left").select(
        "antecedent", "consequent", "first_month", "last_month", "end.confidence", "end.support")
