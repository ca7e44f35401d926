"""Stored supports that grow batch by batch, with an atomic commit per batch.

A state folder holds:

* ``edges/`` - distinct (user, item) edges, partitioned by ``bucket``, a hash of
  the user, and by the batch ``b`` that first saw them.  A batch reads only the
  buckets of its own users;
* ``items/``, ``pairs/`` and, optionally, ``rules/`` - item and pair supports and
  the kept rules.  Batches take turns in two partitions, ``slot``, so the current
  and the previous version are there, however many batches came;
* ``rule_changes/`` - the rules upserted or deleted by each batch;
* ``commits/`` - the ids of committed batches and their slots.

A batch writes its partitions with dynamic partition overwrite and then
appends its id to ``commits``.  Readers only look at committed batches, so a
batch stopped half way leaves nothing visible, and rerunning it rewrites the
same partitions.  A batch id at or below the last commit is skipped, which
makes replays of a batch (for example by a restarted stream) harmless.

Only the new edges of a batch are paired: each is crossed with the user's
earlier edges and with the user's other new edges, so a pair of a user is
counted exactly once, in the batch where its second item arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators import mining
from cowatch.sources.sinks import overwrite_partitions, read_parquet_or_none

EDGE_SCHEMA = "user_id bigint, item_id bigint"
ITEM_SCHEMA = "item_id bigint, support bigint"
PAIR_SCHEMA = "item_a bigint, item_b bigint, support bigint"
# Parts that users are dealt to; each holds its share of the edges of every batch.
BUCKETS = 8
RULE_SCHEMA = "antecedent bigint, consequent bigint, confidence double, support bigint"


class SupportStore:
    """Item and pair supports kept in ``root`` and updated one batch at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    # -- commits ---------------------------------------------------------
    def _last(self) -> tuple[int | None, int]:
        """The last committed batch and its slot."""
        commits = read_parquet_or_none(self.spark, f"{self.root}/commits", "batch bigint, slot int")
        last = None if commits is None else commits.agg(F.max(F.struct("batch", "slot"))).first()[0]
        return (None, 1) if last is None else (last.batch, last.slot)

    def last_commit(self) -> int | None:
        return self._last()[0]

    def _commit(self, batch_id: int, slot: int) -> None:
        self.spark.createDataFrame([(batch_id, slot)], "batch bigint, slot int") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    # -- reads of committed state -----------------------------------------
    def _version(self, name: str, schema: str, batch_id: int | None, slot: int) -> DataFrame:
        table = read_parquet_or_none(self.spark, f"{self.root}/{name}", f"{schema}, v bigint, slot int") if batch_id is not None else None
        if table is None:
            return self.spark.createDataFrame([], schema)
        return table.where((F.col("slot") == slot) & (F.col("v") == batch_id)).drop("v", "slot")

    def _write(self, rows: DataFrame, name: str, schema: str, batch_id: int, slot: int) -> DataFrame:
        overwrite_partitions(rows.withColumns({"v": F.lit(batch_id).cast("bigint"), "slot": F.lit(slot)}), f"{self.root}/{name}", "slot")
        return self._version(name, schema, batch_id, slot)

    def _edges(self, upto: int | None, buckets: list[int] | None = None) -> DataFrame:
        table = read_parquet_or_none(self.spark, f"{self.root}/edges", f"{EDGE_SCHEMA}, bucket int, b bigint") if upto is not None else None
        if table is None:
            return self.spark.createDataFrame([], EDGE_SCHEMA)
        if buckets is not None:
            table = table.where(F.col("bucket").isin(buckets))
        return table.where(F.col("b") <= upto).select("user_id", "item_id")

    def edges(self) -> DataFrame:
        return self._edges(self.last_commit())

    def items(self) -> DataFrame:
        return self._version("items", ITEM_SCHEMA, *self._last())

    def pairs(self) -> DataFrame:
        return self._version("pairs", PAIR_SCHEMA, *self._last())

    def rules(self) -> DataFrame:
        return self._version("rules", RULE_SCHEMA, *self._last())

    # -- one batch ----------------------------------------------------------
    def apply(self, batch_rows: DataFrame, batch_id: int, rules: dict | None = None) -> bool:
        """Merge the ``user_id, item_id`` rows of one batch; False if already committed.

        ``rules``, when given, holds ``min_support``, ``min_pair_support`` and
        ``min_confidence``; the rules table is then refreshed in the same batch.
        """
        last, old_slot = self._last()
        if last is not None and batch_id <= last:
            return False
        slot = 1 - old_slot
        bucket = F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")
        incoming = batch_rows.select("user_id", "item_id").distinct().withColumn("bucket", bucket)
        buckets = [r.bucket for r in incoming.select("bucket").distinct().collect()]
        # Only the stored edges of this batch's users can matter.
        touched = self._edges(last, buckets).join(incoming.select("user_id").distinct(), "user_id", "left_semi")
        fresh = (incoming.join(touched, ["user_id", "item_id"], "left_anti")
                         .withColumn("b", F.lit(batch_id).cast("bigint")).repartition("bucket", F.col("item_id") % 4))
        overwrite_partitions(fresh, f"{self.root}/edges", "bucket", "b")
        new = (self.spark.read.schema(f"{EDGE_SCHEMA}, bucket int, b bigint").parquet(f"{self.root}/edges")
                   .where(F.col("bucket").isin(buckets) & (F.col("b") == batch_id)).select("user_id", "item_id"))

        cross = (new.join(touched.withColumnRenamed("item_id", "_other"), "user_id")
                    .select(F.least("item_id", "_other").alias("item_a"),
                            F.greatest("item_id", "_other").alias("item_b")))
        within = mining.edge_pairs(new).select("item_a", "item_b")
        pair_delta = cross.unionByName(within).groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
        item_delta = mining.item_supports(new)

        def added(old: DataFrame, delta: DataFrame, *key: str) -> DataFrame:
            return old.unionByName(delta).groupBy(*key).agg(F.sum("support").cast("long").alias("support"))

        items = self._write(added(self._version("items", ITEM_SCHEMA, last, old_slot), item_delta, "item_id"), "items", ITEM_SCHEMA, batch_id, slot)
        pairs = self._write(added(self._version("pairs", PAIR_SCHEMA, last, old_slot), pair_delta, "item_a", "item_b"), "pairs", PAIR_SCHEMA, batch_id, slot)
        if rules is not None:
            old_rules = self._version("rules", RULE_SCHEMA, last, old_slot)
            self._refresh_rules(items, pairs, old_rules, batch_id, slot, **rules)
        self._commit(batch_id, slot)
        return True

    def _refresh_rules(self, items: DataFrame, pairs: DataFrame, old_rules: DataFrame, batch_id: int, slot: int,
                       min_support: int = 100, min_pair_support: int = 1, min_confidence: float = 0.7) -> None:
        frequent = mining.frequent_items(items, min_support).select("item_id")
        kept_pairs = (pairs.join(frequent.withColumnRenamed("item_id", "item_a"), "item_a", "left_semi")
                           .join(frequent.withColumnRenamed("item_id", "item_b"), "item_b", "left_semi"))
        if min_pair_support > 1:
            kept_pairs = kept_pairs.where(F.col("support") >= min_pair_support)
        rules = mining.association_rules(kept_pairs, items, min_confidence)
        new = self._write(rules, "rules", RULE_SCHEMA, batch_id, slot)
        old = old_rules.withColumnRenamed("confidence", "_c").withColumnRenamed("support", "_s")
        key = ["antecedent", "consequent"]
        upserts = (new.join(old, key, "left")
                      .where(F.col("_c").isNull() | (F.col("_c") != F.col("confidence")) | (F.col("_s") != F.col("support")))
                      .select(*key, "confidence", "support", F.lit("upsert").alias("op")))
        deletes = old.join(new, key, "left_anti").select(
            *key, F.col("_c").alias("confidence"), F.col("_s").alias("support"), F.lit("delete").alias("op"))
        overwrite_partitions(upserts.unionByName(deletes).withColumn("b", F.lit(batch_id)),
                             f"{self.root}/rule_changes", "b")
