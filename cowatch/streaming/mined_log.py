"""A stored log with the supports and rules mined from it, from which users can be removed.

The folder holds:

* ``log/`` - the log rows, partitioned by ``bucket`` (a hash of the user) and by
  the version ``v`` that wrote them;
* ``live/`` - for each version, which partition of each bucket is current;
* ``items/``, ``pairs/`` and ``rules/`` - supports of items, of pairs of frequent
  items, and the kept rules.  Versions take turns in two partitions, so old ones
  do not pile up;
* ``commits/`` - the versions that are complete, and whether the rows that they
  replaced are gone.

Removing users rewrites their buckets, subtracts what they held from the
supports and derives the rules anew, all under a new version.  Readers only see
it once it is committed, so a run that stops half way changes nothing, and the
next one starts over from the old version.  After the commit the replaced
partitions are emptied; a run that stops there is finished by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.checks import check_mining_params
from cowatch.operators import mining
from cowatch.operators.cohort import watch_edges
from cowatch.sources.sinks import overwrite_partitions, read_parquet_or_none

COMMITS = "version bigint, emptied boolean"
TABLES = {"items": "item_id bigint, support bigint", "pairs": "item_a bigint, item_b bigint, support bigint",
          "rules": "antecedent bigint, consequent bigint, confidence double, support bigint"}


class MinedLog:
    """Rules over a stored log, kept current while users are removed."""

    def __init__(self, spark: SparkSession, root: str, *, min_support: int = 100, min_pair_support: int = 1,
                 min_confidence: float = 0.7, buckets: int = 64):
        check_mining_params(min_support=min_support, min_pair_support=min_pair_support, min_confidence=min_confidence)
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.min_support, self.min_pair_support, self.min_confidence = min_support, min_pair_support, min_confidence

    # -- reading ---------------------------------------------------------------
    def version(self) -> int | None:
        commits = read_parquet_or_none(self.spark, f"{self.root}/commits", COMMITS)
        return None if commits is None else commits.agg(F.max("version")).first()[0]

    def _table(self, name: str, version: int) -> DataFrame:
        rows = self.spark.read.schema(f"{TABLES[name]}, version bigint, slot int").parquet(f"{self.root}/{name}")
        return rows.where((F.col("slot") == version % 2) & (F.col("version") == version)).drop("version", "slot")

    def supports(self) -> DataFrame:
        return self._table("items", self.version())

    def pairs(self) -> DataFrame:
        return self._table("pairs", self.version())

    def rules(self) -> DataFrame:
        return self._table("rules", self.version())

    def _live(self, version: int) -> dict[int, int]:
        """The partition that holds each bucket's current rows."""
        rows = self.spark.read.parquet(f"{self.root}/live").where(F.col("version") == version)
        return {r.bucket: r.v for r in rows.collect()}

    def _partitions(self, live: dict[int, int]) -> DataFrame:
        chosen = F.lit(False)
        for v in sorted(set(live.values())):
            chosen |= (F.col("v") == v) & F.col("bucket").isin([b for b, at in live.items() if at == v])
        return self.spark.read.parquet(f"{self.root}/log").where(chosen & F.col("user_id").isNotNull())

    def log(self) -> DataFrame:
        """The current log rows."""
        return self._partitions(self._live(self.version())).drop("bucket", "v")

    # -- writing ---------------------------------------------------------------
    def _write_log(self, rows: DataFrame, version: int) -> None:
        # Ranges, unlike a hash of the bucket, also spread a bucket that holds much of the log.
        spread = rows.withColumn("v", F.lit(version)).repartitionByRange("bucket", "item_id")
        (spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "v").parquet(f"{self.root}/log"))

    def _write_supports(self, items: DataFrame, pairs: DataFrame, version: int) -> None:
        def put(rows: DataFrame, name: str) -> DataFrame:
            marked = rows.withColumns({"version": F.lit(version).cast("bigint"), "slot": F.lit(version % 2)})
            overwrite_partitions(marked, f"{self.root}/{name}", "slot")
            return self._table(name, version)

        items = put(items, "items")
        frequent = mining.frequent_items(items, self.min_support)
        for side in ("item_a", "item_b"):
            pairs = pairs.join(frequent.select(F.col("item_id").alias(side)), side, "left_semi")
        pairs = put(pairs, "pairs").where(F.col("support") >= self.min_pair_support)
        put(mining.association_rules(pairs, items, self.min_confidence), "rules")

    def _commit(self, version: int, live: dict[int, int]) -> None:
        self.spark.createDataFrame([(version, b, v) for b, v in live.items()], "version bigint, bucket int, v int") \
            .coalesce(1).write.mode("append").parquet(f"{self.root}/live")
        self._note(version, False)

    def _note(self, version: int, emptied: bool) -> None:
        self.spark.createDataFrame([(version, emptied)], COMMITS).coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def build(self, log: DataFrame, items: DataFrame) -> None:
        """Store ``log`` (``user_id, item_id`` and more) and mine it over ``items``; nothing happens if that was done."""
        if self.version() is not None:
            return
        keyed = log.where(F.col("user_id").isNotNull()).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int"))
        self._write_log(keyed, 0)
        stored = self.spark.read.parquet(f"{self.root}/log").where((F.col("v") == 0) & F.col("user_id").isNotNull())
        edges = watch_edges(stored.join(items.select("item_id").distinct(), "item_id", "left_semi"))
        supports = mining.item_supports(edges)
        self._write_supports(supports, mining.pair_counts(edges, self.min_support, supports=supports, method="blocks"), 0)
        self._commit(0, {r.bucket: 0 for r in stored.select("bucket").distinct().collect()})
        self._note(0, True)

    def forget(self, users: DataFrame) -> None:
        """Remove all log rows of ``users`` (``user_id``) and what they added to supports and rules."""
        self._empty_replaced()
        last = self.version()
        live = self._live(last)
        leaving = (users.where(F.col("user_id").isNotNull()).select("user_id").distinct()
                        .withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(self.buckets)).cast("int")))
        touched = {r.bucket for r in leaving.select("bucket").distinct().collect()} & set(live)
        rows = self._partitions({b: live[b] for b in touched})
        gone = rows.join(leaving.select("user_id"), "user_id", "left_semi")
        if not touched or gone.isEmpty():
            return
        version = last + 1
        self._write_log(rows.join(leaving.select("user_id"), "user_id", "left_anti").drop("v"), version)
        old_items, old_pairs = self._table("items", last), self._table("pairs", last)
        edges = watch_edges(gone.join(old_items.select("item_id"), "item_id", "left_semi"))
        fewer = mining.pair_counts(edges, self.min_support, supports=old_items)

        def less(old: DataFrame, removed: DataFrame, *key: str) -> DataFrame:
            change = removed.withColumn("support", -F.col("support"))
            return old.unionByName(change).groupBy(*key).agg(F.sum("support").alias("support")).where("support > 0")

        self._write_supports(less(old_items, mining.item_supports(edges), "item_id"), less(old_pairs, fewer, "item_a", "item_b"), version)
        kept = {r.bucket for r in self.spark.read.parquet(f"{self.root}/log").where(F.col("v") == version).select("bucket").distinct().collect()}
        self._commit(version, {b: version if b in touched else v for b, v in live.items() if b not in touched or b in kept})
        self._empty_replaced()

    def _empty_replaced(self) -> None:
        """Empty the partitions that the last version replaced, unless that was done."""
        last = self.version()
        commits = self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")
        if last == 0 or not commits.where((F.col("version") == last) & F.col("emptied")).isEmpty():
            return
        before, now = self._live(last - 1), self._live(last)
        replaced = [(b, v) for b, v in before.items() if now.get(b) != v]
        # An earlier attempt at this version may have written other buckets.
        written = self.spark.read.parquet(f"{self.root}/log").where(F.col("v") == last).select("bucket").distinct()
        replaced += [(r.bucket, last) for r in written.collect() if now.get(r.bucket) != last]
        # A partition is only overwritten if there is a row for it; readers skip rows without a user.
        blank = self.spark.createDataFrame(replaced, "bucket int, v int")
        schema = self.spark.read.parquet(f"{self.root}/log").schema
        blank.select(*[F.col(f.name) if f.name in ("bucket", "v") else F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]) \
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "v").parquet(f"{self.root}/log")
        self._note(last, True)
