"""Requested mining runs: validate them, then mine all valid ones in one plan.

A request names a cohort (``num_items``, ``num_users``) and thresholds.
Requests with equal parameters form one parameter set and are mined once.
All sets are mined by a single plan: users are counted once for all cohorts
without a user cap and once for each film range with caps, every cohort takes its part
of these counts, and per-set thresholds are looked up from a literal map
on ``set_id`` rather than joined in.  The parameter sets are job
configuration, not data: they are read on the driver, at most
``MAX_SETS_PER_PLAN`` at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators import cohort, mining, pair_blocks
from cowatch.functions.ranking import SMALL_CAP, global_rank, top_k_per_group
from cowatch.sources.sinks import read_parquet_or_none

PARAM_COLUMNS = ["num_users", "num_items", "min_support", "min_pair_support", "min_confidence"]
MAX_SETS_PER_PLAN = 1000
REQUEST_RULES_SCHEMA = "request_id bigint, antecedent bigint, consequent bigint, confidence double, support bigint"


def validate_requests(requests: DataFrame) -> DataFrame:
    """``request_id, valid, reason``: reason names every failed check, null when valid."""
    nu, ni, ms = F.col("num_users"), F.col("num_items"), F.col("min_support")
    mp, mc = F.col("min_pair_support"), F.col("min_confidence")
    checks = [
        (nu.isNotNull() & (nu < 0), "num_users is negative"),
        (ni.isNull(), "num_items is missing"),
        (ni < 0, "num_items is negative"),
        (ms.isNull(), "min_support is missing"),
        (ms < 0, "min_support is negative"),
        (mp.isNotNull() & (mp < 0), "min_pair_support is negative"),
        (mc.isNull(), "min_confidence is missing"),
        (mc.isNotNull() & (F.isnan(mc) | (mc < 0) | (mc > 1)), "min_confidence is outside 0..1"),
    ]
    failed = F.concat_ws("; ", *[F.when(cond, F.lit(msg)) for cond, msg in checks])
    return requests.select("request_id",
                           (failed == "").alias("valid"),
                           F.when(failed != "", failed).alias("reason"))


def parameter_sets(requests: DataFrame) -> DataFrame:
    """Valid requests with ``set_id``: the least request id sharing their parameters."""
    ok = validate_requests(requests).where("valid").select("request_id")
    params = (requests.join(ok, "request_id", "left_semi")
                      .select("request_id", "num_users", "num_items", "min_support",
                              F.coalesce("min_pair_support", F.lit(1)).alias("min_pair_support"),
                              F.col("min_confidence").cast("double").alias("min_confidence")))
    sets = params.groupBy(*PARAM_COLUMNS).agg(F.min("request_id").alias("set_id"))
    p, s = params.alias("p"), sets.alias("s")
    same = [F.col(f"p.{c}").eqNullSafe(F.col(f"s.{c}")) for c in PARAM_COLUMNS]
    return p.join(s, same, "left").select("p.request_id", "s.set_id", *[F.col(f"p.{c}") for c in PARAM_COLUMNS])


def _lookup(rows: list[dict], value: str, key: str = "set_id") -> F.Column:
    """``value`` of the row whose ``key`` equals the frame's ``key`` column, from a literal map."""
    pairs = []
    for r in rows:
        pairs += [F.lit(r[key]), F.lit(r[value])]
    return F.element_at(F.create_map(*pairs), F.col(key))


def _first_watches(catalog: DataFrame, log: DataFrame, num_items: int) -> DataFrame:
    """``user_id, item_id, position, first_seq``: each user's first row of each of the first ``num_items`` films.

    ``position`` is the film's place in the catalog.  All rows of a user lie in one partition.
    """
    ranked = cohort.first_items(catalog, num_items)
    cut = cohort.dealt_by_user(cohort.restrict_items(log, ranked, bounded=num_items))
    firsts = cut.groupBy("user_id", "item_id").agg(F.min("seq").alias("first_seq"))
    return firsts.join(F.broadcast(ranked) if num_items <= cohort.BROADCAST_ID_LIMIT else ranked, "item_id")


def _reached(cohorts: list[dict], position: F.Column) -> F.Column:
    """One row for each cohort whose film range holds a film at ``position``, as ``cohort_id``."""
    ranges = F.array(*[F.struct(F.lit(c["num_items"]).alias("n"), F.lit(c["cohort_id"]).alias("cohort_id")) for c in cohorts])
    return F.explode(F.transform(F.filter(ranges, lambda c: c["n"] >= position), lambda c: c["cohort_id"])).alias("cohort_id")


def _count_all_users(catalog: DataFrame, firsts: DataFrame, cohorts: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Supports and pair counts of cohorts without a user cap, by ``cohort_id``.

    How many users hold a film or a pair does not depend on the film range, so
    the widest range is counted once and each cohort takes its part.
    """
    totals = firsts.groupBy("item_id", "position").agg(F.count(F.lit(1)).alias("support"))
    supports = totals.select(_reached(cohorts, F.col("position")), "item_id", "support")
    frequent = mining.frequent_items(supports, _lookup(cohorts, "min_support", "cohort_id")).select("item_id", "support").distinct()
    counted = pair_blocks.count_pairs(firsts.select("user_id", "item_id"), frequent, min(c["least_pair"] for c in cohorts))
    widest = max(c["num_items"] for c in cohorts)
    place = cohort.first_items(catalog, widest)
    place = F.broadcast(place) if widest <= cohort.BROADCAST_ID_LIMIT else place
    placed = (counted.join(place.select(F.col("item_id").alias("item_a"), F.col("position").alias("_a")), "item_a")
                     .join(place.select(F.col("item_id").alias("item_b"), F.col("position").alias("_b")), "item_b"))
    return supports, placed.select(_reached(cohorts, F.greatest("_a", "_b")), "item_a", "item_b", "support")


def _first_user_edges(firsts: DataFrame, cohorts: list[dict]) -> DataFrame:
    """``cohort_id, user_id, item_id`` of cohorts with a user cap, each user only in the smallest cohort of a film range.

    Users are ranked once for each film range, by their first row in it.
    """
    caps: dict[int, int] = {}
    for c in cohorts:
        caps[c["num_items"]] = max(c["num_users"], caps.get(c["num_items"], 0))
    ranges = F.filter(F.array(*map(F.lit, caps)), lambda n: n >= F.col("position"))
    users = (firsts.select("user_id", "first_seq", F.explode(ranges).alias("num_items"))
                   .groupBy("num_items", "user_id").agg(F.min("first_seq").alias("first_seq")))
    small = [n for n, cap in caps.items() if cap <= SMALL_CAP]
    large = [n for n, cap in caps.items() if cap > SMALL_CAP]
    kept = []
    if small:
        kept.append(top_k_per_group(users.where(F.col("num_items").isin(small)), ["num_items"],
                                    [F.col("first_seq"), F.col("user_id")], max(caps[n] for n in small), "rank"))
    if large:
        kept.append(global_rank(users.where(F.col("num_items").isin(large)), ["first_seq", "user_id"],
                                "rank", by=["num_items"]))
    ranked = kept[0] if len(kept) == 1 else kept[0].unionByName(kept[1])
    capped = F.array(*[F.struct(F.lit(c["num_users"]).cast("long").alias("cap"), F.lit(c["num_items"]).alias("n"),
                                F.lit(c["cohort_id"]).alias("cohort_id")) for c in cohorts])
    smallest = F.array_min(F.filter(capped, lambda c: (c["n"] == F.col("num_items")) & (c["cap"] >= F.col("rank"))))
    member = ranked.select("user_id", "num_items", smallest["cohort_id"].alias("cohort_id")).where("cohort_id is not null")
    return (firsts.select("user_id", "item_id", "position").join(member, "user_id")
                  .where(F.col("position") <= F.col("num_items")).select("cohort_id", "user_id", "item_id"))


def _count_first_users(firsts: DataFrame, cohorts: list[dict]) -> tuple[DataFrame, DataFrame]:
    """Supports and pair counts of cohorts with a user cap, by ``cohort_id``.

    Cohorts of one film range lie within each other: each user is counted in the
    smallest one, and a cohort adds up its own counts and those of all smaller ones.
    """
    within = [{"cohort_id": c["cohort_id"],
               "larger": [o["cohort_id"] for o in cohorts if o["num_items"] == c["num_items"] and o["num_users"] >= c["num_users"]],
               "smaller": [o["cohort_id"] for o in cohorts if o["num_items"] == c["num_items"] and o["num_users"] <= c["num_users"]]}
              for c in cohorts]

    def added_up(counts: DataFrame, *keys: str) -> DataFrame:
        larger = F.explode(_lookup(within, "larger", "cohort_id")).alias("cohort_id")
        return counts.select(larger, *keys, "support").groupBy("cohort_id", *keys).agg(F.sum("support").alias("support"))

    by = ["cohort_id"]
    edges = _first_user_edges(firsts, cohorts)
    supports = added_up(mining.item_supports(edges, by), "item_id")
    frequent = mining.frequent_items(supports, _lookup(cohorts, "min_support", "cohort_id"))
    paired = frequent.select(F.explode(_lookup(within, "smaller", "cohort_id")).alias("cohort_id"), "item_id").distinct()
    pairs = mining.count_pairs(mining.basket_pairs(mining.prune_baskets(edges, paired, by), by), by=by)
    return supports, added_up(pairs, "item_a", "item_b")


def mine_parameter_sets(catalog: DataFrame, firsts: DataFrame, sets: list[dict]) -> DataFrame:
    """Rules of every parameter set in one plan: ``set_id`` plus the rule columns.

    ``firsts`` are the first watches of at least the widest film range.  Sets with
    the same film range and user cap form one cohort, whose pairs are counted over the films frequent at
    the lowest support threshold among its sets.  Each set then keeps the
    pairs of films frequent at its own threshold; a pair's count does not
    depend on the pruning, so this equals mining every set on its own.
    """
    spark = catalog.sparkSession
    sets = [s for s in sets if s["num_items"] > 0]
    if not sets:
        return spark.createDataFrame([], "set_id bigint, antecedent bigint, consequent bigint, "
                                         "confidence double, support bigint")
    groups: dict[tuple, list[dict]] = {}
    for s in sets:
        groups.setdefault((s["num_items"], s["num_users"]), []).append(s)
    cohorts = [{"cohort_id": min(m["set_id"] for m in members), "num_items": key[0], "num_users": key[1],
                "min_support": min(m["min_support"] for m in members),
                "least_pair": max(1, min(mining.least_rule_support(m["min_support"], m["min_pair_support"], m["min_confidence"])
                                         for m in members)),
                "members": [m["set_id"] for m in members]}
               for key, members in groups.items()]

    capped = [c for c in cohorts if c["num_users"] is not None]
    uncapped = [c for c in cohorts if c["num_users"] is None]
    counts = [_count_all_users(catalog, firsts, uncapped)] if uncapped else []
    if capped:
        counts.append(_count_first_users(firsts, capped))
    supports, pairs = counts[0] if len(counts) == 1 else [a.unionByName(b) for a, b in zip(*counts, strict=True)]

    to_sets = F.explode(_lookup(cohorts, "members", "cohort_id")).alias("set_id")
    set_supports = supports.select(to_sets, "item_id", "support")
    set_pairs = pairs.select(to_sets, "item_a", "item_b", "support")
    frequent = mining.frequent_items(set_supports, _lookup(sets, "min_support")).select("set_id", "item_id")
    if len(sets) * max(s["num_items"] for s in sets) <= cohort.BROADCAST_ID_LIMIT:
        frequent = F.broadcast(frequent)
    set_pairs = (set_pairs.join(frequent.withColumnRenamed("item_id", "item_a"), ["set_id", "item_a"], "left_semi")
                          .join(frequent.withColumnRenamed("item_id", "item_b"), ["set_id", "item_b"], "left_semi")
                          .where(F.col("support") >= _lookup(sets, "min_pair_support")))
    return mining.association_rules(set_pairs, set_supports, _lookup(sets, "min_confidence"), by=["set_id"])


def batch_rules(requests: DataFrame, catalog: DataFrame, log: DataFrame, *, keep: list[DataFrame] | None = None) -> DataFrame:
    """``request_id`` plus rule columns for every valid request (lazy, not written).

    With ``keep`` the first watches, which are read several times, are
    persisted and added to that list, for the caller to release.
    """
    tagged = parameter_sets(requests)
    sets = [r.asDict() for r in tagged.select("set_id", *PARAM_COLUMNS).distinct().collect()]
    firsts = _first_watches(catalog, log, max((s["num_items"] for s in sets), default=0))
    if keep is not None:
        keep.append(firsts.persist())
    parts = []
    for start in range(0, max(len(sets), 1), MAX_SETS_PER_PLAN):
        parts.append(mine_parameter_sets(catalog, firsts, sets[start:start + MAX_SETS_PER_PLAN]))
    rules = parts[0]
    for extra in parts[1:]:
        rules = rules.unionByName(extra)
    ids = tagged.select("request_id", "set_id")
    return rules.join(F.broadcast(ids), "set_id").select("request_id", "antecedent", "consequent",
                                                          "confidence", "support")


def run_request_batch(spark: SparkSession, requests: DataFrame, catalog: DataFrame, log: DataFrame,
                      out_dir: str) -> DataFrame:
    """Mine every valid request not yet done, writing rules under its ``request_id``.

    ``out_dir/rejected`` lists invalid requests with their reasons,
    ``out_dir/rules`` holds the rules partitioned by request, and
    ``out_dir/completed`` the requests whose rules are written.  Rules are
    written with dynamic partition overwrite before a request is marked
    complete, so a rerun after a stop redoes only unfinished requests and
    never doubles a row.  Returns the rules table.
    """
    checks = validate_requests(requests)
    checks.where(~F.col("valid")).write.mode("overwrite").parquet(f"{out_dir}/rejected")
    pending = requests
    done = read_parquet_or_none(spark, f"{out_dir}/completed", "request_id bigint")
    if done is not None:
        pending = requests.join(done.select("request_id"), "request_id", "left_anti")
    valid_pending = pending.join(checks.where("valid").select("request_id"), "request_id", "left_semi")
    todo = [r.request_id for r in valid_pending.select("request_id").collect()]
    if todo:
        kept: list[DataFrame] = []
        try:
            rules = batch_rules(valid_pending, catalog, log, keep=kept)
            (rules.repartition("request_id").write.mode("overwrite")
                  .option("partitionOverwriteMode", "dynamic")
                  .partitionBy("request_id").parquet(f"{out_dir}/rules"))
        finally:
            for frame in kept:
                frame.unpersist()
        spark.createDataFrame([(i,) for i in todo], "request_id bigint") \
             .write.mode("append").parquet(f"{out_dir}/completed")
    written = read_parquet_or_none(spark, f"{out_dir}/rules", REQUEST_RULES_SCHEMA)
    return spark.createDataFrame([], REQUEST_RULES_SCHEMA) if written is None else written.select("request_id", "antecedent", "consequent", "confidence", "support")
