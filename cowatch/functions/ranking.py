"""Global ranking without funnelling every row through one task.

A window with no ``partitionBy`` sends the whole frame to a single task.
``global_rank`` instead cuts the leading order column into buckets at
approximate quantiles, numbers rows inside each bucket with a window
partitioned by bucket, and adds the running total of the sizes of the
buckets before it.  Only one row per bucket is ever gathered in one place,
and that table is broadcast back.  Orders that lead with another type are cut by a range
partitioning, which is checkpointed: its sampled boundaries could differ if it
were computed twice.

``first_by_position`` uses an order-and-limit instead when the cap is small,
which Spark runs as a per-partition top-k merged in one step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cowatch.session import ensure_checkpoint_dir

# Caps up to this size are taken with an order-and-limit (top-k) plan.
SMALL_CAP = 10_000
# Relative error of the quantiles that cut the order column into buckets.
QUANTILE_ERROR = 0.001
# More buckets than this would be finer than the quantiles' error.
MAX_BUCKETS = 1_000


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return min(4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")), MAX_BUCKETS)


def count_below(bounds: Sequence[float], value: Column) -> Column:
    """How many of the rising ``bounds`` are less than ``value``, by binary search."""
    if not bounds:
        return F.lit(0)
    edges = F.array(*[F.lit(b) for b in bounds])
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda found, step: F.when(F.get(edges, found + step - 1) < value, found + step).otherwise(found))


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank",
                buckets: int | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based position under the total order ``order`` (within ``by`` groups).

    ``order`` must be a total order within a group (end it with a unique
    key).  When its first column is numeric, the bucket boundaries are computed
    by one pass of approximate quantiles; ties of the first column never
    straddle a boundary, so bucket order agrees with the full order.
    """
    lead = order[0]
    if not isinstance(df.schema[lead].dataType, NumericType):
        return _rank_by_ranges(df, order, rank_col, _bucket_count(df, buckets) // 4, by)
    n = _bucket_count(df, buckets)
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(lead, probs, QUANTILE_ERROR)))
    bucket = count_below(bounds, F.col(lead).cast("double"))
    inner = Window.partitionBy(*by, "_bucket").orderBy(*order)
    numbered = df.withColumn("_bucket", bucket).withColumn("_row", F.row_number().over(inner))
    sizes = numbered.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), [*by, "_bucket"])
                    .withColumn(rank_col, (F.col("_offset") + F.col("_row")).cast("long"))
                    .drop("_bucket", "_row", "_offset"))


def _rank_by_ranges(df: DataFrame, order: Sequence[str], rank_col: str, num_ranges: int,
                    by: Sequence[str]) -> DataFrame:
    """Numbering for orders that lead with a non-numeric column (file positions).

    Rows are range-partitioned and sorted on ``(by, order)`` and numbered in
    partition order; a small table of per-(range, group) sizes carries the
    running totals.
    """
    cols = [F.col(c) for c in (*by, *order)]
    ranged = (df.repartitionByRange(max(num_ranges, 1), *cols).sortWithinPartitions(*cols)
                .withColumn("_rid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("_part", F.shiftright("_rid", 33)) \
                   .withColumn("_row", F.col("_rid").bitwiseAND((1 << 33) - 1))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = ranged.checkpoint()
    keys = ["_part", *by]
    sizes = ranged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_row0"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_row0", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (ranged.join(F.broadcast(offsets), keys)
                  .withColumn(rank_col, F.col("_offset") + F.col("_row") - F.col("_row0") + 1)
                  .drop("_rid", "_part", "_row", "_row0", "_offset"))


def first_by_position(df: DataFrame, key: str, seq: str, n: int | None,
                      position_col: str = "position") -> DataFrame:
    """The first ``n`` distinct ``key`` values by least ``seq`` (ties by key).

    Each key's position is its least ``seq``; returns ``key`` and its 1-based
    ``position``.  ``n=None`` keeps every key.
    """
    firsts = df.groupBy(key).agg(F.min(seq).alias("_first"))
    if n is not None and n <= SMALL_CAP:
        top = firsts.orderBy("_first", key).limit(n)
        numbered = top.withColumn(position_col, F.row_number().over(Window.orderBy("_first", key)).cast("long"))
        return numbered.select(key, position_col)
    ranked = global_rank(firsts, ["_first", key], position_col)
    if n is not None:
        ranked = ranked.where(F.col(position_col) <= n)
    return ranked.select(key, position_col)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, with a 1-based rank.

    Spark inserts a per-partition group limit before the shuffle for this
    pattern, so a hot group is cut to ``k`` rows on every partition first.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
