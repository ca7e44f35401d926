"""Encodings of the selection: dense indices, 0/1 vectors, titles, baskets.

Mining itself works on sparse edges keyed by id; these encodings serve
callers that want matrix coordinates or one fixed-width vector per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.ranking import global_rank


def dense_index(keys: DataFrame, key_col: str, idx_col: str | None = None, idx_type: str = "long") -> DataFrame:
    """Number distinct ``key_col`` values from 0 in ascending order, as ``idx_col``.

    ``idx_col`` defaults to the key's name with ``_id`` replaced by ``_idx``.

    The index of a key is the count of keys smaller than it.  Ranking runs
    over range partitions, so it holds for any number of keys.
    """
    idx_col = idx_col or (key_col[:-3] if key_col.endswith("_id") else key_col) + "_idx"
    distinct = keys.select(key_col).where(F.col(key_col).isNotNull()).distinct()
    ranked = global_rank(distinct, [key_col], "_pos")
    return ranked.select(key_col, (F.col("_pos") - 1).cast(idx_type).alias(idx_col))


def item_index(items: DataFrame) -> DataFrame:
    """``item_id, item_idx int``: matrix column of each selected item."""
    return dense_index(items, "item_id", "item_idx", "int")


def user_index(users: DataFrame) -> DataFrame:
    """``user_id, user_idx bigint``: matrix row of each selected user."""
    return dense_index(users, "user_id", "user_idx", "long")


def watch_matrix(edges: DataFrame, items_idx: DataFrame) -> DataFrame:
    """One 0/1 vector per user, with a slot for every indexed item.

    Slot ``j`` is the item with ``item_idx = j``; an item nobody watched
    keeps its slot of 0.  The width is read from the index as a scalar
    subquery, so the plan stays one job.
    """
    width = items_idx.agg(F.count(F.lit(1)).alias("n")).scalar()
    held = (edges.join(F.broadcast(items_idx), "item_id")
                 .groupBy("user_id").agg(F.collect_set("item_idx").alias("_held")))
    slots = F.when(width > 0, F.sequence(F.lit(0), (width - 1).cast("int"))) \
             .otherwise(F.array().cast("array<int>"))
    return held.withColumn("_slots", slots).select(
        "user_id",
        F.transform("_slots", lambda j: F.array_contains("_held", j).cast("int")).alias("watched"))


def baskets_from_matrix(matrix: DataFrame) -> DataFrame:
    """Positions of the 1s in each vector, ascending: the inverse of the matrix."""
    marked = F.transform("watched", lambda x, i: F.when(x == 1, i))
    return matrix.select("user_id", F.filter(marked, lambda p: p.isNotNull()).alias("positions"))


def current_titles(catalog: DataFrame) -> DataFrame:
    """``item_id, title``: the title of each item's last listing, null kept.

    The last listing is the one with the greatest ``seq``; an earlier
    title never fills in a null.  Items are never merged by title.
    """
    return catalog.groupBy("item_id").agg(F.max_by("title", "seq").alias("title"))


def title_dictionary(catalog: DataFrame, items_idx: DataFrame) -> DataFrame:
    """``item_idx, item_id, title`` for each indexed item."""
    titles = current_titles(catalog.join(items_idx.select("item_id"), "item_id", "left_semi"))
    return items_idx.join(titles, "item_id", "left").select("item_idx", "item_id", "title")
