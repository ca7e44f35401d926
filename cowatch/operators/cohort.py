"""Cohort selection: which items and users a mining run looks at.

The order of steps carries meaning.  Items are the first ``num_items``
distinct ids of the catalog in file order; the log is cut to those items;
users are then the first ``num_users`` distinct users of that *cut* log, so
the user cap counts only users who touched a selected item; finally every
cut-log row of a selected user is kept, wherever it lies in the file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.ranking import first_by_position

# An id set up to this many rows (8 bytes each) is small enough to ship to every task.
BROADCAST_ID_LIMIT = 1_000_000
#: Log rows, about, of a partition when the log is dealt by user.
USER_ROWS = 1_000_000


def first_items(catalog: DataFrame, num_items: int | None) -> DataFrame:
    """The first ``num_items`` distinct items in catalog order.

    An item's position is its least ``seq``, so a later re-listing keeps the
    first place.  Returns ``item_id bigint, position int`` (1-based); all
    items when there are fewer, none for zero.
    """
    picked = first_by_position(catalog.where(F.col("item_id").isNotNull()),
                               "item_id", "seq", num_items)
    return picked.select("item_id", F.col("position").cast("int").alias("position"))


def restrict_items(log: DataFrame, items: DataFrame, *, bounded: int | None = None) -> DataFrame:
    """Keep log rows whose item is in ``items``; unknown items drop out.

    ``bounded`` is a proven upper bound on the number of items; when it is
    small the id set is broadcast, otherwise Spark chooses the join.
    """
    keys = items.select("item_id").distinct()
    if bounded is not None and bounded <= BROADCAST_ID_LIMIT:
        keys = F.broadcast(keys)
    return log.join(keys, "item_id", "left_semi")


def first_users(log: DataFrame, num_users: int | None) -> DataFrame:
    """The first ``num_users`` distinct users of ``log`` by least ``seq``.

    Returns ``user_id bigint, position bigint``.  Ranking is spread over
    range partitions, never a single task, so it holds for any user count.
    """
    return first_by_position(log, "user_id", "seq", num_users)


def restrict_users(log: DataFrame, users: DataFrame) -> DataFrame:
    """Keep every row of the selected users.  The join strategy is left to Spark."""
    return log.join(users.select("user_id"), "user_id", "left_semi")


def dealt_by_user(log: DataFrame) -> DataFrame:
    """``log`` with each user's rows in one partition, and about ``USER_ROWS`` rows in a partition.

    A longer log has more partitions, not larger ones, so what a task holds stays
    the same, and grouping by user needs no further exchange.  Counts the log at once.
    """
    least = log.sparkSession.sparkContext.defaultParallelism
    return log.repartition(max(least, -(-log.count() // USER_ROWS)), "user_id")


def watch_edges(log: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``(user_id, item_id)``: a user counts once per item."""
    return log.select(*by, "user_id", "item_id").distinct()


def select_cohort(catalog: DataFrame, log: DataFrame, *, num_items: int | None = 100,
                  num_users: int | None = None) -> DataFrame:
    """Catalog and log to the cohort's cut log ``user_id, item_id, seq``."""
    items = first_items(catalog, num_items)
    cut = restrict_items(log, items, bounded=num_items)
    if num_users is not None:
        cut = restrict_users(cut, first_users(cut, num_users))
    return cut


def cohort_edges(catalog: DataFrame, log: DataFrame, *, num_items: int | None = 100,
                 num_users: int | None = None) -> DataFrame:
    """Watch edges ``user_id, item_id`` of the selected cohort."""
    return watch_edges(select_cohort(catalog, log, num_items=num_items, num_users=num_users))
