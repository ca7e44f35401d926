"""Incremental counting over log slices that land one after another.

The log is cut into consecutive ``file_seq`` ranges; each range is one
batch merged into a :class:`SupportStore`.  A run skips batches already
committed, so after a stop it resumes at the first uncommitted range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.operators import cohort
from cowatch.streaming.state import SupportStore


def batch_ranges(log: DataFrame, rows_per_batch: int) -> list[tuple[int, int]]:
    """Consecutive ``[start, end)`` ranges of ``seq`` covering the log."""
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    if lo is None:
        return []
    return [(s, s + rows_per_batch) for s in range(lo, hi + 1, rows_per_batch)]


def incremental_supports(spark: SparkSession, catalog: DataFrame, log: DataFrame, state_dir: str, *,
                         num_items: int = 100, rows_per_batch: int = 10_000,
                         rule_params: dict | None = None, stop_after: int | None = None) -> SupportStore:
    """Merge the log into ``state_dir`` one ``seq`` range at a time.

    ``stop_after`` ends the run after that many batches, as a scheduler
    would between runs; the next call continues where it stopped.
    """
    items = cohort.first_items(catalog, num_items)
    cut = cohort.restrict_items(log, items, bounded=num_items)
    store = SupportStore(spark, state_dir)
    done = store.last_commit()
    applied = 0
    for batch_id, (start, end) in enumerate(batch_ranges(log, rows_per_batch)):
        if done is not None and batch_id <= done:
            continue
        if stop_after is not None and applied >= stop_after:
            break
        rows = cut.where((F.col("seq") >= start) & (F.col("seq") < end))
        store.apply(rows, batch_id, rule_params)
        applied += 1
    return store
