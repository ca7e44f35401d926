"""Helpers for work on groups of rows inside tasks, with groups cut to a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.operators.graph import connected_components
from cowatch.session import run_folder


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows``, written to the session's shared folder and read again, so that later steps don't repeat their work."""
    folder = run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def in_block_pairs(rows: DataFrame, key: str, blocks: Column, spread: str) -> DataFrame:
    """Replace ``key`` by keys of bounded groups in which any two rows of a group still meet.

    A group of ``blocks`` > 1 is dealt out by a hash of ``spread``, and its
    blocks are paired; ``_left`` and ``_right`` are the pair's block numbers
    and ``_block`` is the row's.
    """
    others = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda x: F.struct(
        F.least(x, F.col("_block")).alias("_left"), F.greatest(x, F.col("_block")).alias("_right")))
    dealt = (rows.withColumn("_blocks", blocks.cast("int")).withColumn("_block", F.pmod(F.xxhash64(spread), F.col("_blocks")).cast("int"))
                 .withColumn("_pair", F.explode(others)).select("*", "_pair.*"))
    return dealt.withColumn("_group", F.xxhash64(key, "_left", "_right")).drop("_pair", "_blocks")


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 20_000) -> Iterator[pa.Table]:
    """Tables of ``least_rows`` or more that hold whole groups, from batches sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        size += len(batch)
        if size >= least_rows:
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            cut = int(np.argmax(keys == keys[-1]))
            if cut:
                yield pa.Table.from_batches([*held[:-1], batch.slice(0, cut)])
                held, size = [batch.slice(cut)], len(batch) - cut
    if held:
        yield pa.Table.from_batches(held)


def matrix_of(lists: pa.ListArray) -> np.ndarray:
    """The arrays as rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(lists.offsets.to_numpy())
    values = lists.flatten().to_numpy(zero_copy_only=False)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return values.reshape(len(lists), width)
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < sizes[:, None]] = values
    return matrix


def runs(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, and the length at the end."""
    return np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))


def joined_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` and ``b``: each position gets the least position that it can reach."""
    while True:
        low = np.minimum(labels[a], labels[b])
        new = labels.copy()
        for side in (a, b, labels[a], labels[b]):
            np.minimum.at(new, side, low)
        new = new[new]
        if np.array_equal(new, labels):
            return labels
        labels = new


LINKS = "src {0}, links long, dst {0}"


def link_summary(alike: np.ndarray, left: np.ndarray, right: np.ndarray, same_block: bool,
                 copies: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Linked positions of a group, how many rows each links to, and one position that each is connected with.

    ``alike[i, j]`` says whether ``left[i]`` and ``right[j]`` are linked;
    ``copies`` weighs each position.
    """
    n = len(copies)
    counts = np.zeros(n, np.int64)
    if same_block:
        np.fill_diagonal(alike, False)
    else:
        counts[right] += alike.T @ copies[left]
    counts[left] += alike @ copies[right]
    labels, none = np.arange(n, dtype=np.int32), np.int32(n)
    while True:
        new = labels.copy()
        new[left] = np.minimum(new[left], np.where(alike, new[right][None, :], none).min(1))
        new[right] = np.minimum(new[right], np.where(alike, new[left][:, None], none).min(0))
        if np.array_equal(new, labels):
            break
        labels = new
    linked = np.flatnonzero(counts)
    return linked, counts[linked], labels[linked]


def with_components(members: DataFrame, classes: DataFrame, links: DataFrame, identity: str) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``members`` (``identity``, ``class``).

    ``classes`` has one row for each class of equal members: ``class``, the
    least ``identity`` and the number of ``copies``.  ``links`` are link
    summaries between classes.  Members without a class link with nothing.
    """
    counts = links.groupBy(F.col("src").alias("class")).agg(F.sum("links").alias("links"))
    reached = connected_components(links.where("src <> dst").select("src", "dst")).select(F.col("node").alias("class"), "component")
    per_class = (classes.select("class", identity, "copies").join(reached, "class", "left").join(counts, "class", "left")
                        .select("class", F.coalesce("component", "class").alias("component"), identity,
                                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    least = per_class.groupBy("component").agg(F.min(identity).alias("component_id"))
    of_class = per_class.join(least, "component").select("class", "n_links", "component_id")
    return (members.join(of_class, "class", "left")
                   .select(identity, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", identity).alias("component_id"))
                   .withColumn("kept", F.col(identity).eqNullSafe(F.col("component_id"))))
