"""Near-duplicate vectors by counting collisions on one-dimensional projections.

Unit vectors are projected on random lines.  On each line, two vectors at
cosine ``c`` differ by a normal variable of spread ``sqrt(2 - 2c)``, while
unlike vectors lie further apart.  A window around a vector's projection holds
a near vector with a known probability, so the number of lines on which a pair
collides is binomial.  Pairs whose count reaches what near pairs miss with a
probability below ``1 - recall`` are verified by their exact cosine.

Vectors are compared within their label, in blocks that meet pairwise, sorted
by their first projection: a query only counts collisions with the run of rows
in its first window.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm.groups import LINKS, in_block_pairs, link_summary, runs, stored, whole_groups, with_components

LINES = 24
#: Half the window's width, in spreads of a pair at the threshold; the first line's window is wider, as missing it loses the pair.
WINDOW, FIRST_WINDOW = 2.0, 4.5
BLOCK, QUERIES, VERIFIED = 2_000, 250, 50_000


def least_collisions(recall: float) -> int:
    """The highest count that a pair at the threshold reaches with probability ``recall``."""
    p = math.erf(WINDOW / math.sqrt(2))
    reached = 0.0
    for count in range(LINES, -1, -1):
        reached += math.comb(LINES, count) * p**count * (1 - p) ** (LINES - count)
        if reached >= recall:
            return count
    return 0


def similar_vectors(vectors: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float, recall: float) -> np.ndarray:
    """Which unit vectors at ``left`` are within ``threshold`` of which at ``right``."""
    spread = math.sqrt(2 - 2 * threshold)
    lines = np.random.default_rng(93).standard_normal((vectors.shape[1], LINES + 1))
    projected = (vectors @ lines).astype(np.float32)
    enough = least_collisions(recall)
    order = np.argsort(projected[right, 0], kind="stable")
    by_first = right[order]
    first = projected[by_first, 0]
    alike = np.zeros((len(left), len(right)), bool)
    queries = np.argsort(projected[left, 0], kind="stable")
    for at in range(0, len(left), QUERIES):
        rows = queries[at:at + QUERIES]
        centre = projected[left[rows]]
        a, b = np.searchsorted(first, [centre[0, 0] - FIRST_WINDOW * spread, centre[-1, 0] + FIRST_WINDOW * spread])
        near = projected[by_first[a:b]]
        collisions = np.zeros((len(rows), b - a), np.uint8)
        for line in range(1, LINES + 1):
            collisions += np.abs(near[None, :, line] - centre[:, line, None]) <= np.float32(WINDOW * spread)
        i, j = np.nonzero(collisions >= enough)
        for part in range(0, len(i), VERIFIED):
            x, y = rows[i[part:part + VERIFIED]], order[a + j[part:part + VERIFIED]]
            alike[x, y] = np.einsum("ij,ij->i", vectors[left[x]], vectors[right[y]]) >= threshold
    return alike


def _compare(threshold: float, recall: float):
    def run(batches):
        for table in whole_groups(batches, "_group", least_rows=1):
            bounds = runs(table["_group"].to_numpy())
            classes, copies = table["class"].combine_chunks(), table["copies"].to_numpy()
            block, low, high = (table[c].to_numpy() for c in ("_block", "_left", "_right"))
            raw = table["embedding"].combine_chunks()
            for a, b in zip(bounds, bounds[1:], strict=False):
                sizes = np.diff(raw.offsets.to_numpy()[a:b + 1])
                vectors = np.zeros((b - a, sizes.max()))
                vectors[np.arange(sizes.max()) < sizes[:, None]] = raw[a:b].flatten().to_numpy()
                vectors /= np.abs(vectors).max(1, keepdims=True)
                vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
                left, right = np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])
                if len(left) and len(right):
                    alike = similar_vectors(vectors, left, right, threshold, recall)
                    linked, counts, other = link_summary(alike, left, right, low[a] == high[a], copies[a:b])
                    yield pa.RecordBatch.from_arrays([classes.take(pa.array(a + linked)), pa.array(counts), classes.take(pa.array(a + other))], names=["src", "links", "dst"])
    return run


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of one label and length are linked when their cosine is
    ``threshold`` or more.  ``recall`` is the least probability that a pair at
    the threshold is found; nearer pairs are found more surely.  Vectors that
    are null, zero or hold null or non-finite values, and rows without a
    label, link with nothing.  Equal vectors of a label are compared once and
    count as linked copies; so do repeated rows.
    """
    usable = (F.col("label").isNotNull() & F.exists("embedding", lambda x: x != 0)
              & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    key = F.concat_ws("-", F.xxhash64("label", "embedding").cast("string"), F.xxhash64(F.lit("second"), "embedding", "label").cast("string"))
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    rows = rows.withColumn("class", F.when(F.coalesce(usable, F.lit(False)), key))
    classes = stored(rows.where("class is not null").groupBy("class").agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding")), "vectors")
    pool = F.struct("label", F.size("embedding").alias("length"))
    sizes = classes.groupBy(pool.alias("_pool")).agg(F.count(F.lit(1)).alias("_n"))
    met = in_block_pairs(classes.withColumn("_pool", pool).join(sizes, "_pool"), "_pool", F.ceil(F.col("_n") / BLOCK), "class")
    links = stored(met.select("_group", "_block", "_left", "_right", "class", "copies", "embedding").repartition("_group").sortWithinPartitions("_group")
                      .mapInArrow(_compare(threshold, recall), LINKS.format("string")), "vector-links")
    return with_components(rows.select("vec_id", "class"), classes, links, "vec_id")
