"""Group users by what they prefer, with k-means over all users.

Good starting centres decide how low the cost gets.  They come from many starts on
a bounded sample, each in a task of its own; the best one is then improved over
all users, one pass at a time, until hardly anyone changes segment.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.checks import check_count

#: Users that starting centres are sought on at most, and how many starts are tried.
SAMPLE, STARTS = 20_000, 48
#: Passes over all users at most, and the share of them that may still change segment at the end.
PASSES, UNSETTLED = 100, 0.002


def preference_vectors(edges: DataFrame, traits: DataFrame) -> tuple[DataFrame, list[str]]:
    """``user_id, vector``: how a user's items spread over traits, with sum 1; and the traits' names.

    ``edges`` holds distinct ``user_id, item_id`` and ``traits`` distinct
    ``item_id, trait``, of which there are few.  Users without any trait have no row.
    """
    names = [r.trait for r in traits.select("trait").distinct().orderBy("trait").collect()]
    counts = edges.join(traits, "item_id").groupBy("user_id", "trait").agg(F.count(F.lit(1)).alias("n"))
    by_user = counts.groupBy("user_id").agg(F.map_from_entries(F.collect_list(F.struct("trait", "n"))).alias("held"), F.sum("n").alias("total"))
    share = F.transform(F.array(*[F.lit(n) for n in names]), lambda t: F.coalesce(F.try_element_at("held", t), F.lit(0)) / F.col("total"))
    return by_user.select("user_id", share.alias("vector")), names


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all centres."""
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def improved(points: np.ndarray, k: int, draw: np.random.Generator) -> tuple[float, np.ndarray]:
    """Cost and centres of one start: far points are likelier to be first centres, then means replace them."""
    centres = points[draw.integers(len(points), size=1)]
    while len(centres) < k:
        far = distances(points, centres).min(1)
        centres = np.vstack([centres, points[draw.choice(len(points), p=far / far.sum()) if far.sum() > 0 else 0]])
    cost = np.inf
    while True:
        apart = distances(points, centres)
        segment, now = apart.argmin(1), apart.min(1).sum()
        if now >= cost * (1 - 1e-6):
            return now, centres
        cost, counts = now, np.bincount(segment, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, segment, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], points[apart.min(1).argmax()])


def _vectors(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return batch["vector"].flatten().to_numpy().reshape(-1, width)


def candidates(vectors: DataFrame) -> DataFrame:
    """About twice ``SAMPLE`` users, those with the smallest hashes; all users if there are not many more.

    The sample is the first of them by hash.  Taking it from all users would send
    ``SAMPLE`` users of every partition to one place.
    """
    share = 2 * SAMPLE / max(vectors.count(), 1)
    if share >= 1:
        return vectors
    few = vectors.where(F.xxhash64("user_id") < int((share - 0.5) * 2**64))
    # Hashes are only even if ids do not repeat much.
    return few if few.count() >= SAMPLE else vectors


def _starting_centres(vectors: DataFrame, k: int) -> np.ndarray | None:
    sample = candidates(vectors).orderBy(F.xxhash64("user_id"), "user_id").limit(SAMPLE).select("vector").collect()
    points = np.array([r.vector for r in sample])
    if not len(points):
        return None

    def tried(batches):
        for batch in batches:
            for start in batch["id"].to_pylist():
                cost, centres = improved(points, k, np.random.default_rng(start))
                yield pa.RecordBatch.from_pydict({"cost": [cost], "centres": [centres.ravel()]})

    starts = vectors.sparkSession.range(0, STARTS, 1, STARTS // 4).mapInArrow(tried, "cost double, centres array<double>")
    return np.array(starts.orderBy("cost").first().centres).reshape(k, -1)


def _pass(vectors: DataFrame, before: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, float]:
    """The means of the users nearest to each centre, and the share of users that ``before`` put elsewhere."""
    k, width = centres.shape

    def add_up(batches):
        for batch in batches:
            points = _vectors(batch, width)
            apart = distances(points, centres)
            segment, far = apart.argmin(1), int(apart.min(1).argmax()) if len(points) else 0
            moved = distances(points, before).argmin(1) != segment
            for s in np.unique(segment):
                of = segment == s
                yield pa.RecordBatch.from_pydict({"segment": [s], "n": [of.sum()], "moved": [moved[of].sum()], "sums": [points[of].sum(0)],
                                                  "gap": [apart[far].min()], "farthest": [points[far]]})

    parts = vectors.select("vector").mapInArrow(add_up, "segment long, n long, moved long, sums array<double>, gap double, farthest array<double>")
    totals = parts.groupBy("segment").agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"), F.max(F.struct("gap", "farthest")).alias("far"),
                                          *[F.sum(F.col("sums")[i]).alias(f"_{i}") for i in range(width)]).collect()
    # A segment that lost all its users starts again at the user farthest from any centre.
    means = np.tile(max(r.far for r in totals).farthest, (k, 1)).astype(float)
    for r in totals:
        means[r.segment] = [r[f"_{i}"] / r.n for i in range(width)]
    return means, sum(r.moved for r in totals) / sum(r.n for r in totals)


def segment_users(vectors: DataFrame, k: int = 8) -> DataFrame:
    """``user_id, segment, vector`` with segments 0 to ``k - 1``.

    ``vectors`` (``user_id, vector``) is read once for each pass, so it should be a
    stored table.  At the end at most one user in 500 lies nearer to
    another segment's mean than to the own one, unless ``PASSES`` ran out.
    """
    check_count("k", k)
    centres = _starting_centres(vectors, k) if k else None
    if centres is None:
        return vectors.limit(0).select("user_id", F.lit(0).alias("segment"), "vector")
    before = centres
    for _ in range(PASSES):
        means, moved = _pass(vectors, before, centres)
        if before is not centres and moved <= UNSETTLED:
            break
        before, centres = centres, means

    def assign(batches):
        for batch in batches:
            segment = distances(_vectors(batch, before.shape[1]), before).argmin(1)
            yield pa.RecordBatch.from_arrays([batch["user_id"], pa.array(segment, pa.int32()), batch["vector"]], names=["user_id", "segment", "vector"])

    return vectors.select("user_id", "vector").mapInArrow(assign, "user_id bigint, segment int, vector array<double>")
