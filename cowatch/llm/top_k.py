"""Exact top-k search by inner product, over tiles of queries and candidates.

The queries are written as tiles to the session's shared folder, where every
task maps them.  Each task multiplies its shard of the candidates with one tile
after another, selects the best few columns of every product, and returns one
list per query and shard.  Lists are then merged in a tree: first those of
nearby shards, then what remains.  No candidate is copied or shuffled
for a query, and no task holds all queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.checks import check_count
from cowatch.llm.groups import matrix_of, stored
from cowatch.llm.shared_arrays import map_array, write_array
from cowatch.session import run_folder

#: Queries of a tile, candidates of a product, and components that a task holds.
QUERIES, CANDIDATES, SHARD = 512, 8_192, 2**24
LONGEST = np.iinfo(np.int64).max
#: Groups of shards whose lists are merged first.
BRANCHES = 64
#: Stands for a missing id, and so comes after all others among equal scores.
NO_ID = LONGEST
BEST = "array<struct<miss: bigint, vec_id: bigint>>"


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact products of integer rows; the shorter side counts as ending in zeros.

    Floats hold every partial sum exactly while the product of the longest
    rows is below their precision; beyond that, Python's integers do.  Results end at the longest long.
    """
    width = min(queries.shape[1], candidates.shape[1])
    a, b = queries[:, :width], candidates[:, :width]
    largest = np.prod([np.linalg.norm(side.astype(float), axis=1).max(initial=0) for side in (a, b)])
    for kind, limit in ((np.float32, 2**23), (np.float64, 2**48)):
        if largest < limit:
            return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return np.clip(a.astype(object) @ b.astype(object).T, -LONGEST, LONGEST)


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Each row's ``k`` columns with the highest scores, in any order; of equal scores the first columns."""
    width = scores.shape[1]
    if k >= width:
        return np.broadcast_to(np.arange(width), scores.shape)
    return np.argpartition(np.arange(width) - scores * width, k - 1, axis=1)[:, :k]


def _tile_lists(asks: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """The best ``k`` of a shard, sorted by id, for each query of a tile."""
    found = []
    for at in range(0, len(ids), CANDIDATES):
        there = ids[at:at + CANDIDATES]
        scores = inner_products(queries, vectors[at:at + CANDIDATES])
        # A query's own rows are selected on top of k others, and then left out.
        own = np.searchsorted(there, asks, "right") - np.searchsorted(there, asks, "left")
        columns = best_columns(scores, k + int(own.max(initial=0)))
        misses = -np.take_along_axis(scores, columns, 1).astype(np.int64)
        rows = np.repeat(np.arange(len(asks)), columns.shape[1])
        keep = there[columns].ravel() != asks[rows]
        found.append((rows[keep], misses.ravel()[keep], there[columns].ravel()[keep]))
    rows, misses, others = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.lexsort((others, misses, rows))
    rows, misses, others = rows[order], misses[order], others[order]
    first = np.searchsorted(rows, np.arange(len(asks)))
    keep = np.arange(len(rows)) - first[rows] < k
    sizes = np.bincount(rows[keep], minlength=len(asks))
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                     pa.StructArray.from_arrays([pa.array(misses[keep]), pa.array(others[keep])], ["miss", "vec_id"]))
    branch = np.full(len(asks), TaskContext.get().partitionId() % BRANCHES, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(branch), pa.array(asks), lists], names=["branch", "query_id", "best"])


def _write_tile(folder: str):
    def run(table: pa.Table) -> pa.Table:
        tile = table["tile"][0].as_py()
        values = matrix_of(table["vector"].combine_chunks())
        write_array(folder, f"ids-{tile}", table["vec_id"].to_numpy())
        write_array(folder, f"vectors-{tile}", values)
        return pa.table({"queries": [len(table)]})
    return run


def _search(folder: str, tiles: int, k: int):
    def search(ids: list[np.ndarray], parts: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        here = np.concatenate(ids)
        vectors = np.zeros((len(here), max(p.shape[1] for p in parts)), np.result_type(*parts))
        at = 0
        for part in parts:
            vectors[at:at + len(part), :part.shape[1]] = part
            at += len(part)
        order = np.argsort(here, kind="stable")
        here, vectors = here[order], vectors[order]
        for tile in range(tiles):
            asks = map_array(folder, f"ids-{tile}", np.int64)
            if len(asks):
                yield _tile_lists(asks, map_array(folder, f"vectors-{tile}", np.int64).reshape(len(asks), -1), here, vectors, k)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts = [], []
        for batch in batches:
            if len(batch):
                ids.append(batch["vec_id"].fill_null(NO_ID).to_numpy())
                values = matrix_of(batch["vector"])
                small = np.abs(values.astype(float)).max(initial=0) < 2**31
                parts.append(values.astype(np.int32) if small else values)
            if sum(p.size for p in parts) >= SHARD:
                yield from search(ids, parts)
                ids, parts = [], []
        if ids:
            yield from search(ids, parts)
    return run


def top_matches(queries: DataFrame, candidates: DataFrame, k: int = 5) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` candidates with the greatest inner products.

    Both frames hold ``vec_id`` and ``vector``, an array of whole numbers;
    other columns are ignored.  Scores are exact; one beyond the range of a
    long is given as the nearest long.  Of equal scores the smaller id comes
    first.  A query never finds rows of its own id, and has fewer than ``k``
    rows only if there are no more candidates.  Vectors that are null or hold
    nulls take no part; of vectors of different lengths, the shorter counts as
    ending in zeros.  Repeated rows count once.  A row without an id asks
    nothing, but can be found.
    """
    check_count("k", k)
    whole = F.forall("vector", lambda x: x.isNotNull())
    asking, found = (rows.where(whole).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector")).dropDuplicates()
                     for rows in (queries.where("vec_id is not null"), candidates))
    asking = stored(asking, "top-k-queries")
    tiles = -(-asking.count() // QUERIES)
    folder = run_folder(queries.sparkSession, "top-k-tiles")
    if tiles:
        tile = F.pmod(F.xxhash64("vec_id"), F.lit(tiles)).cast("int").alias("tile")
        stored(asking.select(tile, "vec_id", "vector").groupBy("tile").applyInArrow(_write_tile(folder), "queries bigint"), "top-k-written")
    lists = found.mapInArrow(_search(folder, tiles, k), f"branch int, query_id bigint, best {BEST}")
    for keys in (["query_id", "branch"], ["query_id"]):
        lists = lists.groupBy(*keys).agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    ranked = lists.select("query_id", F.posexplode("best").alias("at", "match"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"),
                         F.nullif(F.col("match.vec_id"), F.lit(int(NO_ID))).alias("vec_id"), (-F.col("match.miss")).alias("score"))
