"""Count the users of every pair of items without a row for each user and pair.

Items are numbered, and the pairs are cut into blocks by their lower item.  A
user's items are sent once to each block where the user has pairs; a task
adds them up in an array with a cell for each pair of its block.  So what is moved
grows with the users' items, not with the square of their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pairs that one task counts side by side (4 bytes each), and pairs or items that it handles at once.
CELLS, AT_ONCE = 16_000_000, 2_000_000
#: More edges than this are dealt to several tasks for each block, whose counts are then added.
SHARE_EDGES = 500_000_000


def block_starts(items: int, cells: int) -> np.ndarray:
    """The first item of each block, and ``items`` at the end; a block has at most ``cells`` cells, or one item."""
    starts = [0]
    while starts[-1] < items:
        at = starts[-1]
        starts.append(min(items, at + max(1, cells // (items - at))))
    return np.array(starts)


def _spans(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``first, first + 1, ...`` of each span, one after the other."""
    ends = np.cumsum(length)
    return np.repeat(first - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)


def _portions(sizes: np.ndarray) -> list[slice]:
    """Runs of entries whose sizes add up to about ``AT_ONCE``."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // AT_ONCE)) + 1
    return [slice(a, b) for a, b in zip([0, *cuts], [*cuts, len(sizes)], strict=True)]


def _dealt(ids: np.ndarray, starts: np.ndarray, shares: int):
    """Each user's items, with their marks, from the first one in a block on, for every block where the user has pairs."""
    def run(batches):
        for batch in batches:
            lists, share, marks = batch["items"], batch["share"].to_numpy(), batch["marks"].flatten().to_numpy()
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            numbers = np.searchsorted(ids, lists.flatten().to_numpy()).astype(np.int32)
            row = np.repeat(np.arange(len(lists)), np.diff(ends))
            block = np.searchsorted(starts, numbers, "right") - 1
            first = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (block[1:] != block[:-1]))) if len(row) else row
            length = ends[row[first] + 1] - first
            first, length = first[length > 1], length[length > 1]
            for part in _portions(length):
                at, sent = first[part], _spans(first[part], length[part])
                offsets = np.append(0, np.cumsum(length[part])).astype(np.int32)
                # Either each item has a mark or none has.
                marked = (offsets, marks[sent]) if len(marks) else (np.zeros_like(offsets), marks)
                yield pa.RecordBatch.from_arrays([pa.array((block[at] * shares + share[row[at]]).astype(np.int32)), pa.ListArray.from_arrays(offsets, numbers[sent]),
                                                  pa.ListArray.from_arrays(*marked)], names=["task", "items", "marks"])
    return run


class Tally:
    """What a task adds up for the pairs of its block; this one counts users.

    A pair's cell is its place among ``cells``.  ``add`` gets the cells of pairs that
    users have, with the marks of the lower and the higher item, and ``found``
    names the cells to return and their columns.  With two ``rounds`` a task
    sees all users a second time, after all of the first.
    """

    columns, rounds = "support long", 1

    def __init__(self, least: int):
        self.least = least

    def begin(self, cells: int) -> None:
        self.users = np.zeros(cells, np.int32)

    def add(self, again: int, cell: np.ndarray, low: np.ndarray | None, high: np.ndarray | None) -> None:
        np.add.at(self.users, cell, np.int32(1))

    def found(self, items: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, ...]]:
        cells = np.flatnonzero(self.users >= self.least)
        for at in range(0, len(cells), AT_ONCE):
            part = cells[at:at + AT_ONCE]
            yield part, self.users[part].astype(np.int64)


def _tallied(ids: np.ndarray, starts: np.ndarray, shares: int, tally: Tally):
    names = ["item_a", "item_b", *[c.split()[0] for c in tally.columns.split(", ")]]

    def run(batches):
        current, start, end = None, 0, 0

        def items(cells):
            low, high = np.divmod(cells, len(ids) - start)
            return low + start, high + start

        def rows():
            for cells, *values in tally.found(items):
                low, high = items(cells)
                yield pa.RecordBatch.from_arrays([ids[low], ids[high], *values], names=names)

        for batch in batches:
            tasks, lists, marks = batch["task"].to_numpy(), batch["items"], batch["marks"].flatten().to_numpy()
            ends, numbers = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy()
            for task in np.unique(tasks):
                if task // tally.rounds != current:
                    if current is not None:
                        yield from rows()
                    current = task // tally.rounds
                    start, end = starts[current // shares:current // shares + 2]
                    tally.begin((end - start) * (len(ids) - start))
                a, b = np.searchsorted(tasks, [task, task + 1])
                own, last = numbers[ends[a]:ends[b]], np.repeat(ends[a + 1:b + 1], np.diff(ends[a:b + 1])) - ends[a]
                mark = marks[ends[a]:ends[b]] if len(marks) else None
                left = np.flatnonzero(own < end)
                later = last[left] - left - 1
                for part in _portions(later):
                    lower = (own[left[part]].astype(np.int64) - start) * (len(ids) - start) - start
                    right = _spans(left[part] + 1, later[part])
                    low, high = (None, None) if mark is None else (np.repeat(mark[left[part]], later[part]), mark[right])
                    tally.add(task % tally.rounds, np.repeat(lower, later[part]) + own[right], low, high)
        if current is not None:
            yield from rows()
    return run


def item_numbers(supports: DataFrame) -> tuple[np.ndarray, int]:
    """The sorted ids of ``supports``, whose places are the items' numbers, and the sum of their users."""
    found = supports.where("item_id is not null").select(F.col("item_id").cast("long"), "support").toArrow()
    return np.sort(found["item_id"].to_numpy()), int(found["support"].to_numpy().sum())


def tally_pairs(edges: DataFrame, ids: np.ndarray, tally: Tally, *, shares: int = 1, cells: int | None = None) -> DataFrame:
    """``item_a, item_b`` and the columns of ``tally`` for the pairs of the items ``ids`` that it finds.

    ``edges`` holds distinct ``user_id, item_id`` and, if the tally reads it, a ``mark`` (int).
    With several ``shares`` a pair has a row for each share of the users.  ``cells`` bounds
    the pairs of a block, for tallies that hold more than a number or two for each.
    """
    spark = edges.sparkSession
    tasks = 3 * spark.sparkContext.defaultParallelism
    starts = block_starts(len(ids), max(1, min(cells or CELLS, len(ids)**2 // (2 * tasks))))
    listed = spark.createDataFrame(pa.table({"item_id": ids}))
    item, marked = F.col("item_id").cast("long").alias("item_id"), "mark" in edges.columns
    held = F.sort_array(F.collect_list(F.struct(item, "mark") if marked else item))
    baskets = (edges.join(F.broadcast(listed), "item_id", "left_semi").groupBy("user_id").agg(held.alias("held")).where(F.size("held") > 1)
                    .select(F.col("held.item_id" if marked else "held").alias("items"), (F.col("held.mark") if marked else F.array().cast("array<int>")).alias("marks"),
                            F.pmod(F.xxhash64("user_id"), F.lit(shares)).cast("int").alias("share")))
    dealt = baskets.mapInArrow(_dealt(ids, starts, shares), "task int, items array<int>, marks array<int>")
    if tally.rounds > 1:
        rounds = F.transform(F.array(*map(F.lit, range(tally.rounds))), lambda again: F.col("task") * tally.rounds + again)
        dealt = dealt.select(F.explode(rounds).alias("task"), "items", "marks")
    block = F.floor(F.col("task") / tally.rounds).cast("int")
    dealt = dealt.repartitionById(max(1, (len(starts) - 1) * shares), block).sortWithinPartitions("task")
    return dealt.mapInArrow(_tallied(ids, starts, shares, tally), f"item_a long, item_b long, {tally.columns}")


def count_pairs(edges: DataFrame, supports: DataFrame, least: int = 1) -> DataFrame:
    """``item_a, item_b, support`` of all pairs with ``least`` users or more, ``item_a < item_b``.

    ``edges`` holds distinct ``user_id, item_id``; only the items of ``supports``
    (``item_id, support``) are paired.  Their ids are sent to every task, so
    they should be those of a catalog.  Reads ``supports`` at once, ``edges`` later.
    """
    ids, many = item_numbers(supports)
    shares = -(-many // SHARE_EDGES) or 1
    counted = tally_pairs(edges, ids, Tally(least if shares == 1 else 1), shares=shares)
    if shares > 1:
        counted = counted.groupBy("item_a", "item_b").agg(F.sum("support").alias("support")).where(F.col("support") >= least)
    return counted
