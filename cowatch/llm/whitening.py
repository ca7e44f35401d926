"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors hold whole numbers (embeddings in fixed point), so their sums are
exact and do not depend on how rows are dealt to tasks.  One pass adds up each
dimension; a second one multiplies deviations from the rounded means and so
yields the covariance without cancellation.  That matrix, whose size depends
on the dimensions alone, goes to the driver, which finds the leading components
and sends them to all tasks for the projection.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.checks import check_count
from cowatch.llm.eigenpairs import leading_eigenpairs
from cowatch.llm.groups import matrix_of, stored

WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
LONGEST = 2**63 - 1


def _at_width(values: np.ndarray, width: int) -> np.ndarray:
    return np.pad(values, ((0, 0), (0, width - values.shape[1])))


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            sums = matrix_of(batch["vector"]).sum(0)
            yield pa.RecordBatch.from_pydict({"at": np.arange(-1, len(sums)), "total": np.append(len(batch), sums)})


def exact_sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors, and the sum of each dimension; sums of a batch must fit a long."""
    sums = vectors.select("vector").mapInArrow(_add_up, "at bigint, total bigint").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    by_place = {row.at: int(row.total) for row in sums.collect()}
    return by_place.get(-1, 0), [by_place[at] for at in range(len(by_place) - 1)]


def covariance(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Covariance of ``vector`` with divisor n, from deviations from ``centre``, which should be near the mean."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centre) + 1, len(centre) + 1))
        for batch in batches:
            # The last column counts, so that its products are the sums and the number of rows.
            apart = np.ones((len(batch), len(centre) + 1))
            apart[:, :-1] = _at_width(matrix_of(batch["vector"]), len(centre)) - centre
            total += apart.T @ apart
        i, j = np.triu_indices(len(total))
        yield pa.RecordBatch.from_pydict({"i": i, "j": j, "total": total[i, j]})

    parts = vectors.select("vector").mapInArrow(multiply, "i bigint, j bigint, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).toPandas()
    products = np.zeros((len(centre) + 1, len(centre) + 1))
    products[parts["i"], parts["j"]] = products[parts["j"], parts["i"]] = parts["total"]
    means = products[-1, :-1] / products[-1, -1]
    return products[:-1, :-1] / products[-1, -1] - np.outer(means, means)


@dataclass
class Whitening:
    """What a whitening learnt from its vectors."""

    n: int
    sums: list[int]
    total_variance: float
    variances: np.ndarray    # of the components, falling
    components: np.ndarray   # unit vectors, one a column

    @property
    def centre(self) -> list[int]:
        """The rounded means."""
        return [(2 * s + self.n) // (2 * self.n) for s in self.sums]


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn up to ``components`` leading components; those without variance, up to rounding, are left out."""
    n, sums = exact_sums(vectors)
    found = Whitening(n, sums, 0.0, np.zeros(0), np.zeros((len(sums), 0)))
    if n and sums:
        matrix = covariance(vectors, np.array(found.centre))
        found.total_variance = np.trace(matrix)
        values, directions = leading_eigenpairs(matrix, components)
        real = values > max(values) * len(sums) * np.finfo(float).eps
        found.variances, found.components = values[real], directions[:, real]
    return found


def _project(learnt: Whitening):
    centre, n = np.array(learnt.centre), learnt.n
    left = [s - n * c for s, c in zip(learnt.sums, learnt.centre, strict=True)]
    scaled = learnt.components / np.sqrt(learnt.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _at_width(matrix_of(batch["vector"]), len(centre)) - centre
            largest = np.abs(apart).max(initial=0)
            fits = len(left) * largest * max(largest, n) < 2.0**62
            exact = apart.astype(np.int64 if fits else object)
            # The sum of (n * x - S)**2; only the last step can exceed a long.
            squares, mixed = (exact * exact).sum(1).astype(object), (exact @ np.array(left, exact.dtype)).astype(object)
            deviation = n * n * squares - 2 * n * mixed + sum(x * x for x in left)
            whitened = (apart - np.array(left, float) / n) @ scaled
            ends = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array([int(x) if x <= LONGEST else None for x in deviation], pa.int64()),
                                              pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))], names=["vec_id", "deviation", "vector"])
    return run


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project each vector on the leading components, in units of their standard deviation.

    ``vectors`` holds ``vec_id`` and ``vector``, an array of whole numbers below
    2**40; other columns are ignored.  Returned are, for each row and component:
    ``n``, the number of vectors; ``deviation``, the sum over dimensions of
    ``(n * x - sum of x)**2``, null if beyond a long; ``whitened``;
    ``explained``, the component's share of all variance; and
    ``identity_error``, by how much an entry of the results' covariance is off
    the identity at most.

    Rows whose vector is null or holds nulls are left out.  Repeated rows and
    rows without an id count like any others.  Vectors shorter than the longest
    count as ending in zeros.  Components without variance are left out, so a
    table whose vectors are all equal, or an empty one, gives no rows.
    """
    check_count("components", components)
    usable = vectors.where(F.forall("vector", lambda x: x.isNotNull())).select("vec_id", F.col("vector").cast("array<bigint>").alias("vector"))
    learnt = fit_whitening(usable, components)
    kept = len(learnt.variances)
    if not kept:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    projected = stored(usable.mapInArrow(_project(learnt), "vec_id bigint, deviation bigint, vector array<double>"), "whitened")
    error = float(np.abs(covariance(projected, np.zeros(kept)) - np.eye(kept)).max())
    shares = F.array(*[F.lit(float(v / learnt.total_variance)) for v in learnt.variances])
    by_component = projected.select("vec_id", "deviation", F.posexplode("vector").alias("at", "whitened"))
    return by_component.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(learnt.n).cast("bigint").alias("n"), "deviation",
                               "whitened", F.get(shares, "at").alias("explained"), F.lit(error).alias("identity_error"))
