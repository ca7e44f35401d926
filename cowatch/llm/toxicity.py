"""Toxicity by a classifier chain over word and word-beginning features.

One logistic regression per category, in a given order; each later model also
sees the earlier categories' probabilities.  For training these are predicted
out of fold, so a later model learns how far an unseen text's probability can
be trusted.  A feature is a word, or the first few bytes of a longer word,
which catches inflected forms.  Only features clearly tied to a category are
used, so long texts do not add up noise.

The models learn from a bounded sample of labelled texts.  Those of the folds are
fitted side by side, one task each.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cowatch.functions.ranking import top_k_per_group
from cowatch.llm import tokens
from cowatch.llm.groups import stored

BUCKETS = 1 << 20
PREFIX_BYTES = (4, 5, 6)
#: Labelled documents that the models are fitted on at most.
LABELLED_DOCUMENTS = 20_000
#: Weight of the squared standardised coefficients against the mean log loss, and steps of a fit at most.
PENALTY, STEPS = 0.001, 25
#: Documents of a category that count as seen besides the labelled ones; without labels it is its probability.
UNSEEN = 0.01


@dataclass(frozen=True)
class ToxicityChain:
    """Feature buckets (sorted) and, per category, weights of features and earlier probabilities."""

    categories: tuple[str, ...]
    buckets: np.ndarray
    weights: tuple[np.ndarray, ...]
    intercepts: tuple[float, ...]


def _features(found: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """The text number and the bucket of each feature occurrence."""
    text = found.text_of_word
    parts = [(text, found.hash)] + [(text[at], h) for at, h in (tokens.prefixes(found, n) for n in PREFIX_BYTES)]
    return np.concatenate([t for t, _ in parts]), (np.concatenate([h for _, h in parts]) % np.uint64(BUCKETS)).astype(np.int64)


def _count_features(categories: tuple[str, ...]):
    """Documents with each bucket: all, and those in each category."""
    def run(batches):
        total = np.zeros((1 + len(categories), BUCKETS), np.int32)
        for block in tokens.blocks(batches):
            text, bucket = _features(tokens.words(block.column("text"), tokens.ALPHANUMERIC))
            text, bucket = np.divmod(np.unique(text * BUCKETS + bucket), BUCKETS)
            total[0] += np.bincount(bucket, minlength=BUCKETS)
            for row, name in enumerate(categories, 1):
                held = block.column(name).to_numpy(zero_copy_only=False)[text] == 1
                total[row] += np.bincount(bucket[held], minlength=BUCKETS)
        seen = np.flatnonzero(total[0])
        for at in range(0, len(seen), 100_000):
            part = seen[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), *[pa.array(x[part].astype(np.int64)) for x in total]],
                                             names=["bucket", "n", *[f"n_{i}" for i in range(len(categories))]])
    return run


def _present(found: tokens.Words, slot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs among the features in use."""
    text, bucket = _features(found)
    feature = slot[bucket]
    used = feature >= 0
    width = int(slot.max(initial=0)) + 1
    return np.divmod(np.unique(text[used] * width + feature[used]), width)


def _slots(buckets: np.ndarray) -> np.ndarray:
    slot = np.full(BUCKETS, -1, np.int64)
    slot[buckets] = np.arange(len(buckets))
    return slot


def logistic_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights and intercept of a penalised logistic regression, by Newton's method with halved steps."""
    mean, scale = x.mean(0), x.std(0)
    scale[scale == 0] = 1
    z = np.column_stack([(x - mean) / scale, np.ones(len(x), np.float32)]).astype(np.float32)
    penalty = np.append(np.full(x.shape[1], PENALTY), 0)

    def loss(weights: np.ndarray) -> float:
        signed = np.where(y == 1, -1, 1) * (z @ weights)
        return float(np.logaddexp(0, signed).mean() + (penalty * weights**2).sum() / 2)

    weights = np.append(np.zeros(x.shape[1]), np.log(y.mean() / (1 - y.mean())))
    now = loss(weights)
    for _ in range(STEPS):
        p = 1 / (1 + np.exp(-(z @ weights)))
        slope = z.T @ (p - y) / len(y) + penalty * weights
        bend = (z * np.maximum(p * (1 - p), 1e-6).astype(np.float32)[:, None]).T @ z / len(y)
        step, size = np.linalg.solve(bend.astype(float) + np.diag(penalty + 1e-9), slope), 1.0
        while (then := loss(weights - size * step)) > now and size > 1e-3:
            size /= 2
        if now - then < 1e-7:
            break
        weights, now = weights - size * step, then
    weights[:-1] /= scale
    weights[-1] -= weights[:-1] @ mean
    return weights


def _fit_fold(category: str, width: int, folds: int, earlier: np.ndarray):
    """Fit on the rows outside a fold, and predict those inside; ``earlier`` has a row of probabilities for each document."""
    def run(table: pa.Table) -> pa.Table:
        fold, number = table["fit"][0].as_py(), table["number"].to_numpy()
        lists = table["features"].combine_chunks()
        x = np.zeros((len(table), width), np.float32)
        sizes = np.diff(lists.offsets.to_numpy())
        x[np.repeat(np.arange(len(table)), sizes), lists.flatten().to_numpy()] = 1
        x = np.column_stack([x, earlier[number].astype(np.float32)])
        y, held = table[category].to_numpy(), table["fold"].to_numpy() == fold
        seen = y[~held]
        if x.shape[1] and len(seen) and 0 < seen.sum() < len(seen):
            weights = logistic_fit(x[~held], seen)
        else:
            rate = (seen.sum() + UNSEEN) / (len(seen) + 1)
            weights = np.append(np.zeros(x.shape[1]), np.log(rate / (1 - rate)))
        p = 1 / (1 + np.exp(-(x[held] @ weights[:-1] + weights[-1])))
        return pa.table({"fit": [fold], "weights": [weights], "numbers": [number[held]], "p": [p]})
    return run


def fit_chain(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...], limit: int = LABELLED_DOCUMENTS,
              features: int = 300, min_documents: int = 5, folds: int = 3) -> ToxicityChain:
    """Fit the chain on up to ``limit`` labelled documents, drawn by hash.

    ``labels`` has ``doc_id`` and a 0/1 column for each category; null counts
    as 0 and the largest of repeated labels holds.  Of documents with the same
    id one is used.  ``features`` bounds those chosen for each category, by
    chi-squared, from those in ``min_documents`` or more.  A category with one
    class only gets a constant probability, near 0 if nothing is labelled.
    """
    names = tuple(f"_y{i}" for i in range(len(categories)))
    drawn = (labels.where("doc_id is not null").groupBy("doc_id").agg(*[F.coalesce(F.max(c), F.lit(0)).cast("int").alias(y) for y, c in zip(names, categories, strict=True)])
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    found = documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").groupBy("doc_id", *names).agg(F.first("text").alias("text"))
    sample = stored(found.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(folds)).cast("int").alias("fold"), *names), "labelled")
    sizes = sample.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in names]).first()

    def strength(i: int, rate: float) -> Column:
        """Chi-squared of a feature that is more frequent in category ``i`` than elsewhere."""
        excess = F.col(f"n_{i}") - rate * F.col("n")
        return F.when(excess > 0, excess * excess / (rate * (1 - rate) * F.col("n"))).otherwise(0.0) if 0 < rate < 1 else F.lit(0.0)

    by_category = F.array(*[F.struct(F.lit(i).alias("category"), strength(i, sizes[c] / max(sizes.n, 1)).alias("chi")) for i, c in enumerate(names)])
    counted = (sample.select("text", *names).mapInArrow(_count_features(names), ", ".join(["bucket long", "n long", *[f"n_{i} long" for i in range(len(names))]]))
                     .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in ["n", *[f"n_{i}" for i in range(len(names))]]]).where(F.col("n") >= min_documents)
                     .select("bucket", F.inline(by_category)).where("chi > 20"))
    buckets = np.array(sorted({r.bucket for r in top_k_per_group(counted, ["category"], [F.desc("chi"), F.asc("bucket")], features).collect()}), np.int64)

    def present(batches):
        slot = _slots(buckets)
        for block in tokens.blocks(batches):
            text, feature = _present(tokens.words(block.column("text"), tokens.ALPHANUMERIC), slot)
            ends = np.searchsorted(text, np.arange(len(block) + 1)).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(feature))
            yield pa.RecordBatch.from_arrays([lists, *[block.column(c) for c in ("fold", *names)]], names=["features", "fold", *names])

    rows = sample.mapInArrow(present, ", ".join(["features array<long>", "fold int", *[f"{c} int" for c in names]]))
    numbered = stored(rows.withColumn("number", F.row_number().over(Window.orderBy("fold", "features")).cast("long") - 1), "labelled-features")
    earlier, weights = np.zeros((sizes.n, 0)), []
    for i, name in enumerate(names):
        # The last fit leaves no fold out; the others give the probabilities that the next category learns from.
        fits = F.array(*[F.lit(f) for f in (range(folds + 1) if i + 1 < len(names) else [folds])])
        fitted = (numbered.select("number", "features", "fold", name, F.explode(fits).alias("fit")).groupBy("fit")
                          .applyInArrow(_fit_fold(name, len(buckets), folds, earlier), "fit long, weights array<double>, numbers array<long>, p array<double>").collect())
        column = np.zeros(sizes.n)
        for fit in fitted:
            column[fit.numbers] = fit.p
            if fit.fit == folds:
                weights.append(np.array(fit.weights))
        earlier = np.column_stack([earlier, column])
    if not weights:
        weights = [np.append(np.zeros(len(buckets) + i), np.log(UNSEEN)) for i in range(len(names))]
    return ToxicityChain(tuple(categories), buckets, tuple(w[:-1] for w in weights), tuple(float(w[-1]) for w in weights))


def score_toxicity(documents: DataFrame, chain: ToxicityChain, keep_text: bool = False) -> DataFrame:
    """Add ``p_<category>`` for each category of the chain to every document.

    The whole text counts.  A null or empty text has no features and gets the
    models' base probabilities.  ``text`` stays only if asked; columns of the
    same names as the added ones are replaced.
    """
    added = [f"p_{c}" for c in chain.categories]
    documents = documents.drop(*added)
    kept = [f for f in documents.schema.fields if f.name != "text" or keep_text]

    def run(batches):
        slot, width = _slots(chain.buckets), len(chain.buckets)
        for block in tokens.blocks(batches):
            text, feature = _present(tokens.words(block.column("text"), tokens.ALPHANUMERIC), slot)
            earlier: list[np.ndarray] = []
            for weights, intercept in zip(chain.weights, chain.intercepts, strict=True):
                z = intercept + np.bincount(text, weights[feature], len(block)) + sum(w * p for w, p in zip(weights[width:], earlier, strict=True))
                earlier.append(1 / (1 + np.exp(-z)))
            yield pa.RecordBatch.from_arrays([*[block.column(f.name) for f in kept], *map(pa.array, earlier)], names=[*[f.name for f in kept], *added])

    return documents.mapInArrow(run, ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *[f"`{c}` double" for c in added]]))
