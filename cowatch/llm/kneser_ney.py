"""Interpolated modified Kneser-Ney bigram model, counted by Spark.

Training shuffles counts, never texts: tasks count words and word pairs of
their partition, and one task per shard merges them into sorted arrays in a
shared folder.

* ``words``: sorted 64-bit hashes of all training words; a word's id is its
  position over all shards.
* ``pairs`` and ``pair_counts``: sorted ``(first id, second id)`` keys.  A
  shard holds whole first words, except very frequent ones, which are spread
  over all shards.
* ``stats``: for each word its count, its totals as a context, and the number
  of distinct words before it.

Scoring tasks memory-map these arrays, so a worker's memory does not grow with
the model.  The probability of a word after another is::

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + mass(h) * P(w)
    P(w)     = (n(w) - D'(n(w))) / n + mass * 1 / (V + 1)

where ``n(w)`` counts distinct words before ``w`` and the ``+ 1`` is one slot
for unseen words.  Each text starts after a start mark and ends with an end
token, which is scored too.  Word ids take 32 bits: more than four billion
distinct training words raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm import tokens
from cowatch.llm.shared_arrays import map_array, write_array
from cowatch.session import run_folder

END = np.uint64(0x0E4D0F7E87000001)
UNSEEN = np.int64(-1)
#: Distinct keys that a counting task holds before it hands them on.
PENDING_KEYS = 3_000_000
STATS = np.dtype([("count", "<u8"), ("total", "<u8"), ("ones", "<u4"), ("twos", "<u4"), ("more", "<u4"), ("before", "<u4")])
_CONTEXT = ["total", "ones", "twos", "more"]


@dataclass(frozen=True)
class BigramModel:
    """Where a trained model lies, and its totals."""

    folder: str
    first_id: tuple[int, ...]
    texts: int
    tokens: int
    pair_types: int
    pair_discounts: tuple[float, ...]
    word_discounts: tuple[float, ...]

    @property
    def shards(self) -> int:
        return len(self.first_id) - 1

    @property
    def vocabulary(self) -> int:
        return self.first_id[-1]


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts[order], first)


def _tallied(arrays: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Count the values of many arrays, holding a bounded number of distinct ones."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for values in arrays:
        keys, counts = np.unique(values, return_counts=True)
        held.append((keys, counts.astype(np.int64)))
        size += len(keys)
        if size > PENDING_KEYS:
            held = [_merge(*map(np.concatenate, zip(*held, strict=True)))]
            size = len(held[0][0])
            if size > PENDING_KEYS // 2:
                yield held[0]
                held, size = [], 0
    if held:
        yield _merge(*map(np.concatenate, zip(*held, strict=True)))


def _sequence(found: tokens.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens with an end after each text, and where each text starts."""
    texts = len(found.first) - 1
    first = found.first + np.arange(texts + 1)
    out = np.full(len(found.hash) + texts, END, np.uint64)
    out[np.arange(len(found.hash)) + found.text_of_word] = found.hash
    return out, first


def _word_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _slices(shard: np.ndarray) -> Iterator[tuple[int, slice]]:
    """The runs of a sorted array of shard numbers."""
    present, first = np.unique(shard, return_index=True)
    for s, a, b in zip(present, first, np.append(first, len(shard))[1:], strict=True):
        yield int(s), slice(a, b)


def _look_up_words(hashes: np.ndarray, folder: str, first_id: tuple[int, ...]) -> np.ndarray:
    """Ids of sorted hashes; ``UNSEEN`` where training had no such word."""
    ids = np.full(len(hashes), UNSEEN)
    for shard, part in _slices(_word_shard(hashes, len(first_id) - 1)):
        known = map_array(folder, f"words-{shard}", "<u8")
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes[part]), len(known) - 1)
            ids[part] = np.where(known[at] == hashes[part], at + first_id[shard], UNSEEN)
    return ids


def _stats_of(ids: np.ndarray, folder: str, first_id: tuple[int, ...], name: str, dtype) -> np.ndarray:
    """Rows of a per-word array for ascending ids; the start mark's id follows the last word's."""
    out = np.zeros(len(ids), dtype)
    seen = np.flatnonzero(ids >= 0)
    shard = np.minimum(np.searchsorted(first_id, ids[seen], "right") - 1, len(first_id) - 2)
    for s, part in _slices(shard):
        out[seen[part]] = map_array(folder, f"{name}-{s}", dtype)[ids[seen[part]] - first_id[s]]
    return out


def _pair_shard(left: np.ndarray, right: np.ndarray, left_count: np.ndarray, total: int, shards: int) -> np.ndarray:
    """Pairs of one first word share a shard, unless it makes up over a quarter of a shard's share."""
    frequent = left_count.astype(np.float64) * 4 * shards > total
    return (tokens.mix(np.where(frequent, left * 0x9E3779B1 + right, left).astype(np.uint64)) % np.uint64(shards)).astype(np.int64)



_WORD_CHUNKS = pa.schema([("shard", pa.int32()), ("words", pa.binary()), ("counts", pa.binary()), ("texts", pa.int64())])
_PAIR_CHUNKS = pa.schema([("shard", pa.int32()), ("left_steps", pa.binary()), ("right", pa.binary()), ("counts", pa.binary())])
_STAT_CHUNKS = pa.schema([("shard", pa.int32()), ("contexts", pa.binary()), ("stats", pa.binary()), ("words", pa.binary()),
                          ("before", pa.binary()), ("pair_tallies", pa.binary())])


def _joined(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _count_words(shards: int, word_bytes: np.ndarray):
    def run(batches):
        texts = 0

        def sequences():
            nonlocal texts
            for block in tokens.blocks(batches):
                texts += len(block)
                yield _sequence(tokens.words(block.column("text"), word_bytes))[0]

        for keys, counts in _tallied(sequences()):
            for shard, part in _slices(_word_shard(keys, shards)):
                yield pa.RecordBatch.from_pydict({
                    "shard": [shard], "words": [keys[part].tobytes()], "counts": [counts[part].tobytes()],
                    "texts": [texts]}, schema=_WORD_CHUNKS)
                texts = 0
    return run


def _store_words(folder: str):
    def run(key, table):
        shard = key[0].as_py()
        keys, counts = _merge(_joined(table["words"], "<u8"), _joined(table["counts"], "<i8"))
        write_array(folder, f"words-{shard}", keys)
        write_array(folder, f"counts-{shard}", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "words": [len(keys)], "tokens": [int(counts.sum())],
                         "texts": [sum(table["texts"].to_pylist())]})
    return run


def _count_pairs(folder: str, first_id: tuple[int, ...], texts: int, total: int, word_bytes: np.ndarray):
    shards, start = len(first_id) - 1, first_id[-1]

    def pairs(batches):
        for block in tokens.blocks(batches):
            hashes, first = _sequence(tokens.words(block.column("text"), word_bytes))
            distinct, at = np.unique(hashes, return_inverse=True)
            ids = _look_up_words(distinct, folder, first_id)[at].astype(np.uint64)
            before = np.empty_like(ids)
            before[1:] = ids[:-1]
            before[first[:-1]] = start
            yield before << np.uint64(32) | ids

    def run(batches):
        for keys, counts in _tallied(pairs(batches)):
            left, right = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            left_count = _stats_of(np.where(left == start, UNSEEN, left), folder, first_id, "counts", "<i8")
            left_count[left == start] = texts
            shard = _pair_shard(left, right, left_count, total, shards)
            order = np.argsort(shard, kind="stable")
            for s, part in _slices(shard[order]):
                rows = order[part]
                yield pa.RecordBatch.from_pydict({
                    "shard": [s], "left_steps": [np.diff(left[rows], prepend=0).astype("<u4").tobytes()],
                    "right": [right[rows].astype("<u4").tobytes()], "counts": [counts[rows].astype("<u4").tobytes()]},
                    schema=_PAIR_CHUNKS)
    return run


def _store_pairs(folder: str, first_id: tuple[int, ...]):
    shards = len(first_id) - 1

    def run(key, table):
        left = np.concatenate([np.cumsum(np.frombuffer(x, "<u4"), dtype=np.uint64) for x in table["left_steps"].to_pylist()])
        keys, counts = _merge(left << np.uint64(32) | _joined(table["right"], "<u4"), _joined(table["counts"], "<u4").astype(np.int64))
        shard = key[0].as_py()
        write_array(folder, f"pairs-{shard}", keys)
        write_array(folder, f"pair_counts-{shard}", np.minimum(counts, 0xFFFFFFFF).astype("<u4"))
        left = (keys >> np.uint64(32)).astype(np.int64)
        contexts, first = np.unique(left, return_index=True)
        stats = np.zeros(len(contexts), STATS)
        for name, values in zip(_CONTEXT, (counts, counts == 1, counts == 2, counts > 2), strict=True):
            stats[name] = np.add.reduceat(values.astype(np.int64), first)
        words, before = np.unique((keys & np.uint64(0xFFFFFFFF)).astype(np.int64), return_counts=True)
        bounds = np.array([*first_id[:-1], first_id[-1] + 1])
        cut_contexts, cut_words = np.searchsorted(contexts, bounds), np.searchsorted(words, bounds)
        tallies = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype("<i8").tobytes()
        rows = [s for s in range(shards) if cut_contexts[s + 1] > cut_contexts[s] or cut_words[s + 1] > cut_words[s]]
        a, b = [slice(*cut_contexts[s:s + 2]) for s in rows], [slice(*cut_words[s:s + 2]) for s in rows]
        return pa.Table.from_pydict({
            "shard": rows, "contexts": [contexts[x].astype("<u4").tobytes() for x in a], "stats": [stats[x].tobytes() for x in a],
            "words": [words[x].astype("<u4").tobytes() for x in b], "before": [before[x].astype("<u4").tobytes() for x in b],
            "pair_tallies": [tallies, *[b""] * (len(rows) - 1)]}, schema=_STAT_CHUNKS)
    return run


def _store_stats(folder: str, first_id: tuple[int, ...], texts: int):
    def run(key, table):
        shard = key[0].as_py()
        last = shard == len(first_id) - 2
        out = np.zeros(first_id[shard + 1] - first_id[shard] + last, STATS)
        counts = map_array(folder, f"counts-{shard}", "<i8")
        out["count"][:len(counts)] = counts
        if last:
            out["count"][-1] = texts
        at, stats = _joined(table["contexts"], "<u4").astype(np.int64) - first_id[shard], _joined(table["stats"], STATS)
        for name in _CONTEXT:
            np.add.at(out[name], at, stats[name])
        np.add.at(out["before"], _joined(table["words"], "<u4").astype(np.int64) - first_id[shard], _joined(table["before"], "<u4"))
        write_array(folder, f"stats-{shard}", out)
        tallies = _joined(table["pair_tallies"], "<i8").reshape(-1, 4).sum(0)
        words = np.bincount(np.minimum(out["before"], 5), minlength=6)[1:5]
        return pa.table({"pair_tallies": pa.array([tallies.tolist()], pa.list_(pa.int64())),
                         "word_tallies": pa.array([words.tolist()], pa.list_(pa.int64())), "types": [int(out["before"].sum(dtype=np.int64))]})
    return run


def discounts(tallies: list[int]) -> tuple[float, float, float]:
    """What to take off counts of 1, 2 and 3 or more, from how many entries have counts 1 to 4.

    Samples too small for the estimate (an empty tally) use 0.5, 1 and 1.5.
    """
    if not all(tallies):
        return 0.5, 1.0, 1.5
    y = tallies[0] / (tallies[0] + 2 * tallies[1])
    return tuple(min(max(k - (k + 1) * y * tallies[k] / tallies[k - 1], 0.0), float(k)) for k in (1, 2, 3))


def train(texts: DataFrame, word_bytes: np.ndarray = tokens.NON_SPACE, shards: int | None = None) -> BigramModel:
    """Fit a model on the whole ``text`` column; null texts count as empty ones.

    The arrays go to a new folder under the session's shared folder, about 13
    bytes a distinct pair and 50 a distinct word.  ``shards`` defaults to the
    session's number of shuffle partitions.
    """
    spark = texts.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = run_folder(spark, "kneser-ney")
    texts = texts.select("text")
    found = (texts.mapInArrow(_count_words(shards, word_bytes), "shard int, words binary, counts binary, texts long")
                  .groupBy("shard").applyInArrow(_store_words(folder), "shard int, words long, tokens long, texts long").collect())
    sizes = np.zeros(shards, np.int64)
    for row in found:
        sizes[row.shard] = row.words
    first_id = (0, *np.cumsum(sizes).tolist())
    if first_id[-1] >= 2**32 - 1:
        raise ValueError(f"{first_id[-1]} distinct words; word ids hold 32 bits")
    n_texts, n_tokens = sum(row.texts for row in found), sum(row.tokens for row in found)
    rows = (texts.mapInArrow(_count_pairs(folder, first_id, n_texts, n_tokens, word_bytes),
                             "shard int, left_steps binary, right binary, counts binary")
                 .groupBy("shard").applyInArrow(_store_pairs(folder, first_id),
                                                "shard int, contexts binary, stats binary, words binary, before binary, pair_tallies binary")
                 .groupBy("shard").applyInArrow(_store_stats(folder, first_id, n_texts),
                                                "pair_tallies array<long>, word_tallies array<long>, types long")
                 .agg(*[F.sum(F.col(c)[i]).alias(f"{c}_{i}") for c in ("pair_tallies", "word_tallies") for i in range(4)],
                      F.sum("types").alias("types")).first())
    tallies = [x or 0 for x in rows]
    return BigramModel(folder, first_id, n_texts, n_tokens, tallies[8], discounts(tallies[:4]), discounts(tallies[4:8]))


def _discount(counts: np.ndarray, by: tuple[float, ...]) -> np.ndarray:
    return np.array([0.0, *by])[np.minimum(counts, 3).astype(np.int64)]


class Scorer:
    """Probabilities under a model, for the tasks that score texts."""

    def __init__(self, model: BigramModel):
        self.model = model
        tops = [map_array(model.folder, f"stats-{s}", STATS)["before"] for s in range(model.shards)]
        kinds = np.sum([[np.count_nonzero(x == 1), np.count_nonzero(x == 2), np.count_nonzero(x > 2)] for x in tops], axis=0)
        self.unseen = (float(kinds @ model.word_discounts) / model.pair_types if model.pair_types else 1.0) / (model.vocabulary + 1)

    def word_probability(self, before: np.ndarray) -> np.ndarray:
        known = (before - _discount(before, self.model.word_discounts)) / max(self.model.pair_types, 1)
        return known + self.unseen

    def log10(self, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each token of ``_sequence``, log10 of its probability and its training count."""
        m = self.model
        distinct, at = np.unique(hashes, return_inverse=True)
        ids = np.append(_look_up_words(distinct, m.folder, m.first_id), m.vocabulary if m.texts else UNSEEN)
        stats = _stats_of(ids, m.folder, m.first_id, "stats", STATS)
        before = np.empty_like(at)
        before[1:] = at[:-1]
        before[first[:-1]] = len(distinct)
        pairs, pair_at = np.unique(before * len(ids) + at, return_inverse=True)
        left, right = np.divmod(pairs, len(ids))
        counts = np.zeros(len(pairs), np.int64)
        known = np.flatnonzero((ids[left] >= 0) & (ids[right] >= 0))
        a, b = ids[left[known]], ids[right[known]]
        shard = _pair_shard(a, b, stats["count"][left[known]], m.tokens, m.shards)
        order = np.argsort(shard, kind="stable")
        keys = (a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64))[order]
        for s, part in _slices(shard[order]):
            stored = map_array(m.folder, f"pairs-{s}", "<u8")
            if len(stored):
                i = np.minimum(np.searchsorted(stored, keys[part]), len(stored) - 1)
                counts[known[order[part]]] = np.where(stored[i] == keys[part], map_array(m.folder, f"pair_counts-{s}", "<u4")[i], 0)
        context = stats[left]
        total = np.maximum(context["total"], 1)
        mass = np.where(context["total"] > 0, sum(context[n] * d for n, d in zip(_CONTEXT[1:], m.pair_discounts, strict=True)) / total, 1.0)
        p = (counts - _discount(counts, m.pair_discounts)) / total + mass * self.word_probability(stats["before"][right].astype(np.int64))
        return np.log10(p)[pair_at], stats["count"][at].astype(np.int64)


def score(documents: DataFrame, model: BigramModel, word_bytes: np.ndarray = tokens.NON_SPACE, smoothing: float = 0.1,
          keep_text: bool = False) -> DataFrame:
    """Score every row's whole ``text``; other columns stay, ``text`` only if asked.

    Adds ``n_tokens`` (with the end), ``n_known`` (tokens seen in training),
    ``n_repeats`` (tokens equal to the one before), ``base_score`` (log10
    probability by word frequency with additive ``smoothing``) and ``score``
    (log10 probability by the model).  These replace columns of the same name.
    """
    kept = [f for f in documents.schema.fields if f.name != "text" or keep_text]
    added = ["n_tokens long", "n_known long", "n_repeats long", "base_score double", "score double"]
    clash = {f.name for f in kept} & {x.split()[0] for x in added}
    documents = documents.drop(*clash)
    kept = [f for f in kept if f.name not in clash]

    def run(batches):
        scorer = None
        for block in tokens.blocks(batches):
            scorer = scorer or Scorer(model)
            hashes, first = _sequence(tokens.words(block.column("text"), word_bytes))
            log10, counts = scorer.log10(hashes, first)
            base = np.log10((counts + smoothing) / (model.tokens + smoothing * (model.vocabulary + 1)))
            repeats = np.append(0, hashes[1:] == hashes[:-1])
            repeats[first[:-1]] = 0
            sums = [np.diff(first), np.add.reduceat((counts > 0).astype(np.int64), first[:-1]), np.add.reduceat(repeats, first[:-1]),
                    np.add.reduceat(base, first[:-1]), np.add.reduceat(log10, first[:-1])]
            yield pa.RecordBatch.from_arrays([*[block.column(f.name) for f in kept], *map(pa.array, sums)],
                                             names=[*[f.name for f in kept], *[x.split()[0] for x in added]])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in kept], *added])
    return documents.mapInArrow(run, schema)
