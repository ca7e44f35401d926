"""Near-duplicate texts by Jaccard similarity of word n-grams, with Bayesian candidate pruning.

1. Each text becomes its set of five-word shingles; texts with equal sets form
   one class and are compared once.
2. Classes whose MinHash signatures agree in any of 24 bands of 4 values meet
   in a bucket.  At similarity 0.8 two classes share no bucket with
   probability 0.000003.
3. In a bucket, signatures are compared 16 values at a time.  Given the matches
   so far and a uniform prior, a pair is dropped as soon as the probability
   that its similarity reaches the threshold falls below a tolerance.
   Surviving pairs already linked through others are not emitted.
4. Groups so found are verified: all pairs within a group are compared by their
   whole shingle sets, a block of texts at a time, and counted, not emitted.

Large buckets and groups are cut into blocks that meet pairwise, so a task's
memory has a bound and no pair is lost.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm import tokens
from cowatch.llm.groups import LINKS, in_block_pairs, joined_labels, link_summary, runs, stored, whole_groups, with_components
from cowatch.operators.graph import connected_components

HASHES, BAND, STEP = 96, 4, 16
#: Bounds of what meets in one task: signatures in a bucket's block, texts and shingles in a verified block.
BUCKET_BLOCK, TEXT_BLOCK, SHINGLE_BLOCK = 16_000, 3_000, 1_000_000
_random = np.random.default_rng(80)
_FACTORS = _random.integers(1, 2**32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, HASHES, dtype=np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, and where each text's start; a shorter text is one shingle."""
    found = tokens.words(texts, tokens.ALPHANUMERIC)
    counts = found.counts
    text = found.text_of_word
    grams = tokens.windows(found.hash, size)
    inside = text[:len(grams)] == text[len(found.hash) - len(grams):]
    owners, values = [text[:len(grams)][inside]], [grams[inside]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            owners.append(short)
            values.append(tokens.windows(found.hash, n)[found.first[short]])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.append(True, (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]))[:len(owner)]
    owner, value = owner[new], value[new]
    return value, np.searchsorted(owner, np.arange(len(counts) + 1))


def _class_keys(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """128-bit fingerprints of shingle sets; null for empty ones."""
    filled = np.flatnonzero(np.diff(first))
    out = np.zeros((len(first) - 1, 2), np.uint64)
    if len(filled):
        for i, salt in enumerate((0, 0x5851F42D4C957F2D)):
            out[filled, i] = np.add.reduceat(tokens.mix(values ^ np.uint64(salt)), first[filled])
    raw = out.tobytes()
    empty = np.diff(first) == 0
    return pa.array([None if e else raw[16 * i:16 * i + 16] for i, e in enumerate(empty)], pa.binary())


def _sketch(size: int):
    def run(batches):
        for block in tokens.blocks(batches, max_bytes=tokens.BLOCK_BYTES // 2):
            values, first = shingle_sets(block.column("text"), size)
            filled = np.flatnonzero(np.diff(first))
            signature = np.zeros((len(block), HASHES), np.uint32)
            low = (values >> np.uint64(32)).astype(np.uint32)
            for i in range(HASHES if len(filled) else 0):
                signature[filled, i] = np.minimum.reduceat(low * _FACTORS[i] + _SHIFTS[i], first[filled])
            raw, width = signature.tobytes(), 4 * HASHES
            yield pa.RecordBatch.from_arrays([
                block.column("doc_id"), _class_keys(values, first), pa.array(np.diff(first)),
                pa.array([raw[i * width:(i + 1) * width] for i in range(len(block))], pa.binary())],
                names=["doc_id", "class", "n_shingles", "signature"])
    return run


def _signatures(column) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, HASHES)


def _bands(batches):
    for batch in batches:
        if len(batch):
            bands = _signatures(batch.column("signature")).astype(np.uint64).reshape(len(batch), -1, BAND)
            keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
            for i in range(BAND):
                keys = tokens.mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column("class").take(pa.array(np.repeat(np.arange(len(batch)), keys.shape[1])))],
                                             names=["bucket", "class"])


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """After each step of compared values, the fewest matches that keep a pair.

    With a uniform prior, the probability that the similarity reaches the
    threshold after ``m`` matches of ``n`` is that of at most ``m`` successes
    in ``n + 1`` trials at the threshold.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        reached, m = 0.0, -1
        while reached < tolerance:
            m += 1
            reached += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def _prune(least: list[int]):
    """Links between the classes of each bucket that survive pruning, enough to connect all that do."""
    def run(batches):
        for table in whole_groups(batches, "_group"):
            bounds = runs(table["_group"].to_numpy())
            size = np.diff(bounds)
            last = np.repeat(bounds[1:], size)
            signature, labels = _signatures(table["signature"]), np.arange(len(table))
            links: list[tuple[np.ndarray, np.ndarray]] = []
            rows = np.arange(len(table))
            for gap in range(1, int(size.max())):
                rows = rows[rows + gap < last[rows]]
                a = rows[labels[rows] != labels[rows + gap]]
                matches = np.zeros(len(a), np.int64)
                for step, enough in enumerate(least):
                    part = slice(step * STEP, (step + 1) * STEP)
                    matches += (signature[a, part] == signature[a + gap, part]).sum(1)
                    a, matches = a[matches >= enough], matches[matches >= enough]
                if len(a):
                    links.append((a, a + gap))
                    labels = joined_labels(labels, a, a + gap)
            if links:
                a, b = map(np.concatenate, zip(*links, strict=True))
                classes = table["class"].combine_chunks()
                yield pa.RecordBatch.from_arrays([classes.take(pa.array(a)), classes.take(pa.array(b))], names=["src", "dst"])
    return run


def _sets(size: int):
    def run(batches):
        for block in tokens.blocks(batches):
            values, first = shingle_sets(block.column("text"), size)
            same = np.array([a == b for a, b in zip(_class_keys(values, first).to_pylist(), block.column("class").to_pylist(), strict=True)], bool)
            kept = pa.array(np.flatnonzero(same))
            sets = pa.array([values[first[i]:first[i + 1]].tobytes() for i in kept.to_numpy()], pa.binary())
            names = ["component", "class", "copies", "_blocks_wanted"]
            yield pa.RecordBatch.from_arrays([*[block.column(c).take(kept) for c in names], sets], names=[*names, "shingles"])
    return run


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which sets at ``left`` are similar to which at ``right``, exactly.

    Shared elements are counted as products of 0/1 matrices, a slice of the
    elements at a time.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, element, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    number = np.cumsum(common) - 1
    shared = common[element]
    owner, element = owner[shared], number[element[shared]]
    order = np.argsort(element, kind="stable")
    owner, element = owner[order], element[order]
    both = np.zeros((len(left), len(right)), np.float32)
    width = max(1, min(2048, 8_000_000 // max(len(sets), 1)))
    for at in range(0, int(common.sum()), width):
        part = slice(*np.searchsorted(element, [at, at + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[part], element[part] - at] = 1
        both += held[left] @ held[right].T
    alike = np.empty(both.shape, bool)
    for i, row in enumerate(both):
        alike[i] = row >= threshold / (1 + threshold) * (sizes[left[i]] + sizes[right]) - 1e-6
    return alike


def _verify(threshold: float):
    """Per class and task: documents of other classes linked to it, and one link to hold each linked group together."""
    def run(batches):
        for table in whole_groups(batches, "_group", least_rows=500):
            bounds = runs(table["_group"].to_numpy())
            classes, copies = table["class"].combine_chunks(), table["copies"].to_numpy()
            block, low, high = (table[c].to_numpy() for c in ("_block", "_left", "_right"))
            raw = table["shingles"].combine_chunks()
            rows, links, to = [], [], []
            for a, b in zip(bounds, bounds[1:], strict=False):
                if b - a < 2:
                    continue
                sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in raw[a:b]]
                left, right = np.flatnonzero(block[a:b] == low[a]), np.flatnonzero(block[a:b] == high[a])
                if not len(left) or not len(right):
                    continue
                alike = similar_pairs(sets, left, right, threshold)
                linked, counts, other = link_summary(alike, left, right, low[a] == high[a], copies[a:b])
                rows.append(a + linked)
                links.append(counts)
                to.append(a + other)
            if rows:
                yield pa.RecordBatch.from_arrays([classes.take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(links)),
                                                  classes.take(pa.array(np.concatenate(to)))], names=["src", "links", "dst"])
    return run


def near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle_words: int = 5, tolerance: float = 0.0001) -> DataFrame:
    """One row per document: ``doc_id``, ``n_links``, ``component_id`` and ``kept``.

    Words are runs of letters and digits, lower-cased (A-Z).  Documents are
    linked when the Jaccard similarity of their shingle sets is ``threshold``
    or more; a text of fewer words than a shingle is one shingle.  ``n_links``
    counts all other documents linked, copies included.  ``component_id`` is
    the least ``doc_id`` that links lead to, and ``kept`` marks that document.

    Null texts and texts without words link with nothing and are kept.
    Repeated rows of one id and text count as copies of each other and all
    carry the same result.  A null ``doc_id`` is kept only where no id is known.
    """
    sketches = stored(documents.select("doc_id", "text").mapInArrow(
        _sketch(shingle_words), f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, class binary, n_shingles long, signature binary"), "sketches")
    classes = stored(sketches.where("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")), "classes")

    buckets = classes.select("class", "signature").mapInArrow(_bands, "bucket long, class binary")
    crowded = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    members = buckets.join(crowded, "bucket").join(classes.select("class", "signature"), "class")
    met = in_block_pairs(members, "bucket", F.ceil(F.col("_n") / BUCKET_BLOCK), "class")
    candidates = (met.select("_group", "class", "signature").repartition("_group").sortWithinPartitions("_group")
                     .mapInArrow(_prune(least_matches(threshold, tolerance)), "src binary, dst binary").distinct())
    groups = connected_components(candidates).select(F.col("node").alias("class"), "component")

    grouped = classes.drop("signature").join(groups, "class")
    sizes = grouped.groupBy("component").agg(F.greatest(F.ceil(F.count(F.lit(1)) / TEXT_BLOCK), F.ceil(F.sum("n_shingles") / SHINGLE_BLOCK)).alias("_blocks_wanted"))
    wanted = grouped.join(sizes, "component").select("doc_id", "class", "component", "copies", "_blocks_wanted")
    sets = (documents.select("doc_id", "text").join(wanted, "doc_id")
                     .mapInArrow(_sets(shingle_words), "component binary, class binary, copies long, _blocks_wanted long, shingles binary"))
    verified = stored(in_block_pairs(sets, "component", F.col("_blocks_wanted"), "class")
                      .select("_group", "_block", "_left", "_right", "class", "copies", "shingles")
                      .repartition("_group").sortWithinPartitions("_group").mapInArrow(_verify(threshold), LINKS.format("binary")), "links")
    return with_components(sketches.select("doc_id", "class"), classes, verified, "doc_id")
