"""Group spelling variants: words that differ by one letter from a far more frequent word.

Of two words that are one error apart, the first or the second half of one
occurs unchanged in the other.  So words are dealt out twice, by their first and by
their last letters, and each task searches its words in an index of suffix
ranks: one half exactly, then across the other half with one error.  No pairs
of all words are formed, and only a summary per word leaves a task.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.groups import stored
from cowatch.llm.suffix_ranks import Words, near_words

LEAST_LENGTH = 7
#: Words that one task searches, about, and above which those with the same letters are split.
TASK_WORDS, BLOCK = 50_000, 100_000
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NEAR = "word string, n_near bigint, miss bigint, form string"


def letter_runs(text: str, least_length: int = LEAST_LENGTH) -> Column:
    """All longest runs of Latin letters in ``text`` of at least ``least_length``, with A to Z in lower case."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, CAPITALS.lower()), F.lit(f"[a-z\\u00C0-\\u00FF]{{{least_length},}}"), F.lit(0))


def _same_start(words: Words, others: Words, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether the words at ``left`` and ``right`` have the same first ``length`` letters; the others are long enough."""
    same = np.ones(len(left), bool)
    for at in range(int(length.max(initial=0))):
        rows = np.flatnonzero(same & (length > at))
        same[rows] = words.symbols[words.starts[left[rows]] + at] == others.symbols[others.starts[right[rows]] + at]
    return same


def _summarise_near(table: pa.Table) -> pa.Table:
    """For each word of a group, how many indexed words are near, and the most frequent of them."""
    backward = table["backward"][0].as_py()
    texts, n, own = (table[c].combine_chunks() for c in ("word", "n", "own"))
    turned = pc.utf8_reverse(texts) if backward else texts
    order = pc.sort_indices(turned).to_numpy()
    # A word that is dealt to several blocks of one task is asked once; it is indexed where it belongs.
    names = turned.take(pa.array(order))
    first = np.append(True, pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False))[:len(order)]
    asked, indexed = order[first], order[own.to_numpy(zero_copy_only=False)[order]]
    lengths = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)[asked]
    left, right = near_words(turned.take(pa.array(asked)), turned.take(pa.array(indexed)), lengths - lengths // 2 if backward else lengths // 2)
    words, others = texts.take(pa.array(asked)), texts.take(pa.array(indexed))
    if backward:
        # Pairs that also share the first half are found from the front.
        new = ~_same_start(Words(words), Words(others), left, right, lengths[left] // 2)
        left, right = left[new], right[new]
    alphabetical = np.empty(len(indexed), np.int64)
    alphabetical[pc.sort_indices(others).to_numpy()] = np.arange(len(indexed))
    misses = -n.to_numpy()[indexed]
    order = np.lexsort((alphabetical[right], misses[right], left))
    left, right = left[order], right[order]
    word, at, count = np.unique(left, return_index=True, return_counts=True)
    best = right[at]
    return pa.table({"word": words.take(pa.array(word)), "n_near": count, "miss": misses[best], "form": others.take(pa.array(best))})


def near_summary(vocabulary: DataFrame, size: int, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word``, ``n_near`` and the most frequent near word as ``form`` with ``miss``, its negative count; in one or two rows a word."""
    front = least_length // 2
    ends = F.explode(F.array(F.struct(F.lit(False).alias("backward"), F.substring("word", 1, front).alias("letters")),
                             F.struct(F.lit(True).alias("backward"), F.expr(f"right(word, {least_length - front})").alias("letters"))))
    dealt = vocabulary.select("word", "n", ends.alias("end")).select("word", "n", "end.*")
    # At most one row for each BLOCK words.
    frequent = dealt.groupBy("backward", "letters").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = (dealt.join(F.broadcast(frequent), ["backward", "letters"], "left")
                   .withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
                   .withColumn("own", F.col("block") == F.pmod(F.xxhash64("word"), blocks)))
    task = F.pmod(F.xxhash64("letters", "block"), F.lit(-(-size // TASK_WORDS)))
    return (placed.select("backward", task.alias("task"), "word", "n", "own").groupBy("backward", "task").applyInArrow(_summarise_near, NEAR))


def group_spellings(words: DataFrame, times: int = 10, least_uses: int = 2, least_length: int = LEAST_LENGTH) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word that occurs ``least_uses`` times or more.

    ``words`` has one row per occurrence in column ``word``; other columns are
    ignored, as are nulls and words below ``least_length`` characters.  ``n``
    counts occurrences and ``n_near`` the words one inserted, deleted or
    replaced character away.  ``form`` is the most frequent near word (of equal
    ones, the first in code-point order) if it occurs at least ``times`` as often,
    else null, with ``form_n`` its count.  ``root`` is where following forms
    ends: the word itself if it has none.
    """
    if times < 2 or least_length < 2:
        raise ValueError("times and least_length must be 2 or more")
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    vocabulary = stored(counted.where(F.col("n") >= least_uses), "vocabulary")
    size, most = vocabulary.agg(F.count(F.lit(1)), F.max("n")).first()
    near = near_summary(vocabulary, max(size, 1), least_length)
    best = F.min(F.when(F.col("form").isNotNull(), F.struct("miss", "form")))
    facts = (vocabulary.select("word", "n", F.lit(0).cast("bigint").alias("n_near"), F.lit(None).cast("bigint").alias("miss"), F.lit(None).cast("string").alias("form"))
                       .unionByName(near.withColumn("n", F.lit(None).cast("bigint")))
                       .groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")))
    chosen = -F.col("best.miss") >= times * F.col("n")
    forms = stored(facts.select("word", "n", "n_near", F.when(chosen, F.col("best.form")).alias("form"),
                                F.when(chosen, -F.col("best.miss")).alias("form_n")), "spellings")
    links = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    rooted = forms.withColumn("root", F.coalesce("form", "word"))
    # Each form is so many times as frequent as the word before, so no chain is longer.
    for _ in range(int(math.log(max((most or 1) / least_uses, 1), times) + 1e-9)):
        rooted = rooted.join(links, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return rooted.select("word", "form", "root", "n", "n_near", "form_n")
