"""Scores equal those of a model counted by hand with dictionaries."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from cowatch.llm.perplexity import corpus_perplexity

START, END = object(), object()


def tokens_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), END]


def discounts(counts):
    n = Counter(counts)
    if not all(n[k] for k in (1, 2, 3, 4)):
        return {1: 0.5, 2: 1.0, 3: 1.5}
    y = n[1] / (n[1] + 2 * n[2])
    return {k: min(max(k - (k + 1) * y * n[k + 1] / n[k], 0), k) for k in (1, 2, 3)}


class ByHand:
    def __init__(self, texts):
        self.pairs, self.words = Counter(), Counter()
        for text in texts:
            found = tokens_of(text)
            self.words.update(found)
            self.pairs.update(zip([START, *found], found))
        self.before = Counter(w for _, w in self.pairs)
        self.follow = {}
        for (h, _), c in self.pairs.items():
            self.follow.setdefault(h, []).append(c)
        self.of_pairs, self.of_words = discounts(self.pairs.values()), discounts(self.before.values())

    def word(self, w):
        spare = sum(self.of_words[min(n, 3)] for n in self.before.values()) / len(self.pairs)
        n = self.before[w]
        return (n - self.of_words.get(min(n, 3), 0)) / len(self.pairs) + spare / (len(self.words) + 1)

    def after(self, h, w):
        if h not in self.follow:
            return self.word(w)
        total, c = sum(self.follow[h]), self.pairs[h, w]
        mass = sum(self.of_pairs[min(n, 3)] for n in self.follow[h]) / total
        return (c - self.of_pairs.get(min(c, 3), 0)) / total + mass * self.word(w)

    def score(self, text):
        found = tokens_of(text)
        return sum(math.log10(self.after(h, w)) for h, w in zip([START, *found], found))

    def base(self, text):
        n, v = sum(self.words.values()), len(self.words)
        return sum(math.log10((self.words[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens_of(text))


def test_scores_equal_those_by_hand(spark):
    draw = random.Random(3)
    vocabulary = [f"w{i}" for i in range(60)] + ["Éa", "日本", "B c"]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(63)], k=draw.randrange(1, 40))) for _ in range(120)]
    texts += [None, "", " \t\n", "W1 w1", "W1 w1", "never seen words", "w1 " * 5000]
    rows = [(i, t, 0.5) for i, t in enumerate(texts)] + [(None, "w1 w2", 0.5), (5, "w3 a second row of an id", 0.5)]
    learned = [t for i, t, _ in rows if i is None or zlib.crc32(str(i).encode()) % 10]
    model = ByHand(learned)
    assert sum(model.after("w1", w) for w in model.words) + model.after("w1", "unseen") == pytest.approx(1)
    found = corpus_perplexity(spark.createDataFrame(rows, "doc_id long, text string, score double").repartition(3)).collect()
    got = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 6), round(r.score, 6), r.held_out) for r in found)
    assert {r.train_tokens for r in found} == {sum(model.words.values())}
    want = sorted((str(i), len(tokens_of(t)), sum(w in model.words for w in tokens_of(t)), round(model.base(t), 6), round(model.score(t), 6),
                   i is not None and zlib.crc32(str(i).encode()) % 10 == 0) for i, t, _ in rows)
    for a, b in zip(got, want, strict=True):
        assert a[:3] == b[:3] and a[5] == b[5]
        assert a[3:5] == pytest.approx(b[3:5], abs=1e-4)


def test_empty_table(spark):
    assert corpus_perplexity(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_without_training_texts_every_text_scores_zero(spark):
    held_out = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    found = corpus_perplexity(spark.createDataFrame([(held_out, "some words")], "doc_id long, text string")).first()
    assert (found.held_out, found.n_tokens, found.n_known, found.train_tokens, found.base_score, found.score) == (True, 3, 0, 0, 0, 0)
