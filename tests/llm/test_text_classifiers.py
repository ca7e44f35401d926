"""Quality and toxicity decisions on held-out documents; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from cowatch.llm.quality import assess_quality, trusted_ids
from cowatch.llm.toxicity import fit_chain, score_toxicity

DOCUMENTS = "doc_id long, text string, lang string, perplexity string"


def sentence(draw, words=40):
    """Words that each have only three successors."""
    at, out = draw.randrange(90), []
    for _ in range(words):
        out.append(f"word{at}")
        at = (at * 7 + draw.randrange(3)) % 90
    return " ".join(out)


def shuffled(draw, words=40):
    return " ".join(f"x{draw.randrange(10**6)}" for _ in range(words))


def test_quality_of_unlabelled_documents(spark):
    draw = random.Random(5)
    good = {i: sentence(draw) for i in range(600)}
    junk = {i: shuffled(draw) for i in range(1000, 1040)} | {1040: "word1 " * 3000}
    odd = [(None, sentence(draw), None, None), (2000, None, "en", "x"), (2001, "", None, "x"), (2002, sentence(draw, 20_000), "en", None)]
    rows = [(i, t, "en" if i % 2 else "de", "x") for i, t in (good | junk).items()] + odd + [(0, good[0], "de", "x")]
    labels = [(i, 1) for i in range(400)] + [(1, 1), (None, 1), (1000, 0), (3, None)]
    found = assess_quality(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(found) == len(rows)
    assert {r.doc_id for r in found if not r.accepted} == set(junk)


def test_quality_of_a_rare_language(spark):
    draw = random.Random(6)
    # Both languages are made up; the rare one has words of its own.
    texts = {i: ("common", sentence(draw)) for i in range(1200)} | {i: ("rare", sentence(draw, 200).replace("word", "mot")) for i in range(2000, 2060)}
    junk = {i: ("rare" if i % 2 else "common", shuffled(draw)) for i in range(3000, 3040)}
    rows = [(i, text, lang, "x") for i, (lang, text) in (texts | junk).items()]
    labels = [(i, 1) for i in [*range(1000), *range(2000, 2012)]]
    found = assess_quality(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int"), trusted_documents=300).collect()
    assert {r.doc_id for r in found if not r.accepted} == set(junk)


def test_all_trusted_documents_train_or_set_limits(spark):
    documents = spark.range(60_000).selectExpr("id doc_id", "if(id % 6 = 0, 'de', 'en') lang")
    trusted = trusted_ids(documents, documents.selectExpr("doc_id", "1 quality"))
    counts = {r.lang: (r.texts, r.train) for r in trusted.join(documents, "doc_id").groupBy("lang").agg(
        F.count("*").alias("texts"), F.count_if("_trains").alias("train")).collect()}
    assert {lang: texts for lang, (texts, _) in counts.items()} == {"de": 10_000, "en": 50_000}
    assert all(0.88 < train / texts < 0.92 for texts, train in counts.values())


@pytest.mark.parametrize("rows", [[], [(1, "some text", "en", "x"), (2, None, None, None)]])
def test_quality_without_trusted_documents(spark, rows):
    found = assess_quality(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert [r.accepted for r in found] == [True] * len(rows)


def test_toxicity_of_unlabelled_documents(spark):
    draw = random.Random(7)
    rows, toxic = [], set()
    for i in range(900):
        text = sentence(draw).split()
        if i % 5 == 0:
            toxic.add(i)
            text[draw.randrange(40)] = draw.choice(["grumbock", "Grumbocks", "zorblat"])
        rows.append((i, " ".join(text), "x"))
    odd = [(None, "zorblat grumbock", "x"), (901, None, None), (902, "", "x"), (903, sentence(draw, 20_000), "x"), (0, rows[0][1], "x")]
    labels = [(i, int(i in toxic), int(i in toxic)) for i in range(600)] + [(1, None, None), (0, 0, 0), (None, 1, 1)]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, p_toxic string")
    chain = fit_chain(documents, spark.createDataFrame(labels, "doc_id long, rude int, toxic int"), ("rude", "toxic"))
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1
    found = score_toxicity(documents, chain).collect()
    assert len(found) == len(documents.collect())
    assert {r.doc_id for r in found if r.p_toxic >= 0.5} == toxic | {None}


@pytest.mark.parametrize("labels", [[], [(1, 0, 0), (2, 0, 0)]])
def test_toxicity_with_one_class_or_none(spark, labels):
    documents = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    chain = fit_chain(documents, spark.createDataFrame(labels, "doc_id long, rude int, toxic int"), ("rude", "toxic"))
    assert len({r.p_toxic for r in score_toxicity(documents, chain).collect()}) == 1
    assert score_toxicity(documents.limit(0), chain).collect() == []
