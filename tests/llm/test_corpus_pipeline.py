"""The pipeline and its stages on odd rows and columns; all texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, score string, n_tokens string, limit string, p_toxic string, hits string, `a.b` int"


def sentence(draw, words=60):
    """Words that each have only three successors."""
    at, out = draw.randrange(90), []
    for _ in range(words):
        out.append(f"word{at}")
        at = (at * 7 + draw.randrange(3)) % 90
    return " ".join(out)


def row(doc_id, text, lang="en"):
    return (doc_id, text, lang, "s", "t", "l", "p", "h", 5)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    draw, path = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    texts = {i: sentence(draw) for i in range(400)}
    toxic = {i for i in texts if i % 9 == 0}
    texts |= {i: texts[i].replace("word1", "grumbock", 1) + " zorblat grumbock" for i in toxic}
    rows = [row(i, t) for i, t in texts.items()]
    # Two copies, a repeated row, one id with two texts, a text without an id and its copy, and empty texts.
    rows += [row(500, texts[1]), row(501, texts[1] + " end"), row(2, texts[2]), row(3, sentence(draw)), row(None, own := sentence(draw)), row(None, own)]
    rows += [row(600, None), row(601, ""), row(602, None, None), row(603, f"start {texts[4]}"), row(604, "test item " * 2 + " ".join(f"b{i}" for i in range(10)))]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, " ".join(f"b{i}" for i in range(10)))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path, toxic


def test_stages_keep_columns_and_rows(spark, folder):
    path, toxic = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    before = docs.count()
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, path)
        assert kept.schema == docs.schema, name
        rows = kept.collect()
        assert {r[3:] for r in map(tuple, rows)} == {row(0, "")[3:]}, name
        left[name] = [r.doc_id for r in rows]
    assert before - len(left["toxicity"]) == len(toxic) and not toxic & set(left["toxicity"])
    groups = left["near_duplicates"]
    assert sum(i in (1, 500, 501) for i in groups) == 1 and sum(i in (4, 603) for i in groups) == 1
    assert groups.count(2) == 1 and groups.count(3) == 2 and groups.count(None) == 1 and {600, 601, 602} <= set(groups)
    assert before - len(left["benchmark_text"]) == 1 and 604 not in left["benchmark_text"]


def test_empty_documents(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder[0]).collect() == [], name


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a vocabulary file")
def test_whole_run(spark, folder):
    path, toxic = folder
    found = [r.doc_id for r in corpus_pipeline.run(spark, path).collect()]
    assert len(found) > 200 and not {604, *toxic} & set(found)
