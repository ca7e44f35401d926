"""Each operator applied to the tables of a corpus folder, over all their rows."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm import decontaminate, jaccard_join, perplexity, projections, quality, segmentation, top_k, toxicity, url_filter, warc, whitening


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def perplexity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of the other documents' words."""
    scored = perplexity.corpus_perplexity(table(spark, data_dir, "documents"))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's perplexity under a model of trusted text, and whether its language's limit accepts it."""
    documents = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return quality.assess_quality(documents, table(spark, data_dir, "labels"))


def toxicity_labels(labels: DataFrame) -> DataFrame:
    return labels.select("doc_id", (F.lit(1) - F.col("quality")).alias("junk"), F.col("toxic"))


def toxicity_of_documents(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Every document's probabilities of being junk and toxic, and whether it counts as toxic."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    chain = toxicity.fit_chain(documents, toxicity_labels(table(spark, data_dir, "labels")), ("junk", "toxic"))
    return toxicity.score_toxicity(documents, chain).withColumn("toxic", F.col("p_toxic") >= threshold)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate group at similarity 0.8 or more of five-word shingles, and its number of links."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"))


def contamination_report(found: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark windows, and a digest of the items they come from."""
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h.item_id.cast("string"))))
    return found.select("doc_id", "n_words", decontaminate.words_hit().alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat ten or more consecutive words of a benchmark item, and how much of them."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return contamination_report(decontaminate.find_benchmark_text(documents, table(spark, data_dir, "benchmark")))


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def segmented_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's four best segmentations into vocabulary pieces, and whether they decode to its text."""
    return segmentation.encode_texts(table(spark, data_dir, "documents").select("doc_id", "text"), piece_model())


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector's group of near duplicates within its label, at cosine 0.93 or more."""
    return projections.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def fixed_point(embeddings: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """``vec_id`` and ``vector``: each component in units of ``1 / scale``, rounded down, plus ``offset``.

    Rows whose embedding is null or holds null or non-finite components are left out.
    Components beyond 2**39 units count as that many.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    units = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(2.0**39)), F.lit(-2.0**39))) + offset)
    return embeddings.select("vec_id", F.when(finite, units).alias("vector")).where("vector is not null")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's 32 leading uncorrelated components of unit variance."""
    return whitening.whiten(fixed_point(table(spark, data_dir, "embeddings"), 64, 1_000_000))


def closest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five embeddings with the greatest inner product with each fiftieth one."""
    rows = fixed_point(table(spark, data_dir, "embeddings"), 256)
    return top_k.top_matches(rows.where("vec_id % 50 = 0"), rows)


#: Rules of the url report: hosts and paths with their verdicts, and words that mark unwanted hosts.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
BLOCKED_HOST_WORDS = ("adult", "ads", "bets", "casino", "pills", "spam")


def hosts_named(pages: DataFrame, words: tuple[str, ...]) -> DataFrame:
    """The hosts of ``pages`` that have one of ``words`` between dots and hyphens."""
    hosts = pages.select(url_filter.host_and_path()[0].alias("host")).distinct()
    return hosts.where(F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words))))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, longest fitting rule, and whether its url is allowed or blocked."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES, hosts_named(pages, BLOCKED_HOST_WORDS)).select("page_id", "host", "path", "rule", "verdict")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archive of all pages holds for each, read back from its bundles."""
    folder, index = warc.write_archive(table(spark, data_dir, "pages"))
    return warc.read_archive(folder, index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
