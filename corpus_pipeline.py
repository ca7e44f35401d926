"""Prepare a training corpus: filter, deduplicate, decontaminate and encode documents.

Each stage takes the session, the documents that the stage before it kept and
the folder of tables, and returns a DataFrame.  All stages but the last return
the columns of ``documents``; the last returns the segmented texts.  ``run``
writes each stage's result to the session's shared folder and reads it again,
so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.llm import decontaminate, jaccard_join, quality, segmentation, toxicity
from cowatch.llm.groups import stored
from cowatch.llm.queries import piece_model, table, toxicity_labels


#: What the operators read; all other columns pass through under names that no operator uses.
READ = ("doc_id", "text", "lang")


def selected(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``choose`` returns, with their own columns, whatever these are called."""
    safe = [name if name in READ else f"kept column {i}" for i, name in enumerate(docs.columns)]
    return choose(docs.toDF(*safe)).select(*[F.col(f"`{new}`").alias(old) for new, old in zip(safe, docs.columns, strict=True)])


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose perplexity under a model of trusted text is within their language's limit.

    Null and empty texts have no perplexity and stay.  Repeated rows are judged alike.
    """
    return selected(docs, lambda rows: quality.assess_quality(rows, table(spark, sf_dir, "labels"), keep_text=True).where("accepted"))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str, threshold: float = 0.5) -> DataFrame:
    """Documents that are more likely not toxic than toxic; null and empty texts and repeated rows are judged like any others."""
    chain = toxicity.fit_chain(docs, toxicity_labels(table(spark, sf_dir, "labels")), ("junk", "toxic"))
    return selected(docs, lambda rows: toxicity.score_toxicity(rows, chain, keep_text=True).where(F.col("p_toxic") < threshold))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, repeated rows included; texts without words all stay.

    Rows are told apart by their place in the files that ``docs`` is read from.
    A frame that does not come from files is written first.
    """
    place = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    if not docs.inputFiles():
        docs = stored(docs, "corpus-rows")
    rows = docs.select(place.alias("row place"), "*")
    groups = jaccard_join.near_duplicates(rows.select(F.col("row place").alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias("row place"))
    return rows.join(dropped, "row place", "left_anti").drop("row place")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no ten words of a benchmark item; null and empty texts repeat none."""
    return selected(docs, lambda rows: decontaminate.decontaminated(rows, table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id and language with its best segmentation into vocabulary pieces; null texts have none."""
    return segmentation.encode_texts(docs.select(*READ), piece_model())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", accept_quality),
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_text", drop_benchmark_text),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
