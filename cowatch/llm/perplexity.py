"""Language-model scoring of a corpus against itself, with documents held out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm import kneser_ney


def corpus_perplexity(documents: DataFrame, folds: int = 10) -> DataFrame:
    """Log10 probability and perplexity of every document's whole text.

    The model learns from the documents whose ``crc32(doc_id) % folds`` is
    not 0; the others are ``held_out``.  Words are separated by ASCII white
    space and lower-cased (A-Z).  A null text scores as an empty one, which
    holds just the end token; a null ``doc_id`` is in the training part; equal
    rows are scored each.  Without any training row every text scores 0.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    rows = documents.select("doc_id", "text", held_out.alias("held_out"))
    model = kneser_ney.train(rows.where(~F.col("held_out")))
    return (kneser_ney.score(rows, model)
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
