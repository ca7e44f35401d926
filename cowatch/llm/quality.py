"""Quality classifier: how well a text fits a language model of trusted text.

A Kneser-Ney bigram model is counted on texts labelled as good.  Each word
pair of a document is joined to the counts of its shard, which gives the
document's perplexity.  The trusted texts that did not train the model give
each language's quantiles of log-perplexity; a document far above its
language's upper quantile is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.llm import kneser_ney
from cowatch.llm.groups import stored

#: How many of each language train the model at least, if there are so many and the caller bounds the training.
LEAST_OF_LANGUAGE = 2_000
#: Texts left out of training in each language, up to half of them; large languages leave out a tenth or more.
LEFT_OUT = 20
#: With so many texts left out, a language's own spread of log-perplexity counts as much as the mean of all languages.
EVEN_WEIGHT = 100


def trusted_ids(documents: DataFrame, labels: DataFrame, limit: int | None = None) -> DataFrame:
    """Ids of all documents labelled good (``quality`` 1 in every label), and whether each ``_trains`` the model.

    All train but those that set the limits of their language: a tenth of a large
    language, up to half of a small one and one text at least, drawn by hash.
    ``limit`` bounds the number of training texts.
    """
    good = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1").select("doc_id")
    drawn = stored(documents.select("doc_id", "lang").join(good, "doc_id").groupBy("doc_id").agg(F.min("lang").alias("_of"))
                            .withColumn("_draw", F.pmod(F.xxhash64("doc_id", F.lit("train")), F.lit(1 << 40)) / (1 << 40)), "trusted-texts")
    languages = drawn.groupBy(F.col("_of").alias("_lang")).agg(F.count("*").alias("_n"), F.max("_draw").alias("_last"))
    share = 1 - F.greatest(F.lit(0.1), F.least(F.lit(0.5), LEFT_OUT / F.col("_n")))
    if limit is not None:
        share = F.least(F.greatest(F.lit(limit / max(drawn.count(), 1)), LEAST_OF_LANGUAGE / F.col("_n")), share)
    return (drawn.join(F.broadcast(languages), F.col("_of").eqNullSafe(F.col("_lang")))
                 .select("doc_id", ((F.col("_draw") < share) & (F.col("_draw") < F.col("_last"))).alias("_trains")))


def assess_quality(documents: DataFrame, labels: DataFrame, trusted_documents: int | None = None, upper: float = 0.99,
                   slack: float = 2.0, prior_tokens: int = 30, max_repeats: float = 0.3, keep_text: bool = False) -> DataFrame:
    """Add ``perplexity``, its ``limit`` for the language, and ``accepted`` to every document.

    The limit on log-perplexity is the median of the language's trusted texts
    plus ``slack`` times their spread, the way from there to their ``upper``
    quantile.  Few texts rarely reach the upper quantile, so the fewer a language
    has, the more a narrow spread is widened towards the mean of all languages; texts
    without a language, or in one without trusted texts, take the limit of all.  The median also
    counts as ``prior_tokens`` further tokens of each text, as a few rare words
    say little about a short one.  A text is rejected too if more than
    ``max_repeats`` of its words merely repeat the word before, which a bigram
    model trained on clean text cannot price.

    All trusted texts train the model or set the limits; ``trusted_documents``
    bounds the training for a quick look.

    Empty and null texts have no evidence against them and are accepted, and
    so is everything if no document is trusted.  Equal texts of one language
    get equal results.  Columns of the same names as the added ones are replaced.
    """
    trusted = trusted_ids(documents, labels, trusted_documents)
    # Ids are far smaller than the texts, which a join by shuffle would move twice.
    model = kneser_ney.train(documents.select("doc_id", "text").join(F.broadcast(trusted.where("_trains").select("doc_id")), "doc_id"))
    cost = -F.col("score") / F.col("n_tokens")
    scored = kneser_ney.score(documents.drop("perplexity", "limit", "accepted"), model, keep_text=keep_text)
    if not keep_text:  # Scores are small to store; with texts, scoring twice takes less than a copy of them.
        scored = stored(scored, "scored-texts")
    quantiles = (scored.select("doc_id", "lang", cost.alias("_cost")).join(trusted.where("not _trains").select("doc_id"), "doc_id")
                       .cube("lang").agg(F.percentile_approx("_cost", [0.5, upper]).alias("_q"), F.count("*").alias("_n"), F.grouping("lang").alias("_all"))
                       .where("_q is not null").collect())
    median_of_all, spread_of_all = next(((r._q[0], r._q[1] - r._q[0]) for r in quantiles if r._all), (None, None))
    own = [(r.lang, r._q[0], r._q[1] - r._q[0], r._n) for r in quantiles if r.lang is not None]
    # The spread of all texts includes the distance between languages; a language's own is narrower.
    within = sum(s * (n - 1) for *_, s, n in own) / weight if (weight := sum(n - 1 for *_, n in own)) else spread_of_all
    known = documents.sparkSession.createDataFrame([(lang, m, max(s, (n * s + EVEN_WEIGHT * within) / (n + EVEN_WEIGHT))) for lang, m, s, n in own],
                                                   "_lang string, _median double, _spread double")
    median, spread = F.coalesce("_median", F.lit(median_of_all)), F.coalesce("_spread", F.lit(spread_of_all))
    # One row a language.
    out = scored.join(F.broadcast(known), F.col("lang") == F.col("_lang"), "left")
    log_perplexity = (-F.col("score") + prior_tokens * median) / (F.col("n_tokens") + prior_tokens)
    limit = median + slack * spread
    fits = F.coalesce(log_perplexity <= limit, F.lit(True)) & (F.col("n_repeats") <= max_repeats * F.col("n_tokens"))
    return (out.withColumn("perplexity", F.pow(F.lit(10.0), cost)).withColumn("limit", F.pow(F.lit(10.0), limit))
               .withColumn("accepted", fits | (F.col("n_tokens") <= 1))
               .drop("_lang", "_median", "_spread", "base_score", "score", "n_known", "n_repeats"))
