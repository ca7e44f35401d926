"""Jobs over a film catalog and rating log stored as Parquet tables.

A data folder holds ``movies.parquet`` (line_no, movie_id, title, genres),
``ratings.parquet`` (user_id, movie_id, rating, rated_at, file_seq),
``upload_lines.parquet`` (raw partner CSV lines) and
``mining_requests.parquet`` (requested mining runs).
Each function here takes ``(spark, data_dir)`` and returns the lazy result
of one job, with the parameters as keyword defaults; the columns use the
film vocabulary (``movie_id``, ``file_seq``) of those tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.timefn import utc_date, utc_timestamp, utc_year
from cowatch.functions.checks import check_mining_params
from cowatch.operators import accounts, approx, cohort, communities, encoding, graph, itemsets, learned, mining, ordering, quality, reporting, segments
from cowatch.plans import backtest, history, impact, ingest, mine, refresh, requests
from cowatch.sources import sinks, uploads
from cowatch.streaming import incremental
from cowatch.streaming.mined_log import MinedLog
from cowatch.session import run_folder
from cowatch.sources.tables import movie_catalog, rating_log, table


def _log_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rating log with its rating time kept: ``user_id, item_id, seq, rated_at``."""
    return (table(spark, data_dir, "ratings")
            .where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
            .select("user_id", F.col("movie_id").alias("item_id"), F.col("file_seq").alias("seq"),
                    "rated_at"))


def _run(spark, data_dir, **params) -> mine.MiningRun:
    return mine.mining_run(movie_catalog(spark, data_dir), rating_log(spark, data_dir), **params)


def _as_log_columns(df: DataFrame) -> DataFrame:
    return df.select("user_id", F.col("item_id").alias("movie_id"), F.col("seq").alias("file_seq"))


# ---- sources ---------------------------------------------------------------

def read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalog line as ``item_id, title, seq``; repeats of a film kept."""
    return movie_catalog(spark, data_dir)


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with a film as ``user_id, item_id, seq``; ratings ignored."""
    return rating_log(spark, data_dir)


# ---- cohort ----------------------------------------------------------------

def first_items(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """The first ``num_items`` distinct films in catalog order, with 1-based position."""
    return cohort.first_items(movie_catalog(spark, data_dir), num_items)


def restrict_items(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Log rows of the first films; repeats and re-ratings kept."""
    items = cohort.first_items(movie_catalog(spark, data_dir), num_items)
    return _as_log_columns(cohort.restrict_items(rating_log(spark, data_dir), items, bounded=num_items))


def first_users(spark: SparkSession, data_dir: str, num_items: int = 100,
                num_users: int = 1000) -> DataFrame:
    """The first ``num_users`` users of the film-restricted log, with position."""
    items = cohort.first_items(movie_catalog(spark, data_dir), num_items)
    cut = cohort.restrict_items(rating_log(spark, data_dir), items, bounded=num_items)
    return cohort.first_users(cut, num_users)


def restrict_users(spark: SparkSession, data_dir: str, num_items: int = 100,
                   num_users: int = 1000) -> DataFrame:
    """Every film-restricted log row of the selected users."""
    return _as_log_columns(_run(spark, data_dir, num_items=num_items, num_users=num_users).cut_log)


def watch_edges(spark: SparkSession, data_dir: str, num_items: int = 100,
                num_users: int | None = None) -> DataFrame:
    """One edge per user and selected film."""
    edges = _run(spark, data_dir, num_items=num_items, num_users=num_users).edges
    return edges.select("user_id", F.col("item_id").alias("movie_id"))


# ---- encodings -------------------------------------------------------------

def item_dense_index(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Selected films numbered from 0 in id order."""
    return encoding.item_index(cohort.first_items(movie_catalog(spark, data_dir), num_items))


def user_dense_index(spark: SparkSession, data_dir: str, num_items: int = 100,
                     num_users: int | None = None) -> DataFrame:
    """Selected users numbered from 0 in id order."""
    cut = _run(spark, data_dir, num_items=num_items, num_users=num_users).cut_log
    return encoding.user_index(cut)


def watch_matrix(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """One 0/1 vector per selected user, a slot per selected film."""
    run = _run(spark, data_dir, num_items=num_items)
    return encoding.watch_matrix(run.edges, encoding.item_index(run.items))


def baskets_from_matrix(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Each user's basket recovered as the 1-positions of the watch vector."""
    return encoding.baskets_from_matrix(watch_matrix(spark, data_dir, num_items))


def title_dictionary(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Index, id and current title of each selected film."""
    catalog = movie_catalog(spark, data_dir)
    idx = encoding.item_index(cohort.first_items(catalog, num_items))
    return encoding.title_dictionary(catalog, idx)


def baskets(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Each user's distinct selected films, ascending."""
    return mining.baskets(_run(spark, data_dir, num_items=num_items).edges)


# ---- counting and rules ----------------------------------------------------

def item_supports(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Distinct users per selected film."""
    return _run(spark, data_dir, num_items=num_items).supports


def frequent_items(spark: SparkSession, data_dir: str, num_items: int = 100,
                   min_support: int = 100) -> DataFrame:
    """Films held by at least ``min_support`` users."""
    return _run(spark, data_dir, num_items=num_items, min_support=min_support).frequent


def prune_baskets(spark: SparkSession, data_dir: str, num_items: int = 100,
                  min_support: int = 100) -> DataFrame:
    """Baskets keeping only frequent films."""
    run = _run(spark, data_dir, num_items=num_items, min_support=min_support)
    return mining.prune_baskets(run.edges, run.frequent)


def basket_pairs(spark: SparkSession, data_dir: str, num_items: int = 100,
                 min_support: int = 100) -> DataFrame:
    """Every pair of frequent films per user, smaller id first."""
    return mining.basket_pairs(prune_baskets(spark, data_dir, num_items, min_support))


def pair_counts(spark: SparkSession, data_dir: str, num_items: int = 100, min_support: int = 100,
                min_pair_support: int = 1) -> DataFrame:
    """Users per pair of frequent films; pairs not cut by ``min_support``."""
    return _run(spark, data_dir, num_items=num_items, min_support=min_support,
                min_pair_support=min_pair_support).pairs


def association_rules(spark: SparkSession, data_dir: str, num_items: int = 100, min_support: int = 100,
                      min_pair_support: int = 1, min_confidence: float = 0.7) -> DataFrame:
    """Both directions of every counted pair, kept by confidence."""
    return _run(spark, data_dir, num_items=num_items, min_support=min_support,
                min_pair_support=min_pair_support, min_confidence=min_confidence).rules


def named_pairs(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Counted pairs with both current titles."""
    run = _run(spark, data_dir, **params)
    return reporting.named_pairs(run.pairs, run.titles)


def named_rules(spark: SparkSession, data_dir: str, **params) -> DataFrame:
    """Kept rules with both current titles."""
    run = _run(spark, data_dir, **params)
    return reporting.named_rules(run.rules, run.titles)


def preview_pairs(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` named pairs by id."""
    return reporting.preview(named_pairs(spark, data_dir), n, ["item_a", "item_b"])


def preview_rules(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` named rules by id."""
    return reporting.preview(named_rules(spark, data_dir), n, ["antecedent", "consequent"])


def describe_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentence per counted pair."""
    return reporting.describe_pairs(named_pairs(spark, data_dir))


def describe_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentence per kept rule."""
    return reporting.describe_rules(named_rules(spark, data_dir))


def top_rules(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most confident rules with chart labels."""
    return reporting.top_rules(named_rules(spark, data_dir), k)


def written(result: DataFrame, job: str, out_dir: str | None = None) -> DataFrame:
    """Write a job's result as a table in ``out_dir`` (a new shared folder by default) and read it back."""
    folder = out_dir or run_folder(result.sparkSession, job)
    result.write.mode("errorifexists").parquet(folder)
    return result.sparkSession.read.schema(result.schema).parquet(folder)


def named_pair_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named pairs with a sentence each, written as a table."""
    return written(reporting.pair_report(named_pairs(spark, data_dir)), "named_pair_report", out_dir)


def mine_rules(spark: SparkSession, data_dir: str, num_items: int = 100, num_users: int | None = None,
               min_support: int = 100, min_pair_support: int = 1,
               min_confidence: float = 0.7, out_dir: str | None = None) -> DataFrame:
    """The whole job: catalog and log to named rules, written as a table.

    Parameters are checked before any table is opened.
    """
    params = {"num_items": num_items, "num_users": num_users, "min_support": min_support,
              "min_pair_support": min_pair_support, "min_confidence": min_confidence}
    check_mining_params(**params)
    rules = mine.mine_rules(movie_catalog(spark, data_dir), rating_log(spark, data_dir), **params)
    return written(rules, "mine_rules", out_dir)


def textbook_apriori_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules with pairs cut at the item support too (textbook Apriori)."""
    return association_rules(spark, data_dir, min_pair_support=100)


def cohort_sweep(spark: SparkSession, data_dir: str, sizes=(250, 500, 1000, 2000), num_items: int = 20,
                 min_support: int = 10, min_confidence: float = 0.7) -> DataFrame:
    """Rules for nested cohorts of the given sizes, keyed by ``num_users``."""
    return mine.cohort_sweep(movie_catalog(spark, data_dir), rating_log(spark, data_dir), sizes,
                             num_items=num_items, min_support=min_support, min_confidence=min_confidence)


def cohort_sweep_named(spark: SparkSession, data_dir: str, sizes=(250, 500, 1000, 2000), num_items: int = 20,
                       min_support: int = 10, min_confidence: float = 0.7) -> DataFrame:
    """The cohort sweep with both titles and the number of rules kept at each cohort size."""
    catalog = movie_catalog(spark, data_dir)
    sweep = mine.cohort_sweep(catalog, rating_log(spark, data_dir), sizes, num_items=num_items,
                              min_support=min_support, min_confidence=min_confidence)
    titles = encoding.current_titles(catalog.join(cohort.first_items(catalog, num_items), "item_id", "left_semi"))
    named = reporting.named_rules(sweep, titles, by=("num_users",))
    counts = sweep.groupBy("num_users").agg(F.count(F.lit(1)).alias("rules_in_cohort"))
    return named.join(counts, "num_users")


# ---- analyses built on the rules -------------------------------------------

def rule_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept rules with lift over the cohort's users."""
    return mine.rules_with_lift(_run(spark, data_dir))


def similar_movies_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per frequent film, the ``k`` films most often watched by the same users."""
    return mine.similar_items(_run(spark, data_dir), k)


def recommend_from_rules(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per user, the best unwatched films suggested by kept rules."""
    return mine.recommend(_run(spark, data_dir), k)


def yearly_rules(spark: SparkSession, data_dir: str, num_items: int = 100, min_support: int = 20,
                 min_confidence: float = 0.7) -> DataFrame:
    """Rules per calendar year (UTC) of rating time over one film selection."""
    return mine.grouped_rules(movie_catalog(spark, data_dir), _log_with_time(spark, data_dir),
                              utc_year("rated_at"), "year", num_items=num_items,
                              min_support=min_support, min_confidence=min_confidence)


def yearly_rule_lift(spark: SparkSession, data_dir: str, num_items: int = 100, min_support: int = 20,
                     min_confidence: float = 0.7) -> DataFrame:
    """The yearly rules with lift against that year's users, to tell yearly affinity from popularity."""
    return mine.grouped_rules(movie_catalog(spark, data_dir), _log_with_time(spark, data_dir),
                              utc_year("rated_at"), "year", num_items=num_items, min_support=min_support,
                              min_confidence=min_confidence, with_lift=True)


def rule_drift(spark: SparkSession, data_dir: str, year_before: int = 2023,
               year_after: int = 2024) -> DataFrame:
    """How the yearly rules changed from one year to another."""
    yearly = yearly_rules(spark, data_dir)
    return mine.compare_rules(yearly.where(F.col("year") == year_before),
                              yearly.where(F.col("year") == year_after))


def rule_holdout_hit_rate(spark: SparkSession, data_dir: str, split_at: str = "2024-01-01 00:00:00",
                          test_end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Rules mined before ``split_at`` scored against films watched afterwards."""
    log = _log_with_time(spark, data_dir)
    train_log = log.where(F.col("rated_at") < utc_timestamp(split_at)).drop("rated_at")
    test_log = log.where((F.col("rated_at") >= utc_timestamp(split_at))
                         & (F.col("rated_at") < utc_timestamp(test_end)))
    train = mine.mining_run(movie_catalog(spark, data_dir), train_log)
    return mine.holdout_hit_rate(train, test_log)


def _known_log_with_time(spark: SparkSession, data_dir: str) -> DataFrame:
    known = quality.catalog_ids(table(spark, data_dir, "movies")).select(F.col("movie_id").alias("item_id"))
    return _log_with_time(spark, data_dir).join(known, "item_id", "left_semi")


def viewing_order_rules(spark: SparkSession, data_dir: str, min_support: int = 100, min_confidence: float = 0.7) -> DataFrame:
    """Films that viewers of both usually watch one after the other, such as a series.

    Rows before 1990 carry a clock fault, so their order is unknown; they drop.
    """
    log = _known_log_with_time(spark, data_dir).where(F.col("rated_at") >= utc_timestamp(quality.EARLIEST_RATING_TIME))
    uses = ordering.first_uses(log.select("user_id", "item_id", F.col("rated_at").alias("at")))
    titles = encoding.current_titles(movie_catalog(spark, data_dir))
    named = ordering.order_rules(uses, min_support, min_confidence)
    for film, title in (("first_item", "first_title"), ("next_item", "next_title")):
        named = named.join(titles.select(F.col("item_id").alias(film), F.col("title").alias(title)), film)
    return named.select(F.col("first_item").alias("first_film"), F.col("next_item").alias("next_film"), "first_title", "next_title", "support", "confidence")


def recommender_backtest(spark: SparkSession, data_dir: str, split_at: str = "2024-01-01 00:00:00",
                         test_end: str = "2025-01-01 00:00:00") -> DataFrame:
    """Whether films recommended by rules, learnt before ``split_at``, were watched more often afterwards than popular ones."""
    log, start = _known_log_with_time(spark, data_dir), utc_timestamp(split_at)
    train = cohort.watch_edges(log.where(F.col("rated_at") < start))
    later = cohort.watch_edges(log.where((F.col("rated_at") >= start) & (F.col("rated_at") < utc_timestamp(test_end))))
    return backtest.backtest(movie_catalog(spark, data_dir), train, later)


def genre_rules(spark: SparkSession, data_dir: str, min_support: int = 100,
                min_confidence: float = 0.8) -> DataFrame:
    """Rules between genres: which genres the same users watch.

    A user holds a genre when any of the user's rated films carries it in
    its latest listing.  Film-level edges are made distinct before the
    genre join, so the join sees each (user, film) once.  The catalog's genres
    are sent to every task, so the edges stay dealt by user.
    """
    film_edges = cohort.watch_edges(cohort.dealt_by_user(rating_log(spark, data_dir)))
    genres = F.broadcast(quality.catalog_genres(table(spark, data_dir, "movies")))
    edges = (film_edges.join(genres, "item_id")
                       .select("user_id", F.col("genre").alias("item_id")).distinct())
    return mining.mine_pair_rules(edges, min_support=min_support, min_confidence=min_confidence)


def rule_history(spark: SparkSession, data_dir: str, min_support: int = 100, min_pair_support: int = 1,
                 min_confidence: float = 0.7) -> DataFrame:
    """Since which month each rule over all films has held, and when it lapsed or returned.

    Rating times decide; a row with a clock fault counts from the year that it names.
    """
    month = F.trunc(utc_date("rated_at"), "month")
    months = table(spark, data_dir, "ratings").select(month.alias("month")).distinct()
    uses = _known_log_with_time(spark, data_dir).groupBy("user_id", "item_id").agg(F.min("rated_at").alias("rated_at"))
    return history.rule_history(uses.select("user_id", "item_id", month.alias("month")), months, min_support, min_pair_support, min_confidence)


def rule_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How viewers whom a rule leads to a film rate it, compared with its other viewers."""
    run = _run(spark, data_dir, num_items=None, min_pair_support=mining.least_rule_support(100, 1, 0.7), method="blocks")
    current = quality.current_ratings(table(spark, data_dir, "ratings")).where(F.col("rating").isin(quality.VALID_RATINGS))
    rules = written(run.rules, "rule_satisfaction")
    return accounts.rule_satisfaction(rules, run.edges, current.select("user_id", F.col("movie_id").alias("item_id"), "rating"))


def unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose films are far rarer than other viewers', such as bulk imports."""
    found = accounts.unusual_accounts(cohort.watch_edges(_catalog_edges(spark, data_dir)))
    return found.select("user_id", F.col("items").alias("films"), "rarity")


def viewer_segments(spark: SparkSession, data_dir: str, k: int = 8, out_dir: str | None = None) -> DataFrame:
    """Each viewer's audience, by the genres of the films watched.

    ``out_dir/segments`` describes the audiences: their users and mean genre shares.
    """
    out_dir = out_dir or run_folder(spark, "viewer_segments")
    genres = F.broadcast(quality.catalog_genres(table(spark, data_dir, "movies")).select("item_id", F.col("genre").alias("trait")))
    vectors, names = segments.preference_vectors(cohort.watch_edges(cohort.dealt_by_user(rating_log(spark, data_dir))), genres)
    users = written(segments.segment_users(written(vectors, "vectors", f"{out_dir}/vectors"), k), "users", f"{out_dir}/users")
    means = users.groupBy("segment").agg(F.count(F.lit(1)).alias("users"), *[F.avg(F.col("vector")[i]).alias(f"_{i}") for i in range(len(names))])
    shares = F.inline(F.array(*[F.struct(F.lit(name).alias("genre"), F.col(f"_{i}").alias("share")) for i, name in enumerate(names)])) if names else F.lit(None)
    written(means.select("segment", "users", shares), "segments", f"{out_dir}/segments")
    return users.select("user_id", "segment")


# ---- data quality and profiles ---------------------------------------------

def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offending log lines with one flag per broken rule."""
    return quality.validate_ratings(table(spark, data_dir, "ratings"), table(spark, data_dir, "movies"))


def validate_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films listed repeatedly or whose current title is missing."""
    return quality.validate_catalog(table(spark, data_dir, "movies"))


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each film, written as a table keyed by user and film."""
    out = f"{run_folder(spark, 'current_ratings')}/table"
    latest = quality.current_ratings(table(spark, data_dir, "ratings"))
    (latest.repartition("user_id").sortWithinPartitions("user_id", "movie_id")
           .write.mode("overwrite").parquet(out))
    return spark.read.parquet(out)


def movie_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated catalog film: rows, users, first log position and current title."""
    return quality.movie_popularity(table(spark, data_dir, "ratings"), table(spark, data_dir, "movies"))


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per basket size over all catalog films, and the pair rows each size costs."""
    known = quality.catalog_ids(table(spark, data_dir, "movies")).select(F.col("movie_id").alias("item_id"))
    edges = cohort.watch_edges(rating_log(spark, data_dir).join(known, "item_id", "left_semi"))
    return quality.basket_size_profile(edges)


# ---- requested runs ---------------------------------------------------------

def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each mining request may run, and why not."""
    return requests.validate_requests(table(spark, data_dir, "mining_requests"))


def request_batch_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rules of every valid request, written per request and read back.

    ``out_dir`` defaults to a fresh folder under the shared folder; passing
    the folder of an earlier, stopped run resumes it.
    """
    out_dir = out_dir or run_folder(spark, "request_batch_rules")
    return requests.run_request_batch(spark, table(spark, data_dir, "mining_requests"),
                                      movie_catalog(spark, data_dir), rating_log(spark, data_dir), out_dir)


# ---- partner uploads ---------------------------------------------------------

def parse_rating_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows of every valid record of every received ratings file."""
    records = ingest.classify_uploads(table(spark, data_dir, "upload_lines"), run_folder(spark, "parse_rating_uploads"))
    return uploads.split_classified(records)[0]


def parse_catalog_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Film listings of every valid record of every catalog-delta file."""
    records = ingest.classify_uploads(table(spark, data_dir, "upload_lines"), run_folder(spark, "parse_catalog_uploads"))
    return uploads.split_classified(records)[1]


def upload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every upload record that cannot be parsed, written to its own table."""
    return ingest.write_quarantine(table(spark, data_dir, "upload_lines"), run_folder(spark, "upload_quarantine"))


def merge_uploaded_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log after merging every distinct uploaded ratings file once."""
    return ingest.merge_uploaded_ratings(spark, table(spark, data_dir, "ratings"),
                                         table(spark, data_dir, "upload_lines"),
                                         out_dir or run_folder(spark, "merge_uploaded_ratings"))


def upsert_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The current catalog after applying every catalog-delta upload."""
    return ingest.upsert_catalog(spark, table(spark, data_dir, "movies"), table(spark, data_dir, "upload_lines"),
                                 out_dir or run_folder(spark, "upsert_catalog"))


def refresh_catalog_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Named rules over the whole catalog after taking in every upload.

    ``out_dir`` keeps log, catalog, quarantine and rules between runs; passing
    the folder of an earlier, stopped run resumes it.
    """
    return refresh.refresh_rules(spark, table(spark, data_dir, "movies"), table(spark, data_dir, "ratings"),
                                 table(spark, data_dir, "upload_lines"), out_dir or run_folder(spark, "refresh_catalog_rules"))


def upload_rule_impact(spark: SparkSession, data_dir: str, min_support: int = 100, min_pair_support: int = 1,
                       min_confidence: float = 0.7) -> DataFrame:
    """The rules that each uploaded ratings file alone would add or remove, over the catalog with all its uploads."""
    records = ingest.classify_uploads(table(spark, data_dir, "upload_lines"), run_folder(spark, "upload_rule_impact"))
    ratings, listings = uploads.split_classified(records)[:2]
    films = table(spark, data_dir, "movies").select("movie_id").union(listings.select("movie_id")).distinct().withColumnRenamed("movie_id", "item_id")
    edges = cohort.watch_edges(rating_log(spark, data_dir).join(films, "item_id", "left_semi"))
    uploaded = ratings.withColumnRenamed("movie_id", "item_id").where("user_id is not null").join(films, "item_id", "left_semi")
    return impact.rule_impact(edges, uploaded, min_support, min_pair_support, min_confidence)


# ---- itemsets of every size, graphs, estimates --------------------------------

def frequent_itemsets(spark: SparkSession, data_dir: str, num_items: int = 100,
                      min_support: int = 200) -> DataFrame:
    """Every set of selected films held by at least ``min_support`` users."""
    edges = _run(spark, data_dir, num_items=num_items).edges
    return itemsets.frequent_itemsets(mining.baskets(edges), min_support)


def multi_antecedent_rules(spark: SparkSession, data_dir: str, num_items: int = 100, min_support: int = 200,
                           min_confidence: float = 0.8) -> DataFrame:
    """Rules with a set of films as antecedent, from itemsets of every size."""
    return itemsets.itemset_rules(frequent_itemsets(spark, data_dir, num_items, min_support), min_confidence)


def rule_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of films linked by kept rules in either direction."""
    rules = _run(spark, data_dir).rules
    links = rules.select(F.least("antecedent", "consequent").alias("src"),
                         F.greatest("antecedent", "consequent").alias("dst")).distinct()
    comps = graph.connected_components(links)
    return comps.select(F.col("node").alias("movie_id"), "component", "size")


def film_communities(spark: SparkSession, data_dir: str, min_support: int = 100) -> DataFrame:
    """Films with at least ``min_support`` users, split into communities that share viewers."""
    run = _run(spark, data_dir, num_items=None, min_support=min_support)
    found = communities.named_communities(run.frequent, mining.prune_baskets(run.edges, run.frequent))
    return found.join(run.titles, "item_id").select(F.col("item_id").alias("movie_id"), "title", F.col("support").alias("users"), "community")


def _catalog_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    known = quality.catalog_ids(table(spark, data_dir, "movies")).select(F.col("movie_id").alias("item_id"))
    return rating_log(spark, data_dir).join(known, "item_id", "left_semi")


def approx_item_supports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users per rated catalog film."""
    est = approx.approx_item_supports(_catalog_edges(spark, data_dir))
    return est.select(F.col("item_id").alias("movie_id"), "est_users")


def approx_pair_supports(spark: SparkSession, data_dir: str, num_items: int = 100) -> DataFrame:
    """Estimated users per pair of selected films, for pairs above ~1/150 of the users."""
    return approx.approx_pair_supports(_run(spark, data_dir, num_items=num_items).edges)


def approx_top_pairs(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most co-watched pairs over the whole catalog."""
    return approx.top_pairs(cohort.watch_edges(_catalog_edges(spark, data_dir)), k)


def sampled_user_rules(spark: SparkSession, data_dir: str, fraction: float = 0.5, num_items: int = 100,
                       min_support: int = 100, min_confidence: float = 0.7) -> DataFrame:
    """Rules mined from a hash sample of users, with supports scaled back up.

    The support threshold is scaled by the sample fraction, so a rule kept
    here is one that would likely be kept on all users.  ``support`` is the
    estimate for all users; ``sample_support`` the count in the sample.
    """
    run = _run(spark, data_dir, num_items=num_items)
    sample = approx.user_sample(run.edges, fraction)
    scaled = max(1, int(round(min_support * fraction)))
    rules = mining.mine_pair_rules(sample, min_support=scaled, min_confidence=min_confidence)
    return rules.select("antecedent", "consequent", "confidence",
                        F.round(F.col("support") / F.lit(fraction)).cast("long").alias("support"),
                        F.col("support").alias("sample_support"))


# ---- exports -------------------------------------------------------------------

RULES_SCHEMA = ("antecedent bigint, consequent bigint, antecedent_title string, consequent_title string, "
                "confidence double, support bigint")
PAIRS_SCHEMA = "item_a bigint, item_b bigint, title_a string, title_b string, support bigint"


def export_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the named rules as CSV with a header and read the folder back."""
    path = out_dir or f"{run_folder(spark, 'export_rules')}/rules_csv"
    sinks.export_csv(mine_rules(spark, data_dir), path)
    return sinks.read_exported_csv(spark, path, RULES_SCHEMA)


def export_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the named pairs as JSON lines and read the folder back."""
    path = out_dir or f"{run_folder(spark, 'export_pairs')}/pairs_json"
    sinks.export_json(named_pairs(spark, data_dir), path)
    return sinks.read_exported_json(spark, path, PAIRS_SCHEMA)


# ---- incremental batches ---------------------------------------------------------

def _incremental(spark: SparkSession, data_dir: str, num_batches: int, state_dir: str | None,
                 rules: dict | None, name: str):
    log = rating_log(spark, data_dir)
    lo, hi = log.agg(F.min("seq"), F.max("seq")).first()
    per_batch = max(1, -(-((hi or 0) - (lo or 0) + 1) // num_batches))
    return incremental.incremental_supports(spark, movie_catalog(spark, data_dir), log,
                                            state_dir or run_folder(spark, name),
                                            rows_per_batch=per_batch, rule_params=rules)


def incremental_pair_counts(spark: SparkSession, data_dir: str, num_batches: int = 8,
                            state_dir: str | None = None) -> DataFrame:
    """Pair supports of the first 100 films after merging the log in ``num_batches`` slices."""
    store = _incremental(spark, data_dir, num_batches, state_dir, None, "incremental_pair_counts")
    return store.pairs().where(F.col("support") > 0)


def incremental_rules_refresh(spark: SparkSession, data_dir: str, num_batches: int = 8,
                              state_dir: str | None = None) -> DataFrame:
    """The rules table refreshed by upsert after every slice; the final version."""
    rules = {"min_support": 100, "min_pair_support": 1, "min_confidence": 0.7}
    return _incremental(spark, data_dir, num_batches, state_dir, rules, "incremental_rules_refresh").rules()


def forget_users(spark: SparkSession, data_dir: str, users: tuple[int, ...] = (9999999,), state_dir: str | None = None) -> DataFrame:
    """The rules over all films after removing ``users``, by default the bulk-import account.

    ``state_dir`` holds the stored log and what was mined from it; if it is new,
    it is filled from the tables first.
    """
    mined = MinedLog(spark, state_dir or run_folder(spark, "forget_users"))
    log = table(spark, data_dir, "ratings").withColumnRenamed("movie_id", "item_id")
    mined.build(log, movie_catalog(spark, data_dir))
    mined.forget(spark.createDataFrame([(u,) for u in users], "user_id bigint"))
    return mined.rules()


# ---- learned models ---------------------------------------------------------------

def implicit_factor_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, the best unwatched films of the whole catalog by an implicit-feedback ALS model."""
    return learned.implicit_recommendations(_catalog_edges(spark, data_dir), k)


def learned_film_similarity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per watched film of the catalog, its nearest films by Word2Vec embeddings of watch sequences."""
    return learned.nearest_films(learned.film_embeddings(_catalog_edges(spark, data_dir)), k)


def upload_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per received upload: kind, record counts, quarantined records, re-send of."""
    return uploads.file_report(table(spark, data_dir, "upload_lines"))
