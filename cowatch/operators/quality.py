"""Checks and profiles of the raw catalog and log.

These jobs read the tables as delivered, with repeated lines, unknown
films, bad ratings and clock faults, and report what they find; they never
drop a line silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cowatch.functions.timefn import utc_timestamp

# The ratings a log line may carry: half stars from 0.5 to 5.0.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
# Rating times before this instant (UTC) are clock faults.
EARLIEST_RATING_TIME = "1990-01-01 00:00:00"


def catalog_ids(movies: DataFrame) -> DataFrame:
    return movies.select("movie_id").where(F.col("movie_id").isNotNull()).distinct()


def validate_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per offending log line (copies of a line are one line).

    Flags are computed row by row and lines are filtered before copies are
    collapsed, so only offending lines reach the shuffle.
    """
    known = catalog_ids(movies).withColumn("_known", F.lit(True))
    flagged = (ratings.select("file_seq", "user_id", "movie_id", "rating", "rated_at")
                      .join(known, "movie_id", "left")
                      .select("file_seq", "user_id",
                              F.col("movie_id").isNull().alias("null_movie"),
                              (F.col("movie_id").isNotNull() & F.col("_known").isNull()).alias("unknown_movie"),
                              (F.col("rating").isNull() | ~F.col("rating").isin(VALID_RATINGS)).alias("bad_rating"),
                              (F.col("rated_at") < utc_timestamp(EARLIEST_RATING_TIME)).alias("bad_time")))
    bad = flagged.where(F.col("null_movie") | F.col("unknown_movie") | F.col("bad_rating") | F.col("bad_time"))
    return bad.dropDuplicates(["file_seq"])


def validate_catalog(movies: DataFrame) -> DataFrame:
    """Films listed more than once, or whose latest listing has no title."""
    per_film = movies.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.countDistinct("title").alias("distinct_titles"),
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        F.max_by("title", "line_no").isNull().alias("last_title_null"))
    return per_film.where((F.col("listings") > 1) | F.col("last_title_null"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of each film (ties by the later line).

    A max over ``(rated_at, file_seq, rating)`` is combined map-side, so a
    user or film holding many rows never gathers them in one task.
    """
    latest = (ratings.where(F.col("movie_id").isNotNull())
                     .groupBy("user_id", "movie_id")
                     .agg(F.max(F.struct("rated_at", "file_seq", "rating")).alias("_last")))
    return latest.select("user_id", "movie_id", F.col("_last.rating").alias("rating"),
                         F.col("_last.rated_at").alias("rated_at"), F.col("_last.file_seq").alias("file_seq"))


def movie_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalog film with ratings: rows, distinct users, first log position, title."""
    usage = (ratings.where(F.col("movie_id").isNotNull())
                    .groupBy("movie_id")
                    .agg(F.count(F.lit(1)).alias("rating_rows"),
                         F.countDistinct("user_id").alias("users"),
                         F.min("file_seq").alias("first_seq")))
    listing = movies.groupBy("movie_id").agg(F.min("line_no").alias("catalog_line"),
                                             F.max_by("title", "line_no").alias("title"))
    return usage.join(listing, "movie_id").select("movie_id", "rating_rows", "users", "first_seq",
                                                  "catalog_line", "title")


def basket_size_profile(edges: DataFrame) -> DataFrame:
    """Users per basket size and the pair rows each size produces."""
    sizes = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("basket_size"))
    per_size = sizes.groupBy("basket_size").agg(F.count(F.lit(1)).alias("users"))
    pairs = F.col("users") * F.expr("basket_size * (basket_size - 1) div 2")
    return per_size.select("basket_size", "users", pairs.alias("pair_rows"))


def catalog_genres(movies: DataFrame, none_marker: str = "(no genres listed)") -> DataFrame:
    """``item_id, genre``: the genres of each film's latest listing, split at ``|``."""
    latest = movies.groupBy("movie_id").agg(F.max_by("genres", "line_no").alias("genres"))
    return (latest.select(F.col("movie_id").alias("item_id"),
                          F.explode(F.split("genres", r"\|")).alias("genre"))
                  .where((F.col("genre") != none_marker) & (F.col("genre") != ""))
                  .distinct())
