"""Readers for the item catalog and the interaction log.

Both readers bind columns by name, never by position, and ignore every other
column, so files with extra or reordered columns read the same.  The
catalog becomes ``item_id, title, seq`` and the log ``user_id, item_id,
seq``; ``seq`` is any orderable value that stands for position in the file.

Parquet tables carry their own position column.  For CSV, position is taken
from the scan itself: ``(file path, split start, row id)`` orders rows as
they lie in the files, across however many splits a file is read in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOG_SCHEMA = "item_id bigint, title string, seq bigint"
LOG_SCHEMA = "user_id bigint, item_id bigint, seq bigint"


def _csv(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    # A doubled quote inside a quoted field is one quote character, as in RFC 4180.
    return (spark.read.option("header", True).option("escape", '"')
                 .option("multiLine", multiline).csv(path))


def _file_position() -> F.Column:
    return F.struct(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("row"))


def read_catalog(spark: SparkSession, path: str, *, fmt: str = "parquet",
                 id_col: str = "movie_id", title_col: str = "title",
                 seq_col: str | None = "line_no", multiline: bool = False) -> DataFrame:
    """Scan the catalog into ``item_id, title, seq``; repeated ids are kept.

    Titles are taken verbatim: no trimming, no case change, null stays null.
    For CSV with no position column, ``seq`` is the row's place in the files.
    ``multiline`` lets a quoted CSV title hold a line break.
    """
    if fmt == "csv":
        raw = _csv(spark, path, multiline)
    else:
        raw = spark.read.format(fmt).load(path)
    seq = F.col(seq_col).cast("long") if seq_col else _file_position()
    return raw.select(F.col(id_col).cast("long").alias("item_id"),
                      F.col(title_col).cast("string").alias("title"),
                      seq.alias("seq"))


def read_interactions(spark: SparkSession, path: str, *, fmt: str = "parquet",
                      user_col: str = "user_id", item_col: str = "movie_id",
                      seq_col: str | None = "file_seq") -> DataFrame:
    """Scan the log into ``user_id, item_id, seq``, dropping rows with a null key.

    Rating values and times are not read: any row means "watched".  Repeats
    and re-ratings stay; items unknown to the catalog stay here and drop out
    at cohort selection.
    """
    if fmt == "csv":
        raw = _csv(spark, path, False)
    else:
        raw = spark.read.format(fmt).load(path)
    seq = F.col(seq_col).cast("long") if seq_col else _file_position()
    return (raw.select(F.col(user_col).cast("long").alias("user_id"),
                       F.col(item_col).cast("long").alias("item_id"),
                       seq.alias("seq"))
               .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder laid out as ``<dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``movies`` table as a catalog (``seq`` = export line)."""
    return read_catalog(spark, f"{data_dir.rstrip('/')}/movies.parquet")


def rating_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``ratings`` table as an interaction log (``seq`` = file position)."""
    return read_interactions(spark, f"{data_dir.rstrip('/')}/ratings.parquet")
