"""Structured Streaming jobs over the rating log and partner uploads.

Every job reads a landing folder as a file stream, keeps its progress in a
checkpoint under its state folder, and runs until it has caught up with the
folder (``availableNow``), so it can be scheduled as often as wanted; a
restarted job resumes from its checkpoint.

* ``item_pair_stream`` keeps item and pair supports (and optionally the
  rules) in a :class:`SupportStore`, one committed version per micro-batch.
* ``dedupe_stream`` drops re-delivered log lines with streaming
  de-duplication on the line position and appends to a Parquet table whose
  sink log makes every micro-batch land exactly once.
* ``daily_count_stream`` counts rows per UTC day and film with a two-day
  watermark; closed windows are appended once, and at the end of the input
  the still-open windows are read from the aggregation's state store.
* ``upload_ingest_stream`` parses whole uploaded files per micro-batch,
  skips files already ingested and quarantines bad records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cowatch.functions.timefn import utc_date
from cowatch.operators import cohort
from cowatch.sources import uploads
from cowatch.session import ensure_checkpoint_dir
from cowatch.sources.sinks import overwrite_partitions, read_parquet_or_none
from cowatch.streaming.state import SupportStore

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating double, rated_at timestamp, file_seq bigint"
UPLOAD_SCHEMA = "upload_id bigint, file_name string, line_no int, line string, received_at timestamp"


def rating_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """The rating log arriving as Parquet files in ``landing_dir``, oldest file first."""
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def item_pair_stream(spark: SparkSession, stream: DataFrame, catalog: DataFrame, state_dir: str, *,
                     num_items: int = 100, rule_params: dict | None = None) -> SupportStore:
    """Keep supports of the first ``num_items`` films current while ratings stream in."""
    # The selection is static; checkpointing it fixes it once for the whole stream.
    ensure_checkpoint_dir(spark)
    items = cohort.first_items(catalog, num_items).select("item_id").checkpoint()
    rows = (stream.where(F.col("movie_id").isNotNull() & F.col("user_id").isNotNull())
                  .select("user_id", F.col("movie_id").alias("item_id"))
                  .join(F.broadcast(items), "item_id", "left_semi"))
    store = SupportStore(spark, f"{state_dir}/store")

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, batch_id, rule_params)

    _run(rows.writeStream.foreachBatch(merge), f"{state_dir}/checkpoint")
    return store


def dedupe_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> DataFrame:
    """Append each distinct log line once to ``out_dir/clean``; returns the table."""
    clean = stream.dropDuplicates(["file_seq"])
    _run(clean.writeStream.format("parquet").option("path", f"{out_dir}/clean").outputMode("append"),
         f"{out_dir}/checkpoint")
    return spark.read.parquet(f"{out_dir}/clean")


def daily_count_stream(spark: SparkSession, stream: DataFrame, out_dir: str,
                       lateness: str = "2 days") -> DataFrame:
    """Rows per (UTC day, film); rows later than ``lateness`` behind the stream are dropped."""
    counts = (stream.where(F.col("movie_id").isNotNull())
                    .withWatermark("rated_at", lateness)
                    .groupBy(F.window("rated_at", "1 day").alias("w"), "movie_id")
                    .agg(F.count(F.lit(1)).alias("watch_rows")))
    checkpoint = f"{out_dir}/checkpoint"
    _run(counts.writeStream.format("parquet").option("path", f"{out_dir}/closed").outputMode("append"),
         checkpoint)
    closed = read_parquet_or_none(spark, f"{out_dir}/closed", "w struct<start: timestamp, end: timestamp>, movie_id bigint, watch_rows bigint")
    state = spark.read.format("statestore").load(checkpoint)
    window_key, film_key = state.schema["key"].dataType.fieldNames()[:2]
    count_field = state.schema["value"].dataType.fieldNames()[0]
    open_now = state.select(F.col("key").getField(window_key).alias("w"),
                            F.col("key").getField(film_key).alias("movie_id"),
                            F.col("value").getField(count_field).alias("watch_rows"))
    both = open_now if closed is None else closed.select("w", "movie_id", "watch_rows").unionByName(open_now)
    day = utc_date(F.col("w.start"))
    return both.select(day.alias("day"), "movie_id", F.col("watch_rows").cast("long"))


def upload_ingest_stream(spark: SparkSession, stream: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Ingest whole uploaded files; returns ``(ratings, quarantine)`` tables.

    A file whose name and lines equal an earlier file adds nothing.  Each
    micro-batch writes its partition of both tables and then records the
    fingerprints of its files; a replayed batch rewrites its own partitions.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        seen = read_parquet_or_none(spark, f"{out_dir}/ingested", "fingerprint string, b bigint")
        if seen is not None and not seen.where(F.col("b") == batch_id).isEmpty():
            return
        batch = batch.persist()
        firsts = uploads.first_copies(batch)
        if seen is not None:
            firsts = firsts.join(seen.where(F.col("b") < batch_id).select("fingerprint"), "fingerprint", "left_anti")
        firsts = firsts.persist()
        keep = batch.join(firsts.select("upload_id"), "upload_id", "left_semi")
        classified = uploads.classify(keep).persist()
        ratings, _, quarantine = uploads.split_classified(classified)
        overwrite_partitions(ratings.withColumn("b", F.lit(batch_id)), f"{out_dir}/ratings", "b")
        overwrite_partitions(quarantine.withColumn("b", F.lit(batch_id)), f"{out_dir}/quarantine", "b")
        firsts.select("fingerprint", F.lit(batch_id).cast("bigint").alias("b")).write.mode("append").parquet(f"{out_dir}/ingested")
        for frame in (classified, firsts, batch):
            frame.unpersist()

    _run(stream.writeStream.foreachBatch(ingest), f"{out_dir}/checkpoint")
    ratings = read_parquet_or_none(spark, f"{out_dir}/ratings", f"{uploads.RATING_SCHEMA}, b bigint")
    quarantine = read_parquet_or_none(spark, f"{out_dir}/quarantine", f"{uploads.QUARANTINE_SCHEMA}, b bigint")
    if ratings is None:
        ratings = spark.createDataFrame([], uploads.RATING_SCHEMA)
    if quarantine is None:
        quarantine = spark.createDataFrame([], uploads.QUARANTINE_SCHEMA)
    return ratings.drop("b"), quarantine.drop("b")


def upload_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None = 1) -> DataFrame:
    """Upload lines arriving as Parquet files, each file holding whole uploads."""
    reader = spark.readStream.schema(UPLOAD_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)
