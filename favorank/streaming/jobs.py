"""Structured Streaming versions of the favourite jobs.

Every query writes its outputs per micro-batch under paths named by the batch id,
so a stop and restart neither loses nor double counts rows.  ``start_*`` functions
return the running :class:`StreamingQuery`; ``trigger`` defaults to draining what is
available and stopping (``availableNow``).

State store sizes: the favourite streams keep one row per user.  The redelivery dedup
keeps one row per distinct rating row, which is what "however far apart the copies
arrive" requires.  For large state use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).  The daily counts need no state:
the best row of a day is the best of each batch's best rows, in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from favorank.functions.ordering import favourite_key
from favorank.functions.ratings import is_valid
from favorank.functions.time import utc_date, utc_instant
from favorank.operators.catalogue import attach_titles, catalogue_titles
from favorank.operators.favourites import best_of, bucket_titles, keyed_rows, title_counts_from_best
from favorank.operators.lines import annotate_lines, malformed_lines, parsed_movie_lines, parsed_rating_lines
from favorank.operators.quality import RATING_COLUMNS, invalid_rows, valid_rows
from favorank.session import scratch_path
from favorank.sources.sinks import read_report, write_report
from favorank.sources.tables import read_movies, table_path
from favorank.sources.text_lines import read_text_files
from favorank.streaming.batches import newest, read_all, write_batch
from favorank.streaming.sources import read_file_arrivals, read_rating_stream

_AVAILABLE_NOW = {"availableNow": True}


def _start(stream_writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    return stream_writer.option("checkpointLocation", checkpoint).trigger(**(trigger or _AVAILABLE_NOW)).start()


def _best_per_user(ratings: DataFrame, eligible: str) -> DataFrame:
    rows = ratings.where(is_valid("rating")) if eligible == "any" else ratings
    return rows.groupBy("user_id").agg(F.min(favourite_key(eligible=eligible)).alias("_best"))


def _unpack_best(best: DataFrame, *keep: str) -> DataFrame:
    return best.select(*keep, "user_id", F.col("_best.movie_id").alias("movie_id"),
                       F.col("_best.rating").alias("rating"))


# The favourite report, kept current.

def start_favourite_report_stream(ratings: DataFrame, catalogue: DataFrame, report_dir: str,
                                  checkpoint: str, eligible: str = "positive",
                                  trigger: dict | None = None, state_dir: str | None = None) -> StreamingQuery:
    """Keep each user's best row as state and republish the whole report per batch.

    Spark's state store keeps each user's best row; each batch receives only the
    users whose rows arrived (update output mode) and writes them to a folder of
    its own.  The report counts the newest row of every user.
    """
    best = _best_per_user(ratings, eligible)
    state = state_dir or f"{report_dir.rstrip('/')}_state"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(_unpack_best(batch), state, batch_id)
        current = newest(read_all(batch.sparkSession, state), "user_id")
        write_report(bucket_titles(title_counts_from_best(current, catalogue)), report_dir)

    return _start(best.writeStream.outputMode("update").foreachBatch(publish), checkpoint, trigger)


# The per-user favourite table, upserted.

def start_favourite_upsert_stream(ratings: DataFrame, catalogue: DataFrame, table_root: str,
                                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert changed users' favourites into a table keyed by user_id.

    Each batch receives only the users whose rows arrived (update output mode) and
    writes their new rows.  :func:`read_favourite_table` takes the newest row of each
    user, so readers see one row per user at any moment.
    """
    best = _best_per_user(ratings, "positive")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write_batch(attach_titles(_unpack_best(batch), catalogue).select("user_id", "movie_id", "rating", "title"), table_root, batch_id)

    return _start(best.writeStream.outputMode("update").foreachBatch(upsert), checkpoint, trigger)


def read_favourite_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current per-user favourite table."""
    return newest(read_all(spark, table_root), "user_id")


# Validation and deduplication of arriving rows.

def start_rating_validation_stream(ratings: DataFrame, output_root: str, checkpoint: str,
                                   trigger: dict | None = None) -> StreamingQuery:
    """Send finite ratings to ``valid`` and the rest, with a reason, to ``quarantine``."""

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(valid_rows(batch), f"{output_root}/valid", batch_id)
        write_batch(invalid_rows(batch), f"{output_root}/quarantine", batch_id)
        batch.unpersist()

    return _start(ratings.writeStream.foreachBatch(route), checkpoint, trigger)


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """All batch outputs under ``root`` as one table."""
    return read_all(spark, root).drop("batch")


def start_redelivery_dedup_stream(ratings: DataFrame, output_dir: str, checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Emit each distinct full rating row once, however far apart copies arrive.

    Rows are equal when all four columns are; nulls match nulls, and every NaN
    (and -0.0 against 0.0) matches through a normalised key column.  The Parquet
    file sink commits each batch exactly once.
    """
    key = F.when(F.isnan("rating"), F.lit(float("nan")).cast("float")).otherwise(
        F.col("rating") + F.lit(0.0).cast("float"))
    deduped = (ratings.withColumn("_rating_key", key)
               .dropDuplicates(["user_id", "movie_id", "_rating_key", "rated_at"])
               .drop("_rating_key"))
    writer = deduped.writeStream.format("parquet").option("path", output_dir).outputMode("append")
    return _start(writer, checkpoint, trigger)


# Daily favourite title counts, with late rows.

def start_daily_title_counts_stream(ratings: DataFrame, output_root: str, checkpoint: str,
                                    trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's best positive row of every UTC day.

    A batch writes the best rows among its own, one per (day, user).  The best of
    those is the best of all rows, whatever the order in which days and files
    arrive, so a day is never closed: a backlog may be read in any order and in
    batches of any size, and rows may be late by any time.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where(F.col("rated_at").isNotNull())
        days = dated.withColumn("day", utc_date(utc_instant(batch, "rated_at")))
        write_batch(keyed_rows(days, "positive", by=("day",)), output_root, batch_id)

    return _start(ratings.writeStream.foreachBatch(keep), checkpoint, trigger)


def read_daily_title_counts(spark: SparkSession, output_root: str, catalogue: DataFrame) -> DataFrame:
    """Per UTC day, users per title of that day's favourite, over all batches so far: day, title, n_users."""
    best = best_of(read_all(spark, output_root), by=("day",))
    return title_counts_from_best(best, catalogue, by=("day",)).select("day", "title", "n_users")


# Export files, ingested as they land.

def start_file_ingest_stream(spark: SparkSession, input_dir: str, output_root: str,
                             checkpoint: str, max_files_per_trigger: int = 1,
                             trigger: dict | None = None) -> StreamingQuery:
    """Route, parse and quarantine each arriving export file exactly once.

    The stream only tracks which files arrived; each batch reads its files as
    numbered lines and writes parsed ratings, parsed catalogue lines and the
    quarantine to separate outputs under the batch's id.  The file list of a
    batch is bounded by ``max_files_per_trigger``.
    """
    arrivals = read_file_arrivals(spark, input_dir, max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        files = [r.path for r in batch.collect()]
        if not files:
            return
        annotated = annotate_lines(read_text_files(batch.sparkSession, input_dir, files))
        write_batch(parsed_rating_lines(annotated), f"{output_root}/ratings", batch_id)
        write_batch(parsed_movie_lines(annotated), f"{output_root}/movies", batch_id)
        write_batch(malformed_lines(annotated), f"{output_root}/quarantine", batch_id)

    return _start(arrivals.writeStream.foreachBatch(ingest), checkpoint, trigger)


# Jobs over a folder of tables: the ratings table is read as a stream, a
# backlog in batches of so many files.
FILES_PER_BATCH = 256

def _rating_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_rating_stream(spark, table_path(tables_dir, "ratings"), max_files_per_trigger=FILES_PER_BATCH)


def _catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_titles(read_movies(spark, tables_dir))


def streaming_favourite_report_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The positive report maintained over the rating stream; the final report."""
    root = scratch_path(spark, "streaming_favourite_report_positive")
    start_favourite_report_stream(_rating_stream(spark, tables_dir), _catalogue(spark, tables_dir),
                                  f"{root}/report", f"{root}/checkpoint", "positive").awaitTermination()
    return read_report(spark, f"{root}/report")


def streaming_favourite_report_any(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The any-rating report maintained over the rating stream; the final report."""
    root = scratch_path(spark, "streaming_favourite_report_any")
    start_favourite_report_stream(_rating_stream(spark, tables_dir), _catalogue(spark, tables_dir),
                                  f"{root}/report", f"{root}/checkpoint", "any").awaitTermination()
    return read_report(spark, f"{root}/report")


def streaming_favourite_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user favourite table after upserting the whole stream."""
    root = scratch_path(spark, "streaming_favourite_upsert")
    start_favourite_upsert_stream(_rating_stream(spark, tables_dir), _catalogue(spark, tables_dir),
                                  f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return read_favourite_table(spark, f"{root}/table")


def streaming_rating_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The valid output after validating the whole stream."""
    root = scratch_path(spark, "streaming_rating_validation")
    start_rating_validation_stream(_rating_stream(spark, tables_dir), f"{root}/out",
                                   f"{root}/checkpoint").awaitTermination()
    return read_batches(spark, f"{root}/out/valid").select(*RATING_COLUMNS)


def streaming_redelivery_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct rating rows emitted by the dedup stream."""
    root = scratch_path(spark, "streaming_redelivery_dedup")
    start_redelivery_dedup_stream(_rating_stream(spark, tables_dir), f"{root}/out",
                                  f"{root}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{root}/out").select(*RATING_COLUMNS)


def streaming_daily_title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-day favourite title counts after the whole stream."""
    root = scratch_path(spark, "streaming_daily_title_counts")
    start_daily_title_counts_stream(_rating_stream(spark, tables_dir), f"{root}/out", f"{root}/checkpoint").awaitTermination()
    return read_daily_title_counts(spark, f"{root}/out", _catalogue(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the final results of the streams.

STREAMING_RATING_VALIDATION_SQL = """
SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE isfinite(rating)"""

STREAMING_REDELIVERY_DEDUP_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings"""

STREAMING_DAILY_TITLE_COUNTS_SQL = """
WITH catalogue AS (
  SELECT movie_id, COALESCE(MIN(NULLIF(title, '')), '') AS title FROM movies GROUP BY movie_id
), ranked AS (
  SELECT CAST(rated_at AS DATE) AS day, user_id,
         CASE WHEN isfinite(rating) AND rating > 0 THEN movie_id END AS movie_id,
         ROW_NUMBER() OVER (
           PARTITION BY CAST(rated_at AS DATE), user_id
           ORDER BY CASE WHEN isfinite(rating) AND rating > 0 THEN rating END DESC NULLS LAST,
                    CAST(movie_id AS VARCHAR) ASC NULLS LAST) AS k
  FROM ratings WHERE rated_at IS NOT NULL
)
SELECT r.day, COALESCE(c.title, '') AS title, COUNT(*) AS n_users
FROM ranked r LEFT JOIN catalogue c ON r.movie_id = c.movie_id
WHERE r.k = 1 GROUP BY r.day, COALESCE(c.title, '')"""
