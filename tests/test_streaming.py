"""Streams over rating files arriving in batches, stopped and restarted.

Each test splits a table set's ratings into several files, runs a stream
over the first part, adds the rest and restarts on the same checkpoint.  The
final output must equal the batch job over all rows: nothing lost, nothing
counted twice.
"""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import favourite_report, favourites
from favorank.operators.quality import valid_rows
from favorank.sources.sinks import read_report
from favorank.sources.tables import read_movies, read_ratings
from favorank.streaming import jobs
from favorank.streaming.sources import read_rating_stream

from table_helpers import duck_rows, norm_rows, tables

N_PARTS = 4


def split_ratings(spark, workdir):
    ratings = read_ratings(spark, tables("odd"))
    parts = ratings.withColumn("_part", F.pmod(F.xxhash64("user_id", "movie_id", "rating"), F.lit(N_PARTS)))
    staging = os.path.join(workdir, "parts")
    parts.write.partitionBy("_part").parquet(staging)
    return ratings, [os.path.join(staging, f"_part={i}") for i in range(N_PARTS)]


def land(spark, part_dir, source, index):
    """Copy one part's rows into the source folder as a single new Parquet file."""
    staged = os.path.join(os.path.dirname(source), f"staged-{index}")
    spark.read.parquet(part_dir).coalesce(1).write.parquet(staged)
    (data,) = glob.glob(os.path.join(staged, "*.parquet"))
    os.makedirs(source, exist_ok=True)
    shutil.copy(data, os.path.join(source, f"batch-{index}.parquet"))


def run_in_two_starts(spark, workdir, start):
    """Land half the files, run, land the rest, run again on the same checkpoint."""
    ratings, parts = split_ratings(spark, workdir)
    source = os.path.join(workdir, "source")
    for i, part in enumerate(parts[:2]):
        land(spark, part, source, i)
    stream = lambda: read_rating_stream(spark, source, "*.parquet", max_files_per_trigger=1)
    start(stream()).awaitTermination()
    for i, part in enumerate(parts[2:], start=2):
        land(spark, part, source, i)
    start(stream()).awaitTermination()
    return ratings


def test_report_stream_restart(spark, workdir):
    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    out, ck = os.path.join(workdir, "report"), os.path.join(workdir, "ck")
    ratings = run_in_two_starts(spark, workdir, lambda s: jobs.start_favourite_report_stream(
        s, catalogue, out, ck, "positive"))
    assert norm_rows(read_report(spark, out).collect()) == norm_rows(
        favourite_report(catalogue, ratings, "positive").collect())


def test_upsert_stream_restart(spark, workdir):
    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    table, ck = os.path.join(workdir, "table"), os.path.join(workdir, "ck")
    ratings = run_in_two_starts(spark, workdir, lambda s: jobs.start_favourite_upsert_stream(
        s, catalogue, table, ck))
    got = jobs.read_favourite_table(spark, table)
    assert got.count() == got.select("user_id").distinct().count()
    assert norm_rows(got.collect()) == norm_rows(favourites(catalogue, ratings, "positive").collect())


def test_validation_stream_restart(spark, workdir):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    ratings = run_in_two_starts(spark, workdir, lambda s: jobs.start_rating_validation_stream(s, out, ck))
    valid = jobs.read_batches(spark, os.path.join(out, "valid"))
    quarantine = jobs.read_batches(spark, os.path.join(out, "quarantine"))
    assert norm_rows(valid.collect()) == norm_rows(valid_rows(ratings).collect())
    assert valid.count() + quarantine.count() == ratings.count()


def test_dedup_stream_restart(spark, workdir):
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    ratings = run_in_two_starts(spark, workdir, lambda s: jobs.start_redelivery_dedup_stream(s, out, ck))
    got = spark.read.parquet(out)
    assert norm_rows(got.collect()) == norm_rows(ratings.distinct().collect())


@pytest.mark.parametrize("eligible", ["any"])
def test_any_report_stream(spark, workdir, eligible):
    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    out, ck = os.path.join(workdir, "report"), os.path.join(workdir, "ck")
    ratings = run_in_two_starts(spark, workdir, lambda s: jobs.start_favourite_report_stream(
        s, catalogue, out, ck, eligible))
    assert norm_rows(read_report(spark, out).collect()) == norm_rows(
        favourite_report(catalogue, ratings, eligible).collect())


def test_daily_counts_with_late_rows_across_restarts(spark, workdir):
    """Rows land in time order, some up to ten days late, over four files and two starts."""
    from pyspark.sql import Window

    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    ratings = read_ratings(spark, tables("odd")).where(F.col("rated_at").isNotNull())
    ordered = ratings.withColumn("_part", F.ntile(N_PARTS).over(Window.orderBy("rated_at", "user_id", "movie_id")))
    bounds = ordered.groupBy("_part").agg(F.max("rated_at").alias("_end"))
    late = (F.col("rated_at") > F.col("_end") - F.expr("INTERVAL 10 DAYS")) & \
        (F.pmod(F.xxhash64("user_id", "movie_id"), F.lit(3)) == 0) & (F.col("_part") < N_PARTS)
    parts = (ordered.join(bounds, "_part")
             .withColumn("_part", F.when(late, F.col("_part") + 1).otherwise(F.col("_part"))))
    staging = os.path.join(workdir, "parts")
    parts.drop("_end").write.partitionBy("_part").parquet(staging)
    source = os.path.join(workdir, "source")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")

    def start():
        stream = read_rating_stream(spark, source, "*.parquet", max_files_per_trigger=1)
        jobs.start_daily_title_counts_stream(stream, out, ck).awaitTermination()

    for i in (1, 2):
        land(spark, os.path.join(staging, f"_part={i}"), source, i)
    start()
    for i in (3, 4):
        land(spark, os.path.join(staging, f"_part={i}"), source, i)
    start()

    from favorank.functions.time import utc_date, utc_instant
    from favorank.operators.favourites import best_rows, title_counts_from_best

    dated = ratings.withColumn("day", utc_date(utc_instant(ratings, "rated_at")))
    want = title_counts_from_best(best_rows(dated, "positive", by=("day",)), catalogue, by=("day",))
    got = jobs.read_daily_title_counts(spark, out, catalogue)
    assert norm_rows(got.collect()) == norm_rows(want.select("day", "title", "n_users").collect())


def test_file_ingest_stream_processes_each_file_once(spark, workdir):
    from favorank.operators.lines import annotate_lines, parsed_rating_lines
    from favorank.sources.text_lines import read_text_lines

    source = os.path.join(workdir, "landing")
    out, ck = os.path.join(workdir, "out"), os.path.join(workdir, "ck")
    # Made-up export files; the second one holds a malformed line.
    files = {
        "ratings/a.csv": "userId,movieId,rating,timestamp\n1,2,4.5,1\n1,3,abc,2\n",
        "ratings/b.csv": "2,2,3.0,1\n2,9\n",
        "catalogue/movies.csv": "movieId,title,genres\n2,Two,Drama\n",
        "incoming/c.csv": "3,2,5.0,1\n",
    }
    names = sorted(files)

    def land_text(name):
        path = os.path.join(source, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as handle:
            handle.write(files[name])

    def start():
        jobs.start_file_ingest_stream(spark, source, out, ck, max_files_per_trigger=1).awaitTermination()

    for name in names[:2]:
        land_text(name)
    start()
    for name in names[2:]:
        land_text(name)
    start()
    got = jobs.read_batches(spark, os.path.join(out, "ratings"))
    want = parsed_rating_lines(annotate_lines(read_text_lines(spark, source)))
    assert norm_rows(got.collect()) == norm_rows(want.collect())
    quarantine = jobs.read_batches(spark, os.path.join(out, "quarantine")).collect()
    assert [(r.file_path, r.line_no) for r in quarantine] == [("ratings/b.csv", 2)]


def test_daily_counts_of_a_backlog_in_any_order(spark, workdir):
    """Ratings of ten years lie in files that are not in order of time; batches of one file lose nothing."""
    catalogue = catalogue_titles(read_movies(spark, tables("odd")))
    ratings = read_ratings(spark, tables("odd"))
    source = os.path.join(workdir, "source")
    ratings.repartition(5, "user_id").write.parquet(source)
    counts = []
    for n_files in (1, 100):
        out = os.path.join(workdir, f"out{n_files}")
        stream = read_rating_stream(spark, source, "*.parquet", max_files_per_trigger=n_files)
        jobs.start_daily_title_counts_stream(stream, out, f"{out}-checkpoint").awaitTermination()
        counts.append(norm_rows(jobs.read_daily_title_counts(spark, out, catalogue).collect()))
    assert counts[0] == counts[1] == norm_rows(duck_rows(jobs.STREAMING_DAILY_TITLE_COUNTS_SQL, tables("odd")))


def test_newest_rows_of_batches(spark, workdir):
    from favorank.streaming.batches import newest, read_all, write_batch

    rows = lambda pairs: spark.createDataFrame(pairs, "k BIGINT, v STRING")
    for batch_id, pairs in enumerate([[(1, "a"), (2, "b"), (None, "n")], [(2, None)], [(3, "c")], []]):
        write_batch(rows(pairs), workdir + "/t", batch_id)
    write_batch(rows([(2, None)]), workdir + "/t", 1)  # replayed
    assert sorted(map(str, newest(read_all(spark, workdir + "/t"), "k").collect())) == sorted(
        map(str, rows([(1, "a"), (2, None), (3, "c"), (None, "n")]).collect()))


@pytest.mark.parametrize("n_files", [1, 5])
def test_streams_read_a_table_of_one_or_many_files(spark, workdir, monkeypatch, n_files):
    """The table may be a single Parquet file or a folder of part files, taken in several batches."""
    monkeypatch.setattr(jobs, "FILES_PER_BATCH", 2)
    ratings = read_ratings(spark, tables("odd"))
    if n_files == 1:
        ratings.coalesce(1).write.parquet(os.path.join(workdir, "one"))
        (data,) = glob.glob(os.path.join(workdir, "one", "*.parquet"))
        shutil.copy(data, os.path.join(workdir, "ratings.parquet"))
    else:
        ratings.repartition(n_files).write.parquet(os.path.join(workdir, "ratings.parquet"))
    os.symlink(os.path.join(tables("odd"), "movies.parquet"), os.path.join(workdir, "movies.parquet"))
    got = jobs.streaming_favourite_report_positive(spark, workdir).collect()
    want = favourite_report(catalogue_titles(read_movies(spark, workdir)), ratings, "positive").collect()
    assert norm_rows(got) == norm_rows(want)
    valid = jobs.streaming_rating_validation(spark, workdir)
    assert valid.count() == valid_rows(ratings).count()
