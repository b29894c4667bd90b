"""UTC days and years of rating times, for both timestamp types and any session zone."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from favorank.functions.time import before_utc, utc_date, utc_instant, utc_year


def test_utc_calendar_whatever_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 2021-01-01 02:00 UTC is still 2020 on the session's wall clock.
        ntz = spark.createDataFrame([(datetime.datetime(2021, 1, 1, 2, 0),)], "t TIMESTAMP_NTZ")
        ltz = ntz.select(F.timestamp_seconds(F.lit(1609466400)).alias("t"))
        for df in (ntz, ltz):
            row = df.select(utc_year(df, "t").alias("y"), utc_date(utc_instant(df, "t")).alias("d"),
                            before_utc(df, "t", "2021-01-01 02:00:01").alias("b"),
                            before_utc(df, "t", "2021-01-01 02:00:00").alias("e")).first()
            assert row.y == 2021
            assert row.d == datetime.date(2021, 1, 1)
            assert row.b is True and row.e is False
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_by_year_report_splits_at_utc_new_year(spark, workdir):
    from favorank.operators.catalogue import catalogue_titles
    from favorank.operators.favourites import best_rows, bucket_titles, title_counts_from_best

    # Made-up rows on both sides of a new year, and one without a time.
    movies = spark.createDataFrame([(1, "Old"), (2, "New")], "movie_id BIGINT, title STRING")
    ratings = spark.createDataFrame([
        (7, 1, 5.0, datetime.datetime(2019, 12, 31, 23, 59, 59)),
        (7, 2, 4.0, datetime.datetime(2020, 1, 1, 0, 0, 0)),
        (8, 2, 4.0, None),
    ], "user_id BIGINT, movie_id BIGINT, rating FLOAT, rated_at TIMESTAMP_NTZ")
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("year", utc_year(ratings, "rated_at"))
    counts = title_counts_from_best(best_rows(dated, "positive", by=("year",)),
                                    catalogue_titles(movies), by=("year",))
    rows = sorted(tuple(r) for r in bucket_titles(counts, by=("year",)).collect())
    assert rows == [(2019, 1, "Old"), (2020, 1, "New")]


def test_days_do_not_move_with_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    times = [datetime.datetime(2024, 7, 1, 0, 30), datetime.datetime(2024, 6, 30, 23, 59, 59, 999999),
             datetime.datetime(2024, 1, 1, 0, 0), datetime.datetime(2023, 12, 31, 23, 30), datetime.datetime(1969, 12, 31, 23, 0)]
    try:
        for zone in ("America/New_York", "Europe/Paris", "Australia/Sydney"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(t,) for t in times], "t TIMESTAMP_NTZ")
            rows = df.select("t", utc_date(utc_instant(df, "t")).alias("d"), utc_year(df, "t").alias("y")).collect()
            assert [(r.d, r.y) for r in rows] == [(t.date(), t.year) for t in times]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
