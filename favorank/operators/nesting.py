"""Nesting ratings per movie and flattening them back.

The staged report keeps, as an inspectable table, every movie with the list
of its (user, rating) pairs.  One row per movie is inherent in this table's
shape, so one task builds a hot movie's list.  It does so in Arrow columns, which
take a fraction of the memory of a list of row objects, and the list is copied
into a row only once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Pairs of a list that are flattened at a time.
PIECE = 10_000


def nest_ratings(catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per movie id from either side: movie_id, title, n_ratings, ratings.

    ``ratings`` is the multiset of (user_id, rating) pairs of the id, repeats
    and invalid values included; a catalogue movie without ratings gets an
    empty list.  Ratings without a movie id form one more row, with a null id.
    Titles are dealt out together with the ratings rather than joined to the
    finished lists, which would copy a hot movie's list again.
    """
    pairs = ratings.select("movie_id", "user_id", "rating", F.lit(None).cast("string").alias("title"))
    titles = catalogue.where(F.col("movie_id").isNotNull()).select(
        "movie_id", *[F.lit(None).cast(pairs.schema[c].dataType).alias(c) for c in ("user_id", "rating")],
        F.coalesce(F.col("title"), F.lit("")).alias("title"))
    rows = pairs.union(titles).repartition("movie_id")
    pair = StructType([StructField(c, rows.schema[c].dataType) for c in ("user_id", "rating")])
    return rows.mapInArrow(_nest_task, StructType([
        StructField("movie_id", rows.schema["movie_id"].dataType), StructField("title", StringType()),
        StructField("n_ratings", LongType()), StructField("ratings", ArrayType(pair, False))]))


def _nest_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lists of a task's movies, from rows that hold either a rating or, with a title, a catalogue entry."""
    pairs, titles = [], []
    for batch in batches:
        titled = batch["title"].is_valid()
        titles.append(batch.select(["movie_id", "title"]).filter(titled))
        pairs.append(batch.select(["movie_id", "user_id", "rating"]).filter(pc.invert(titled)))
    if not pairs:
        return
    pairs, titles = pa.Table.from_batches(pairs), pa.Table.from_batches(titles)
    ids = pa.chunked_array(pairs["movie_id"].chunks + titles["movie_id"].chunks).combine_chunks()
    ids = ids.dictionary_encode(null_encoding="encode")
    movie, movies = ids.indices.to_numpy(), ids.dictionary
    sizes = np.bincount(movie[:len(pairs)], minlength=len(movies))
    order = pa.array(np.argsort(movie[:len(pairs)], kind="stable"))
    columns = [pairs[c].combine_chunks().take(order) for c in ("user_id", "rating")]
    entry = np.full(len(movies), -1)
    entry[movie[len(pairs):]] = np.arange(len(titles))
    title = titles["title"].combine_chunks().take(pa.array(entry, mask=entry < 0)).fill_null("")
    lists = pa.ListArray.from_arrays(
        pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.StructArray.from_arrays(columns, ["user_id", "rating"]))
    yield pa.RecordBatch.from_arrays([movies, title, pa.array(sizes, pa.int64()), lists], ["movie_id", "title", "n_ratings", "ratings"])


def cut_lists(nested: DataFrame) -> DataFrame:
    """The lists in pieces of at most PIECE pairs, dealt out over the tasks: movie_id, title, ratings.

    Spark holds all the rows that it makes from one row, so a hot movie's list is
    flattened piece by piece.  Empty lists give no piece.
    """
    starts = F.explode(F.sequence(F.lit(1), F.col("n_ratings").cast("int"), F.lit(PIECE)))
    return (nested.where(F.col("n_ratings") > 0).select("movie_id", "title", "ratings", starts.alias("_start"))
            .select("movie_id", "title", "_start", F.slice("ratings", F.col("_start"), PIECE).alias("ratings"))
            .repartition("movie_id", "_start").drop("_start"))


def flatten_ratings(nested: DataFrame) -> DataFrame:
    """One row per list element: user_id, movie_id, rating, title.

    Empty lists give no row.
    """
    return nested.select("movie_id", "title", F.inline("ratings")).select(
        "user_id", "movie_id", "rating", "title")


def nest_ratings_chunked(catalogue: DataFrame, ratings: DataFrame, pairs_per_row: int) -> DataFrame:
    """Like :func:`nest_ratings`, but a busy movie's list is split over rows.

    Columns: movie_id, chunk_no, title, n_ratings (of the chunk), ratings.  A
    movie with ``n`` ratings gets ``ceil(2 n / pairs_per_row)`` chunks, so
    chunks hold half of ``pairs_per_row`` pairs on average (hash placement
    lets a few hold more), and no single row has to hold a hot movie's whole
    list.  Identical (user, rating) pairs of a movie
    are counted first and cut into pieces of at most a quarter of
    ``pairs_per_row``; each piece goes to a chunk by a hash of its content, so
    a recomputed task rebuilds the same chunks.  Flattening the chunks gives
    the same rows as flattening :func:`nest_ratings`.  Catalogue movies without
    ratings keep one row with chunk 0 and an empty list.
    """
    piece = max(1, pairs_per_row // 4)
    copies = ratings.groupBy("movie_id", "user_id", "rating").agg(F.count("*").alias("_c"))
    per_movie = copies.groupBy(F.col("movie_id").alias("_m")).agg(
        F.ceil(F.sum("_c") * 2 / F.lit(pairs_per_row)).cast("long").alias("_chunks"))
    pieces = (copies.join(per_movie, F.col("movie_id").eqNullSafe(F.col("_m")))
              .withColumn("_piece", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_c") / piece).cast("int") - 1)))
              .withColumn("_n", F.least(F.lit(piece), F.col("_c") - F.col("_piece") * piece).cast("int"))
              .withColumn("chunk_no", F.pmod(F.xxhash64("movie_id", "user_id", "rating", "_piece"),
                                             F.col("_chunks"))))
    grouped = pieces.groupBy("movie_id", "chunk_no").agg(
        F.flatten(F.collect_list(F.array_repeat(F.struct("user_id", "rating"), F.col("_n")))).alias("ratings"),
        F.sum("_n").cast("long").alias("n_ratings"),
    )
    cat = catalogue.select(F.col("movie_id").alias("_cat_id"), F.col("title").alias("_cat_title"))
    joined = grouped.join(cat, grouped["movie_id"] == cat["_cat_id"], "full")
    empty = F.array().cast(grouped.schema["ratings"].dataType)
    return joined.select(
        F.coalesce(F.col("_cat_id"), F.col("movie_id")).alias("movie_id"),
        F.coalesce(F.col("chunk_no"), F.lit(0)).alias("chunk_no"),
        F.coalesce(F.col("_cat_title"), F.lit("")).alias("title"),
        F.coalesce(F.col("n_ratings"), F.lit(0)).alias("n_ratings"),
        F.coalesce(F.col("ratings"), empty).alias("ratings"),
    )
