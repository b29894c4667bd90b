"""Movies with many fans in common.

A user is a fan of every movie to which they gave their highest rating.  Most users
have few such movies, and their pairs are counted by a partial aggregation.  A user
with very many ties would make a pair for each two of them, so the favourites of
such users travel as one list for each block of movies instead.  The task of a
block counts them movie by movie and adds the other users' pairs, so its memory
holds the counts of one movie at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.functions.ratings import is_positive_valid
from favorank.sources.sinks import saved

#: Users with more favourites than this are counted in blocks.
MAX_PAIRED = 100
#: Blocks that the movies are dealt into.
MOVIE_BLOCKS = 128


def fans(ratings: DataFrame) -> DataFrame:
    """(user_id, movie_id) for each movie with the user's highest valid rating above 0; null ids are left out."""
    best = saved(ratings.where(is_positive_valid("rating")).groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating")), "best-ratings")
    top = saved(best.groupBy("user_id").agg(F.max("rating").alias("rating")), "top-ratings")
    return best.where("movie_id IS NOT NULL").join(top, ["user_id", "rating"]).select("user_id", "movie_id")


def loved_together(ratings: DataFrame, k: int = 10, max_paired: int = MAX_PAIRED) -> DataFrame:
    """For each movie the ``k`` others that share the most fans with it.

    Columns: movie_id, position_no, other_movie_id, n_shared, jaccard.  Ties go to
    the movie with fewer fans, then to the smaller id as decimal text.  A movie that
    shares no fan has no row.
    """
    pairs = saved(fans(ratings), "fans")
    n_fans = saved(pairs.groupBy("movie_id").agg(F.count("*").alias("n_fans")), "fan-counts")
    favourites = saved(
        pairs.join(n_fans, "movie_id").groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("movie_id", "n_fans"))).alias("movies"))
        .where(F.size("movies") > 1), "favourites")

    few = favourites.where(F.size("movies") <= max_paired).select(F.posexplode("movies").alias("place", "a"), "movies")
    few = few.select("a", F.explode(F.slice("movies", F.col("place") + 2, F.lit(max_paired))).alias("b")).groupBy("a", "b").agg(F.count("*").alias("n"))
    both = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("pair")
    few = few.select(both, "n").select("pair.a.*", F.col("pair.b.movie_id").alias("other"), F.col("pair.b.n_fans").alias("other_fans"), "n")
    block = lambda movie: F.pmod(F.xxhash64(movie), F.lit(MOVIE_BLOCKS))

    many = favourites.where(F.size("movies") > max_paired)
    many = many.select("movies", F.explode(F.array_distinct(F.transform("movies", lambda m: block(m["movie_id"])))).alias("block"))
    many = many.select("block", F.transform("movies", lambda m: m["movie_id"]).alias("movies"), F.transform("movies", lambda m: m["n_fans"]).alias("n_fans"),
                       F.transform("movies", lambda m: block(m["movie_id"]) == F.col("block")).alias("own"))
    best = few.withColumn("block", block("movie_id")).groupBy("block").cogroup(many.groupBy("block")).applyInArrow(
        lambda few, many: _best_of_block(few, many, k), "movie_id bigint, n_fans bigint, position_no int, other_movie_id bigint, n_shared bigint, other_fans bigint")
    return best.select("movie_id", "position_no", "other_movie_id", "n_shared",
                       (F.col("n_shared") / (F.col("n_fans") + F.col("other_fans") - F.col("n_shared"))).alias("jaccard"))


def _best_of_block(few: pa.Table, many: pa.Table, k: int) -> pa.Table:
    column = lambda table, name: table[name].to_numpy()
    order = np.argsort(column(few, "movie_id"), kind="stable")
    movie, own_fans, other, other_fans, n = (column(few, name)[order] for name in ("movie_id", "n_fans", "other", "other_fans", "n"))
    lists = [[x.values.to_numpy(zero_copy_only=False) for x in many[name]] for name in ("movies", "n_fans", "own")]
    of_movie: dict[int, list[int]] = {}
    for i, (movies, is_own) in enumerate(zip(lists[0], lists[2])):
        for m in movies[is_own].tolist():
            of_movie.setdefault(m, []).append(i)
    rows = []
    for m in sorted({*np.unique(movie).tolist(), *of_movie}):
        a, b = np.searchsorted(movie, [m, m + 1])
        users = of_movie.get(m, [])
        others = np.concatenate([other[a:b], *(lists[0][i] for i in users)])
        counts = np.concatenate([n[a:b], np.ones(len(others) - (b - a), np.int64)])
        n_fans = np.concatenate([other_fans[a:b], *(lists[1][i] for i in users)])
        others, first, which = np.unique(others, return_index=True, return_inverse=True)
        shared, n_fans = np.bincount(which, counts).astype(np.int64), n_fans[first]
        fans_of_m = int(own_fans[a]) if b > a else int(n_fans[np.searchsorted(others, m)])
        chosen = _first(others, shared, n_fans, others != m, k)
        rows += [(m, fans_of_m, place + 1, int(others[i]), int(shared[i]), int(n_fans[i])) for place, i in enumerate(chosen)]
    names = ["movie_id", "n_fans", "position_no", "other_movie_id", "n_shared", "other_fans"]
    kinds = [pa.int32() if name == "position_no" else pa.int64() for name in names]
    return pa.table([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 6, kinds)], names)


def _first(ids: np.ndarray, shared: np.ndarray, n_fans: np.ndarray, allowed: np.ndarray, k: int) -> list[int]:
    """Places of the k with most shared fans, then fewest fans, then the smallest id as text."""
    places = np.flatnonzero(allowed)
    places = places[np.lexsort((n_fans[places], -shared[places]))]
    if len(places) > k:
        last = places[k - 1]
        places = places[(shared[places] > shared[last]) | (shared[places] == shared[last]) & (n_fans[places] <= n_fans[last])]
    return sorted(places.tolist(), key=lambda i: (-shared[i], n_fans[i], str(ids[i])))[:k]
