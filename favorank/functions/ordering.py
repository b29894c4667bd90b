"""Orderings that decide a user's favourite.

The favourite is the smallest value of a struct key under Spark's ordering,
so the choice is one ``min`` aggregate per user.  The aggregate is computed
partially before the shuffle, so a user with a huge share of the rows still
sends at most one row per map task.

Key fields, in order:

``ineligible``  false for rows that may win, so they sort first
``neg_rating``  the negated rating: the highest rating sorts first
``id_missing``  a null movie id loses every tie (default order only)
``tie``         the movie id as decimal text ('10' before '9'), or a seeded MD5
``movie_id`` and ``rating``  carried along as the chosen row's values
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from favorank.functions.columns import as_column
from favorank.functions.ratings import is_positive_valid, is_valid

ELIGIBLE_RULES = ("positive", "any")


def id_text(col) -> Column:
    """An id as text: ids compare as decimal strings, so '10' sorts before '9'."""
    return as_column(col).cast("string")


def seeded_tie(seed: str, user_col, item_col) -> Column:
    """Lowercase hex MD5 of ``seed|user|item``, with a null item written as ''."""
    return F.md5(F.concat_ws(
        "|",
        F.lit(seed),
        F.coalesce(id_text(user_col), F.lit("")),
        F.coalesce(id_text(item_col), F.lit("")),
    ))


def eligibility(rating_col, eligible: str) -> Column:
    """Which rows may win: valid and above 0, or any valid rating."""
    if eligible == "positive":
        return is_positive_valid(rating_col)
    if eligible == "any":
        return is_valid(rating_col)
    raise ValueError(f"eligible must be one of {ELIGIBLE_RULES}, not {eligible!r}")


def favourite_key(user_col="user_id", item_col="movie_id", rating_col="rating",
                  eligible: str = "positive", seed: str | None = None,
                  carry: tuple[str, ...] = ()) -> Column:
    """The struct whose minimum over a user's rows is that user's favourite.

    Rows that may not win carry only ``ineligible = true``, so a user without
    an eligible row ends with a null movie id and rating.  Columns named in
    ``carry`` ride along as further fields of the chosen row.
    """
    item = as_column(item_col)
    rating = as_column(rating_col)
    ok = eligibility(rating, eligible)
    if seed is None:
        missing = item.isNull()
        tie = id_text(item)
    else:
        missing = F.lit(False)
        tie = seeded_tie(seed, user_col, item)
    return F.struct(
        (~ok).alias("ineligible"),
        F.when(ok, -rating).alias("neg_rating"),
        F.when(ok, missing).alias("id_missing"),
        F.when(ok, tie).alias("tie"),
        F.when(ok, item).alias("movie_id"),
        F.when(ok, rating).alias("rating"),
        *[F.when(ok, F.col(c)).alias(c) for c in carry],
    )
