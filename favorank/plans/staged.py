"""The staged report: the favourite report with three saved stage tables.

Stage 1 nests every movie's ratings, stage 2 picks each user's favourite from
the flattened lists, stage 3 counts users per title; the report buckets the
titles by count.  Each stage is written as Parquet under ``stage_dir``,
replacing the previous run's, and the next stage reads it back, so a lost
executor restarts from the last saved stage rather than from the raw input.
Only saved stages are read; the raw input is never read twice, so no
spurious count arises.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.operators.favourites import bucket_titles, favourites_from_titled, title_counts
from favorank.operators.nesting import cut_lists, flatten_ratings, nest_ratings, nest_ratings_chunked
from favorank.operators.partitions import by_user, spread
from favorank.sources.sinks import save_stage

STAGE_NAMES = ("nested_ratings", "favourites", "title_frequencies")


@dataclass
class StagedReport:
    nested: DataFrame
    favourites: DataFrame
    frequencies: DataFrame
    report: DataFrame


def staged_report(catalogue: DataFrame, ratings: DataFrame, stage_dir: str,
                  eligible: str = "positive", inputs=(),
                  pairs_per_row: int | None = None, seed: str | None = None) -> StagedReport:
    """Run the three stages, saving each, and return them with the report.

    With ``pairs_per_row`` the first stage splits each movie's list over rows
    of about that size (see :func:`nest_ratings_chunked`), for logs where one
    movie's ratings would not fit one row; the later stages are unchanged.
    ``seed`` breaks ties by the seeded hash, as in the unstaged report.  The
    flattened rows are dealt out by user before the second stage sorts them, so
    that a hot movie's list doesn't fill the memory of the task that reads it.  The
    report is left unsorted; the ordered text sink sorts it.
    """
    root = stage_dir.rstrip("/")
    nested_rows = (nest_ratings_chunked(catalogue, ratings, pairs_per_row) if pairs_per_row
                   else nest_ratings(catalogue, ratings))
    nested = save_stage(nested_rows, f"{root}/{STAGE_NAMES[0]}", inputs)
    n_ratings = nested.agg(F.sum("n_ratings")).first()[0] or 0
    flat = spread(flatten_ratings(cut_lists(nested)), n_ratings, *by_user())
    favs = save_stage(favourites_from_titled(flat, eligible, seed),
                      f"{root}/{STAGE_NAMES[1]}", inputs)
    freqs = save_stage(title_counts(favs), f"{root}/{STAGE_NAMES[2]}", inputs)
    return StagedReport(nested, favs, freqs, bucket_titles(freqs))
