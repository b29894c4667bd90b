"""The end-to-end job over raw CSV export files.

Reads every file under the input paths as text lines, routes each file by its
base name, parses catalogue and rating lines, drops headers, quarantines
malformed lines with their file and line number, records rejected rating
values, and writes the favourite report as one ordered tab-separated file.

The annotated lines are kept (memory, then disk) while the quarantine, the
rejects and the report are derived from them, so the text is scanned and
parsed once; a lost executor's share is recomputed from the files.

``on_malformed="fail"`` (the default) refuses any input holding a malformed
line: it checks before writing anything, so an earlier report stays in
place, and returns exit status 1.  ``on_malformed="drop"`` quarantines
malformed lines and goes on.

Ids stay verbatim text throughout: '0412' and '412' are different movies, and
ties go to the smallest id text.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import favourite_report
from favorank.operators.lines import (
    annotate_lines,
    malformed_lines,
    parsed_movie_lines,
    parsed_rating_lines,
    rejected_ratings,
)
from favorank.plans.staged import staged_report
from favorank.sources.sinks import check_apart, check_target, save_stage, write_report
from favorank.sources.text_lines import read_text_lines

log = logging.getLogger(__name__)

MALFORMED_POLICIES = ("drop", "fail")


class MalformedInput(ValueError):
    """Raised when strict ingest meets a malformed line."""


@dataclass
class Ingested:
    """The parse of one input: catalogue, ratings, quarantine and rejects."""

    annotated: DataFrame
    catalogue: DataFrame
    ratings: DataFrame
    malformed: DataFrame
    rejected: DataFrame


def ingest_lines(lines: DataFrame, persist: bool = False) -> Ingested:
    """Parse a lines relation into the job's inputs and its side outputs.

    With ``persist`` the annotated lines are kept (memory, then disk) for the
    several outputs derived from them.  Keeping the annotated form rather
    than the raw lines matters: filters on parsed fields then read stored
    columns instead of re-running the split and the patterns per condition.
    """
    annotated = annotate_lines(lines)
    if persist:
        annotated = annotated.persist(StorageLevel.MEMORY_AND_DISK)
    movies = parsed_movie_lines(annotated)
    parsed = parsed_rating_lines(annotated)
    return Ingested(
        annotated=annotated,
        catalogue=catalogue_titles(movies),
        ratings=parsed.select("user_id", "movie_id", "rating"),
        malformed=malformed_lines(annotated),
        rejected=rejected_ratings(parsed),
    )


def first_malformed(ingested: Ingested):
    """The first malformed line found, or None.  Stops at the first hit."""
    rows = ingested.malformed.limit(1).collect()
    return rows[0] if rows else None


def refuse_malformed(ingested: Ingested) -> None:
    """Raise :class:`MalformedInput` if there is any malformed line."""
    bad = first_malformed(ingested)
    if bad is not None:
        raise MalformedInput(f"malformed {bad['kind']} line {bad['line_no']} in {bad['file_path']}: {bad['line']!r}")


def report_from_lines(lines: DataFrame, eligible: str = "positive",
                      on_malformed: str = "drop", seed: str | None = None) -> DataFrame:
    """The favourite report straight from a lines relation.

    With ``on_malformed="fail"`` a malformed line raises :class:`MalformedInput`.
    """
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    ingested = ingest_lines(lines)
    if on_malformed == "fail":
        refuse_malformed(ingested)
    return favourite_report(ingested.catalogue, ingested.ratings, eligible, seed)


def side_output_paths(output_dir: str) -> dict[str, str]:
    """Default locations of the quarantine and reject tables, beside the report."""
    base = output_dir.rstrip("/")
    return {"quarantine": f"{base}_quarantine", "rejected": f"{base}_rejected"}


def run_report_job(spark: SparkSession, input_paths, output_dir: str, **options) -> int:
    """:func:`publish_report_from_files` for the command line: 0 on success, and 1 with a log entry on failure."""
    try:
        publish_report_from_files(spark, input_paths, output_dir, **options)
        return 0
    except MalformedInput as refused:
        log.error("%s", refused)
    except Exception:
        log.exception("favourite report job failed")
    return 1


def publish_report_from_files(spark: SparkSession, input_paths, output_dir: str,
                              eligible: str = "positive", on_malformed: str = "fail",
                              stage_dir: str | None = None, quarantine_dir: str | None = None,
                              rejects_dir: str | None = None, seed: str | None = None,
                              pairs_per_row: int | None = None) -> None:
    """Run the job end to end; raise :class:`MalformedInput` where strict ingest refuses the input.

    Writes the report to ``output_dir``, the malformed lines to
    ``quarantine_dir`` and the rejected rating lines to ``rejects_dir`` (by
    default beside the report), and with ``stage_dir`` the three stage tables
    (``pairs_per_row`` splits each movie's nested list over several rows).
    Each output replaces its previous content.  No output may be, or contain,
    an input path or another output.
    """
    paths = [input_paths] if isinstance(input_paths, str) else list(input_paths)
    side = side_output_paths(output_dir)
    quarantine_dir = quarantine_dir or side["quarantine"]
    rejects_dir = rejects_dir or side["rejected"]
    if on_malformed not in MALFORMED_POLICIES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_POLICIES}")
    targets = [t for t in (output_dir, quarantine_dir, rejects_dir, stage_dir) if t]
    for target in targets:
        check_target(spark, target, paths)
    check_apart(spark, targets)
    ingested = ingest_lines(read_text_lines(spark, *paths), persist=True)
    try:
        if on_malformed == "fail":
            refuse_malformed(ingested)
        save_stage(ingested.malformed, quarantine_dir, paths)
        save_stage(ingested.rejected, rejects_dir, paths)
        if stage_dir:
            report = staged_report(ingested.catalogue, ingested.ratings, stage_dir,
                                   eligible, paths, pairs_per_row, seed).report
        else:
            report = favourite_report(ingested.catalogue, ingested.ratings, eligible, seed, ordered=False)
        write_report(report, output_dir, paths)
    finally:
        ingested.annotated.unpersist()
