"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from favorank.plans import audit_jobs, incremental, line_jobs, quality_jobs, report_jobs
from favorank.streaming import jobs as streaming_jobs

from table_helpers import duck_rows, norm_rows, tables

CASES = {
    "catalogue_dedupe": (report_jobs.catalogue_dedupe, report_jobs.CATALOGUE_DEDUPE_SQL),
    "ratings_with_titles": (report_jobs.ratings_with_titles, report_jobs.RATINGS_WITH_TITLES_SQL),
    "favourite_per_user_positive": (report_jobs.favourite_per_user_positive,
                                    report_jobs.FAVOURITE_PER_USER_POSITIVE_SQL),
    "favourite_per_user_any": (report_jobs.favourite_per_user_any, report_jobs.FAVOURITE_PER_USER_ANY_SQL),
    "favourite_per_user_seeded": (report_jobs.favourite_per_user_seeded,
                                  report_jobs.FAVOURITE_PER_USER_SEEDED_SQL),
    "title_favourite_counts": (report_jobs.title_favourite_counts, report_jobs.TITLE_FAVOURITE_COUNTS_SQL),
    "most_favoured_title": (report_jobs.most_favoured_title, report_jobs.MOST_FAVOURED_TITLE_SQL),
    "top_favoured_titles": (report_jobs.top_favoured_titles, report_jobs.TOP_FAVOURED_TITLES_SQL),
    "approx_top_favoured_titles": (report_jobs.approx_top_favoured_titles,
                                   report_jobs.APPROX_TOP_FAVOURED_TITLES_SQL),
    "favourite_report_positive": (report_jobs.favourite_report_positive,
                                  report_jobs.FAVOURITE_REPORT_POSITIVE_SQL),
    "favourite_report_any": (report_jobs.favourite_report_any, report_jobs.FAVOURITE_REPORT_ANY_SQL),
    "favourite_report_seeded": (report_jobs.favourite_report_seeded, report_jobs.FAVOURITE_REPORT_SEEDED_SQL),
    "favourite_report_staged": (report_jobs.favourite_report_staged, report_jobs.FAVOURITE_REPORT_STAGED_SQL),
    "favourite_report_by_year": (report_jobs.favourite_report_by_year, report_jobs.FAVOURITE_REPORT_BY_YEAR_SQL),
    "favourite_genre_counts": (report_jobs.favourite_genre_counts, report_jobs.FAVOURITE_GENRE_COUNTS_SQL),
    "favourite_report_diff": (report_jobs.favourite_report_diff, report_jobs.FAVOURITE_REPORT_DIFF_SQL),
    "favourite_churn_by_year": (report_jobs.favourite_churn_by_year, report_jobs.FAVOURITE_CHURN_BY_YEAR_SQL),
    "genre_favourite_report": (report_jobs.genre_favourite_report, report_jobs.GENRE_FAVOURITE_REPORT_SQL),
    "ratings_nested_by_movie": (report_jobs.ratings_nested_by_movie, report_jobs.RATINGS_NESTED_BY_MOVIE_SQL),
    "nested_ratings_flattened": (report_jobs.nested_ratings_flattened,
                                 report_jobs.NESTED_RATINGS_FLATTENED_SQL),
    "report_text_sink": (report_jobs.report_text_sink, report_jobs.REPORT_TEXT_SINK_SQL),
    "incremental_report_refresh": (incremental.incremental_report_refresh,
                                   report_jobs.FAVOURITE_REPORT_POSITIVE_SQL),
    "routed_line_scan": (line_jobs.routed_line_scan, line_jobs.ROUTED_LINE_SCAN_SQL),
    "movie_line_parse": (line_jobs.movie_line_parse, line_jobs.MOVIE_LINE_PARSE_SQL),
    "rating_line_parse": (line_jobs.rating_line_parse, line_jobs.RATING_LINE_PARSE_SQL),
    "header_line_removal": (line_jobs.header_line_removal, line_jobs.HEADER_LINE_REMOVAL_SQL),
    "malformed_line_quarantine": (line_jobs.malformed_line_quarantine, line_jobs.MALFORMED_LINE_QUARANTINE_SQL),
    "rejected_rating_lines": (line_jobs.rejected_rating_lines, line_jobs.REJECTED_RATING_LINES_SQL),
    "file_validation_summary": (line_jobs.file_validation_summary, line_jobs.FILE_VALIDATION_SUMMARY_SQL),
    "file_layout_check": (line_jobs.file_layout_check, line_jobs.FILE_LAYOUT_CHECK_SQL),
    "key_value_line_split": (line_jobs.key_value_line_split, line_jobs.KEY_VALUE_LINE_SPLIT_SQL),
    "multi_path_union_scan": (line_jobs.multi_path_union_scan, line_jobs.MULTI_PATH_UNION_SCAN_SQL),
    "resent_rating_lines": (line_jobs.resent_rating_lines, line_jobs.RESENT_RATING_LINES_SQL),
    "movies_loved_together": (audit_jobs.movies_loved_together, audit_jobs.MOVIES_LOVED_TOGETHER_SQL),
    "typed_ratings_load": (line_jobs.typed_ratings_load, line_jobs.TYPED_RATINGS_LOAD_SQL),
    "movie_scorecard": (audit_jobs.movie_scorecard, audit_jobs.MOVIE_SCORECARD_SQL),
    "favourite_count_range": (audit_jobs.favourite_count_range, audit_jobs.FAVOURITE_COUNT_RANGE_SQL),
    "catalogue_load_check": (audit_jobs.catalogue_load_check, audit_jobs.CATALOGUE_LOAD_CHECK_SQL),
    "staged_rerun_in_place": (audit_jobs.staged_rerun_in_place, audit_jobs.STAGED_RERUN_IN_PLACE_SQL),
    "rating_key_skew": (quality_jobs.rating_key_skew, quality_jobs.RATING_KEY_SKEW_SQL),
    "invalid_rating_rows": (quality_jobs.invalid_rating_rows, quality_jobs.INVALID_RATING_ROWS_SQL),
    "out_of_scale_ratings": (quality_jobs.out_of_scale_ratings, quality_jobs.OUT_OF_SCALE_RATINGS_SQL),
    "rating_value_distribution": (quality_jobs.rating_value_distribution,
                                  quality_jobs.RATING_VALUE_DISTRIBUTION_SQL),
    "orphan_ratings": (quality_jobs.orphan_ratings, quality_jobs.ORPHAN_RATINGS_SQL),
    "unrated_movies": (quality_jobs.unrated_movies, quality_jobs.UNRATED_MOVIES_SQL),
    "conflicting_movie_ids": (quality_jobs.conflicting_movie_ids, quality_jobs.CONFLICTING_MOVIE_IDS_SQL),
    "shared_titles": (quality_jobs.shared_titles, quality_jobs.SHARED_TITLES_SQL),
    "repeated_user_ratings": (quality_jobs.repeated_user_ratings, quality_jobs.REPEATED_USER_RATINGS_SQL),
    "redelivered_rating_rows": (quality_jobs.redelivered_rating_rows, quality_jobs.REDELIVERED_RATING_ROWS_SQL),
    "users_without_positive_rating": (quality_jobs.users_without_positive_rating,
                                      quality_jobs.USERS_WITHOUT_POSITIVE_RATING_SQL),
    "tied_top_users": (quality_jobs.tied_top_users, quality_jobs.TIED_TOP_USERS_SQL),
    "eligibility_divergent_users": (quality_jobs.eligibility_divergent_users,
                                    quality_jobs.ELIGIBILITY_DIVERGENT_USERS_SQL),
    "streaming_favourite_report_positive": (streaming_jobs.streaming_favourite_report_positive,
                                            report_jobs.FAVOURITE_REPORT_POSITIVE_SQL),
    "streaming_favourite_report_any": (streaming_jobs.streaming_favourite_report_any,
                                       report_jobs.FAVOURITE_REPORT_ANY_SQL),
    "streaming_favourite_upsert": (streaming_jobs.streaming_favourite_upsert,
                                   report_jobs.FAVOURITE_PER_USER_POSITIVE_SQL),
    "streaming_rating_validation": (streaming_jobs.streaming_rating_validation,
                                    streaming_jobs.STREAMING_RATING_VALIDATION_SQL),
    "streaming_redelivery_dedup": (streaming_jobs.streaming_redelivery_dedup,
                                   streaming_jobs.STREAMING_REDELIVERY_DEDUP_SQL),
    "streaming_daily_title_counts": (streaming_jobs.streaming_daily_title_counts,
                                     streaming_jobs.STREAMING_DAILY_TITLE_COUNTS_SQL),
}


# These return lists in a fixed order.
ORDERED_LISTS = {"catalogue_load_check", "conflicting_movie_ids", "shared_titles"}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, table_set):
    job, sql = CASES[name]
    folder = tables(table_set)
    got = job(spark, folder).collect()
    want = duck_rows(sql, folder)
    ordered = name in ORDERED_LISTS
    assert norm_rows(got, ordered) == norm_rows(want, ordered)
