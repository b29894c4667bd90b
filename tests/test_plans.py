"""Plan shape of the report: pruned scans, no Python, partial aggregates."""

from __future__ import annotations

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import favourite_report
from favorank.operators.quality import approx_raters, rating_distribution
from favorank.sources.tables import read_movies, read_ratings

from table_helpers import tables


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_prunes_columns_and_stays_in_the_jvm(spark):
    folder = tables("sf0.001")
    report = favourite_report(catalogue_titles(read_movies(spark, folder)), read_ratings(spark, folder), "positive")
    plan = plan_text(report)
    assert "rated_at" not in plan
    assert "genres" not in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "partial_min" in plan
    assert "partial_count" in plan


def test_any_rule_pushes_nothing_it_should_not(spark):
    folder = tables("sf0.001")
    report = favourite_report(catalogue_titles(read_movies(spark, folder)), read_ratings(spark, folder), "any")
    assert "BatchEvalPython" not in plan_text(report)


def test_profiles_aggregate_partially(spark):
    ratings = read_ratings(spark, tables("sf0.001"))
    assert "partial_hll_sketch_agg" in plan_text(approx_raters(ratings))
    assert "partial_count" in plan_text(rating_distribution(ratings))


def test_ordered_report_uses_range_partitioning_not_one_partition(spark):
    folder = tables("sf0.001")
    catalogue = catalogue_titles(read_movies(spark, folder))
    for eligible in ("positive", "any"):
        report = favourite_report(catalogue, read_ratings(spark, folder), eligible)
        plan = plan_text(report)
        assert "SinglePartition" not in plan
        assert "rangepartitioning" in plan.lower()
