"""The report text sink: one ordered data file, replaced on rewrite, exact bytes."""

from __future__ import annotations

import glob
import os

import pytest

from favorank.sources.sinks import check_apart, check_target, read_report, save_stage, write_report


def data_files(path):
    return [p for p in glob.glob(os.path.join(path, "*")) if not os.path.basename(p).startswith(("_", "."))]


def test_rewrite_replaces_content_and_keeps_one_ordered_file(spark, workdir):
    target = os.path.join(workdir, "report")
    # Made-up report rows, including a tab, a CR and an empty title list.
    first = spark.createDataFrame([(10, "A"), (2, "B\tC"), (1, "")], "n_users BIGINT, titles STRING").repartition(3)
    write_report(first, target)
    files = data_files(target)
    assert len(files) == 1
    with open(files[0], "rb") as handle:
        assert handle.read() == b"1\t\n2\tB\tC\n10\tA\n"
    second = spark.createDataFrame([(3, "Z\r")], "n_users BIGINT, titles STRING")
    write_report(second, target)
    files = data_files(target)
    assert len(files) == 1
    with open(files[0], "rb") as handle:
        assert handle.read() == b"3\tZ\r\n"
    assert [tuple(r) for r in read_report(spark, target).collect()] == [(3, "Z\r")]


def test_targets_holding_inputs_are_refused(spark, workdir):
    inputs = os.path.join(workdir, "in")
    with pytest.raises(ValueError):
        check_target(spark, inputs, [inputs])
    with pytest.raises(ValueError):
        check_target(spark, workdir, [os.path.join(inputs, "a.csv")])
    check_target(spark, os.path.join(workdir, "out"), [inputs])


def test_plain_and_qualified_paths_are_the_same_place(spark, workdir):
    with pytest.raises(ValueError):
        check_target(spark, workdir, [f"file://{workdir}/in"])
    with pytest.raises(ValueError):
        check_target(spark, f"file:{workdir}/x/..", [os.path.join(workdir, "in")])


def test_outputs_must_lie_apart(spark, workdir):
    with pytest.raises(ValueError):
        check_apart(spark, [workdir, f"file://{workdir}"])
    with pytest.raises(ValueError):
        check_apart(spark, [os.path.join(workdir, "report", "stages"), os.path.join(workdir, "report")])
    check_apart(spark, [os.path.join(workdir, "report"), os.path.join(workdir, "report_stages")])


def test_saved_stage_reads_back(spark, workdir):
    df = spark.createDataFrame([(1, [("u", 1.5)])], "movie_id BIGINT, ratings ARRAY<STRUCT<user_id: STRING, rating: FLOAT>>")
    back = save_stage(df, os.path.join(workdir, "stage"))
    assert back.collect() == df.collect()
    with pytest.raises(ValueError):
        save_stage(df, workdir, inputs=[os.path.join(workdir, "stage")])
