"""Small hand-made inputs with known reports, run through real CSV files.

All titles, ids and ratings here are made up for the tests.
"""

from __future__ import annotations

import glob
import os

from favorank.plans.file_jobs import run_report_job
from favorank.sources.sinks import read_report

X1_MOVIES = """movieId,title,genres
1,Amber Road (1995),Adventure|Comedy
2,"Blue Hour, The (1994)",Drama
3,Cold Front (2001),Thriller
4,Dry Season (1988),(no genres listed)
5,Echo Park (2010),Drama
"""

X1_RATINGS = """userId,movieId,rating,timestamp
1,1,5.0,1000
1,2,3.0,1001
2,1,4.5,1002
2,3,4.0,1003
3,2,4.0,1004
3,1,0.5,1005
4,3,2.0,1006
5,1,3.5,1007
5,4,3.0,1008
"""

X1_REPORT = [(1, '"Blue Hour, The (1994)" Cold Front (2001)'), (3, "Amber Road (1995)")]

X2_MOVIES = """movieId,title,genres
1,Twin (2000),Drama
2,Twin (2000),Comedy
3,,Drama
3,Late Name (1999),Drama
4,Left|Right (2003),Drama
5,E=mc2 (1996),Drama
6,Up, Down, Out (1961),Comedy
"""

X2_RATINGS = """userId,movieId,rating,timestamp
1,1,4.0,1
2,2,4.0,2
3,3,3.0,3
4,99,5.0,4
4,1,1.0,5
5,6,0.0,6
6,1,abc,7
7,4,5.0,8
7,3,2.0,9
8,5,5.0,10
"""


def write_files(root: str, files: dict[str, str]) -> str:
    for name, text in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as handle:
            handle.write(text)
    return root


def run(spark, workdir, files, **options):
    inputs = write_files(os.path.join(workdir, "input"), files)
    out = os.path.join(workdir, "output")
    status = run_report_job(spark, inputs, out, **options)
    rows = [tuple(r) for r in read_report(spark, out).collect()] if status == 0 else None
    return status, rows, out


def test_x1_basic_report_and_exact_bytes(spark, workdir):
    for eligible in ("positive", "any"):
        status, rows, out = run(spark, os.path.join(workdir, eligible),
                                {"movies.csv": X1_MOVIES, "ratings.csv": X1_RATINGS}, eligible=eligible)
        assert status == 0
        assert sorted(rows) == X1_REPORT
        data = [p for p in glob.glob(os.path.join(out, "*")) if not os.path.basename(p).startswith(("_", "."))]
        assert len(data) == 1
        with open(data[0], "rb") as handle:
            assert handle.read() == b'1\t"Blue Hour, The (1994)" Cold Front (2001)\n3\tAmber Road (1995)\n'


def test_x2_edge_semantics(spark, workdir):
    files = {"movies.csv": X2_MOVIES, "ratings.csv": X2_RATINGS}
    _, positive, _ = run(spark, os.path.join(workdir, "p"), files, eligible="positive")
    assert sorted(positive) == [(1, "E=mc2 (1996) Late Name (1999) Left|Right (2003)"),
                                (2, "Twin (2000)"), (3, "")]
    _, anyrule, _ = run(spark, os.path.join(workdir, "a"), files, eligible="any")
    assert sorted(anyrule) == [(1, " E=mc2 (1996) Late Name (1999) Left|Right (2003) Up, Down, Out (1961)"),
                               (2, "Twin (2000)")]


def test_x3_ties_and_repeats(spark, workdir):
    files = {
        "movies.csv": "movieId,title,genres\n9,Nine,Drama\n10,Ten,Drama\n",
        "ratings.csv": "1,9,5.0\n1,10,5.0\n2,9,5.0\n2,9,1.0\n2,10,4.0\n3,9,4.00000001\n3,10,4.0\n",
    }
    _, rows, _ = run(spark, workdir, files)
    assert sorted(rows) == [(1, "Nine"), (2, "Ten")]


def test_x4_numeric_order(spark, workdir):
    lines = [f"{u},1,4.0" for u in range(10)] + [f"{u},2,4.0" for u in range(10, 12)]
    files = {"movies.csv": "1,A,x\n2,B,x\n", "ratings.csv": "\n".join(lines) + "\n"}
    _, rows, _ = run(spark, workdir, files)
    assert rows == [(2, "B"), (10, "A")]


def test_x5_malformed_lines_drop_and_fail(spark, workdir):
    files = {
        "movies.csv": "movieId,title,genres\n7,No Genre\n8,Title,\n9,A\tB,Drama\n",
        "ratings.csv": "1,2\n1,8,4.5\n1,9,,99\n2,9,NaN,99\n\nuserId,movieId,rating,timestamp\n3,9,Infinity,1\n",
    }
    status, rows, _ = run(spark, os.path.join(workdir, "drop"), files, on_malformed="drop")
    assert status == 0
    assert sorted(rows) == [(1, "Title"), (2, "")]
    quarantine = spark.read.parquet(os.path.join(workdir, "drop", "output_quarantine"))
    assert sorted((r.file_path, r.line_no) for r in quarantine.collect()) == [
        ("movies.csv", 2), ("ratings.csv", 1), ("ratings.csv", 5)]
    rejected = spark.read.parquet(os.path.join(workdir, "drop", "output_rejected"))
    assert sorted(r.line_no for r in rejected.collect()) == [3, 4, 7]


def test_x5_strict_mode_keeps_earlier_report(spark, workdir):
    good = {"movies.csv": X1_MOVIES, "ratings.csv": X1_RATINGS}
    inputs = write_files(os.path.join(workdir, "good"), good)
    out = os.path.join(workdir, "output")
    assert run_report_job(spark, inputs, out, on_malformed="fail") == 0
    bad = write_files(os.path.join(workdir, "bad"), {"movies.csv": X1_MOVIES, "ratings.csv": "1,2\n"})
    assert run_report_job(spark, bad, out, on_malformed="fail") == 1
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == X1_REPORT


def test_x6_routing_and_union_of_paths(spark, workdir):
    a = write_files(os.path.join(workdir, "a"), {
        "movies_a.csv": "movieId,title,genres\n1,Amber Road (1995),Adventure|Comedy\n"
                        '2,"Blue Hour, The (1994)",Drama\n',
        "sub/ratings_1.csv": "\n".join(X1_RATINGS.splitlines()[:5]) + "\n",
    })
    b = write_files(os.path.join(workdir, "b"), {
        "old_movies.csv": "3,Cold Front (2001),Thriller\n4,Dry Season (1988),(no genres listed)\n"
                          "5,Echo Park (2010),Drama\n",
        "movies/votes.csv": "\n".join(X1_RATINGS.splitlines()[5:]) + "\n",
    })
    out = os.path.join(workdir, "output")
    assert run_report_job(spark, [a, b], out) == 0
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == X1_REPORT


def test_capitalised_movies_file_is_routed_to_ratings(spark, workdir):
    files = {"movies.csv": X1_MOVIES, "ratings.csv": X1_RATINGS,
             "Movies.csv": "9,9,5.0\n"}
    _, rows, _ = run(spark, workdir, files)
    # User 9 rates movie 9 (unknown) at 5.0 in the file routed to ratings.
    assert sorted(rows) == [(1, ' "Blue Hour, The (1994)" Cold Front (2001)'), (3, "Amber Road (1995)")]


def test_refuses_output_inside_input(spark, workdir):
    inputs = write_files(os.path.join(workdir, "input"), {"movies.csv": X1_MOVIES, "ratings.csv": X1_RATINGS})
    assert run_report_job(spark, inputs, inputs) == 1
    assert run_report_job(spark, os.path.join(inputs, "movies.csv"), inputs) == 1


def test_command_line_exit_status(spark, workdir):
    from favorank.plans.job import main

    inputs = write_files(os.path.join(workdir, "input"), {"movies.csv": X1_MOVIES, "ratings.csv": X1_RATINGS})
    out = os.path.join(workdir, "out")
    assert main([inputs, out, "--eligible", "any"]) == 0
    assert sorted(tuple(r) for r in read_report(spark, out).collect()) == X1_REPORT
    bad = write_files(os.path.join(workdir, "bad"), {"ratings.csv": "1,2\n"})
    assert main([bad, os.path.join(workdir, "out2")]) == 1
    assert main([bad, os.path.join(workdir, "out3"), "--on-malformed", "drop"]) == 0
    staged = os.path.join(workdir, "out4")
    assert main([inputs, staged, "--stage-dir", os.path.join(workdir, "stages"), "--pairs-per-row", "2"]) == 0
    assert sorted(tuple(r) for r in read_report(spark, staged).collect()) == X1_REPORT


def test_rating_text_forms(spark):
    from favorank.functions.ratings import parse_rating_text

    # Made-up rating texts covering the accepted and rejected forms.
    texts = [" 4.5", "4.5\r", "+3", "-1", "2e0", "1E1", "4", "4.", ".5", "4,5", "abc", "", "NaN",
             "Infinity", "1e39", "0x1p2", "4f", "\t3.0 ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = {r.t: r.r for r in df.select("t", parse_rating_text("t").alias("r")).collect()}
    assert got[" 4.5"] == 4.5 and got["4.5\r"] == 4.5 and got["+3"] == 3.0 and got["-1"] == -1.0
    assert got["2e0"] == 2.0 and got["1E1"] == 10.0 and got["4"] == 4.0 and got["\t3.0 "] == 3.0
    for rejected in ("4.", ".5", "4,5", "abc", "", "NaN", "Infinity", "1e39", "0x1p2", "4f", None):
        assert got[rejected] is None


def test_report_from_lines_equals_the_job(spark, workdir):
    import pytest

    from favorank.plans.file_jobs import MalformedInput, report_from_lines
    from favorank.sources.text_lines import read_text_lines

    inputs = write_files(os.path.join(workdir, "input"), {"movies.csv": X2_MOVIES, "ratings.csv": X2_RATINGS})
    lines = read_text_lines(spark, inputs)
    assert sorted(tuple(r) for r in report_from_lines(lines, "any").collect()) == [
        (1, " E=mc2 (1996) Late Name (1999) Left|Right (2003) Up, Down, Out (1961)"), (2, "Twin (2000)")]
    bad = read_text_lines(spark, write_files(os.path.join(workdir, "bad"), {"ratings.csv": "1,2\n"}))
    with pytest.raises(MalformedInput):
        report_from_lines(bad, on_malformed="fail")
    assert report_from_lines(bad, on_malformed="drop").collect() == []
