"""Text-line sources: exact lines and line numbers, also across file splits."""

from __future__ import annotations

import os

from favorank.sources.text_lines import read_key_value, read_text_lines


def write(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as handle:
        handle.write(data)


def test_lines_keep_cr_blank_lines_and_last_line(spark, workdir):
    write(os.path.join(workdir, "in", "a.csv"), b"one\r\n\nthree,x\nlast")
    rows = sorted((r.file_path, r.line_no, r.line) for r in read_text_lines(spark, os.path.join(workdir, "in")).collect())
    assert rows == [("a.csv", 1, "one\r"), ("a.csv", 2, ""), ("a.csv", 3, "three,x"), ("a.csv", 4, "last")]


def test_line_numbers_across_many_splits(spark, workdir):
    lines = [f"line {i:06d}" + ("x" * (i % 37)) for i in range(40000)]
    write(os.path.join(workdir, "in", "deep", "big.txt"), ("\n".join(lines) + "\n").encode())
    write(os.path.join(workdir, "in", "small.txt"), b"s1\ns2\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_text_lines(spark, os.path.join(workdir, "in"))
        got = {(r.file_path, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert len(got) == 40002
    assert all(got[("deep/big.txt", i + 1)] == line for i, line in enumerate(lines))
    assert got[("small.txt", 2)] == "s2"


def test_overlapping_paths_are_read_once_each(spark, workdir):
    write(os.path.join(workdir, "in", "sub", "r.csv"), b"1,2,3\n")
    root = os.path.join(workdir, "in")
    rows = read_text_lines(spark, root, os.path.join(root, "sub")).collect()
    assert sorted(r.file_path for r in rows) == ["r.csv", "sub/r.csv"]


def test_key_value_split_at_first_tab(spark, workdir):
    write(os.path.join(workdir, "kv", "part"), b"3\ta b\tc\nnokey\n\t\n")
    rows = sorted((r.line_no, r.key, r.value) for r in read_key_value(spark, os.path.join(workdir, "kv")).collect())
    assert rows == [(1, "3", "a b\tc"), (2, "nokey", ""), (3, "", "")]


def test_special_characters_in_file_names(spark, workdir):
    write(os.path.join(workdir, "in", "dir with space", "movies+x%.csv"), b"1,T,g\n")
    rows = read_text_lines(spark, os.path.join(workdir, "in")).collect()
    assert [r.file_path for r in rows] == ["dir with space/movies+x%.csv"]


def test_gzip_files_keep_exact_line_numbers(spark, workdir):
    import gzip

    lines = [f"{i},{i % 7},{(i % 10) / 2}" for i in range(5000)]
    path = os.path.join(workdir, "gz", "ratings_2025.csv.gz")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wb") as handle:
        handle.write(("\n".join(lines) + "\n").encode())
    got = {r.line_no: r.line for r in read_text_lines(spark, os.path.join(workdir, "gz")).collect()}
    assert got == {i + 1: line for i, line in enumerate(lines)}
