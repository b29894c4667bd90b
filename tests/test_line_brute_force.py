"""Line routing and parsing against a plain-Python version of the rules.

The lines are random but seeded and made up for the test, built from pieces
that stress the rules: commas, quotes, tabs, CR, blanks, header words and
numbers in many forms.
"""

from __future__ import annotations

import math
import random
import re
import struct

from favorank.functions.ratings import parse_rating_text
from favorank.operators.lines import annotate_lines

PIECES = [",", ",", ",", '"', "\t", "\r", " ", "", "a", "Title (1999)", "movieId", "userId", "rating",
          "1", "42", "0412", "4.5", " 4.0", "4,5", "NaN", "Infinity", "-1", "1e3", "abc", ".5", "5.", "+3", "|"]
FILES = ["catalogue/movies.csv", "catalogue/Movies_legacy.csv", "ratings/r.csv", "movies_site/x.csv",
         "old_movies.txt", "README.txt"]
DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def make_lines(seed=11, n=3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        line = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 7)))
        rows.append((rng.choice(FILES), i + 1, line))
    return rows


def float32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def parse_rating(text):
    t = text.strip(" \t\n\x0b\x0c\r")
    if not DECIMAL.fullmatch(t):
        return None
    value = float32(float(t))
    return value if math.isfinite(value) else None


def expected(path, line):
    kind = "movies" if "movies" in path.rsplit("/", 1)[-1] else "ratings"
    if kind == "movies":
        ok = line.count(",") >= 2
        movie_id = line.split(",", 1)[0] if ok else None
        title = line[line.index(",") + 1:line.rindex(",")] if ok else None
        return kind, ok, ok and movie_id == "movieId", movie_id, title, None, None, None
    fields = line.split(",")
    while fields and fields[-1] == "":
        fields.pop()
    ok = len(fields) >= 3
    movie_id = fields[1] if ok else None
    rating_text = fields[2] if ok else None
    rating = parse_rating(rating_text) if ok else None
    return kind, ok, ok and movie_id == "movieId", movie_id, None, fields[0] if ok else None, rating_text, rating


def test_annotation_matches_plain_python(spark):
    rows = make_lines()
    lines = spark.createDataFrame(rows, "file_path STRING, line_no BIGINT, line STRING")
    got = annotate_lines(lines).select(
        "file_path", "line_no", "kind", "well_formed", "is_header", "movie_id", "title", "user_id",
        "rating_text", parse_rating_text("rating_text").alias("rating")).collect()
    by_key = {(r.file_path, r.line_no): r for r in got}
    assert len(by_key) == len(rows)
    for path, no, line in rows:
        r = by_key[(path, no)]
        want = expected(path, line)
        have = (r.kind, r.well_formed, bool(r.is_header), r.movie_id, r.title, r.user_id, r.rating_text, r.rating)
        assert have == want, (path, line)
