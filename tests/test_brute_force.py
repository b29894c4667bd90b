"""Favourites and report against a plain-Python version of the rules.

The ratings are random but seeded and made up for the test; they are dense
in ties, repeats, null ids, NaN, infinities, zero and negative values, and
ids whose decimal text order differs from their numeric order.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest

from favorank.operators.catalogue import catalogue_titles
from favorank.operators.favourites import favourite_report, favourites

VALUES = [None, float("nan"), float("inf"), float("-inf"), 0.0, -1.0, 0.5, 1.0, 3.7, 4.5, 5.0, 5.0, 10.0]
IDS = [None, 1, 2, 9, 10, 11, 99, 100, 123456789012]


def make_data(seed=7, n_users=400):
    rng = random.Random(seed)
    movies = []
    for mid in [1, 2, 9, 10, 11, 99, 100, 5000]:
        for _ in range(rng.randint(1, 3)):
            movies.append((mid, rng.choice(["", None, f"T{mid % 7}", f"t{mid % 7}", f"T{mid}"])))
    ratings = []
    for user in range(n_users):
        for _ in range(rng.randint(1, 6)):
            ratings.append((user, rng.choice(IDS), rng.choice(VALUES)))
    return movies, ratings


def catalogue_py(movies):
    titles = defaultdict(list)
    for mid, title in movies:
        titles[mid].append(title or "")
    return {mid: min([t for t in ts if t], default="") for mid, ts in titles.items()}


def finite(x):
    return x is not None and math.isfinite(x)


def float32(x):
    import struct
    return struct.unpack("f", struct.pack("f", x))[0]


def best_py(rows, eligible, seed=None):
    users = defaultdict(list)
    for user, mid, rating in rows:
        users[user].append((mid, rating))
    out = {}
    for user, items in users.items():
        if eligible == "positive":
            ok = [(m, r) for m, r in items if finite(r) and r > 0]
        else:
            ok = [(m, r) for m, r in items if finite(r)]
        if not ok:
            if eligible == "positive":
                out[user] = (None, None)
            continue
        top = max(float32(r) for _, r in ok)
        tied = [m for m, r in ok if float32(r) == top]
        if seed is None:
            chosen = min(tied, key=lambda m: (m is None, "" if m is None else str(m)))
        else:
            chosen = min(tied, key=lambda m: hashlib.md5(
                f"{seed}|{user}|{'' if m is None else m}".encode()).hexdigest())
        out[user] = (chosen, top)
    return out


@pytest.mark.parametrize("eligible,seed", [("positive", None), ("any", None), ("positive", "2027")])
def test_favourites_and_report_match_plain_python(spark, eligible, seed):
    movies, ratings = make_data()
    movies_df = spark.createDataFrame(movies, "movie_id BIGINT, title STRING")
    ratings_df = spark.createDataFrame(ratings, "user_id BIGINT, movie_id BIGINT, rating FLOAT")
    catalogue = catalogue_titles(movies_df)
    cat = catalogue_py(movies)
    want = best_py(ratings, eligible, seed)

    got = {r.user_id: (r.movie_id, r.rating, r.title)
           for r in favourites(catalogue, ratings_df, eligible, seed).collect()}
    assert set(got) == set(want)
    for user, (mid, top) in want.items():
        assert got[user][0] == mid
        assert got[user][1] == top
        assert got[user][2] == cat.get(mid, "")

    counts = Counter(cat.get(mid, "") for mid, _ in want.values())
    buckets = defaultdict(list)
    for title, n in counts.items():
        buckets[n].append(title)
    report = {n: " ".join(sorted(ts)) for n, ts in buckets.items()}
    rows = favourite_report(catalogue, ratings_df, eligible, seed).collect()
    assert [r.n_users for r in rows] == sorted(report)
    assert {r.n_users: r.titles for r in rows} == report
