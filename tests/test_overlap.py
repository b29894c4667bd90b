"""Movies loved together against plain Python, with users who have very many ties."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from favorank.operators.overlap import loved_together


def brute_force(rows):
    top, fans = defaultdict(float), defaultdict(set)
    valid = [(u, m, r) for u, m, r in rows if r is not None and 0 < r < float("inf")]
    for user, _, rating in valid:
        top[user] = max(top[user], rating)
    for user, movie, rating in valid:
        if movie is not None and rating == top[user]:
            fans[movie].add(user)
    of_user = defaultdict(list)
    for movie, users in fans.items():
        for user in users:
            of_user[user].append(movie)
    shared = Counter(pair for movies in of_user.values() for pair in permutations(movies, 2))
    best = defaultdict(list)
    for (a, b), n in shared.items():
        best[a].append((-n, len(fans[b]), str(b), b))
    return {(a, i + 1, b, -n, -n / (len(fans[a]) + size + n))
            for a, others in best.items() for i, (n, size, _, b) in enumerate(sorted(others)[:10])}


@pytest.mark.parametrize("max_paired", [100, 3, 0])
def test_equals_brute_force(spark, max_paired):
    rng = random.Random(max_paired)
    rows = [(u, rng.choice([None, *range(60)]), rng.choice([None, float("nan"), float("inf"), -1.0, 0.0, 4.0, 5.0, 5.0])) for u in range(80) for _ in range(rng.randint(1, 12))]
    rows += [(500, m, 3.5) for m in range(40, 240)] + [(501, m, 0.5) for m in range(150)] + rows[:50]
    ratings = spark.createDataFrame([(*r, "extra") for r in rows], "user_id BIGINT, movie_id BIGINT, rating FLOAT, movies STRING")
    assert {tuple(r) for r in loved_together(ratings, max_paired=max_paired).collect()} == brute_force(rows)


def test_no_ratings(spark):
    assert loved_together(spark.createDataFrame([], "user_id BIGINT, movie_id BIGINT, rating FLOAT")).count() == 0
