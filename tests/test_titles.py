"""Near-duplicate titles, checked against a brute-force grouping in Python.

The titles are made up for the test and include odd forms: decomposed
accents, zero-width and no-break spaces, tabs, CR, case variants and nulls.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict

from favorank.functions.text import normal_title
from favorank.operators.catalogue import catalogue_titles, identity_groups, near_duplicate_titles

TITLES = [
    (1, "Caf\u00e9 Noir (1990)"), (2, "Cafe\u0301 Noir (1990)"), (3, "CAF\u00c9  NOIR (1990)"),
    (4, "The\u200bEnd"), (5, "TheEnd"), (6, "Stra\u00dfe"), (7, "STRASSE"), (8, " Tab\tTitle\r"),
    (9, "tab title"), (10, "Alone"), (11, None), (12, ""), (13, "No\u00a0Break"), (14, "no break"),
    (15, "Alone"),
]


def brute_force(rows):
    groups = defaultdict(set)
    for _, title in rows:
        if title:
            groups[normal_title(title)].add(title)
    return {k: sorted(v) for k, v in groups.items() if len(v) >= 2}


def test_normal_title_steps():
    assert normal_title("\u00a0 A\u00a0 b\t\r ") == "a b"
    assert normal_title("Cafe\u0301") == unicodedata.normalize("NFC", "caf\u00e9")
    assert normal_title("Stra\u00dfe") == "strasse"
    assert normal_title("x\u200by") == "xy"


def test_near_duplicates_match_brute_force(spark):
    movies = spark.createDataFrame(TITLES, "movie_id BIGINT, title STRING")
    got = {r.norm_title: (r.n_titles, list(r.titles))
           for r in near_duplicate_titles(catalogue_titles(movies)).collect()}
    want = brute_force(TITLES)
    assert got == {k: (len(v), v) for k, v in want.items()}
    assert "alone" not in got


def test_normal_form_laws():
    from hypothesis import given, settings
    from hypothesis import strategies as st

    # Made-up titles from letters, accents (both forms), spaces of several kinds and zero-width spaces.
    pieces = st.sampled_from(["a", "B", "z", "Q", "\u00e9", "e\u0301", "\u00fc", "u\u0308", "\u00df", " ",
                              "\t", "\r", "\u00a0", "\u3000", "\u200b", "(1999)", ","])
    titles = st.lists(pieces, max_size=12).map("".join)

    @settings(max_examples=300, deadline=None)
    @given(titles)
    def laws(title):
        norm = normal_title(title)
        assert normal_title(norm) == norm
        assert normal_title(title.swapcase()) == norm
        assert normal_title(unicodedata.normalize("NFD", title)) == norm
        assert normal_title("\u00a0 " + title.replace(" ", " \t\u3000") + " ") == norm

    laws()


def brute_identity_groups(rows):
    group = {i: i for i, _ in rows if i is not None}
    for _ in group:
        for name in {normal_title(t) for i, t in rows if t and i is not None} - {""}:
            ids = [i for i, t in rows if i is not None and t is not None and normal_title(t) == name]
            low = min(group[i] for i in ids)
            for i in ids:
                group[i] = low
    return {(i, g, list(group.values()).count(g)) for i, g in group.items()}


def test_identity_groups_follow_long_chains(spark):
    # made-up titles: each id shares one with the next, in an order that makes the chain hard to follow
    chain = [100 + (i * 37) % 50 for i in range(50)]
    rows = TITLES + [(a, f"Link {i}") for i, a in enumerate(chain)] + [(b, f"LINK  {i}") for i, b in enumerate(chain[1:])]
    rows += [(200, None), (201, "\u200b"), (202, " "), (None, "Alone")] + TITLES[:3]
    movies = spark.createDataFrame([(i, t, "extra") for i, t in rows], "movie_id BIGINT, title STRING, name STRING")
    got = {tuple(r) for r in identity_groups(movies).collect()}
    assert got == brute_identity_groups(rows)
    assert (chain[-1], 100, 50) in got
    assert identity_groups(movies.limit(0)).count() == 0
