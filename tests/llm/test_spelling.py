"""Spelling variants against trying all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from favorank.llm import spelling


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_groups(counts):
    rows = {}
    for word, n in counts.items():
        near = [w for w in counts if one_error(word, w)]
        form = min(near, key=lambda w: (-counts[w], w), default=None)
        rows[word] = (form if form and counts[form] >= 5 * n else None, n, len(near))

    def root(word):
        return word if rows[word][0] is None else root(rows[word][0])

    return {(word, form, root(word), n, n_near, counts[form] if form else None) for word, (form, n, n_near) in rows.items()}


@pytest.mark.parametrize("index_words", [spelling.INDEX_WORDS, 7])
def test_groups_equal_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)  # 7: halves that words share are cut into blocks
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.randint(2, 8))) for _ in range(500)}
    words |= {"common" + "".join(rng.choices("xyz", k=3)) for _ in range(30)} | {"l" * 3000, "l" * 3001, "日本語", "日本誤", "a🙂b", "a🙂c"}
    counts = {word: int(5 * 3 ** rng.uniform(0, 8)) for word in sorted(words)}
    frame = spark.createDataFrame([(w, n, "extra") for w, n in counts.items()] + [("rarely", 4, "extra"), (None, 9, "extra"), ("", 9, "extra")], "word STRING, n BIGINT, root STRING")
    got = {tuple(r) for r in spelling.spelling_groups(frame).collect()}
    assert got == brute_groups(counts)
    assert spelling.spelling_groups(frame.limit(0)).count() == 0


def test_word_counts_with_typos(spark, make_docs):
    rng = random.Random(8)
    texts = [None, "", "short", "ÀÉÎõüÿ×÷ ABCDEF abcdef Ābcdefg", "x" * 100_000]
    texts += [" ".join(rng.choice(("Lettered", "variants", "ñandúes", "don't", "Groupings_of")) for _ in range(50)) for _ in range(300)]
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            number = zlib.crc32(f"{i}:{word}".encode())
            if number % 19 == 0:
                word = word[:number % len(word)] + word[number % len(word) + 1:]
            if len(word) >= 6:
                expected[word] += 1
    got = spelling.word_counts(make_docs(texts), typo_rate=19).collect()
    assert {r.word: r.n for r in got} == expected
    assert spelling.word_counts(make_docs([])).count() == 0
