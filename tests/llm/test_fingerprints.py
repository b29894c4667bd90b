"""Fingerprints as sums over paragraphs, and the order that puts rows beside their next ones."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from favorank.llm.fingerprints import as_text, fingerprint, joined, likeness, removed
from favorank.llm.neighbours import DescendingOrder


def paragraphs(words, rng, n):
    return [" ".join(rng.choices(words, k=rng.randint(3, 12))) + "." for _ in range(n)]


def test_sums_of_paragraphs(spark, words):
    rng = random.Random(1)
    lines = paragraphs(words, rng, 40)
    shuffled = rng.sample(lines, k=40)
    rows = spark.createDataFrame([("\n".join(lines), "\n".join(shuffled), "\n".join(lines[:15]), "\n".join(lines[15:]))], "whole STRING, shuffled STRING, a STRING, b STRING")
    f = rows.select(*[fingerprint(c).alias(c) for c in rows.columns])
    equal = f.select(
        F.col("whole") == F.col("shuffled"), joined(F.col("a"), F.col("b")) == F.col("whole"), removed(F.col("whole"), F.col("a")) == F.col("b"),
        F.col("a") == F.col("b"), likeness(F.col("whole"), F.col("shuffled")) == 1.0).first()
    assert list(equal) == [True, True, True, False, True]


def test_identity_is_the_sum_of_digests(spark):
    text = "one\n\ntwo\none"
    digests = [hashlib.sha512(line.encode()).hexdigest() for line in text.split("\n")]
    expected = [sum(int(d[i:i + 14], 16) for d in digests) % 2**56 for i in range(0, 126, 14)]
    assert spark.createDataFrame([(text,)], "t STRING").select(fingerprint("t").identity).first()[0] == expected


def test_likeness_follows_the_share_in_common(spark, words):
    rng = random.Random(2)
    shares = [i / 10 for i in range(11) for _ in range(20)]
    rows = []
    for share in shares:
        lines = paragraphs(words, rng, 50)
        rows.append((share, "\n".join(lines), "\n".join(lines[:round(50 * share)] + paragraphs(words, rng, round(50 * (1 - share))))))
    rows = spark.createDataFrame(rows, "share DOUBLE, a STRING, b STRING")
    found = rows.select("share", likeness(fingerprint("a"), fingerprint("b")).alias("likeness")).collect()
    assert all(0 <= r.likeness <= 1 for r in found)
    errors = [abs(r.likeness - r.share) for r in found]
    assert max(errors) < 0.4 and sum(errors) / len(errors) < 0.08


def test_fingerprints_of_odd_texts(spark, make_docs):
    texts = [None, "", "...", "\n", "x", "x" * 100_000, "é\n" * 5000]
    rows = make_docs(texts).select("doc_id", fingerprint("text").alias("own")).select("doc_id", as_text(F.col("own")).alias("f"), likeness(F.col("own"), F.col("own")).alias("same")).collect()
    names = {r.doc_id: r.f for r in rows}
    assert names[0] == names[1] and len(set(names.values())) == len(texts) - 1
    assert all(r.same == 1.0 for r in rows)


@pytest.mark.parametrize("n", [0, 1, 2, 500])
def test_each_row_beside_the_next(spark, n):
    rng = random.Random(n)
    ids = rng.sample(range(-10**12, 10**12), k=n)
    docs = spark.createDataFrame([(i, f"text {i}", "extra") for i in ids], "doc_id BIGINT, text STRING, run STRING").select("doc_id", "text")
    order = DescendingOrder(docs, "doc_id", "text")
    got = {r.doc_id: r.next for r in order.without_guests(order.rows.withColumn("next", order.next("text"))).collect()}
    ids.sort(reverse=True)
    assert got == {i: f"text {following}" for i, following in zip(ids, ids[1:] + ids[:1])}


def test_rows_without_an_id_and_repeated_rows_have_a_next_one(spark):
    docs = spark.createDataFrame([(None, "n"), (None, None), *[(7, "same")] * 40, (9, "first")], "doc_id BIGINT, text STRING")
    order = DescendingOrder(docs, "doc_id", "text")
    rows = order.without_guests(order.rows.withColumn("next", order.next("doc_id"))).collect()
    assert len(rows) == 43
    assert [r.next for r in rows if r.doc_id == 9] == [7]
    assert sorted(str(r.next) for r in rows if r.doc_id is None) == ["9", "None"]
