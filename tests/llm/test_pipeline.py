"""All stages of the corpus pipeline over a small table, and the filters between them."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from favorank.llm import language_id
from favorank.llm.storage import without


def documents(words, rng):
    """Good, short, copied, nearly copied and leaked texts, made up for this test, with what becomes of each."""
    write = lambda n: " ".join(rng.choices(words, k=n))
    item = write(30)
    good = [write(120) for _ in range(60)]
    near = good[0].split()
    near[5] = "changed"
    return item, [(t, True) for t in good] + [("too short", False), (None, False), ("", False), (good[1], False), (" ".join(near), False), (f"{write(80)} {item} {write(40)}", False)]


def test_stages_keep_clean_documents_only(spark, make_docs, words, workdir):
    item, rows = documents(words, random.Random(12))
    make_docs([text for text, _ in rows]).write.parquet(workdir + "/documents.parquet")
    # an item of one word is no leak to drop documents for
    spark.createDataFrame([(1, item), (2, None), (3, rows[0][0].split()[0])], "item_id BIGINT, text STRING").write.parquet(workdir + "/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, workdir).collect()}
    assert sorted(got) == [i for i, (_, kept) in enumerate(rows) if kept]
    assert all(r.decoded_sha256 == hashlib.sha256(rows[i][0].encode()).hexdigest() and r.n_tokens == len(r.ids) for i, r in got.items())


def test_stages_of_an_empty_table(spark, make_docs, workdir):
    make_docs([]).write.parquet(workdir + "/documents.parquet")
    spark.createDataFrame([], "item_id BIGINT, text STRING").write.parquet(workdir + "/benchmark.parquet")
    assert corpus_pipeline.run(spark, workdir).count() == 0


def test_documents_in_no_known_language_are_dropped(spark):
    # Made-up languages over separate letters.
    rng = random.Random(4)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    rows = [(i, write("abcde" if i % 2 else "fghij"), "aa" if i % 2 else "bb", "host", "extra") for i in range(100)] + [(100, write("uvwxyz"), None, None, "extra")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, language STRING")
    kept = language_id.keep_known_languages(docs, language_id.train_text_model(docs))
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == list(range(100))


def test_dropped_ids(spark, make_docs):
    docs = make_docs(["a"] * 30).union(make_docs(["b"]).selectExpr("CAST(NULL AS BIGINT)", "text", "lang", "source", "n_chars", "hash", "id"))
    left = without(docs, spark.createDataFrame([(i,) for i in (3, 4, 4, 99, None)], "x BIGINT"), "doc_id")
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in left.collect()) == [(False, i) for i in range(30) if i not in (3, 4)] + [(True, None)]
