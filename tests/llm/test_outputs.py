"""Token ids, record files, shards, archives and preferences: exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import defaultdict

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from favorank.llm import byte_bpe, sharding, token_records, warc
from favorank.llm.preferences import preference_messages

TEXTS = [None, "", " ", "a", "a  b", " a\n b ", "it's we'll 'tis", "aaaaaaa" * 3000, "ab" * 999, "1234 5", "\x1c a\x85 b\xa0c", "🙂🙂 🙂", "déjà vu.\r\n\r\n"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return TEXTS + ["".join(rng.choices(" \n\t'abcTsréñ12.,;\xa0🙂", k=rng.randint(1, 60))) for _ in range(500)]


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_tokens_equal_the_reference_library(make_docs, texts):
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encoded(make_docs(texts), ranks)
    rows = encoded.withColumn("decoded", byte_bpe.decoder_column(ranks)("ids")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_records_round_trip(spark, make_docs, texts, workdir):
    path = tokenizer_file("word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        encode = token_records.word_encoder(file.read())
    library = Tokenizer.from_file(path)
    # capitals, accents and special tokens in places made up for this test
    texts = [*texts, "A<|endoftext|>b, <|EndOfText|> x.", "H\u0331a H\u0331. I'm. ISN'T", "A.'s a,'s a<\u0338 É. ÀB.", "<|startoftext|>", "a|b||c"]
    token_records.write_token_records(make_docs(texts).repartition(5), workdir + "/set", encode, 49_408, end_id=1)
    index = token_records.token_positions(spark, workdir + "/set").orderBy("start").collect()
    assert [r.key for r in index] == list(range(len(texts)))
    start = 0
    for row in index:
        expected = library.encode(texts[row.key] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(expected))
        with open(f"{workdir}/set/records/{row.file}", "rb") as file:
            file.seek(row.offset)
            record = file.read(row.length)
        key, *_, ids = token_records.decode_record(record)
        assert key == row.key and ids.tolist() == expected
        start += len(expected)
    with pytest.raises(ValueError):
        token_records.decode_record(record[:-5] + b"\7" + record[-4:])


def test_shards_fit_and_hold_every_row(spark, make_docs, words, workdir):
    docs = make_docs([None, "x" * 50_000, *[" ".join(words[i:i + 50]) for i in range(2000)]])
    sharding.write_shards(docs, workdir + "/shards", shard_bytes=20_000)
    rows = spark.read.parquet(workdir + "/shards")
    sizes = rows.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n")).collect()
    assert rows.count() == docs.count()
    assert all(r["size"] <= 20_000 or r["n"] == 1 for r in sizes if r["size"])
    names = [r.shard[1:] for r in sizes]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.with_shards(docs, sharding.shard_directory(docs)).select("shard").distinct().count() == 1


def test_rows_of_one_id_are_split_when_they_do_not_fit(spark, words, workdir):
    rng = random.Random(3)
    rows = [(i if i % 3 else None, " ".join(rng.choices(words, k=50)), {"a": i}) for i in range(1500)]
    rows += [(7, " ".join(rng.choices(words, k=50)), None) for _ in range(500)] + [(8, "y" * 30_000, None)]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING, extra MAP<STRING, BIGINT>")
    directory = sharding.write_shards(docs, workdir + "/shards", shard_bytes=20_000)
    written = spark.read.parquet(workdir + "/shards")
    assert sorted((r.doc_id or -1, r.text) for r in written.collect()) == sorted((i or -1, text) for i, text, _ in rows)
    sizes = written.groupBy("shard").agg(F.sum(F.octet_length("text")).alias("size"), F.count("*").alias("n")).collect()
    assert all(r["size"] <= 20_000 or r["n"] == 1 for r in sizes)
    assert sorted(r["size"] for r in sizes) == sorted(r["bytes"] for r in directory.collect())
    assert sharding.shard_directory(docs.limit(0)).isEmpty()


def test_archives_round_trip(spark, workdir):
    html = [None, "", "a\r\n\r\nb\r\n", "é" * 50, "é" * 50, "x" * 95, "WARC/1.1\r\n" * 30, "é" * 50]
    pages = spark.createDataFrame([(i, f"http://example.org/a b{i}", h) for i, h in enumerate(html)] + [(99, None, "last")], "page_id BIGINT, url STRING, html STRING")
    warc.write_archives(pages.repartition(3), workdir + "/w", "2024-01-31T12:00:00Z", chunk_bytes=10)
    chunks = warc.read_archives(spark, workdir + "/w").collect()
    payload, last = defaultdict(bytes), {}
    for row in sorted(chunks, key=lambda r: (r.page_id, r.chunk_number)):
        assert row.data is None or len(row.data) <= 10
        payload[row.page_id] += row.data or b""
        if row.is_last:
            last[row.page_id] = row
    for i, h in [*enumerate(html), (99, "last")]:
        content = (h or "").encode()
        newest = max(j for j, other in [*enumerate(html), (99, "last")] if (other or "") == (h or ""))
        row = last[i]
        assert row.payload_bytes == len(content)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(content).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if newest == i else ("revisit", newest))
        assert payload[i] == (content if newest == i else b"")


def test_preferences_share_the_longest_common_beginning(spark):
    # Conversations made up for this test.
    schema = "conv_id BIGINT, turn BIGINT, role STRING, text STRING, pair STRING"
    chosen = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "more"), (1, 3, "assistant", "yes"), (1, 3, "assistant", "yes"),
              (2, 0, "user", "same"), (3, 0, "user", None), (None, 0, "user", "lost")]
    rejected = [(1, 0, "user", "hi"), (1, 1, "assistant", "go away"), (1, 2, "user", "more"), (2, 0, "user", "same")]
    frame = lambda rows: spark.createDataFrame([(*r, "extra") for r in rows], schema)
    rows = preference_messages(frame(chosen), frame(rejected)).collect()
    got = sorted((r.conv_id, r.part, r.turn, r.content, r.trained) for r in rows)
    line = lambda role, text: f"<|{role}|>\n{text}<|end|>\n"
    assert got == [
        (1, "chosen", 1, line("assistant", "hello"), True), (1, "chosen", 2, line("user", "more"), False), (1, "chosen", 3, line("assistant", "yes"), True),
        (1, "prompt", 0, line("user", "hi"), False),
        (1, "rejected", 1, line("assistant", "go away"), True), (1, "rejected", 2, line("user", "more"), False),
        (2, "prompt", 0, line("user", "same"), False), (3, "chosen", 0, line("user", ""), False)]


def test_preferences_equal_plain_python(spark):
    # Conversations made up for this test: few words, so that beginnings are often shared.
    rng = random.Random(13)
    roles = ("user", "assistant")
    talk = lambda: [(t, roles[t % 2], rng.choice("ab")) for t in range(rng.randint(0, 6))]
    pairs = {i: (talk(), talk()) for i in range(300)}
    side = lambda k: spark.createDataFrame([(i, *m) for i, p in pairs.items() for m in p[k]], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    expected = []
    for i, (chosen, rejected) in pairs.items():
        n = len(os.path.commonprefix([chosen, rejected]))
        for part, messages in (("prompt", chosen[:n]), ("chosen", chosen[n:]), ("rejected", rejected[n:])):
            expected += [(i, part, t, role, f"{role}: {text}", part != "prompt" and role == "assistant") for t, role, text in messages]
    rows = preference_messages(side(0), side(1), template="{role}: {text}")
    assert sorted(tuple(r) for r in rows.collect()) == sorted(expected)
    assert preference_messages(side(0).limit(0), side(1).limit(0)).count() == 0
