"""Aligned tokens and their counts against plain loops over the tokenizers' own output."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from favorank.llm import alignment


@pytest.fixture(scope="module")
def definitions():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def brute_alignment(texts, definitions):
    a = Tokenizer.from_str(definitions[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=definitions[1])
    sides = alignment.ByteLevelSide(definitions[0]), alignment.PieceSide(definitions[1])
    rows, counts = [], Counter()
    for text in texts:
        tokens = [a.encode(f" {text}", add_special_tokens=False).ids, b.encode(text)] if text else [[], []]
        if any(b"".join(side.tokens[i] for i in ids) != f" {text}".encode() for side, ids in zip(sides, tokens)):
            tokens = [[], []]
        ends = [np.cumsum([len(side.tokens[i]) for i in ids]).tolist() for side, ids in zip(sides, tokens)]
        groups, start = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, at) if start < e <= end] for ids, at in zip(tokens, ends)])
            start = end
        links = [(x, y) for ids_a, ids_b in groups for x in ids_a for y in ids_b]
        counts.update(set(links))
        rows.append((tokens, groups, links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for tokens, groups, links in rows:
        listed = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
        yield (len(tokens[0]), len(tokens[1]), len(groups), len(links), sum(counts[link] == best[link[0]] for link in links),
               sum(counts[link] for link in links), hashlib.sha256(listed.encode()).hexdigest() if listed else "")


def test_alignment_equals_brute_force(spark, make_docs, words, definitions):
    rng = random.Random(4)
    # texts made up for this test, with the strings of special tokens
    texts = [None, "", " ", "a", "  two  spaces ", "<|endoftext|> <s></s><unk>", "日本語🙂é", "a" * 5000, "\x00▁x", "ﬁ ½"]
    texts += [" ".join(rng.choices([*words[:50], "the", "The", "12", "\n", "naïve"], k=rng.randint(1, 80))) for _ in range(120)]
    texts += texts[-3:]
    got = alignment.aligned_documents(make_docs(texts).repartition(7), *definitions).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.doc_id)] == list(brute_alignment(texts, definitions))


def test_rows_without_texts(spark, make_docs, definitions):
    assert alignment.aligned_documents(make_docs([]), *definitions).count() == 0
    rows = alignment.aligned_documents(make_docs([None, ""]), *definitions).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0, 0, 0, 0, 0, 0, ""), (1, 0, 0, 0, 0, 0, 0, "")]


def test_merging_runs_in_small_blocks(monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_PAIRS", 5)
    rng = np.random.default_rng(1)
    total, runs = Counter(), []
    for size in (0, 1, 3, 40, 200, 200):
        pairs = np.unique(rng.integers(0, 300, size))
        counts = rng.integers(1, 10**12, len(pairs))
        total.update(dict(zip(pairs.tolist(), counts.tolist())))
        runs.append(alignment.pack_pairs([(pairs, counts)]))
    merged = [row for pairs, counts in alignment.merged_pairs(runs) for row in zip(pairs.tolist(), counts.tolist())]
    assert merged == sorted(total.items())
