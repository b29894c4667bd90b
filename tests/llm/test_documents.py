"""Quality rules, languages, near-duplicates and benchmark leaks against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from favorank.llm import decontamination, language_id, near_duplicates, quality_classifier, quality_rules
from favorank.llm.near_duplicates import near_duplicate_groups

ODD_TEXTS = [None, "", " \n\t ", "one", "one two", "One TWO", "one two", "a b c d e", "A b c  d\te", "x" * 100_000, "é ü\n\né ü"]


def brute_groups(texts):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(len(s), g) for s, g in zip(sets, group)]


def test_near_duplicates_equal_brute_force(make_docs, words, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)  # the largest family spans several blocks
    monkeypatch.setattr(near_duplicates, "COMMON_DOCUMENTS", 2)
    rng = random.Random(5)
    texts = list(ODD_TEXTS)
    passage = rng.choices(words, k=60)
    for length in (8, 30, 90, 400):
        base = rng.choices(words, k=length)
        for copy in range(14):
            text = list(base)
            for _ in range(rng.randint(0, max(1, length // 25))):
                text[rng.randrange(length)] = rng.choice(words)
            texts.append(" ".join(text))
    texts += [" ".join(passage + rng.choices(words, k=rng.randint(5, 60))) for _ in range(40)]
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(make_docs(texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == brute_groups(texts)


def test_comparisons_grow_in_proportion_to_a_family(spark):
    for n in (10_000, 40_000):
        family = spark.range(n).selectExpr("id AS node", "0L AS family", f"{n}L AS n_members")
        assert near_duplicates._block_tasks(family).count() < 1.1 * n
        # all but a hundred documents are found to be one group
        groups = spark.range(1, n - 100).selectExpr("id AS node", "0L AS component")
        rest = near_duplicates._outside_largest_group(family, groups)
        assert near_duplicates._rest_tasks(rest).count() < 1.3 * n
    one_group = spark.range(1, n).selectExpr("id AS node", "0L AS component")
    assert near_duplicates._outside_largest_group(family, one_group).isEmpty()


def test_near_duplicates_of_an_empty_table_and_rows_without_id(spark, make_docs):
    assert near_duplicate_groups(make_docs([])).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (3, "a b c"), (3, "a b c")], "doc_id BIGINT, text STRING")
    assert sorted((r.doc_id or -1, r.component_id) for r in near_duplicate_groups(docs).collect()) == [(-1, None), (3, 3), (3, 3)]


def test_texts_that_share_an_id_are_in_one_group(spark):
    rows = [(5, "a b c"), (5, "d e f"), (5, "g h i"), (3, "d e f"), (7, "g h i"), (5, None), (8, "j")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    got = [(r.doc_id, r.component_id) for r in near_duplicate_groups(docs).where("n_shingles > 0").collect()]
    assert sorted(got) == [(3, 3), (5, 3), (5, 3), (5, 3), (7, 3), (8, 8)]


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated, len(covered)


def test_rule_counts_equal_plain_python(make_docs, words):
    rng = random.Random(1)
    texts = ODD_TEXTS + ["a b c a b c a b", "l m\nl m\n \n \nl m", "#*$ %&|<> #"]
    texts += ["".join(rng.choices([*words[:6], " ", " ", "\n", "\r\n", "#"], k=200)) for _ in range(60)]
    rows = {r.doc_id: r for r in quality_rules.measured(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        expected = plain_counts(text)
        assert (rows[i].n_words, rows[i].word_chars, rows[i].n_symbols, rows[i].n_dup_lines, rows[i].n_repeat_words) == expected
        assert rows[i].base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])


def test_hosts_are_judged_by_shrunk_rates(spark):
    rows = [("bad", i % 10 > 0) for i in range(400)] + [("good", i % 20 == 0) for i in range(4000)] + [("tiny", True), (None, True), (None, False)]
    documents = spark.createDataFrame(rows, "host STRING, base_failed BOOLEAN")
    verdicts = quality_rules.host_verdicts(documents)
    assert {r.host: r.host_rejected for r in verdicts.collect()} == {"bad": True, "good": False, "tiny": False}
    kept = Counter((r.host, r.base_failed) for r in quality_rules.judged(documents, verdicts).where("kept").collect())
    assert kept == {("good", False): 3800, (None, False): 1}
    assert quality_rules.host_verdicts(documents.limit(0)).count() == 0


def test_hosts_without_failures_are_kept_when_most_documents_fail(spark):
    rows = [(f"clean{i}", False) for i in range(50) for _ in range(3)] + [(f"junk{i}", True) for i in range(300) for _ in range(3)] + [("farm", True)] * 100
    verdicts = {r.host: r for r in quality_rules.host_verdicts(spark.createDataFrame(rows, "host STRING, base_failed BOOLEAN")).collect()}
    assert {host for host, r in verdicts.items() if r.host_rejected} == {"farm"}
    # the same in plain Python: the prior's mean is capped, then two deviations are taken off
    farm = verdicts["farm"].failure_rate
    strength = 100 * (1 - farm) / (farm - 0.5)
    for r in verdicts.values():
        rate = (r.n_failed + 0.5 * strength) / (r.n_documents + strength)
        least = rate - 2 * (rate * (1 - rate) / (r.n_documents + strength + 1)) ** 0.5
        assert abs(rate - r.failure_rate) < 1e-9 and abs(least - r.least_failure_rate) < 1e-9 and r.host_rejected == (least > 0.5)


def test_good_documents_keep_their_columns(make_docs, words):
    docs = make_docs([" ".join(words[:80]), "too short", None])
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [0]


def with_edits(words, n, rng):
    words = list(words)
    for _ in range(n):
        at = rng.randrange(len(words))
        words[at:at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
    return words


@pytest.mark.parametrize("share, recall", [(0, 1.0), (0.1, 0.98), (0.2, 0.9)])
def test_leaks_are_found_with_edits(words, share, recall):
    rng = random.Random(2)
    items = [rng.choices(words, k=rng.randint(10, 60)) for _ in range(150)]
    search = decontamination._items([type("Item", (), {"item": i, "text": " ".join(w)}) for i, w in enumerate(items)])
    texts = [" ".join([*rng.choices(words, k=200), *with_edits(w, int(share * len(w)), rng), *rng.choices(words, k=50)]) for w in items]
    texts += [" ".join(rng.choices(words, k=300)) for _ in range(50)]
    rows, found, _ = decontamination.find_items(pa.array(texts), search)
    pairs = set(zip(rows.tolist(), found.tolist()))
    assert pairs <= {(i, i) for i in range(len(items))}
    assert len(pairs) >= recall * len(items)


def test_edit_distance_to_the_closest_run():
    text = np.array([9, 1, 2, 3, 4, 5, 9, 9], np.uint64)
    patterns = np.array([[1, 2, 3, 4], [1, 2, 4, 5], [1, 7, 3, 4], [6, 6, 6, 6]], np.uint64)
    distances = decontamination.edit_distances(patterns, text, np.zeros(4, int), np.full(4, 8))
    assert distances.tolist() == [0, 1, 1, 4]


def test_leaks_with_odd_rows(spark, make_docs, words):
    item = " ".join(words[:12])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "two words")], "item_id BIGINT, text STRING")
    docs = make_docs([*ODD_TEXTS, f"Before, {item.upper()}! after two words", item])
    found = decontamination.contaminated_documents(docs, items).collect()
    assert sorted(tuple(r) for r in found) == [(len(ODD_TEXTS), 1, 12, 0), (len(ODD_TEXTS), 4, 2, 0), (len(ODD_TEXTS) + 1, 1, 12, 0)]
    assert decontamination.contaminated_documents(docs, items.limit(0)).count() == 0


def test_language_evidence_is_fused(spark):
    # Made-up languages over separate letters.
    rng = random.Random(4)
    write = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    labelled = spark.createDataFrame([(write(s), lang) for lang, s in (("aa", "abcde"), ("bb", "fghij")) for _ in range(50)] + [(None, "aa"), ("x", None)], "text STRING, lang STRING")
    languages, model = language_id.train_text_model(labelled)
    assert languages == ["aa", "bb", "und"]
    page = '<html lang="{}"><style>fghij</style><p>{}</p></html>'
    pages = [(i, "http://www.site.aa/x", page.format("aa", write("abcde"))) for i in range(20)]
    pages += [(i, "http://other.example/", page.format("bb", write("fghij"))) for i in range(20, 40)]
    pages += [(40, "http://www.site.aa/", ""), (41, None, page.format("aa", write("fghij"))), (42, None, None), (43, "http://other.example", page.format("xx", write("uvwxyz")))]
    pages = spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")
    rows = {r.page_id: r.language for r in language_id.identify_languages(language_id.page_evidence(pages, model), languages).collect()}
    assert all(rows[i] == "aa" for i in range(20)) and all(rows[i] == "bb" for i in range(20, 40))
    assert rows[40] == "aa"  # from its host
    assert rows[41] == "bb"  # the text outweighs a wrong declaration
    assert rows[43] == "und" and len(rows) == 44


def test_short_items_and_scripts_without_spaces():
    # Made-up questions; the second text has one character of the first item changed.
    items = ["水在多少度时会沸腾呢", "น้ำเดือดที่กี่องศา", "东京", "Paris", "two words", "two words", "..."]
    search = decontamination._items([type("Item", (), {"item": i, "text": t}) for i, t in enumerate(items)])
    texts = ["问题：水在多少度时会沸腾呢？答案", "问题水在多少度时就沸腾呢答案", "ถามน้ำเดือดที่กี่องศาครับ", "我住在东京。", "in PARIS, two", "words two words", None, "Parisian 东 京都"]
    found = set(zip(*(x.tolist() for x in decontamination.find_items(pa.array(texts), search))))
    assert found == {(0, 0, 0), (1, 0, 1), (2, 1, 0), (3, 2, 0), (4, 3, 0), (5, 4, 0), (5, 5, 0), (7, 2, 0)}
    only_short = decontamination._items([type("Item", (), {"item": 1, "text": "Paris"})])
    assert [x.tolist() for x in decontamination.find_items(pa.array(["no", "a Paris b"]), only_short)] == [[1], [0], [0]]


def test_rare_languages_are_in_the_text_model(spark):
    # Made-up texts: one language has thousands, one a single text and one many copies of a text.
    rows = [(f"common text {i}", "aa") for i in range(5000)] + [("ein text", "bb")] + [("copied", "cc")] * 2000
    labelled = spark.createDataFrame(rows, "text STRING, lang STRING")
    languages, model = language_id.train_text_model(labelled, training_texts=20)
    assert languages == ["aa", "bb", "cc", "und"] and len(model) == 4
    dirty = labelled.union(spark.range(500).selectExpr("'text' AS text", "'label ' || id AS lang"))
    assert language_id.train_text_model(dirty, max_languages=1)[0] == ["aa", "und"]
    assert language_id.train_text_model(labelled.limit(0))[0] == ["und"]


def test_grades_on_held_out_texts(spark, words):
    rng = random.Random(6)
    marks = [["awful"], ["plain"], ["fine"]]
    rows = [(g, " ".join(rng.choices(words, k=80) + marks[g])) for g in (rng.randrange(3) for _ in range(1500))]
    rated = spark.createDataFrame([*rows[:1200], (None, "x"), (0, None)], "grade INT, text STRING")
    model = quality_classifier.train(rated, 3)
    graded = quality_classifier.with_grades(spark.createDataFrame([*rows[1200:], (0, None)], "grade INT, text STRING"), model).collect()
    right = [round(r.expected_grade) == r.grade for r in graded[:-1]]
    assert np.mean(right) > 0.9
    assert all(r.at_least[0] >= r.at_least[1] for r in graded)
    empty = quality_classifier.train(rated.limit(0), 3)
    assert empty.at_least(np.zeros(1)).round(6).tolist() == [[0.666667, 0.333333]]
