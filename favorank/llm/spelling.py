"""Groups of spelling variants: words one error apart, found with FM-indexes of the vocabulary.

Two words are near if one inserted, deleted or replaced character turns one
into the other.  Cut the shorter one in half: one half is free of the error, so
the other word begins with the first half or ends with the second.

1. The vocabulary is dealt out by exact halves, so near words meet in a task, and
   the work grows with the number of words.  A half that very many words share is
   cut into blocks of words, each searched for all of them.
2. A task makes an index of its words end to end, with delimiters: the ranks of
   all their suffixes.  A search matches the half from the delimiter inwards, which
   narrows a range of ranks step by step, and then goes on across the other half
   with one error allowed.  For the first halves the task holds words and index
   backwards, so both directions are the same search.
3. All searches of a task advance together by array operations.  Ranges are
   branches of a tree, so those of searches at the same place are either the same
   or apart, and the next characters of each are looked up once.

A word's form is its most frequent near word, if it is far more frequent than the
word itself; forms lead to a root.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.llm.storage import numbers, saved

#: Words have at least this many characters and occurrences.
MIN_CHARACTERS = 6
MIN_OCCURRENCES = 5
#: A word's form is at least this many times as frequent.
FORM_RATIO = 5
#: Characters of a word: the ASCII letters and U+00C0 to U+00FF.
LETTERS = "a-zÀ-ÿ"
#: Words in the index of a task, on average, and at most so many with one half in common.
INDEX_WORDS = 30_000
#: Different words that a task counts before it passes the counts on.
COUNTED_WORDS = 200_000


def word_counts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", typo_rate: int | None = None) -> DataFrame:
    """(word, n): the maximal runs of ``LETTERS`` in whole texts, A-Z lower-cased, of ``MIN_CHARACTERS`` or more.

    With ``typo_rate`` about one in so many words of a document loses a character:
    those for which the CRC-32 of ``<id>:<word>`` is divisible by it lose the one at
    that number modulo their length.  This shows how well variants are grouped when
    the right answer is known.  A null text has no words, a null id is empty.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{MIN_CHARACTERS},}}")
        counts: Counter[str] = Counter()
        for batch in batches:
            for name, text in zip(batch["id"].to_pylist(), batch["text"]):
                # lower() of bytes changes ASCII letters only
                found = Counter(runs.findall(text.as_buffer().to_pybytes().lower().decode())) if text.is_valid else Counter()
                counts.update(found if typo_rate is None else _with_typos(found, name or "", typo_rate))
                if len(counts) > COUNTED_WORDS:
                    yield _batch(counts)
                    counts.clear()
        yield _batch(counts)

    texts = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    counted = texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.length("word") >= MIN_CHARACTERS)


def _batch(counts: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])


def _with_typos(words: Counter[str], name: str, rate: int) -> Counter[str]:
    start = zlib.crc32(f"{name}:".encode())
    changed: Counter[str] = Counter()
    for word, n in words.items():
        number = zlib.crc32(word.encode(), start)
        if number % rate == 0:
            at = number % len(word)
            word = word[:at] + word[at + 1:]
        changed[word] += n
    return changed


def spelling_groups(counts: DataFrame, min_occurrences: int = MIN_OCCURRENCES) -> DataFrame:
    """One row per word of at least ``min_occurrences`` in ``counts`` (distinct ``word``, ``n``).

    ``n_near``: how many of the words are near it.  ``form``, ``form_n``: its near
    word of the largest n, the smallest in code-point order if several have it,
    provided that it has ``FORM_RATIO`` times the word's n; else null.  ``root``:
    the last word that forms lead to, or the word itself.  Words of fewer than two
    characters are left out.  Other columns are not read.
    """
    words = saved(counts.where((F.col("n") >= min_occurrences) & (F.length("word") >= 2)).select("word", "n"), "vocabulary")
    pairs = near_words(words)
    both = F.explode(F.array(
        F.struct("word", "n", F.col("near").alias("other"), F.col("near_n").alias("other_n")),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))))
    best = F.min(F.struct((-F.col("other_n")).alias("less_n"), "other"))
    near = pairs.select(both.alias("pair")).select("pair.*").groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less_n") >= FORM_RATIO * F.col("n")
    near = saved(near.select(
        "word", "n_near", F.when(is_form, F.col("best.other")).alias("form"), F.when(is_form, -F.col("best.less_n")).alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from each word's form: every round doubles the steps that a word has taken.

    Frequencies grow along the way, so there are no circles and few rounds.
    """
    roots = saved(forms, "forms")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")
        roots = roots.drop("moved")


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of near words once: ``word``, ``n``, ``near``, ``near_n``."""
    length = F.length("word")
    # a word of one character more is the longer one of a pair as well
    shorter = F.explode(F.array(length, length - 1)).alias("length")
    halves = words.select("word", "n", shorter).where("length >= 2").withColumn("first", F.floor(F.col("length") / 2).cast("int"))
    keyed = halves.select(
        "word", "n", "length", F.explode(F.array(
            F.struct(F.lit(True).alias("backwards"), F.substr("word", F.lit(1), F.col("first")).alias("half")),
            F.struct(F.lit(False).alias("backwards"), F.expr("right(word, length - first)").alias("half")))).alias("key"),
    ).select("word", "n", "length", "key.*")
    keys = ["backwards", "length", "half"]
    frequent = keyed.groupBy(*keys).count().where(F.col("count") > INDEX_WORDS)
    n_blocks = F.coalesce(F.ceil(F.col("count") / INDEX_WORDS), F.lit(1)).cast("int")
    rows = (
        keyed.join(frequent, keys, "left").withColumn("n_blocks", n_blocks)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .withColumn("indexed", F.col("block") == F.pmod(F.xxhash64("word"), F.col("n_blocks")))
        .withColumn("searched", F.length("word") == F.col("length")).where("indexed OR searched")
    )
    n_tasks = 1 + 2 * words.count() // INDEX_WORDS  # for each direction, with two rows a word
    task = F.pmod(F.xxhash64("length", "half", "block"), F.lit(n_tasks))
    found = (
        rows.select("backwards", task.alias("task"), F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")).alias("text"),
                    "n", F.length("half").alias("exact"), "indexed", "searched", "block", "n_blocks")
        .groupBy("backwards", "task").applyInArrow(
            _search, "backwards boolean, block int, n_blocks int, word string, n bigint, near string, near_n bigint")
    )
    # an error between the halves leaves both as they are: one direction is enough
    second = F.expr("substr(word, 1 + floor(length(word) / 2))")
    return (
        found.select("backwards", "block", "n_blocks", "n", "near_n", *[F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)).alias(c) for c in ("word", "near")])
        .where(~F.col("backwards") | ~F.endswith("near", second))
        # a search of one block may meet words of other blocks that are here for another half
        .where(F.pmod(F.xxhash64("near"), F.col("n_blocks")) == F.col("block"))
        # words of equal length find each other
        .where((F.length("near") > F.length("word")) | (F.col("near") > F.col("word")))
        .select("word", "n", "near", "near_n")
    )


def _search(table: pa.Table) -> pa.Table:
    """Near words of the searched rows among the indexed ones that share their last ``exact`` characters."""
    texts = table["text"].combine_chunks().dictionary_encode()
    codes, strings = numbers(texts.indices), texts.dictionary
    n = np.zeros(len(strings), np.int64)
    n[codes] = numbers(table["n"])
    letters, starts = _letters(strings)
    index = SuffixRanks(letters, starts, np.unique(codes[numbers(table["indexed"])]))
    searches = np.flatnonzero(numbers(table["searched"]))
    exact, own = numbers(table["exact"])[searches], codes[searches]
    lengths = np.diff(starts)[own] - 1
    rows, near = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for length in np.unique(lengths).tolist():
        some = np.flatnonzero(lengths == length)
        row, found = index.one_error(letters[starts[own[some]][:, None] + np.arange(length)], int(exact[some[0]]))
        rows.append(searches[some[row]])
        near.append(found)
    rows, near = np.concatenate(rows), np.concatenate(near)
    return pa.table({
        **{name: table[name].take(pa.array(rows)) for name in ("backwards", "block", "n_blocks")},
        "word": strings.take(pa.array(codes[rows])), "n": n[codes[rows]], "near": strings.take(pa.array(near)), "near_n": n[near]})


def _letters(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All strings end to end as small numbers with a 0 after each, and where each begins (one entry more)."""
    characters = np.frombuffer("".join(s + "\0" for s in strings.to_pylist()).encode("utf-32-le"), np.uint32)
    _, letters = np.unique(characters, return_inverse=True)
    return letters, np.concatenate([[0], np.flatnonzero(letters == 0) + 1])


class SuffixRanks:
    """An FM-index of delimited words: a range of suffix ranks stands for all words with some characters in a row.

    ``letters`` holds the words with a 0 after each, ``starts`` where each begins,
    ``chosen`` the numbers of the words to index.
    """

    def __init__(self, letters: np.ndarray, starts: np.ndarray, chosen: np.ndarray) -> None:
        sizes = np.diff(starts)[chosen]
        self.words = np.repeat(chosen, sizes)
        begins = np.cumsum(sizes) - sizes
        text = letters[np.arange(sizes.sum()) + np.repeat(starts[chosen] - begins, sizes)]
        left = np.repeat(begins + sizes, sizes) - np.arange(len(text))  # characters up to the delimiter, itself included
        rank, known = text.astype(np.int64), 1
        while known < (sizes.max() if len(sizes) else 0):
            after = np.zeros_like(rank)
            inside = np.flatnonzero(left > known)
            after[inside] = rank[inside + known] + 1
            _, rank = np.unique(rank * (rank.max() + 2) + after, return_inverse=True)
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        self.n_words, self.n = len(chosen), len(text)
        #: The character before each suffix, in order of the suffixes; 0 before whole words.
        self.before = text[self.suffixes - 1] if len(text) else text
        self.places = np.argsort(self.before, kind="stable")
        self._keys = self.before[self.places].astype(np.int64) * (self.n + 1) + self.places

    def extended(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ranges after one more character on the left; those that no word has are empty."""
        key = letter.astype(np.int64) * (self.n + 1)
        return np.searchsorted(self._keys, key + low), np.searchsorted(self._keys, key + high)

    def _advance(self, state: tuple, letter: np.ndarray) -> tuple:
        search, low, high = state
        low, high = self.extended(letter, low, high)
        some = high > low
        return search[some], low[some], high[some]

    def _branches(self, state: tuple) -> tuple:
        """Each search with every character that may come next: (search, low, high), and the characters."""
        search, low, high = state
        nodes, first, node = np.unique(low, return_index=True, return_inverse=True)
        sizes = high[first] - nodes
        rows = np.arange(sizes.sum()) + np.repeat(nodes - (np.cumsum(sizes) - sizes), sizes)
        pairs = np.unique(np.repeat(np.arange(len(nodes)), sizes) * (self.n + 1) + self.before[rows])
        of_node, letter = np.divmod(pairs, self.n + 1)
        of_node, letter = of_node[letter > 0], letter[letter > 0]
        low, high = self.extended(letter, nodes[of_node], high[first][of_node])
        bounds = np.searchsorted(of_node, np.arange(len(nodes) + 1))
        count = np.diff(bounds)[node]
        branch = np.arange(count.sum()) + np.repeat(bounds[node] - (np.cumsum(count) - count), count)
        return (np.repeat(search, count), low[branch], high[branch]), letter[branch]

    def one_error(self, rows: np.ndarray, exact: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, word) where a replaced or inserted character turns the row into the word.

        ``rows`` holds words of one length.  The error lies before their last ``exact`` characters.
        """
        n_rows, length = rows.shape
        right = np.arange(n_rows), np.zeros(n_rows, np.int64), np.full(n_rows, self.n_words)
        for at in range(length - 1, length - exact - 1, -1):
            right = self._advance(right, rows[right[0], at])
        wrong = tuple(np.zeros(0, np.int64) for _ in range(3))
        for at in range(length - exact - 1, -1, -1):
            branches, letter = self._branches(right)
            # one more character, or another one in place of this
            wrong = self._advance(_both(wrong, branches), rows[np.concatenate([wrong[0], branches[0]]), at])
            other = letter != rows[branches[0], at]
            wrong = _both(wrong, tuple(x[other] for x in branches))
            right = self._advance(right, rows[right[0], at])
        wrong = _both(wrong, self._branches(right)[0])
        row, low, high = self._advance(wrong, np.zeros(len(wrong[0]), np.int64))
        found = np.unique(row * (len(self.words) + 1) + self.suffixes[self.places[low]])
        row, place = np.divmod(found, len(self.words) + 1)
        return row, self.words[place]


def _both(a: tuple, b: tuple) -> tuple:
    return tuple(np.concatenate(pair) for pair in zip(a, b))
