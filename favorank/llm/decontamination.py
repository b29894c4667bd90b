"""Documents that contain benchmark items, also with some words changed.

An item counts as contained when a run of a document's words is within an edit
distance (words inserted, left out or replaced) of a fifth of the item's words.

Each document goes through these steps in the task that reads it:

1. A stretch of text within that distance of an item of n words still has
   n - 2 - 3 d of its three-word sequences, so only windows with as many
   sequences of any item are looked at.  This loses nothing.
2. The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) walks over a
   window of the items' size: at each step it notes the current word and moves
   on or stays by a random bit of the word.  Walks over texts that differ by a
   few edits soon run in step again, so edits become few differing places.
3. Bit-sampling LSH: a few places of the walk make a key; ``WALKS`` walks with
   keys of their own make it near certain that an item and its altered copy
   agree in one of them.
4. The item is aligned with the text around the window, and the exact edit
   distance decides.

Items too short for a three-word sequence are looked up whole.

The items travel to the tasks in blocks of at most ``ITEMS_PER_PASS``; more
items make more passes over the documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.llm.words import NOT_ALPHANUMERIC, blocks, mix, windows, word_hashes

MAX_EDIT_SHARE = 0.2
#: Shorter items must be found word for word.
MIN_EDITED_WORDS = 8
WALKS = 16
PLACES = 3
ITEMS_PER_PASS = 50_000

#: Words in the sequences that windows are screened by; items of fewer words are looked up whole.
_SEQUENCE = 3
_FILTER_SIZE = 1 << 20
#: Window sizes grow by this factor, so an item fits one of them closely.
_SIZE_STEP = 1.2
_RANDOM = np.random.default_rng(7)
_WALK_BITS = _RANDOM.integers(1, 2**63, (WALKS, 4096), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_WEIGHTS = _RANDOM.integers(1, 2**63, (WALKS, PLACES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE_SHARES = _RANDOM.random((WALKS, PLACES))


def max_edits(n_words: int) -> int:
    return math.floor(MAX_EDIT_SHARE * n_words) if n_words >= MIN_EDITED_WORDS else 0


def _least_sequences(n_words: int) -> int:
    return max(1, n_words - _SEQUENCE + 1 - _SEQUENCE * max_edits(n_words))


@dataclass
class Items:
    """Benchmark items as word hashes, ready to be searched for."""

    numbers: list
    words: list[np.ndarray]

    def __post_init__(self) -> None:
        self.sequences = np.unique(np.concatenate([windows(w, _SEQUENCE) for w in self.words]))
        self.filter = np.zeros(_FILTER_SIZE, bool)
        self.filter[self.sequences & np.uint64(_FILTER_SIZE - 1)] = True
        sizes = np.array([len(w) for w in self.words])
        self.longest = int(sizes.max())
        #: Per size below that of a sequence: the sorted hashes of whole items, and their items.
        self.short = []
        for size in range(1, _SEQUENCE):
            own = np.flatnonzero(sizes == size)
            if len(own):
                keys = np.concatenate([windows(self.words[i], size) for i in own])
                order = np.argsort(keys)
                self.short.append((size, keys[order], own[order]))
        step = np.floor(np.log(sizes / _SEQUENCE) / math.log(_SIZE_STEP)).astype(int)
        #: Per window size: its words, the fewest sequences of an item in it, its LSH keys and their items.
        self.sizes = []
        for s in np.unique(step[sizes >= _SEQUENCE]).tolist():
            own = np.flatnonzero((step == s) & (sizes >= _SEQUENCE))
            size = int(sizes[own].max())
            pool = np.concatenate([self.words[i] for i in own])
            ends = np.cumsum(sizes[own])
            keys = walk_keys(pool, ends - sizes[own], ends, size)
            order = np.argsort(keys, axis=None)
            self.sizes.append((size, min(_least_sequences(int(n)) for n in sizes[own]), keys.ravel()[order],
                               np.tile(own, WALKS)[order]))

    def in_any(self, sequences: np.ndarray) -> np.ndarray:
        """Positions of the three-word sequences that some item has."""
        maybe = np.flatnonzero(self.filter[(sequences & np.uint64(_FILTER_SIZE - 1)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.sequences, sequences[maybe]), len(self.sequences) - 1)
        return maybe[self.sequences[at] == sequences[maybe]]


def walk_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """The LSH keys, one row for each walk, of the word runs from ``starts`` to ``ends``."""
    padded = np.append(words, np.uint64(0))
    keys = np.empty((WALKS, len(starts)), np.uint64)
    for walk in range(WALKS):
        # a walk takes about two steps for each word; its places lie within the first 1.6 for each
        places = np.sort((_PLACE_SHARES[walk] * 1.6 * size).astype(int))
        at = starts.copy()
        key = np.full(len(starts), walk + 1, np.uint64)
        step = 0
        for place, weight in zip(places.tolist(), _PLACE_WEIGHTS[walk]):
            while step < place:
                current = padded[np.minimum(at, len(words))]
                at += (current * _WALK_BITS[walk, step % 4096] >> np.uint64(63)).astype(np.int64)
                step += 1
            key += np.where(at < ends, padded[np.minimum(at, len(words))], np.uint64(0)) * weight
        keys[walk] = mix(key)
    return keys


def contaminated_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """One row for each document and item that it contains: both ids, ``n_words`` of the item and ``distance``.

    Words are runs of letters and digits (and of any characters beyond ASCII),
    A-Z lower-cased; in scripts without spaces each character is a word.
    ``distance`` is the smallest in the document.  Null and empty texts contain
    nothing, and items without words are contained in nothing.  Items that repeat, and rows that repeat a document
    id, each give their own rows.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    wanted = items.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text")).where("text IS NOT NULL")
    n_passes = max(1, math.ceil(wanted.count() / ITEMS_PER_PASS))
    schema = f"{id_column} {texts.schema['id'].dataType.simpleString()}, {item_column} {wanted.schema['item'].dataType.simpleString()}, n_words int, distance int"
    found = None
    for number in range(n_passes):
        rows = wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_passes)) == number).collect()
        search = _search(_items(rows), schema)
        part = texts.mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def _items(rows: list) -> Items | None:
    numbers, words = [], []
    for block in blocks(pa.array([row.text for row in rows], pa.string())):
        hashes, firsts = word_hashes(block, NOT_ALPHANUMERIC, lower=True, split_unspaced=True)
        for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
            if b > a:
                numbers.append(rows[block.first_row + i].item)
                words.append(hashes[a:b])
    return Items(numbers, words) if words else None


def _search(items: Items | None, schema: str):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if items is None:
                continue
            rows, found, distances = find_items(batch["text"], items)
            kind = pa.array(items.numbers)
            names = [field.split()[0] for field in schema.split(", ")]
            yield pa.RecordBatch.from_arrays([
                batch["id"].take(pa.array(rows, pa.int64())), kind.take(pa.array(found, pa.int64())),
                pa.array([len(items.words[i]) for i in found.tolist()], pa.int32()), pa.array(distances, pa.int32())], names)

    return search


def find_items(texts: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text numbers, item numbers and edit distances of all contained items."""
    pool, rows, short = [], [], [np.zeros((0, 2), int)]
    least = min((least for _, least, _, _ in items.sizes), default=1)
    for block in blocks(texts):
        words, firsts = word_hashes(block, NOT_ALPHANUMERIC, lower=True, split_unspaced=True)
        short.append(_short_items(words, firsts, items) + (block.first_row, 0))
        hits = items.in_any(windows(words, _SEQUENCE))
        near = hits[:max(0, len(hits) - least + 1)]
        near = near[hits[least - 1:] - near < items.longest]
        for text in np.unique(np.searchsorted(firsts, near, "right") - 1).tolist():
            pool.append(words[firsts[text]:firsts[text + 1]])
            rows.append(block.first_row + text)
    short_rows, short_found = np.concatenate(short).T
    if not pool:
        return short_rows, short_found, np.zeros(len(short_rows), int)
    words = np.concatenate(pool)
    lengths = np.array([len(w) for w in pool])
    ends = np.cumsum(lengths)
    text, item, distance = _candidates_aligned(words, ends - lengths, ends, items)
    return (np.concatenate([np.array(rows)[text], short_rows]), np.concatenate([item, short_found]),
            np.concatenate([distance, np.zeros(len(short_rows), int)]))


def _short_items(words: np.ndarray, firsts: np.ndarray, items: Items) -> np.ndarray:
    """Pairs of a text and an item of fewer words than a sequence that it contains."""
    pairs = [np.zeros((0, 2), int)]
    for size, keys, owners in items.short:
        found = windows(words, size)
        low = np.searchsorted(keys, found, "left")
        at = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == found)
        text = np.searchsorted(firsts, at, "right") - 1
        inside = at + size <= firsts[text + 1]
        text_key = np.unique(np.stack([text[inside], low[at[inside]]], 1), axis=0)
        for text, first in text_key.tolist():
            same = owners[first:np.searchsorted(keys, keys[first], "right")]
            pairs.append(np.stack([np.full(len(same), text), same], 1))
    return np.concatenate(pairs)


def _candidates_aligned(words: np.ndarray, begins: np.ndarray, ends: np.ndarray, items: Items) -> tuple[np.ndarray, ...]:
    marked = np.zeros(len(words) + 1, np.int32)
    marked[items.in_any(windows(words, _SEQUENCE)) + 1] = 1
    before = np.cumsum(marked)
    text_of = np.repeat(np.arange(len(ends)), ends - begins)
    pairs = []
    for size, least, keys, owners in items.sizes:
        starts = np.arange(len(words))
        stops = np.minimum(starts + size, ends[text_of])
        starts = np.flatnonzero(before[np.maximum(stops - _SEQUENCE + 1, starts)] - before[starts] >= least)
        if not len(starts):
            continue
        own = walk_keys(words, starts, stops[starts], size)
        low, high = np.searchsorted(keys, own.ravel(), "left"), np.searchsorted(keys, own.ravel(), "right")
        counts = high - low
        window = np.repeat(np.tile(starts, WALKS), counts)
        first = np.cumsum(counts) - counts
        item = owners[np.arange(counts.sum()) + np.repeat(low - first, counts)]
        # windows close to each other share one alignment, with the text around them
        pairs.append(np.unique(np.stack([text_of[window], item, window // size, np.full(len(window), size)], 1), axis=0))
    if not pairs:
        return (np.zeros(0, int),) * 3
    text, item, cell, size = np.concatenate(pairs).T
    low, high = np.maximum(begins[text], (cell - 1) * size), np.minimum(ends[text], (cell + 3) * size)
    distance = np.full(len(text), np.iinfo(np.int32).max)
    n_words = np.array([len(w) for w in items.words])[item]
    for n in np.unique(n_words).tolist():
        for own in np.array_split(np.flatnonzero(n_words == n), 1 + np.count_nonzero(n_words == n) * n // 100_000):
            if len(own):
                distance[own] = edit_distances(np.stack([items.words[i] for i in item[own]]), words, low[own], high[own])
    close = distance <= np.array([max_edits(len(w)) for w in items.words])[item]
    best = {}
    for key, value in zip(zip(text[close].tolist(), item[close].tolist()), distance[close].tolist()):
        best[key] = min(value, best.get(key, value))
    found = np.array([(*key, value) for key, value in best.items()], int).reshape(-1, 3)
    return found[:, 0], found[:, 1], found[:, 2]


def edit_distances(patterns: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each pattern (a row), its edit distance to the closest run of words between ``low`` and ``high``."""
    width = int((high - low).max())
    places = low[:, None] + np.arange(width)
    inside = places < high[:, None]
    text = words[np.minimum(places, len(words) - 1)]
    along = np.arange(width + 1)
    row = np.zeros((len(patterns), width + 1), np.int64)
    for i in range(patterns.shape[1]):
        differs = (text != patterns[:, i:i + 1]) | ~inside
        best = np.empty_like(row)
        best[:, 0] = i + 1
        best[:, 1:] = np.minimum(row[:, 1:] + 1, row[:, :-1] + differs)
        row = np.minimum.accumulate(best - along, axis=1) + along
    return row.min(axis=1)
