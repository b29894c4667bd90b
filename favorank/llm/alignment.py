"""How the tokens of two tokenizers line up over a corpus.

Both tokenizers cut the same bytes.  Where a token of one and a token of the other
end at the same byte, the text falls into groups, and every token of the first in
a group is linked with every token of the second.  Counting in how many documents
a pair of ids is linked tells which ids of the second stand for an id of the first.

There are about as many links as tokens, so they are counted outside of memory:

1. One pass tokenizes the texts.  Its pair-document records are cut by a radix of
   the first id and written as sorted runs: the pairs with their numbers of
   documents, and apart from them the documents, both compressed by zstd.
2. The pairs of the runs are merged, so many runs at a time, until there is one for
   each radix.  A pair comes once from each run, however many documents hold it,
   so no id is too frequent for a task.
3. The merged counts go back to the runs of their radix.  As they lie in order of the
   first id, its highest count is at hand, and each run's documents get their sums.

Runs are rows of tables in shared storage, so a lost executor costs the tasks it
had and no more.
"""

from __future__ import annotations

import heapq
import itertools
import json
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from favorank.llm.byte_bpe import SPLIT_PATTERN
from favorank.llm.storage import numbers, saved

#: Parts that the first ids are dealt into.
RADIX = 16
#: A run is written once it has so many records.
RUN_RECORDS = 2_000_000
#: Runs merged by one task, and runs that get their counts from one.
FAN_IN = 64
#: Pairs of a run that are unpacked at a time.
BLOCK_PAIRS = 1 << 16

# A record's key: the first id, numbered so that those of one radix are in a row, the second id, and the document's place in the run.
_SECOND_BITS = 16
_PLACE_BITS = 30

_RUN = "run bigint, radix int, pairs binary, documents binary"
_DOCUMENT = "place int, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"


class ByteLevelSide:
    """A byte-level BPE vocabulary in the JSON format of the tokenizers library; texts get a space in front."""

    def __init__(self, definition: str) -> None:
        model = json.loads(definition)
        special = {token["id"] for token in model["added_tokens"] if token["special"]}
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, entry)): i for entry, i in model["model"]["vocab"].items() if i not in special}
        merged = [ranks[bytes(map(letters.__getitem__, "".join(m.split() if isinstance(m, str) else m)))] for m in model["model"]["merges"]]
        if model["normalizer"] or model["pre_tokenizer"]["type"] != "ByteLevel" or merged != sorted(merged):
            raise ValueError("not a plain byte-level vocabulary with ids in the order of its merges")
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.tokens = _by_id(ranks)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + text) for text in texts]


class PieceSide:
    """A sentencepiece model, which puts a space in front of texts itself."""

    def __init__(self, model: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def _byte_letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it prints, else from U+0100 on."""
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(0x100 + i): b for i, b in enumerate(others)}


def _by_id(ranks: dict[bytes, int]) -> list[bytes]:
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        tokens[i] = token
    return tokens


def aligned_documents(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its id and how its tokens line up.

    ``byte_level`` is the definition of the first tokenizer (see :class:`ByteLevelSide`)
    and ``pieces`` that of the second (:class:`PieceSide`).  ``n_a``, ``n_b``: tokens of
    each.  ``n_groups``, ``n_links``: groups and links.  ``n_best``: links whose pair is in
    as many documents as any pair of its first id.  ``count_sum``: the documents of each
    link's pair, added up.  ``groups_sha256``: digest of all groups' ids in order.
    A null or empty text, and one that either tokenizer doesn't keep byte for byte, has
    no tokens: its numbers are 0 and the digest is ''.  Rows that repeat an id count as
    documents of their own.  Other columns are not read.
    """
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = saved(texts.mapInArrow(_write_runs(byte_level, pieces), f"{_RUN}, id {id_type}, {_DOCUMENT}"), "alignment-runs")
    runs = found.where("radix IS NOT NULL")
    sums = _contributions(runs.select("run", "radix", "pairs", "documents"), runs.select("run", "radix", "pairs"))
    zero = F.lit(0).cast("bigint")
    return found.where("radix IS NULL").drop("radix", "pairs", "documents").join(sums, ["run", "place"], "left").select(
        F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256")


#: The aligner of each Python process, kept for later tasks.
_ALIGNERS: dict[int, Aligner] = {}


def _write_runs(byte_level: str, pieces: bytes) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    name = hash((byte_level, pieces))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if name not in _ALIGNERS:
            _ALIGNERS[name] = Aligner(ByteLevelSide(byte_level), PieceSide(pieces))
        aligner = _ALIGNERS[name]
        run = TaskContext.get().partitionId() << 32
        keys, links, n_records, n_documents = [], [], 0, 0
        for batch in batches:
            if not len(batch):
                continue
            id_type = batch["id"].type
            documents, key, n = aligner.align(batch["text"].to_pylist(), n_documents)
            yield _rows(len(batch), id_type, run=np.full(len(batch), run), id=batch["id"], **documents)
            keys.append(key)
            links.append(n)
            n_records, n_documents = n_records + len(key), n_documents + len(batch)
            if n_records >= RUN_RECORDS:
                yield from aligner.packed_runs(run, np.concatenate(keys), np.concatenate(links), id_type)
                keys, links, n_records, n_documents = [], [], 0, 0
                run += 1
        if n_records:
            yield from aligner.packed_runs(run, np.concatenate(keys), np.concatenate(links), id_type)

    return write


_TYPES = {"run": pa.int64(), "radix": pa.int32(), "pairs": pa.binary(), "documents": pa.binary(), "id": None, "place": pa.int32(), "n_a": pa.int64(),
          "n_b": pa.int64(), "n_groups": pa.int64(), "n_links": pa.int64(), "groups_sha256": pa.string()}


def _rows(n: int, id_type: pa.DataType, **columns) -> pa.RecordBatch:
    """Rows with these columns and nulls in the others."""
    types = _TYPES | {"id": id_type}
    arrays = [pa.array(columns[name], kind) if name in columns else pa.nulls(n, kind) for name, kind in types.items()]
    return pa.RecordBatch.from_arrays(arrays, list(types))


class Aligner:
    """Groups and links of whole texts, many at a time."""

    def __init__(self, a: ByteLevelSide, b: PieceSide) -> None:
        self.a, self.b = a, b
        self.sizes = [np.array([len(token) for token in side.tokens]) for side in (a, b)]
        self.per_radix = -(-len(a.tokens) // RADIX)
        if max(self.per_radix * RADIX, len(b.tokens)) > 1 << _SECOND_BITS:
            raise ValueError("a vocabulary has too many ids")
        # each id as text, with the mark after it: inside and at the end of a group's ids
        self.names = [f"{i}{mark}".encode() for n, marks in ((len(a.tokens), ",|"), (len(b.tokens), ",;")) for i in range(n) for mark in marks]

    def align(self, texts: list[str | None], first_place: int) -> tuple[dict, np.ndarray, np.ndarray]:
        """Columns of the documents; a key for each pair in each document, and its number of links."""
        tokens = [side.encode([text or "" for text in texts]) for side in (self.a, self.b)]
        for i, text in enumerate(texts):
            whole = f" {text}".encode() if text else None
            if any(b"".join(map(side.tokens.__getitem__, found[i])) != whole for side, found in zip((self.a, self.b), tokens)):
                tokens[0][i] = tokens[1][i] = []
        counts = [np.array([len(ids) for ids in found]) for found in tokens]
        ids = [np.fromiter(itertools.chain.from_iterable(found), np.int64, n.sum()) for found, n in zip(tokens, counts)]
        # texts lie end to end, so a text's last tokens end together too
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        common = ends[0][np.isin(ends[0], ends[1], assume_unique=True)]
        group = [np.searchsorted(common, e) for e in ends]
        in_group = [np.bincount(g, minlength=len(common)) for g in group]
        text_ends = np.concatenate([[0], np.cumsum(counts[0])])
        groups = np.concatenate([group[0], [len(common)]])[text_ends]  # the first group of each text
        links = np.concatenate([[0], np.cumsum(in_group[0] * in_group[1])])
        documents = {
            "place": first_place + np.arange(len(texts)), "n_a": counts[0], "n_b": counts[1], "n_groups": np.diff(groups),
            "n_links": np.diff(links[groups]), "groups_sha256": self._digests(ids, group, in_group, counts[0] + counts[1])}
        text_of_group = np.repeat(np.arange(len(texts)), np.diff(groups))
        return documents, *self._records(ids, group, text_of_group + first_place)

    def _digests(self, ids: list, group: list, in_group: list, n_tokens: np.ndarray) -> list[str]:
        """The digest of each text's groups, as ids of the first, then of the second."""
        names = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        before = [np.cumsum(n) - n for n in in_group]
        last = [np.append(g[1:] != g[:-1], True) if len(g) else np.zeros(0, bool) for g in group]
        names[np.arange(len(ids[0])) + before[1][group[0]]] = 2 * ids[0] + last[0]
        names[np.arange(len(ids[1])) + (before[0] + in_group[0])[group[1]]] = 2 * (len(self.a.tokens) + ids[1]) + last[1]
        ends = np.cumsum(n_tokens)
        texts = (b"".join(map(self.names.__getitem__, names[start:end].tolist()))[:-1] for start, end in zip((ends - n_tokens).tolist(), ends.tolist()))
        return [sha256(text).hexdigest() if text else "" for text in texts]

    def _records(self, ids: list, group: list, text_of_group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of ids in each text, as sorted keys, and how many links each has there."""
        # equal ids of a group go together, so a group of many repeated tokens stays small
        (group_a, a, n_a), (group_b, b, n_b) = (_counted(g, i, len(side.tokens)) for g, i, side in zip(group, ids, (self.a, self.b)))
        starts = np.searchsorted(group_b, np.arange(len(text_of_group) + 1))
        partners = np.diff(starts)[group_a]
        at_b = np.arange(partners.sum()) + np.repeat(starts[group_a] - (np.cumsum(partners) - partners), partners)
        first = a % RADIX * self.per_radix + a // RADIX
        key = (np.repeat(first, partners) << _SECOND_BITS | b[at_b]) << _PLACE_BITS | np.repeat(text_of_group[group_a], partners)
        return _summed(key, np.repeat(n_a, partners) * n_b[at_b])

    def packed_runs(self, run: int, keys: np.ndarray, links: np.ndarray, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
        """A row for each radix in a run of records."""
        order = np.argsort(keys, kind="stable")
        keys, links = keys[order], links[order]
        pairs, places = keys >> _PLACE_BITS, keys & (1 << _PLACE_BITS) - 1
        bounds = np.searchsorted(pairs, np.arange(RADIX + 1) * self.per_radix << _SECOND_BITS)
        for radix, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            if end > start:
                begins = start + np.flatnonzero(np.diff(pairs[start:end], prepend=-1))
                yield _rows(1, id_type, run=[run], radix=[radix],
                            pairs=[pack_pairs([(pairs[begins], np.diff(begins, append=end))])],
                            documents=[zstandard.compress(np.stack([places[start:end], links[start:end]]).astype("<i8").tobytes())])


def _counted(group: np.ndarray, ids: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids of each group, and how often it has them."""
    keys, n = np.unique(group * n_ids + ids, return_counts=True)
    return *np.divmod(keys, n_ids), n


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begins = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[begins], np.add.reduceat(values[order], begins) if len(begins) else values


def pack_pairs(blocks: Iterator[tuple[np.ndarray, np.ndarray]]) -> bytes:
    """Ascending pairs and their counts, from arrays of each, as one compressed run."""
    packer, parts = zstandard.ZstdCompressor().compressobj(), []
    for pairs, counts in blocks:
        for start in range(0, len(pairs), BLOCK_PAIRS):
            block = pairs[start:start + BLOCK_PAIRS]
            # steps between pairs are small, which compresses well
            steps = np.diff(block, prepend=0)
            parts.append(packer.compress(np.array([len(block)], "<i8").tobytes() + steps.astype("<i8").tobytes()
                                         + counts[start:start + BLOCK_PAIRS].astype("<i8").tobytes()))
    return b"".join([*parts, packer.flush()])


def unpack_pairs(run: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The blocks of a run, one at a time."""
    with zstandard.ZstdDecompressor().stream_reader(run) as reader:
        while size := reader.read(8):
            n = int(np.frombuffer(size, "<i8")[0])
            steps, counts = np.frombuffer(reader.read(16 * n), "<i8").reshape(2, n)
            yield np.cumsum(steps), counts


def merged_pairs(runs: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct pairs of all runs in order, in blocks, and the sum of each one's counts.

    A heap knows the run whose block ends first.  Up to there no other run can have
    anything yet unread, so that much of every block is merged, and the run goes on.
    """
    blocks = [unpack_pairs(run) for run in runs]
    loaded = [next(block, None) for block in blocks]
    heap = [(int(block[0][-1]), i) for i, block in enumerate(loaded) if block]
    heapq.heapify(heap)
    while heap:
        end, _ = heap[0]
        parts = []
        for _, i in heap:
            pairs, counts = loaded[i]
            cut = np.searchsorted(pairs, end, "right")
            parts.append((pairs[:cut], counts[:cut]))
            loaded[i] = pairs[cut:], counts[cut:]
        yield _summed(*map(np.concatenate, zip(*parts)))
        while heap and heap[0][0] == end:
            _, i = heapq.heappop(heap)
            loaded[i] = next(blocks[i], None)
            if loaded[i]:
                heapq.heappush(heap, (int(loaded[i][0][-1]), i))


def _merge(table: pa.Table) -> pa.Table:
    pairs = pack_pairs(merged_pairs(table["pairs"].to_pylist()))
    return pa.table({"run": table["part"].slice(0, 1), "radix": table["radix"].slice(0, 1), "pairs": pa.array([pairs], pa.binary())})


def _contributions(runs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(run, place, n_best, count_sum) for every document with links."""
    n_runs = pairs.select("run").distinct().count()
    part = lambda n: F.pmod(F.xxhash64("run"), F.lit(n)).alias("part")
    left = n_runs
    while left > 1:
        left = -(-left // FAN_IN)
        pairs = saved(pairs.select("radix", "pairs", part(left)).groupBy("radix", "part").applyInArrow(_merge, "run bigint, radix int, pairs binary"), "merged-pairs")
    n_parts = max(1, -(-n_runs // FAN_IN))
    counts = pairs.select("radix", "pairs", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n_parts - 1).cast("bigint"))).alias("part"))
    found = runs.select("*", part(n_parts)).groupBy("radix", "part").cogroup(counts.groupBy("radix", "part")).applyInArrow(
        _sum_up, "run bigint, place int, n_best bigint, count_sum bigint")
    return found.groupBy("run", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def _sum_up(runs: pa.Table, counts: pa.Table) -> pa.Table:
    """What the links in the runs of a radix add to their documents, given the counts of all its pairs."""
    if not len(runs):
        return pa.table({name: pa.array([], kind) for name, kind in (("run", pa.int64()), ("place", pa.int32()), ("n_best", pa.int64()), ("count_sum", pa.int64()))})
    pairs, n_documents = map(np.concatenate, zip(*unpack_pairs(counts["pairs"][0].as_py())))
    begins = np.flatnonzero(np.diff(pairs >> _SECOND_BITS, prepend=-1))
    is_best = n_documents == np.repeat(np.maximum.reduceat(n_documents, begins), np.diff(begins, append=len(pairs)))
    tables = []
    for run, own_pairs, documents in zip(*(runs[name].to_pylist() for name in ("run", "pairs", "documents"))):
        own, n = map(np.concatenate, zip(*unpack_pairs(own_pairs)))
        at = np.repeat(np.searchsorted(pairs, own), n)
        places, links = np.frombuffer(zstandard.decompress(documents), "<i8").reshape(2, -1)
        sums = np.zeros((2, places.max() + 1), np.int64)
        np.add.at(sums[0], places, links * is_best[at])
        np.add.at(sums[1], places, links * n_documents[at])
        some = np.flatnonzero(sums[1])
        tables.append(pa.table({"run": np.full(len(some), run), "place": pa.array(some, pa.int32()), "n_best": sums[0][some], "count_sum": sums[1][some]}))
    return pa.concat_tables(tables)
