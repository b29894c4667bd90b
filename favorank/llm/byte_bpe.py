"""Byte-level BPE encoding and decoding from a table of merge ranks.

A text is cut by the vocabulary's split pattern, and each match ("pre-token")
is merged on its own: always the adjacent pair with the lowest rank, the
leftmost of equals.  All pre-tokens of a batch are merged together.  They form
one linked list of positions with breaks between them, and their pairs wait in
a :class:`RankQueue`: a bucket of positions for each merge rank, and a bitmap of
bitmaps over the buckets in use, so the next rank is found in a few
find-first-set steps.  A bucket is merged as a whole with array operations;
entries whose pair has changed since are skipped.  The time depends on the
number of merges alone, so a pre-token of any length is no special case.

Equal words of a batch are merged once.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.storage import lists

#: The split pattern that the public 50k vocabularies were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The bytes of text that are encoded at a time; a longer text is a batch of its own.
BATCH_BYTES = 1 << 21

_WORD_BITS = 64
#: This byte is in no UTF-8 text; it stands between pre-tokens.
_BREAK = 0xFF


class RankQueue:
    """Positions by rank; the lowest rank comes out first, with all of its positions."""

    def __init__(self, n_ranks: int) -> None:
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        size = n_ranks
        while size > 1 or not self.levels:
            size = -(-size // _WORD_BITS)
            self.levels.append([0] * size)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]])) if len(ranks) else ranks
        bounds = [*starts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts].tolist(), bounds[:-1], bounds[1:]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:end]]
                self._mark(rank)
            else:
                bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in ascending order; the queue must not be empty."""
        rank = 0
        for level in reversed(self.levels):
            used = level[rank]
            rank = rank * _WORD_BITS + (used & -used).bit_length() - 1
        parts = self.buckets.pop(rank)
        at = rank
        for level in self.levels:
            at, bit = divmod(at, _WORD_BITS)
            level[at] &= ~(1 << bit)
            if level[at]:
                break
        return rank, parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))

    def _mark(self, rank: int) -> None:
        for level in self.levels:
            rank, bit = divmod(rank, _WORD_BITS)
            used = level[rank]
            level[rank] = used | 1 << bit
            if used:
                break

    def __bool__(self) -> bool:
        return bool(self.buckets)


class PairRanks:
    """The rank of two adjacent tokens' joined bytes, for arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        #: Stands for the break between pre-tokens; no pair with it has a rank.
        self.no_token = max(ranks.values()) + 1
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left * self.no_token + right)
                    values.append(rank)
        order = np.argsort(keys)
        self.keys = np.array([*np.array(keys, np.int64)[order], np.iinfo(np.int64).max])
        self.values = np.array([*np.array(values, np.int32)[order], -1], np.int32)
        self.of_byte = np.array([ranks.get(bytes([b]), self.no_token) for b in range(256)], np.int32)
        self.of_byte[_BREAK] = self.no_token
        self.of_bytes = self(np.repeat(self.of_byte, 256), np.tile(self.of_byte, 256))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks, -1 where the joined bytes are no token."""
        keys = left.astype(np.int64) * self.no_token + right
        at = np.searchsorted(self.keys, keys)
        known = (self.keys[at] == keys) & (right != self.no_token)
        return np.where(known, self.values[at], np.int32(-1))


def merge(pre_tokens: list[bytes], pairs: PairRanks) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all pre-tokens end to end, and how many each has.

    Joining equal pairs of a pre-token at once gives the same ids as one by one,
    because no merge makes a pair of lower rank possible in a vocabulary that
    was itself made by merging; ranks that break this are refused.
    """
    data = np.frombuffer(b"\xff".join([b"", *pre_tokens, b""]), np.uint8)
    n = len(data)
    tokens = pairs.of_byte[data]
    after = np.arange(1, n + 1, dtype=np.int32)
    before = np.arange(-1, n - 1, dtype=np.int32)
    pair_rank = np.full(n, -1, np.int32)
    pair_rank[:-1] = pairs.of_bytes[data[:-1].astype(np.int32) << 8 | data[1:]]
    queue = RankQueue(pairs.no_token)
    first = np.flatnonzero(pair_rank >= 0).astype(np.int32)
    queue.push(pair_rank[first], first)
    while queue:
        rank, at = queue.pop()
        at = at[pair_rank[at] == rank]
        if not len(at):
            continue
        if len(at) > 1:
            at = at[_not_overlapping(after[at[:-1]] == at[1:])]
        middle = after[at]
        end = after[middle]
        tokens[at] = rank
        after[at] = end
        before[end] = at
        pair_rank[middle] = -1
        tokens[middle] = -1
        changed = np.concatenate([at, before[at]])
        now = pairs(tokens[changed], tokens[after[changed]])
        possible = now >= 0
        pair_rank[changed] = now
        changed, now = changed[possible], now[possible]
        if len(now):
            if now.min() < rank:
                raise ValueError("these ranks are not the merge order of a byte-pair vocabulary")
            queue.push(now, changed)
    alive = tokens[tokens >= 0]
    breaks = np.flatnonzero(alive == pairs.no_token)
    return alive[alive != pairs.no_token], np.diff(breaks) - 1


def _not_overlapping(touches_next: np.ndarray) -> np.ndarray:
    """Of pairs that share a token with the next one, every other from the left."""
    if not touches_next.any():
        return np.ones(len(touches_next) + 1, bool)
    place = np.arange(len(touches_next) + 1)
    begins = np.concatenate([[True], ~touches_next])
    return (place - np.maximum.accumulate(np.where(begins, place, 0))) % 2 == 0


class BytePairEncoder:
    """Encodes batches of whole texts; ``ranks`` maps each token's bytes to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.pairs = PairRanks(ranks)
        self.split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and how many each has.

        A space between two other characters always begins a new pre-token, so a
        text is cut at its spaces and each distinct word is encoded once.  A text
        with white space beside a space, or at an end, is cut by the split pattern
        as a whole instead, with the same result.
        """
        words = pc.split_pattern(texts, " ")
        offsets = words.offsets.to_numpy()
        coded = words.values.dictionary_encode()
        codes = coded.indices.to_numpy()
        distinct = coded.dictionary.to_pylist()
        unclear = np.array([not w or w[0].isspace() or w[-1].isspace() for w in distinct], bool)
        per_text = np.add.reduceat(unclear[codes], offsets[:-1]) > 0 if len(codes) else np.zeros(0, bool)

        # the strings to encode: words after a space, first words, and pre-tokens of unclear texts
        first_codes, first_of = np.unique(codes[offsets[:-1]], return_inverse=True)
        strings = [" " + w for w in distinct] + [distinct[c] for c in first_codes.tolist()]
        codes = codes.copy()
        codes[offsets[:-1]] = len(distinct) + first_of
        n_words = np.diff(offsets)
        if per_text.any():
            pre_tokens = [self.split(texts[i].as_py()) for i in np.flatnonzero(per_text).tolist()]
            numbered = {p: len(strings) + i for i, p in enumerate(dict.fromkeys(p for found in pre_tokens for p in found))}
            strings += numbered
            parts = np.split(codes, offsets[1:-1])
            for i, found in zip(np.flatnonzero(per_text).tolist(), pre_tokens):
                parts[i] = np.array([numbered[p] for p in found], codes.dtype)
            codes, n_words = np.concatenate(parts), np.array([len(part) for part in parts])

        ids, n_ids = self._encode_strings(strings)
        starts = np.cumsum(n_ids) - n_ids
        lengths = n_ids[codes]
        begin = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(starts[codes] - begin, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(n_words)])]
        return ids[places], np.diff(ends)

    def _encode_strings(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all strings end to end, and how many each has."""
        pieces: list[str] = []
        n_pieces = []
        for s in strings:
            found = [s] if s[1:].isalpha() and (s[0] == " " or s[0].isalpha()) else self.split(s)
            pieces += found
            n_pieces.append(len(found))
        ids, n_ids = merge([p.encode() for p in pieces], self.pairs)
        ends = np.concatenate([[0], np.cumsum(n_ids)])[np.concatenate([[0], np.cumsum(n_pieces)])]
        return ids, np.diff(ends)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a local file with a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in file if line.strip())}


def encoded(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the array ``ids_column`` in place of the text; it replaces a column of that name.

    A null or empty text has no ids.  Other columns are passed through.
    """
    return docs.withColumn(ids_column, encoder_column(ranks)(text_column)).drop(text_column)


def encoder_column(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function from texts to arrays of token ids; a null text counts as empty."""
    name = hash((frozenset(ranks.items()), pattern))

    def encode(texts: pa.Array) -> pa.Array:
        return _encode(texts, name, ranks, pattern)

    return F.arrow_udf(encode, T.ArrayType(T.IntegerType())).asNondeterministic()


#: The encoder of each Python process, kept for later tasks.
_ENCODERS: dict[int, BytePairEncoder] = {}


def _encode(texts: pa.Array, name: int, ranks: dict[bytes, int], pattern: str) -> pa.Array:
    if name not in _ENCODERS:
        _ENCODERS.clear()  # one vocabulary at a time
        _ENCODERS[name] = BytePairEncoder(ranks, pattern)
    texts = texts.fill_null("")
    found = [_ENCODERS[name].encode(texts[a:b]) for a, b in _batches(texts)]
    return lists(np.concatenate([ids for ids, _ in found]), np.concatenate([n for _, n in found]), pa.int32())


def _batches(texts: pa.Array) -> list[tuple[int, int]]:
    """Row ranges of whole texts of about ``BATCH_BYTES``."""
    sizes = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(sizes // BATCH_BYTES)) + 1
    bounds = [0, *cuts.tolist(), len(texts)]
    return list(zip(bounds[:-1], bounds[1:]))


def decoder_column(ranks: dict[bytes, int]):
    """A column function from arrays of token ids to the bytes they stand for.

    A null array gives null; an id outside the vocabulary is an error.
    """
    name = hash(frozenset(ranks.items()))

    def decode(ids: pa.Array) -> pa.Array:
        tokens = _token_table(name, ranks)
        return pa.array([None if row is None else b"".join(map(tokens.__getitem__, row)) for row in _rows(ids)], pa.binary())

    return F.arrow_udf(decode, T.BinaryType()).asNondeterministic()


def round_trip_column(ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
    """A column function from texts to ``ids``, ``ids_sha256`` and ``decoded_sha256``.

    The digests are of the decimal ids joined by spaces, and of the bytes that
    the ids decode to.  All of it is one Python step over small batches, so a
    task needs one worker and never holds the decoded text of many rows.
    """
    name, names = hash((frozenset(ranks.items()), pattern)), ["ids", "ids_sha256", "decoded_sha256"]

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = _encode(texts, name, ranks, pattern)
        tokens = _token_table(name, ranks)
        of_ids, of_bytes = [], []
        for row in _rows(ids):
            of_ids.append(hashlib.sha256(" ".join(map(str, row)).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(b"".join(map(tokens.__getitem__, row))).hexdigest())
        return pa.StructArray.from_arrays([ids, pa.array(of_ids, pa.string()), pa.array(of_bytes, pa.string())], names)

    return F.arrow_udf(round_trip, "ids array<int>, ids_sha256 string, decoded_sha256 string").asNondeterministic()


#: The bytes of each id, kept by Python processes for later tasks.
_TOKENS: dict[int, list[bytes | None]] = {}


def _token_table(name: int, ranks: dict[bytes, int]) -> list[bytes | None]:
    if name not in _TOKENS:
        tokens: list[bytes | None] = [None] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        _TOKENS.clear()  # one vocabulary at a time
        _TOKENS[name] = tokens
    return _TOKENS[name]


def _rows(ids: pa.Array):
    """Each row's ids as a list."""
    flat = ids.values.to_numpy(zero_copy_only=False)
    offsets = ids.offsets.to_pylist()
    valid = ids.is_valid().to_pylist()
    for present, start, end in zip(valid, offsets[:-1], offsets[1:]):
        yield flat[start:end].tolist() if present else None
