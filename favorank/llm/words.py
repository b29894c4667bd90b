"""Words and word windows of whole texts as 64-bit hashes, many texts at once.

The texts of an Arrow column lie end to end in one byte buffer, so words are
found and hashed with array operations over that buffer instead of a Python
loop per word.  :func:`blocks` cuts a column into runs of whole texts of about
``BLOCK_BYTES``, which bounds the memory for temporary arrays; only a single
text longer than that makes a larger block.

A word's hash reads its bytes eight at a time and mixes each piece into the
hash so far.  Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17

#: Separators as inclusive byte ranges.
WHITE_SPACE = ((0x09, 0x0D), (0x20, 0x20))
#: Every ASCII byte that is neither a letter nor a digit.
NOT_ALPHANUMERIC = ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))

#: First two UTF-8 bytes of characters in scripts written without spaces between words: Thai and Lao,
#: Burmese, Khmer, Chinese and Japanese with their punctuation and full-width forms.
_UNSPACED = ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0BF))

_WINDOW_WEIGHTS = np.random.default_rng(20_240_517).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: Keeps the first n of eight bytes read in little-endian order.
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (one to one)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass(frozen=True)
class Block:
    """Some whole texts: bytes of all, and where each begins (one entry more than texts)."""

    data: np.ndarray
    offsets: np.ndarray
    first_row: int

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1


def blocks(texts: pa.Array | pa.ChunkedArray, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Runs of whole texts; a null text counts as empty."""
    row = 0
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        chunk = chunk.cast(pa.large_binary()).fill_null(b"")
        if len(chunk) == 0:
            continue
        _, offset_buffer, data_buffer = chunk.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[chunk.offset:chunk.offset + len(chunk) + 1]
        data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None and data_buffer.size else np.zeros(0, np.uint8)
        start = 0
        while start < len(chunk):
            end = int(np.searchsorted(offsets, offsets[start] + block_bytes, "right")) - 1
            end = min(max(end, start + 1), len(chunk))
            yield Block(data[offsets[start]:offsets[end]], offsets[start:end + 1] - offsets[start], row + start)
            start = end
        row += len(chunk)


def in_ranges(data: np.ndarray, ranges: tuple[tuple[int, int], ...]) -> np.ndarray:
    """Which bytes lie in any of the inclusive ranges."""
    found = np.zeros(len(data), bool)
    for low, high in ranges:
        found |= (data - np.uint8(low)) <= np.uint8(high - low)
    return found


def _around_unspaced(data: np.ndarray) -> np.ndarray:
    """Where the characters of scripts without spaces begin and end."""
    lead = np.flatnonzero(data[:-1] >= 0xE0)
    pair = data[lead].astype(np.uint16) << np.uint16(8) | data[lead + 1]
    found = np.zeros(len(lead), bool)
    for low, high in _UNSPACED:
        found |= (pair >= low) & (pair <= high)
    lead = lead[found]
    return np.concatenate([lead, lead + np.where(data[lead] >= 0xF0, 4, 3)])


def word_spans(block: Block, separators: tuple[tuple[int, int], ...] = WHITE_SPACE,
               split_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte starts and ends of all words, and each text's first word number (one entry more than texts).

    With ``split_unspaced`` each character of a script without spaces is a word.
    """
    n = len(block.data)
    inside = ~in_ranges(block.data, separators)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = np.concatenate([block.offsets, _around_unspaced(block.data)]) if split_unspaced else block.offsets
    cuts = cuts[(cuts > 0) & (cuts < n)]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets)


def word_hashes(block: Block, separators: tuple[tuple[int, int], ...] = WHITE_SPACE,
                lower: bool = False, split_unspaced: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and each text's first word number (one entry more than texts)."""
    starts, ends, firsts = word_spans(block, separators, split_unspaced)
    lengths = ends - starts
    padded = np.zeros(len(block.data) + 8, np.uint8)
    padded[:-8] = block.data
    if lower:
        padded += in_ranges(padded, ((ord("A"), ord("Z")),)) * np.uint8(32)
    pieces = np.ndarray(len(block.data) + 1, "<u8", padded, strides=(1,))
    hashes = mix(pieces[starts] & _FIRST_BYTES[np.minimum(lengths, 8)])
    done, longer = 8, np.flatnonzero(lengths > 8)
    while len(longer):
        piece = pieces[starts[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = mix(hashes[longer] * np.uint64(3) + piece)
        done += 8
        longer = longer[lengths[longer] > done]
    return mix(hashes + lengths.astype(np.uint64)), firsts


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words; runs over the end of a text are for the caller to leave out."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total += words[i:i + n] * _WINDOW_WEIGHTS[i]
    return mix(total)


def shingle_sets(block: Block, size: int = 5) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``size`` lower-cased words.

    A text with fewer words has its whole sequence as its one shingle, a text
    without words none.
    """
    words, firsts = word_hashes(block, lower=True)
    hashes = windows(words, size)
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if b - a >= size:
            found = np.sort(hashes[a:b - size + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            yield windows(words[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield np.zeros(0, np.uint64)
