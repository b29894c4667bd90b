"""Token sequences as length-delimited binary records with an offset index.

A data set is a folder with ``records`` (one file for each shard) and ``index``
(a Parquet table).  Records stand in ascending order of their keys, within a
file and from file to file.  Each record is

    length of the body      8 bytes
    checksum of the length  4 bytes
    body                    key (8), shard (4), byte offset in the file (8),
                            tokens before it in the shard (8), bytes per
                            token id (1), key is null (1), token ids
    checksum of the body    4 bytes
    ``RECORD_END``

with all numbers little-endian.  Checksums are CRC-32, rotated and shifted
("masked") so that data which holds checksums itself stays well protected.

Spark's text source writes and reads the files with ``RECORD_END`` as its line
separator.  That gives atomic commits, retries after lost executors, any file
system that Spark knows, and files that several tasks can read at once.  Bytes
of a body that happened to equal the separator would fail the length check.

Trainers read records in any order through the index: it has each record's
file, offset and length, which :func:`decode_record` takes apart.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.words import in_ranges

RECORD_END = "\x1e~end of record 5b1f7c93d2~\x1e\n"
_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_HEAD = struct.Struct("<qIQQB?")

#: Gives the token ids of an Arrow text column end to end, and how many each text has.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def encode_record(body: bytes) -> bytes:
    length = _LENGTH.pack(len(body))
    return b"".join([length, _CHECKSUM.pack(masked_checksum(length)), body, _CHECKSUM.pack(masked_checksum(body))])


def decode_record(record: bytes) -> tuple[int | None, int, int, int, np.ndarray]:
    """Key, shard, offset, tokens before it in the shard, and token ids; damage is an error."""
    length = record[:8]
    body = record[12:-4]
    if (len(record) < 16 or _LENGTH.unpack(length)[0] != len(body)
            or _CHECKSUM.unpack(record[8:12])[0] != masked_checksum(length)
            or _CHECKSUM.unpack(record[-4:])[0] != masked_checksum(body)):
        raise ValueError("damaged record")
    key, shard, offset, first_token, width, no_key = _HEAD.unpack_from(body)
    return None if no_key else key, shard, offset, first_token, np.frombuffer(body, f"<u{width}", offset=_HEAD.size)


def write_token_records(docs: DataFrame, path: str, encode: Encode, vocabulary_size: int, end_id: int,
                        id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every whole text, append ``end_id``, and write records and index under ``path``.

    A null text counts as empty and leaves a record of ``end_id`` alone.  Rows
    that repeat an id are records of their own; a null id comes first.  An empty
    table leaves an empty data set.
    """
    width = 2 if vocabulary_size <= 1 << 16 else 4

    def frame(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _framed(batches, encode, width, end_id)

    (
        docs.select(F.col(id_column).cast("long").alias("key"), F.col(text_column).alias("text"))
        .repartitionByRange("key").sortWithinPartitions("key")
        .mapInArrow(frame, "record binary").select(F.col("record").cast("string").alias("value"))
        .write.option("lineSep", RECORD_END).text(f"{path}/records")
    )
    spark = docs.sparkSession
    _index(spark, path).write.parquet(f"{path}/index")


def _framed(batches: Iterator[pa.RecordBatch], encode: Encode, width: int, end_id: int) -> Iterator[pa.RecordBatch]:
    """The records of one partition, which becomes one file."""
    shard = TaskContext.get().partitionId()
    offset = first_token = 0
    for batch in batches:
        ids, counts = encode(batch["text"].fill_null(""))
        data = ids.astype(f"<u{width}").tobytes()
        end = np.array([end_id], f"<u{width}").tobytes()
        records = []
        start = 0
        for key, count in zip(batch["key"].to_pylist(), counts.tolist()):
            head = _HEAD.pack(key or 0, shard, offset, first_token, width, key is None)
            records.append(encode_record(b"".join([head, data[start:start + count * width], end])))
            start += count * width
            offset += len(records[-1]) + len(RECORD_END)
            first_token += count + 1
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def read_token_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a data set: its file and binary ``record`` as :func:`decode_record` takes it."""
    return spark.read.option("lineSep", RECORD_END).text(f"{path}/records").select(
        F.col("_metadata.file_name").alias("file"), F.col("value").cast("binary").alias("record"))


_ENTRY = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("shard", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("length", T.LongType()), T.StructField("first_token", T.LongType()),
    T.StructField("n_tokens", T.LongType()), T.StructField("ids_crc32", T.LongType())])


def _entries(records: pa.Array) -> pa.Array:
    rows = []
    for record in records:
        record = record.as_py()
        key, shard, offset, first_token, ids = decode_record(record)
        rows.append((key, shard, offset, len(record), first_token, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
    columns = list(zip(*rows)) or [()] * len(_ENTRY)
    kinds = [pa.int32() if field.name == "shard" else pa.int64() for field in _ENTRY]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], _ENTRY.names)


def _index(spark: SparkSession, path: str) -> DataFrame:
    """Read all records back, check them, and say where each is and what it holds."""
    entry = F.arrow_udf(_entries, _ENTRY).asNondeterministic()
    return read_token_records(spark, path).select("file", entry("record").alias("e")).select("e.*", "file")


def token_positions(spark: SparkSession, path: str) -> DataFrame:
    """The index with ``start``: the tokens of all records before this one in the whole data set."""
    index = spark.read.parquet(f"{path}/index")
    # one row for each file, so this window is small
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before_shard"))
    return index.join(shards, "shard").withColumn("start", F.col("before_shard") + F.col("first_token")).drop("before_shard")


#: Words whose ids a task remembers.
REMEMBERED = 600_000
#: Words that go through the tokenizer at a time.
WORDS_PER_CALL = 1_000

_CAPITALS = ((0x41, 0x5A),)
_LETTERS = (*_CAPITALS, (0x61, 0x7A))
#: ASCII punctuation but for the apostrophe, which begins tokens such as 's, and the bar, which stands in special tokens.
_PUNCTUATION = ((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7B), (0x7D, 0x7E))


def _parted(texts: pa.Array) -> pa.Array:
    """The texts with spaces for line feeds and before punctuation that follows a letter, and words begun in lower case.

    Fewer distinct words are left so.  A capital before a character beyond ASCII
    stays, since that may be an accent that only one of the cases joins with.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return texts
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]].copy()
    offsets = offsets - offsets[0]
    data[data == 0x0A] = 0x20
    begins = np.flatnonzero(in_ranges(data[1:-1], _CAPITALS) & (data[:-2] == 0x20) & (data[2:] < 0x80)) + 1
    data[begins] += 0x20
    breaks = np.flatnonzero(in_ranges(data[1:], _PUNCTUATION) & in_ranges(data[:-1], _LETTERS)) + 1
    offsets = offsets + np.searchsorted(breaks, offsets)
    return pa.Array.from_buffers(texts.type, len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(np.insert(data, breaks, 0x20))])


class WordEncoder:
    """Encodes texts with a tokenizer of the tokenizers library that ignores case and white space between words.

    Spaces and line feeds must mean the same to it and be in no token, and no
    token may hold a letter with punctuation after it.  Each distinct word goes
    through the library once and is remembered; the ids of a text are those of
    its words in order, the same as for the text as a whole.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[str, np.ndarray] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(_parted(texts), " ")
        coded = words.values.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        new = [w for w in distinct if w not in self.known]
        if len(new) + len(self.known) > REMEMBERED:
            self.known.clear()
            new = distinct
        for start in range(0, len(new), WORDS_PER_CALL):
            part = new[start:start + WORDS_PER_CALL]
            self.known.update(zip(part, self._ids(part)))
        ids = [self.known[w] for w in distinct]
        flat = np.frombuffer(b"".join(ids), np.uint32)
        n_ids = np.array([len(i) // 4 for i in ids], np.int64)
        codes = coded.indices.to_numpy()
        lengths = n_ids[codes]
        begin = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat((np.cumsum(n_ids) - n_ids)[codes] - begin, lengths)
        ends = np.concatenate([[0], np.cumsum(lengths)])[words.offsets.to_numpy()]
        return flat[places], np.diff(ends)

    def _ids(self, words: list[str]) -> list[bytes]:
        """Each word's ids; the words are encoded as one text and told apart by where their tokens begin."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        sizes = np.array([len(w) + 1 for w in words])
        ids = np.array(encoded.ids, np.uint32).tobytes()
        begins = np.array([begin for begin, _ in encoded.offsets], np.int64)
        ends = np.searchsorted(begins, np.cumsum(sizes)) * 4
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]


_ENCODERS: dict[str, WordEncoder] = {}


def word_encoder(tokenizer_json: str) -> Encode:
    """An encoder that each Python process builds once from the tokenizer's definition and keeps for later tasks."""
    return partial(_encode_words, tokenizer_json)


def _encode_words(tokenizer_json: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if tokenizer_json not in _ENCODERS:
        _ENCODERS[tokenizer_json] = WordEncoder(tokenizer_json)
    return _ENCODERS[tokenizer_json].encode(texts)
