"""Web archives written from and read back as chunk rows.

A record's payload is a series of rows (record, chunk number, bytes) on both
ways, so no step builds a whole record.  The archives use what HTTP has for
this: a stored response is marked ``Transfer-Encoding: chunked``, with one HTTP
chunk for each row.  Header lines, chunks and records all end in CR LF, which
is the line separator that Spark's text source is given for both writing and
reading.  Spark thus commits files atomically and repeats the work of lost
executors, in any file system that it knows.  The files are compressed as
standard gzip, which makes Spark read each one in order in one task.

Of records with equal payloads the one with the largest page id is stored as a
response; the others become revisits, which keep the digest and refer to it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from favorank.llm.storage import saved

CRLF = "\r\n"
CHUNK_BYTES = 1 << 20
#: Payloads shorter than this are stored again each time.
MIN_REVISIT_BYTES = 0
_ID_PREFIX = "urn:page:"
_CHUNKS = ("page_id bigint, record_type string, refers_to bigint, url string, chunk_number int, data binary, "
           "payload_bytes bigint, payload_digest string, is_last boolean")


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: str, chunk_bytes: int = CHUNK_BYTES,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) into files under ``path``.

    ``date`` is the capture time, as 2024-01-31T12:00:00Z.  A null ``html`` is an
    empty payload.  A null id or address leaves its header line empty, and white
    space in an address becomes ``%20``.  Rows that repeat the largest page id of
    their payload are all responses.  Other columns are not read.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = pages.select("page_id", "url", payload.alias("payload"), base32_sha1(payload).alias("digest"),
                           F.octet_length(payload).alias("n_bytes"))
    # saved, so that the many copies of one payload can be joined by several tasks
    newest = saved(records.groupBy("digest").agg(F.max("page_id").alias("response_id")), "responses")
    is_revisit = (F.col("n_bytes") >= min_revisit_bytes) & (F.col("page_id") < F.col("response_id"))
    records = records.join(newest, "digest").withColumn("is_revisit", F.coalesce(is_revisit, F.lit(False)))

    n_chunks = F.when(F.col("is_revisit"), 0).otherwise(F.ceil(F.col("n_bytes") / chunk_bytes)).cast("int")
    rows = records.withColumn("n_chunks", n_chunks).select("*", F.explode(F.sequence(F.lit(0), F.col("n_chunks") + 1)).alias("row"))
    start = (F.col("row") - 1) * chunk_bytes
    size = F.least(F.lit(chunk_bytes), F.col("n_bytes") - start)
    chunk = F.concat(F.concat(F.hex(size), F.lit(CRLF)).cast("binary"), F.substring("payload", start + 1, F.lit(chunk_bytes)))
    value = (
        F.when(F.col("row") == 0, _head(date, chunk_bytes).cast("binary"))
        .when(F.col("row") <= F.col("n_chunks"), chunk)
        .when(F.col("is_revisit"), F.lit(CRLF).cast("binary"))
        .otherwise(F.lit("0" + CRLF * 3).cast("binary"))
    )
    rows.select(value.cast("string").alias("value")).write.option("lineSep", CRLF).option("compression", "gzip").text(path)


def _head(date: str, chunk_bytes: int) -> Column:
    """All header lines of a record; the separator that follows them makes the empty line."""
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}"),
        F.when(F.col("is_revisit"), F.concat(F.lit("Content-Length: "), F.col("n_bytes").cast("string")))
        .otherwise(F.lit("Transfer-Encoding: chunked")), F.lit(CRLF))
    whole, rest = F.floor(F.col("n_bytes") / chunk_bytes), F.col("n_bytes") % chunk_bytes
    framing = whole * (len(f"{chunk_bytes:X}") + 4) + F.when(rest > 0, F.length(F.hex(rest)) + 4).otherwise(0) + 5
    length = F.length(http) + 2 + F.when(F.col("is_revisit"), 0).otherwise(F.col("n_bytes") + framing)

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    def identifier(column: str) -> Column:
        return F.concat(F.lit(f"<{_ID_PREFIX}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(F.col("is_revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", identifier("page_id")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.coalesce(F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20"), F.lit(""))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(F.col("is_revisit"), F.concat(
            line("WARC-Refers-To", identifier("response_id")),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", length.cast("string")),
        F.lit(CRLF), http)


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """The chunk rows of all records in the archives that :func:`write_archives` made.

    ``payload_bytes`` and ``payload_digest`` cover the payload up to and with the
    row's chunk, so the row with ``is_last`` has those of the whole payload; that
    digest is checked against the record's header.  Revisits and empty payloads
    have one row without data.  ``with_data`` false leaves the bytes out.
    """
    lines = spark.read.option("lineSep", CRLF).text(path).select(F.col("value").cast("binary").alias("line"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batched(_chunk_rows(line for batch in batches for line in batch["line"]), with_data)

    return lines.mapInArrow(parse, _CHUNKS)


_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
    ("chunk_number", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("is_last", pa.bool_())])
_ROWS_PER_BATCH = 1000
_BYTES_PER_BATCH = 1 << 23


def _batched(rows: Iterator[tuple], with_data: bool) -> Iterator[pa.RecordBatch]:
    batch: list[tuple] = []
    size = 0
    for row in rows:
        if not with_data:
            row = (*row[:5], None, *row[6:])
        batch.append(row)
        size += len(row[5] or b"")
        if len(batch) >= _ROWS_PER_BATCH or size >= _BYTES_PER_BATCH:
            yield _batch(batch)
            batch, size = [], 0
    if batch:
        yield _batch(batch)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)


def _chunk_rows(cells: Iterator[pa.Scalar]) -> Iterator[tuple]:
    """Follow the lines of whole archives and give each chunk as soon as it is read."""
    lines = (cell.as_py() for cell in cells)
    for line in lines:
        if not line:
            continue  # the two empty lines after each record
        if not line.startswith(b"WARC/"):
            raise ValueError("no record begins where one should")
        head, http = _fields(lines), _fields(lines)
        kind = head["WARC-Type"]
        about = (_page_id(head["WARC-Record-ID"]), kind, _page_id(head.get("WARC-Refers-To", "")), head["WARC-Target-URI"] or None)
        expected = head["WARC-Payload-Digest"].removeprefix("sha1:")
        if kind == "revisit":
            yield *about, 0, None, int(http["Content-Length"]), expected, True
            continue
        digest, n_bytes, number = hashlib.sha1(), 0, 0
        size = int(next(lines), 16)
        if not size:
            yield *about, 0, None, 0, _base32(digest), True
        while size:
            data = _take(lines, size)
            digest.update(data)
            n_bytes += size
            size = int(next(lines), 16)
            so_far = _base32(digest)
            if not size and so_far != expected:
                raise ValueError(f"the payload of {head['WARC-Record-ID']} does not match its digest")
            yield *about, number, data, n_bytes, so_far, not size
            number += 1


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    """Header fields up to the next empty line."""
    fields = {}
    for line in lines:
        if not line:
            break
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def _take(lines: Iterator[bytes], size: int) -> bytes:
    """A chunk of ``size`` bytes, which may itself hold line separators."""
    parts = [next(lines)]
    found = len(parts[0])
    while found < size:
        parts.append(next(lines))
        found += 2 + len(parts[-1])
    if found > size:
        raise ValueError("a chunk is longer than its size says")
    return b"\r\n".join(parts)


def _page_id(identifier: str) -> int | None:
    digits = identifier.strip("<>").removeprefix(_ID_PREFIX)
    return int(digits) if digits else None


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()
