"""Quality rules with verdicts on whole hosts.

Every document is measured by a few counts over its whole text and fails the
base rules when it has too few words or repeats itself too much.  Failures are
then counted per host.  A host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to the hosts themselves.  Documents of a host are
rejected too when its rate is above the limit beyond doubt, so a host is never
condemned for a handful of failures, nor for what other hosts do.

Counting per host is a partial aggregation, so a host with a large share of all
documents costs no more than others, and only one row per host is joined back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.storage import saved
from favorank.llm.words import WHITE_SPACE, Block, blocks, in_ranges, windows, word_hashes, word_spans

MIN_WORDS = 50
#: Rejected when more than this share (in percent) of the words lies in repeated three-word windows.
MAX_REPEATED_PERCENT = 50
#: A host whose failure rate is certainly above this has all of its documents rejected.
MAX_HOST_FAILURE_RATE = 0.5
#: Standard deviations by which a shrunk rate must exceed the limit to count as certain.
HOST_DOUBT = 2.0
SYMBOLS = b"#*$%&|<>"
LINE_FEED = ((0x0A, 0x0A),)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _text_counts(texts: pa.Array) -> pa.Array:
    """Counts over whole texts; a null text has none of anything.

    ``n_words`` (runs of bytes other than ASCII white space), ``word_chars``
    (code points in them), ``n_symbols`` (characters of ``SYMBOLS``),
    ``n_dup_lines`` (lines with a word that equal an earlier line of the text)
    and ``n_repeat_words`` (words in three-word windows that the text has twice
    or more, the first included).
    """
    found = [_block_counts(block) for block in blocks(texts)]
    columns = np.concatenate(found, axis=1) if found else np.zeros((len(_COUNTS), 0), np.int64)
    return pa.StructArray.from_arrays([pa.array(column) for column in columns], _COUNTS)


#: Column function for :func:`_text_counts`; not deterministic only so that a filter on it doesn't run it twice.
text_counts = F.arrow_udf(_text_counts, T.StructType([T.StructField(name, T.LongType()) for name in _COUNTS])).asNondeterministic()


def _block_counts(block: Block) -> np.ndarray:
    words, firsts = word_hashes(block)
    space = in_ranges(block.data, WHITE_SPACE)
    symbols = in_ranges(block.data, tuple((b, b) for b in SYMBOLS))
    characters = (block.data & 0xC0) != 0x80
    return np.stack([
        np.diff(firsts),
        _per_text(characters & ~space, block),
        _per_text(symbols, block),
        _repeated_lines(block),
        _repeated_words(words, firsts),
    ]).astype(np.int64)


def _per_text(marked: np.ndarray, block: Block) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(marked), block.offsets))


def _repeated_lines(block: Block) -> np.ndarray:
    """Per text, its lines with a word less the distinct ones among them."""
    starts, ends, _ = word_spans(block, LINE_FEED)
    lines, firsts = word_hashes(block, LINE_FEED)
    word_starts, _, _ = word_spans(block)
    has_word = np.searchsorted(word_starts, ends) > np.searchsorted(word_starts, starts)
    counts = np.zeros(block.n_texts, np.int64)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        if b - a > 1:
            own = np.sort(lines[a:b][has_word[a:b]])
            counts[i] = np.count_nonzero(own[1:] == own[:-1])
    return counts


def _repeated_words(words: np.ndarray, firsts: np.ndarray, size: int = 3) -> np.ndarray:
    hashes = windows(words, size)
    counts = np.zeros(len(firsts) - 1, np.int64)
    for i, (a, b) in enumerate(zip(firsts[:-1].tolist(), firsts[1:].tolist())):
        if b - a <= size:
            continue
        own = hashes[a:b - size + 1]
        ordered = np.sort(own)
        repeated = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(repeated):
            at = np.minimum(np.searchsorted(repeated, own), len(repeated) - 1)
            covered = np.zeros(b - a, bool)
            for shift in range(size):
                covered[shift:shift + len(own)] |= repeated[at] == own
            counts[i] = np.count_nonzero(covered)
    return counts


def base_failed(counts: Column) -> Column:
    """Whether a document with these counts breaks a base rule."""
    return (counts["n_words"] < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * counts["n_words"])


def host_verdicts(documents: DataFrame, max_failure_rate: float = MAX_HOST_FAILURE_RATE) -> DataFrame:
    """Judge hosts by their documents (columns ``host`` and boolean ``base_failed``).

    One row per host that is not null: ``n_documents``, ``n_failed``, the
    ``failure_rate`` shrunk by a beta prior, ``least_failure_rate`` (that rate
    less ``HOST_DOUBT`` standard deviations) and ``host_rejected``, which is true
    where the least rate is above the limit.  The prior has the mean failure rate
    of all documents and the strength that explains how far the hosts' rates
    spread beyond chance; when they spread no further than chance, or there is
    one host only, it is as strong as it may be.  Its mean is never above the
    limit: where most documents fail, the prior speaks for no host but against
    none either, so only a host's own documents can have it rejected.
    """
    hosts = saved(documents.where("host IS NOT NULL").groupBy("host").agg(
        F.count("*").alias("n_documents"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")), "host-counts")
    totals = hosts.agg(
        F.sum("n_failed").alias("failed"), F.sum("n_documents").alias("n"), F.count("*").alias("n_hosts"),
        F.sum(F.col("n_documents") * F.col("n_documents").cast("double")).alias("n_squared"),
        F.sum(F.col("n_failed") * F.col("n_failed") / F.col("n_documents")).alias("failed_squared")).first()
    strength, mean = _beta_prior(totals)
    rate = (F.col("n_failed") + F.lit(strength * min(mean, max_failure_rate))) / (F.col("n_documents") + F.lit(strength))
    deviation = F.sqrt(F.col("failure_rate") * (1 - F.col("failure_rate")) / (F.col("n_documents") + F.lit(strength + 1)))
    return (
        hosts.withColumn("failure_rate", rate)
        .withColumn("least_failure_rate", F.col("failure_rate") - HOST_DOUBT * deviation)
        .withColumn("host_rejected", F.col("least_failure_rate") > max_failure_rate)
    )


#: The prior counts as at least and at most so many documents.
_MIN_STRENGTH = 10.0
_MAX_STRENGTH = 1000.0


def _beta_prior(totals) -> tuple[float, float]:
    """Strength and mean of the prior by the method of moments for grouped yes-or-no counts."""
    if not totals["n"]:
        return _MIN_STRENGTH, 0.0
    n, n_hosts = float(totals["n"]), totals["n_hosts"]
    mean = totals["failed"] / n
    within = mean * (1 - mean)
    if n_hosts < 2 or within == 0:
        return _MAX_STRENGTH, mean
    spread = totals["failed_squared"] - n * mean * mean
    excess = (spread - (n_hosts - 1) * within) / (n - totals["n_squared"] / n)
    if excess <= 0:
        return _MAX_STRENGTH, mean
    return min(_MAX_STRENGTH, max(_MIN_STRENGTH, within / excess - 1)), mean


def judged(documents: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add ``kept`` to documents with ``host`` and ``base_failed``: false for base failures and rejected hosts.

    A document without a host is judged by the base rules alone.
    """
    rejected = verdicts.where("host_rejected").select("host", F.lit(True).alias("host_rejected"))
    return (
        documents.join(rejected, "host", "left")
        .withColumn("kept", ~F.col("base_failed") & F.col("host_rejected").isNull())
        .drop("host_rejected")
    )


def measured(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """One row per document: its id, ``host``, the counts of ``text_counts`` and ``base_failed``."""
    counted = docs.select(
        F.col(id_column), F.col(host_column).alias("host"), text_counts(text_column).alias("counts"))
    return counted.select(id_column, "host", "counts.*", base_failed(F.col("counts")).alias("base_failed"))


def keep_good_documents(docs: DataFrame, text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and whose host is not rejected, with their columns unchanged.

    Texts are measured twice, once to judge the hosts and once to filter, which
    is cheaper than moving them through a shuffle.
    """
    counts = text_counts(F.col(text_column))
    failures = docs.select(F.col(host_column).alias("host"), counts.alias("counts")).select(
        "host", base_failed(F.col("counts")).alias("base_failed"))
    rejected = saved(host_verdicts(failures).where("host_rejected").select(F.col("host").alias("rejected_host")), "rejected-hosts")
    passed = docs.select(F.struct("*").alias("row"), counts.alias("counts")).where(~base_failed(F.col("counts")))
    return passed.join(rejected, F.col("row")[host_column] == F.col("rejected_host"), "left_anti").select("row.*")
