"""Languages of documents by Bayesian fusion of evidence.

Four kinds of evidence are multiplied for each language:

* the likelihood of the text under a model of byte trigrams, trained on a
  bounded sample of the texts labelled with each language;
* what the declared markup language says about the language, learnt from how
  often texts with that declaration turned out to be in each language;
* the host's prior, from its other documents;
* smoothed by the prior of its domain, which is smoothed by that of the address
  suffix, which is smoothed by that of all documents.

Counts are sums of per-document probabilities by key, combined in each task
before the shuffle; one row for each host and declaration comes back.  Besides
the known languages there is ``und`` for text that fits none of them.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favorank.llm.storage import lists, saved
from favorank.llm.words import Block, blocks, in_ranges

UNDETERMINED = "und"
#: About so many texts of each language are sampled for the text model.
TRAINING_TEXTS = 20_000
#: Languages in the text model, which takes 256 KiB for each.
MAX_LANGUAGES = 200
#: Trigrams overlap and repeat, so each counts as this share of an independent one, up to a limit.
TRIGRAM_WEIGHT = 0.3
MAX_EVIDENCE = 50.0
#: A key's counts weigh against the next wider one as this many documents do.
SMOOTHING = 5.0

_BUCKETS = 1 << 16
_NOT_LETTERS = ((0x00, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


def _trigrams(block: Block) -> np.ndarray:
    """A bucket for each byte but the last two of a text; ``_BUCKETS`` where a trigram would cross its end."""
    data = block.data | np.uint8(0x20) * in_ranges(block.data, ((0x41, 0x5A),))
    data = np.where(in_ranges(block.data, _NOT_LETTERS), np.uint8(0x20), data).astype(np.uint32)
    buckets = np.full(len(data), _BUCKETS, np.uint32)
    if len(data) > 2:
        buckets[:-2] = (data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(16)
    last = block.offsets[1:]
    for back in (1, 2):
        buckets[last[last >= back] - back] = _BUCKETS
    return buckets


def train_text_model(labelled: DataFrame, text_column: str = "text", language_column: str = "lang",
                     training_texts: int = TRAINING_TEXTS, max_languages: int = MAX_LANGUAGES) -> tuple[list[str], np.ndarray]:
    """The languages found, with ``und`` last, and each trigram bucket's log-likelihood in each.

    The sample holds all texts of a language, or about ``training_texts`` chosen
    by a hash of the text if there are more, so a rare language is in the model
    however large the table is.  Copies of a text count once.  Rows without a text
    or language are left out.  Of more than ``max_languages`` labels, as in a
    column with other things in it, those with the most texts are learnt.
    """
    labelled = labelled.select(F.col(text_column).alias("text"), F.col(language_column).alias("language")).where(
        "text IS NOT NULL AND language IS NOT NULL")
    place = F.xxhash64("text")
    # by distinct texts, so that a language of many copies isn't missed either
    n_texts = F.approx_count_distinct(place)
    shares = (
        labelled.groupBy("language").agg(n_texts.alias("n_texts")).orderBy(F.desc("n_texts"), "language").limit(max_languages)
        .select("language", (F.lit(float(training_texts)) / F.col("n_texts")).alias("share"))
    )
    sample = labelled.join(F.broadcast(shares), "language").where(
        (F.col("share") >= 1) | (F.abs(place.cast("double")) < F.col("share") * float(1 << 63))).select("text", "language").distinct()

    # all texts of a language in one task, as they are a bounded sample; one row comes back for each
    rows = sample.repartition(8, "language").mapInArrow(_learn_trigrams, "language string, likelihoods binary").collect()
    learnt = {language: np.frombuffer(bytes(likelihoods), np.float32) for language, likelihoods in rows}
    languages = sorted(learnt)
    model = np.full((len(languages) + 1, _BUCKETS + 1), -np.log(_BUCKETS), np.float32)
    for row, language in zip(model, languages):
        row[:-1] = learnt[language]
    model[:, -1] = 0
    return [*languages, UNDETERMINED], model


def _learn_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each language's log-likelihood of every trigram bucket."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch["language"].to_pylist()
        for block in blocks(batch["text"]):
            buckets = _trigrams(block)
            for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist())):
                counts = totals.setdefault(languages[block.first_row + i], np.zeros(_BUCKETS + 1, np.int64))
                np.add.at(counts, buckets[a:b], 1)
    for language, counts in totals.items():
        likelihoods = np.log((counts[:-1] + 0.5) / (counts[:-1].sum() + 0.5 * _BUCKETS)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([likelihoods.tobytes()], pa.binary())], ["language", "likelihoods"])


def text_evidence(model: np.ndarray):
    """A column function from texts to the log-likelihood in each language; all equal for texts under three bytes."""

    def score(texts: pa.Array) -> pa.Array:
        return _score(texts, model)

    return F.arrow_udf(score, T.ArrayType(T.DoubleType())).asNondeterministic()


def _score(texts: pa.Array, model: np.ndarray) -> pa.Array:
    found = []
    for block in blocks(texts):
        buckets = _trigrams(block)
        n = np.maximum(np.diff(block.offsets) - 2, 0)
        sums = np.zeros((len(n), len(model)))
        some = n > 0
        if some.any():
            # texts under three bytes add nothing to the text before them
            starts = block.offsets[:-1][some]
            for language, row in enumerate(model):
                sums[some, language] = np.add.reduceat(row[buckets], starts, dtype=np.float64)
        weight = np.minimum(n * TRIGRAM_WEIGHT, MAX_EVIDENCE) / np.maximum(n, 1)
        found.append(sums * weight[:, None])
    scores = np.concatenate(found) if found else np.zeros((0, len(model)))
    return lists(scores.ravel(), np.full(len(scores), len(model)), pa.float64())


def _posterior(log_scores: Column) -> Column:
    """Probabilities in proportion to the exponentials of an array."""
    top = F.array_max(log_scores)
    scores = F.transform(log_scores, lambda x: F.exp(x - top))
    total = F.aggregate(scores, F.lit(0.0), lambda a, b: a + b)
    return F.transform(scores, lambda x: x / total)


def _added(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: x + y)


def _logs(a: Column) -> Column:
    return F.transform(a, lambda x: F.ln(x))


def _sums(n_languages: int, column: str) -> Column:
    """Element-wise sums of an array column."""
    return F.array(*[F.sum(F.col(column)[i]) for i in range(n_languages)])


def _smoothed(sums: str, n: str, prior: str, less: Column | None = None) -> Column:
    """Shares of the languages in ``sums``, with a wider prior that counts as ``SMOOTHING`` documents."""
    added = F.zip_with(sums, prior, lambda s, p: s + F.lit(SMOOTHING) * p)
    if less is None:
        return F.transform(added, lambda x: x / (F.col(n) + F.lit(SMOOTHING)))
    return F.zip_with(added, less, lambda x, own: F.greatest(x - own, F.lit(1e-9)) / (F.col(n) - 1 + F.lit(SMOOTHING)))


def identify_languages(evidence: DataFrame, languages: list[str], again: DataFrame | None = None) -> DataFrame:
    """Add ``language`` and ``probability`` to documents with their evidence.

    ``evidence`` has ``text_scores`` (of :func:`text_evidence`) and the strings
    ``declared``, ``suffix``, ``domain`` and ``host``, each of which may be null:
    it then says nothing, and a null host falls back on its domain and so on.
    With no evidence at all the language is that of most documents.  The rows
    are read twice; ``again`` may give the same documents with more columns for
    the second time, which are passed through.
    """
    n = len(languages)
    first = evidence.select("declared", "suffix", "domain", "host", _posterior(F.col("text_scores")).alias("p"))
    hosts = saved(first.groupBy("suffix", "domain", "host", "declared").agg(_sums(n, "p").alias("sums"), F.count("*").alias("n")), "hosts")
    overall = hosts.agg(_sums(n, "sums").alias("sums"), F.sum("n").alias("n")).first()
    total = overall["n"] or 0
    shares = [(s + 1) / (total + n) for s in (overall["sums"] if total else [0.0] * n)]
    everywhere = F.array(*[F.lit(float(s)) for s in shares])

    by_declaration = hosts.where("declared IS NOT NULL").groupBy("declared").agg(_sums(n, "sums").alias("sums"), F.sum("n").alias("n"))
    declarations = saved(
        by_declaration.withColumn("prior", everywhere)
        .select("declared", _logs(F.zip_with(_smoothed("sums", "n", "prior"), "prior", lambda a, b: a / b)).alias("declared_scores")),
        "declarations")

    def level(*keys: str) -> DataFrame:
        return hosts.groupBy(*keys).agg(_sums(n, "sums").alias("sums"), F.sum("n").alias("n"))

    suffixes = level("suffix").withColumn("prior", everywhere).select("suffix", _smoothed("sums", "n", "prior").alias("prior"))
    domains = _joined(level("suffix", "domain"), suffixes, "suffix").select(
        "suffix", "domain", _smoothed("sums", "n", "prior").alias("prior"))
    priors = saved(
        _joined(level("suffix", "domain", "host"), domains, "suffix", "domain")
        .select("suffix", "domain", "host", F.col("sums").alias("host_sums"), F.col("n").alias("host_n"), F.col("prior").alias("host_prior")),
        "host-priors")

    rows = (evidence if again is None else again).withColumn("own", _posterior(F.col("text_scores")))
    rows = _joined(rows.join(declarations, "declared", "left"), priors, "suffix", "domain", "host")
    prior = _smoothed("host_sums", "host_n", "host_prior", less=F.col("own"))
    scores = _added(F.col("text_scores"), _logs(prior))
    scores = F.when(F.col("declared_scores").isNull(), scores).otherwise(_added(scores, F.col("declared_scores")))
    rows = rows.withColumn("posterior", _posterior(scores)).withColumn("probability", F.array_max("posterior"))
    names = F.array(*[F.lit(name) for name in languages])
    return rows.withColumn("language", F.element_at(names, F.array_position("posterior", F.col("probability")).cast("int"))).drop(
        "own", "host_sums", "host_n", "host_prior", "declared_scores", "posterior")


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """Left rows with the right row of equal keys, where null equals null."""
    right = right.select(*[F.col(k).alias(f"right_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"right_{k}")) for k in keys])
    return left.join(right, same, "left").drop(*[f"right_{k}" for k in keys])


def page_evidence(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """``page_id`` and the evidence of web pages (``page_id``, ``url``, ``html``): visible text, declaration and address."""
    text = F.regexp_replace("html", r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    host = F.nullif(F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    declared = F.nullif(F.lower(F.regexp_extract("html", r"(?i)<html\b[^>]*\slang\s*=\s*[\"']?([a-z]{2,3})\b", 1)), F.lit(""))
    return pages.select(
        "page_id", text_evidence(model)(text).alias("text_scores"), declared.alias("declared"), host.alias("host"),
        F.substring_index(host, ".", -2).alias("domain"), F.substring_index(host, ".", -1).alias("suffix"))


def keep_known_languages(docs: DataFrame, model: tuple[list[str], np.ndarray], least_probability: float = 0.5,
                         text_column: str = "text", declared_column: str = "lang", host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` in one of the model's languages with at least that probability, with their columns unchanged."""
    languages, likelihoods = model
    evidence = [
        text_evidence(likelihoods)(text_column).alias("text_scores"), F.lower(declared_column).alias("declared"),
        F.lit(None).cast("string").alias("suffix"), F.lit(None).cast("string").alias("domain"), F.col(host_column).alias("host")]
    found = identify_languages(docs.select(*evidence), languages, docs.select(F.struct("*").alias("row"), *evidence))
    return found.where((F.col("language") != UNDETERMINED) & (F.col("probability") >= least_probability)).select("row.*")
