"""Fingerprints of documents as homomorphic multiset hashes, in Spark's own expressions.

A text is the multiset of its paragraphs (lines).  Each paragraph is hashed to a
wide vector, and a text's fingerprint is the sum of these vectors, each lane
modulo a power of two.  So the order of paragraphs doesn't matter, and
:func:`joined` and :func:`removed` turn the fingerprint of a document into that
of the same document with paragraphs put in or taken out, without its text.

A paragraph's vector has two parts:

* ``identity``: its SHA-512 cut into lanes of 56 bits.  Texts with equal sums have
  the same paragraphs.
* ``phrases``: for each of its phrases (sentences, long ones in pieces) the single
  bits of a hash, so that a lane counts the phrases with that bit.  A lane's count
  less half of all phrases is a random projection of the text's phrase counts, and
  the distance between two such vectors estimates how much the texts share
  (the "tug of war" sketch of Alon, Matias and Szegedy).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything between two marks of the end of a sentence is a phrase; after 100 characters a new one begins.
PHRASE = r"[^.!?。\n]{1,100}"
#: Each hash has 64 bits, thus gives 64 lanes; the error of a likeness is about one over the root of all lanes.
PHRASE_HASHES = 2

_HEX_DIGITS = 14
_IDENTITY_LANES = 128 // _HEX_DIGITS
_IDENTITY_MASK = (1 << 4 * _HEX_DIGITS) - 1
# Two lanes of 30 bits lie in one number, each with a free bit above it that takes the carry and is cleared.
_ONES = (1 << 32) + 1
_LANES = ((1 << 30) - 1) * _ONES
_CARRIES = (1 << 30) * _ONES


def fingerprint(text: Column | str) -> Column:
    """The fingerprint of a text: a struct of the arrays ``identity`` and ``phrases``.

    A null text counts as empty, which is one empty paragraph without phrases.
    ``phrases`` begins with the number of phrases.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    digests = F.transform(F.split(text, "\n"), lambda paragraph: F.sha2(paragraph, 512))
    found = F.regexp_extract_all(text, F.lit(PHRASE), F.lit(0))
    hashed = lambda seed: lambda phrase: F.xxhash64(phrase, F.lit(seed))
    counts = [_bit_counts(F.transform(found, hashed(seed))) for seed in range(PHRASE_HASHES)]
    return F.struct(
        _named(digests, _identity).alias("identity"),
        F.concat(F.array(F.size(found).cast("bigint")), *counts).alias("phrases"))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _identity(digests: Column) -> Column:
    part = lambda i, digest: F.conv(F.substring(digest, 1 + i * _HEX_DIGITS, _HEX_DIGITS), 16, 10).cast("bigint")
    lane = lambda i: lambda total, digest: (total + part(i, digest)).bitwiseAND(F.lit(_IDENTITY_MASK))
    return F.array(*[F.aggregate(digests, F.lit(0).cast("bigint"), lane(i)) for i in range(_IDENTITY_LANES)])


def _bit_counts(hashes: Column) -> Column:
    """How many hashes have each bit: bits i and i + 32 in one number."""
    # a text has fewer phrases than a lane can count, so these sums need no remainder
    bits = lambda i: lambda total, value: total + F.call_function("shiftrightunsigned", value, i).bitwiseAND(F.lit(_ONES))
    return _named(hashes, lambda all_hashes: F.transform(
        F.sequence(F.lit(0), F.lit(31)), lambda i: F.aggregate(all_hashes, F.lit(0).cast("bigint"), bits(i))))


def joined(a: Column, b: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return F.struct(
        F.zip_with(a["identity"], b["identity"], lambda x, y: (x + y).bitwiseAND(F.lit(_IDENTITY_MASK))).alias("identity"),
        F.zip_with(a["phrases"], b["phrases"], lambda x, y: (x + y).bitwiseAND(F.lit(_LANES))).alias("phrases"))


def removed(a: Column, b: Column) -> Column:
    """The fingerprint of ``a`` without the paragraphs of ``b``, all of which it must hold."""
    return F.struct(
        F.zip_with(a["identity"], b["identity"], lambda x, y: (x - y).bitwiseAND(F.lit(_IDENTITY_MASK))).alias("identity"),
        F.zip_with(a["phrases"], b["phrases"], lambda x, y: (x.bitwiseOR(F.lit(_CARRIES)) - y).bitwiseAND(F.lit(_LANES))).alias("phrases"))


def likeness(a: Column, b: Column) -> Column:
    """About the share of phrases that two texts have in common, from their fingerprints: 0 to 1.

    It is 1 for equal fingerprints.  Texts without phrases are like their equals only.
    """
    projected_a, projected_b = _projection(a["phrases"]), _projection(b["phrases"])
    square_sum = lambda values: F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    distance = square_sum(F.zip_with(projected_a, projected_b, lambda x, y: x - y))
    lengths = square_sum(projected_a) + square_sum(projected_b)
    return F.when(a == b, 1.0).when(lengths > 0, F.greatest(F.lit(0.0), 1 - distance / lengths)).otherwise(0.0)


def _projection(phrases: Column) -> Column:
    """A number for each lane: phrases with the bit less phrases without it."""
    n, counts = phrases[0], F.slice(phrases, 2, 32 * PHRASE_HASHES)
    low = F.transform(counts, lambda x: (2 * x.bitwiseAND(F.lit((1 << 30) - 1)) - n).cast("double"))
    return F.concat(low, F.transform(counts, lambda x: (2 * F.shiftright(x, 32) - n).cast("double")))


def as_text(value: Column) -> Column:
    """A fingerprint as a string: its numbers in hexadecimal, joined by points."""
    return F.array_join(F.transform(F.concat(value["identity"], value["phrases"]), lambda x: F.lower(F.hex(x))), ".")
