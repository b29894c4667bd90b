"""Near-duplicate documents by bottom-k sketches of one hash function.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75; linked documents form a group, also through others.

1. One pass hashes every shingle once.  A document's sketch is the ``k``
   smallest hashes of its set; documents with equal sets share one
   representative from here on.
2. Inverted lists: for each retained hash, the documents that retain it.  Two
   similar documents share at least half of their retained hashes, so each
   document enters only the lists of its rarest ones, and a passage that very
   many documents share makes no list unless it is most of their text.
3. The documents of a list are tied to its first one.  That gives families:
   any two similar documents are in the same family.
4. Inside a family the sketch of the union of two sets estimates their
   similarity; pairs that may reach the limit are decided on the full sets.
   Documents already in one group need no further test, so only links that join
   groups leave a task, not all pairs.
5. A large family is cut into blocks that fit a task.  Each document goes to one
   block, and a few go to all, which ties a group that spans blocks together.
   Then only documents outside the family's largest group are compared with all
   others, so a family of copies is shuffled about once, whatever its size.

A pair at exactly 0.75 shares 48 or more of 64 retained hashes on average with
a standard deviation below 3.5, and both filters allow for more than four and
a half of these.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from favorank.llm.storage import bit_filter, bit_position, filter_bits, has_bit, lists, numbers, saved
from favorank.llm.words import blocks, mix, shingle_sets
from favorank.operators.components import connected_components

SHINGLE_WORDS = 5
#: The least similarity of a link, as a fraction in whole numbers.
SIMILARITY = (75, 100)
SKETCH_SIZE = 64
#: Documents of a family that one block holds.
BLOCK_DOCUMENTS = 512
#: About so many documents of a large family are in each of its blocks.
COMMON_DOCUMENTS = 32
_DEVIATIONS = 4.6


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, similarity: tuple[int, int] = SIMILARITY,
                          sketch_size: int = SKETCH_SIZE) -> DataFrame:
    """One row per input row: the id, ``n_shingles`` (size of its set) and ``component_id`` (smallest id of its group).

    Words are runs of bytes other than ASCII white space, A-Z lower-cased.  A
    text of fewer than ``shingle_words`` words is one shingle.  A text without
    words (null, empty, blank) has none and is a group of its own, as is a row
    without an id (its ``component_id`` is null).  Rows that repeat an id count
    as the same document.  Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketches = saved(
        texts.select("id", _sketch(shingle_words, sketch_size)("text").alias("s")).select("id", "s.*"), "sketches")
    representatives = saved(
        sketches.where("set_id IS NOT NULL AND id IS NOT NULL").groupBy("set_id")
        .agg(F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "representatives")
    families = _families(_rarest_hashes(representatives, similarity, sketch_size))
    links = _links(texts, families, shingle_words, similarity, sketch_size)
    links = links.union(_repeated_ids(sketches, representatives))
    groups = connected_components(links)
    members = representatives.select("set_id", "node").join(groups, "node", "left")
    component = members.select("set_id", F.coalesce("component", "node").alias("component"))
    return (
        sketches.drop("sketch").join(component, "set_id", "left")
        .select(F.col("id").alias(id_column), "n_shingles",
                F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
    )


def _repeated_ids(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Edges (a, b) between the sets of rows that share an id but not a text."""
    sets = sketches.where("set_id IS NOT NULL AND id IS NOT NULL").select("id", "set_id")
    first = sets.groupBy("id").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last")).where("first < last")
    pairs = sets.join(saved(first, "repeated-ids"), "id").where("set_id > first").select("set_id", "first").distinct()
    nodes = representatives.select("set_id", "node")
    return pairs.join(nodes, "set_id").select("first", F.col("node").alias("a")).join(
        nodes.select(F.col("set_id").alias("first"), F.col("node").alias("b")), "first").select("a", "b")


def _sketch(shingle_words: int, sketch_size: int):
    """Size and identity of a text's shingle set, and its smallest hashes."""

    @F.arrow_udf("n_shingles bigint, set_id binary, sketch array<bigint>")
    def sketch(texts: pa.Array) -> pa.Array:
        sizes, names, kept = [], [], []
        for block in blocks(texts):
            for shingles in shingle_sets(block, shingle_words):
                sizes.append(len(shingles))
                names.append(_set_id(shingles))
                kept.append(shingles[:sketch_size].view(np.int64))
        flat = np.concatenate(kept) if kept else np.zeros(0, np.int64)
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists(flat, np.array([len(k) for k in kept], np.int64), pa.int64())],
            ["n_shingles", "set_id", "sketch"])

    return sketch.asNondeterministic()


def _set_id(shingles: np.ndarray) -> bytes | None:
    """128 bits that name a set; none for the empty set."""
    if not len(shingles):
        return None
    return np.array([shingles.sum(), mix(shingles + np.uint64(len(shingles))).sum()], np.uint64).tobytes()


def _shared_at_least(similarity: tuple[int, int], sketch_size: int) -> Column:
    """How many retained hashes a document shares with any other that is similar enough.

    Exact while both sets are retained whole, else with the allowance named above.
    """
    share = similarity[0] / similarity[1]
    sampled = math.floor(sketch_size * share - _DEVIATIONS * math.sqrt(sketch_size * share * (1 - share)))
    whole = F.ceil(F.col("n_shingles") * similarity[0] / similarity[1])
    return F.when(F.col("n_shingles") <= int(sketch_size * share), whole).otherwise(F.lit(max(1, sampled)))


def _rarest_hashes(representatives: DataFrame, similarity: tuple[int, int], sketch_size: int) -> DataFrame:
    """(hash, node): each document under as many of its rarest shared hashes as a partner can't all lack."""
    retained = representatives.select("node", "n_shingles", F.explode("sketch").alias("hash"))
    shared = retained.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1")
    per_document = (
        retained.join(shared, "hash").groupBy("node", "n_shingles")
        .agg(F.sort_array(F.collect_list(F.struct("n", "hash"))).alias("by_rarity"))
    )
    # a document has at most sketch_size hashes, so the list is short
    n_listed = F.size("by_rarity") - _shared_at_least(similarity, sketch_size) + 1
    return (
        per_document.withColumn("n_listed", n_listed.cast("int")).where("n_listed > 0")
        .select("node", F.explode(F.slice("by_rarity", F.lit(1), F.col("n_listed"))).alias("entry"))
        .select("entry.hash", "node")
    )


def _families(listed: DataFrame) -> DataFrame:
    """(node, family) for every document that shares a list with another."""
    listed = saved(listed, "inverted-lists")
    first = listed.groupBy("hash").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1")
    ties = listed.join(first, "hash").where("node <> first").select(F.col("node").alias("a"), F.col("first").alias("b"))
    others = saved(connected_components(ties), "families")
    heads = others.select(F.col("component").alias("node"), F.col("component").alias("family")).distinct()
    return others.select("node", F.col("component").alias("family")).union(heads)


def _links(texts: DataFrame, families: DataFrame, shingle_words: int, similarity: tuple[int, int],
           sketch_size: int) -> DataFrame:
    """Edges (a, b) that join the similar documents of each family."""
    sizes = families.groupBy("family").agg(F.count("*").alias("n_members"))
    members = saved(families.join(sizes, "family"), "members")

    def similar(tasks: DataFrame) -> DataFrame:
        tasks = saved(tasks, "comparisons")
        n_bits = filter_bits(tasks.count())
        sets = _sets_of(texts, bit_filter(tasks.select("node"), n_bits), n_bits, shingle_words)
        node_type = tasks.schema["node"].dataType.simpleString()
        return saved(sets.join(tasks, "node").groupBy("task").applyInArrow(
            _compare(similarity, sketch_size), f"a {node_type}, b {node_type}"), "similar")

    links = similar(_block_tasks(members))
    large = members.where(F.col("n_members") > BLOCK_DOCUMENTS)
    if large.isEmpty():
        return links
    rest = saved(_outside_largest_group(large, connected_components(links)), "outside-largest-group")
    return links if rest.isEmpty() else links.union(similar(_rest_tasks(rest)))


def _block(n_documents: Column) -> tuple[Column, Column]:
    """How many blocks so many documents need, and the block of a document."""
    n_blocks = F.ceil(n_documents / BLOCK_DOCUMENTS).cast("int")
    return n_blocks, F.pmod(F.xxhash64("node"), F.greatest(n_blocks, F.lit(1))).cast("int")


def _block_tasks(members: DataFrame) -> DataFrame:
    """(node, family, known, task): each document once, and a few of each large family in all of its blocks.

    Small families travel many to a task.
    """
    n_blocks, block = _block(F.col("n_members"))
    few = F.pmod(F.xxhash64("node", F.lit("common")), F.col("n_members")) < COMMON_DOCUMENTS
    n_tasks = 1 + members.count() // (2 * BLOCK_DOCUMENTS)
    blocks_of = F.when((n_blocks > 1) & few, F.sequence(F.lit(0), n_blocks - 1)).otherwise(F.array(block))
    alone = F.pmod(F.xxhash64("family"), F.lit(n_tasks))
    return members.select("node", "family", "n_members", F.explode(blocks_of).alias("block")).select(
        "node", "family", F.col("node").alias("known"),
        F.when(F.col("n_members") <= BLOCK_DOCUMENTS, alone).otherwise(F.xxhash64("family", "block")).alias("task"))


def _outside_largest_group(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the families that are not one group yet: their group ``known`` and whether it is the ``largest``."""
    known = saved(members.join(groups, "node", "left").select("node", "family", F.coalesce("component", "node").alias("known")), "known-groups")
    sizes = known.groupBy("family", "known").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("family").agg(F.max(F.struct("n", "known")).alias("top"), F.sum("n").alias("n_members")).where("top.n < n_members")
    largest = saved(largest.select("family", F.col("top.known").alias("top"), F.col("top.n").alias("n_top"), (F.col("n_members") - F.col("top.n")).alias("n_rest")), "largest-groups")
    return known.join(largest, "family").withColumn("largest", F.col("known") == F.col("top")).drop("top")


def _rest_tasks(members: DataFrame) -> DataFrame:
    """(node, family, known, task) that bring each document outside the largest group together with every other of its family.

    The rest fills the first blocks and the largest group those after them; a
    task compares two blocks, of which one is of the rest.
    """
    rest_blocks, rest_block = _block(F.col("n_rest"))
    top_blocks, top_block = _block(F.col("n_top"))
    block = F.when(F.col("largest"), rest_blocks + top_block).otherwise(rest_block)
    others = F.sequence(F.lit(0), F.when(F.col("largest"), rest_blocks - 1).otherwise(rest_blocks + top_blocks - 1))
    return members.select("node", "family", "known", block.alias("block"), F.explode(others).alias("other")).select(
        "node", "family", "known", F.xxhash64("family", F.least("block", "other"), F.greatest("block", "other")).alias("task"))


def _sets_of(texts: DataFrame, wanted: np.ndarray, n_bits: int, shingle_words: int) -> DataFrame:
    """(node, shingles) of the documents with words that the filter lets through."""
    schema = f"node {texts.schema['id'].dataType.simpleString()}, shingles binary"

    def read_again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has_bit(wanted, numbers(batch["position"]))))
            shingles = [s.tobytes() for block in blocks(batch["text"]) for s in shingle_sets(block, shingle_words)]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(shingles, pa.binary())], ["node", "shingles"])

    return (
        texts.where("id IS NOT NULL").select("id", "text", bit_position("id", n_bits).alias("position"))
        .mapInArrow(read_again, schema).where("length(shingles) > 0")
    )


def _compare(similarity: tuple[int, int], sketch_size: int):
    def compare(table: pa.Table) -> pa.Table:
        order = np.argsort(numbers(table["family"]), kind="stable")
        table = table.take(pa.array(order))
        family = numbers(table["family"])
        bounds = np.flatnonzero(np.concatenate([[True], family[1:] != family[:-1], [True]]))
        a, b = [], []
        nodes = table["node"].combine_chunks()
        known = numbers(table["known"].combine_chunks().dictionary_encode().indices)
        shingles = table["shingles"]
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in shingles[start:end]]
            for i, j in joining_links(sets, known[start:end], similarity, sketch_size):
                a.append(start + i)
                b.append(start + j)
        return pa.table({"a": nodes.take(pa.array(a, pa.int64())), "b": nodes.take(pa.array(b, pa.int64()))})

    return compare


def joining_links(sets: list[np.ndarray], known: np.ndarray, similarity: tuple[int, int], sketch_size: int) -> list[tuple[int, int]]:
    """Pairs of similar sets, enough to connect each group; every pair not yet connected is tested.

    Each set is a sorted array of distinct hashes.  Sets with the same number in
    ``known`` are in one group already.
    """
    n = len(sets)
    part, total = similarity
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    retained = np.minimum(sizes, sketch_size)
    width = int(retained.max())
    inside = np.arange(width) < retained[:, None]
    sketches = np.where(inside, codes[np.minimum(starts[:, None] + np.arange(width), len(codes) - 1)], -1)
    # a set that is retained whole covers all hashes, else those up to its last retained one
    covers = np.where(sizes <= sketch_size, len(codes), sketches.max(axis=1))
    flags = np.zeros(len(codes) + 1, bool)
    group = known.copy()
    links = []
    for i in range(n - 1):
        others = i + 1 + np.flatnonzero(group[i + 1:] != group[i])
        if not len(others):
            continue
        own = sketches[i, :retained[i]]
        flags[own] = True
        reach = np.minimum(covers[others], covers[i])
        theirs = sketches[others]
        in_reach = (theirs >= 0) & (theirs <= reach[:, None])
        common = (flags[theirs] & in_reach).sum(axis=1)
        union = np.searchsorted(own, reach, "right") + in_reach.sum(axis=1) - common
        flags[own] = False
        share = part / total
        slack = _DEVIATIONS * np.sqrt(share * (1 - share) / np.maximum(union, 1))
        others = others[common >= (share - slack) * union]
        if not len(others):
            continue
        lengths = sizes[others]
        begin = np.cumsum(lengths) - lengths
        places = np.arange(lengths.sum()) + np.repeat(starts[others] - begin, lengths)
        own = codes[starts[i]:starts[i] + sizes[i]]
        flags[own] = True
        common = np.add.reduceat(flags[codes[places]].astype(np.int64), begin)
        flags[own] = False
        for j in others[total * common >= part * (sizes[i] + lengths - common)].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links
