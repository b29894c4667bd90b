"""Training data from pairs of a chosen and a rejected conversation.

The turns that both conversations begin with are the prompt and are rendered
once; what follows on either side is its completion.  In completions the
assistant's messages are marked for training and all others are masked.

The result has one row for each message, so a conversation of any length is
spread over tasks.  No conversation is gathered or sorted for this: messages
have a total order (turn, role, digest of the text), so the common beginning ends
at the smallest message that only one side has, which is a plain minimum.  Only
digests are compared; texts meet one small row for each pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from favorank.llm.storage import saved

#: How a message is written; ``{role}`` and ``{text}`` stand for its columns.
TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
TRAINED_ROLE = "assistant"


def preference_messages(chosen: DataFrame, rejected: DataFrame, pair_column: str = "conv_id",
                        template: str = TEMPLATE, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Rendered messages of all pairs; both inputs have ``pair_column``, ``turn``, ``role`` and ``text``.

    One row per message: the pair, ``part`` (``prompt``, ``chosen`` or
    ``rejected``), ``turn``, ``role``, the rendered ``content`` and ``trained``
    (false for all of the prompt).  Order by turn, role and content to put a
    part together.

    Messages of one turn and role have no order among themselves, and exact
    repeats count once.  Messages without a turn come last; a null role or text
    counts as empty.  Equal conversations are all prompt, and a pair with one side
    only is all completion.  Rows without a pair id belong to no pair and are left
    out.  Other columns are not read.  Both inputs are read twice.
    """
    def side(messages: DataFrame, in_chosen: bool) -> DataFrame:
        role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
        return messages.where(F.col(pair_column).isNotNull()).select(
            F.col(pair_column).alias("pair"), F.lit(in_chosen).alias("in_chosen"), text.alias("text"),
            F.struct(F.col("turn").isNull().alias("no_turn"), F.col("turn"), role.alias("role"), F.unhex(F.md5(text)).alias("digest")).alias("message"))

    messages = side(chosen, True).union(side(rejected, False))
    found = messages.groupBy("pair", "message").agg(F.count_if("in_chosen").alias("n_chosen"), F.count_if(~F.col("in_chosen")).alias("n_rejected"))
    one_sided = (F.col("n_chosen") == 0) | (F.col("n_rejected") == 0)
    pairs = saved(found.groupBy("pair").agg(
        F.min(F.when(one_sided, F.col("message"))).alias("parting"),
        F.max(F.greatest("n_chosen", "n_rejected") > 1).alias("has_repeats")), "preference-pairs")

    after = F.col("message") >= F.col("parting")
    part = F.when(after, F.when(F.col("in_chosen"), "chosen").otherwise("rejected")).otherwise("prompt")
    # the prompt is taken from the chosen side
    placed = messages.join(pairs, "pair").where(F.col("in_chosen") | after).withColumn("part", part)
    once = placed.where(~F.col("has_repeats")).union(placed.where("has_repeats").dropDuplicates(["pair", "part", "message"]))
    return once.select(
        F.col("pair").alias(pair_column), "part", "message.turn", "message.role", _rendered(template).alias("content"),
        ((F.col("part") != "prompt") & (F.col("message.role") == trained_role)).alias("trained"))


def _rendered(template: str) -> Column:
    columns = {"{role}": F.col("message.role"), "{text}": F.col("text")}
    pieces = []
    for i, piece in enumerate(template.replace("{text}", "\0{text}\0").replace("{role}", "\0{role}\0").split("\0")):
        pieces.append(columns[piece] if i % 2 else F.lit(piece))
    return F.concat(*pieces)
