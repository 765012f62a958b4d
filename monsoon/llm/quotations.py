"""Conversations from messages that quote each other, with DataFrame functions only.

A reply repeats earlier messages in lines that begin with ``>``, one mark for
each level.  Every quoted line is hashed after normalisation and joined to
the first message of its thread that wrote it.  A message answers the one
that most of its first-level quotes come from, or those of the next level
when no message has written them.  Following the answers up
gives each message its conversation and its depth in it; the quotes
themselves are left out of the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.session import use_checkpoint_root

_QUOTE = r"^\s*>[\s>]*"
# The line with which mail programs introduce a quote, in four languages.
_INTRODUCTION = r"(?i)^\s*(on|am|le|el)\b.*\b(wrote|schrieb|a écrit|escribió)\b.*:\s*$"


def quote_level(line: Column) -> Column:
    """How many quote marks a line begins with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _QUOTE, 0), "[^>]", ""))


def _normalised(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _QUOTE, "")), r"[^\p{L}\p{N}]+", " "))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` -> reply-ordered conversations without quotes.

    Returns per message ``conv_id``, ``turn``, ``role``, ``text`` (its own
    lines), ``n_quoted`` (quoted lines with a letter or digit), ``reply_to``
    (turn it answers, null for none), ``root`` (turn that began its
    conversation) and ``depth`` (answers between the two).  Ordering by
    ``conv_id, root, depth, turn`` reads each conversation in reply order.

    A quote counts only for an earlier turn of the same thread; of equal
    lines the earliest is the original.  Only quotes of the shallowest level
    with an original decide what a message answers.  When two messages supply as many
    lines, the later one is answered.  Null texts are empty.  Rows without
    conv_id or turn answer nothing and are their own root.  Repeated rows
    stay, with equal results.
    """
    use_checkpoint_root(messages.sparkSession)
    lines = F.split(F.coalesce("text", F.lit("")), r"\r?\n")
    parsed = messages.select(
        "conv_id", "turn", "role",
        F.filter(lines, lambda line: (quote_level(line) == 0) & ~line.rlike(_INTRODUCTION)).alias("own"),
        F.filter(lines, lambda line: (quote_level(line) > 0) & (_normalised(line) != "")).alias("quoted"),
    )
    quoting = parsed.filter(F.size("quoted") > 0).select("conv_id", "turn", F.explode("quoted").alias("line"))
    quotes = quoting.select("conv_id", "turn", quote_level(F.col("line")).alias("level"), F.xxhash64(_normalised(F.col("line"))).alias("passage")).distinct()
    originals = (
        parsed.select("conv_id", F.col("turn").alias("source"), F.explode("own").alias("line"))
        .select("conv_id", "source", _normalised(F.col("line")).alias("line")).filter("line != ''")
        .groupBy("conv_id", F.xxhash64("line").alias("passage")).agg(F.min("source").alias("source"))
    )
    answers = (
        quotes.join(originals, ["conv_id", "passage"]).filter("source < turn")
        .groupBy("conv_id", "turn", "level", "source").agg(F.count("*").alias("n"))
        .groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("level"), "n", "source"))["source"].alias("reply_to"))
    )
    # Every message points to the one it answers; each round doubles the distance
    # of those that have not reached the start of their conversation.
    active = answers.select("conv_id", "turn", "reply_to", F.col("reply_to").alias("root"), F.lit(1).cast("long").alias("depth")).checkpoint()
    paths = active.limit(0)
    while not active.isEmpty():
        further = paths.unionByName(active).select("conv_id", F.col("turn").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        moved = active.join(further, ["conv_id", "root"], "left").checkpoint()
        paths = paths.unionByName(moved.filter("next is null").select(paths.columns))
        active = moved.filter("next is not null").select(
            "conv_id", "turn", "reply_to", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth")
        )
    return parsed.join(paths, ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", F.trim(F.array_join("own", "\n"), F.lit(" \n\t")).alias("text"), F.size("quoted").alias("n_quoted"),
        "reply_to", F.coalesce("root", "turn").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"),
    )
