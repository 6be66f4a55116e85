"""Linking quoted messages to their originals, and conversations in reply order without quotes.

A line that starts with one or more ``>`` quotes an earlier message; the number
of marks is its level.  Quoted and own lines are normalised and hashed, and
the hashes are matched within a conversation.  The message that a reply answers
showed each quoted line with one mark less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.work import WorkTables
from carelens.operators.sequence import max_before

QUOTE = r"^((?:[ \t]*>)+)[ \t]?"


def passage_hash(line: Column) -> Column:
    """A hash that ignores case, punctuation and spacing; null for a line without letters or digits."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.xxhash64(plain))


def quoted_lines(messages: DataFrame) -> DataFrame:
    """One row per line: conv_id, turn, its number, quote level (0: own), line without marks, and hash."""
    lines = messages.select("conv_id", "turn", F.posexplode(F.split("text", r"\r?\n")).alias("number", "raw"))
    level = F.length(F.regexp_replace(F.regexp_extract("raw", QUOTE, 1), r"[^>]", ""))
    line = F.regexp_replace("raw", QUOTE, "")
    return lines.select("conv_id", "turn", "number", level.alias("level"), line.alias("line"),
                        passage_hash(line).alias("hash"))


def parent_turns(lines: DataFrame) -> DataFrame:
    """(conv_id, turn, parent): the earlier message that a reply's quoted lines come from.

    First-level quotes decide.  Without any of known origin, deeper ones do: by the message that
    quoted the line with one mark less, or else by the one that wrote it.  The message that most
    such lines come from wins; deeper quotes settle ties, and then the later message.  Of several earlier messages with
    the same line, the last one before the reply counts as its origin.
    """
    # ``shown`` is the level at which a line stands in the message that it is sought in.
    level, here = F.col("level"), F.lit(None).cast("int")
    roles = F.filter(F.array(
        F.struct(level.alias("shown"), here.alias("rank")),
        F.struct((level - 1).alias("shown"), F.when(level == 1, 0).when(level > 1, 1).alias("rank")),
        F.struct(F.lit(0).alias("shown"), F.when(level > 1, 2).alias("rank")),
    ), lambda role: (role["shown"] == level) | role["rank"].isNotNull())
    keys = ["conv_id", "hash", "shown"]
    known = lines.where("hash is not null").select("conv_id", "turn", "hash", F.explode(roles).alias("role")).select(
        "conv_id", "turn", "hash", "role.*").groupBy(*keys, "turn").agg(
        F.max(F.when(F.col("rank").isNull(), F.col("turn"))).alias("own"),
        *[F.count_if(F.col("rank") == rank).alias(f"n{rank}") for rank in range(3)])
    # A line may occur in most messages, so the search for its last occurrence is spread over tasks.
    quoted = max_before(known, keys, "turn", "own", "origin").where("origin is not null and n0 + n1 + n2 > 0")
    votes = quoted.groupBy("conv_id", "turn", "origin").agg(*[F.sum(f"n{rank}").alias(f"n{rank}") for rank in range(3)])
    return votes.groupBy("conv_id", "turn").agg(F.max(F.struct("n0", "n1", "n2", "origin"))["origin"].alias("parent"))


def threads(parents: DataFrame, work: WorkTables) -> DataFrame:
    """Add ``thread``, the turn that opened a message's chain of replies, and ``depth``, the replies since.

    ``parents`` has (conv_id, turn, parent).  Each round doubles the distance over which a message
    knows its ancestor, so a chain of n replies takes about log2(n) rounds.  Only messages that
    have not reached the opening message take part in a round.
    """
    opens = F.col("parent").isNull()
    known = work.save(parents.select(
        "conv_id", "turn", F.coalesce("parent", "turn").alias("thread"),
        F.when(opens, 0).otherwise(1).cast("bigint").alias("depth"), opens.alias("done")), "threads")
    while known.where("not done").limit(1).count():
        upper = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("top"),
                             F.col("depth").alias("more"), F.col("done").alias("ended"))
        moved = known.where("not done").join(upper, ["conv_id", "thread"]).select(
            "conv_id", "turn", F.col("top").alias("thread"), F.col("depth") + F.col("more"), "ended")
        new = work.save(known.where("done").union(moved), "threads")
        work.drop(known)
        known = new
    return known.drop("done")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """The messages without quotes, in reply order: conv_id, thread, turn, parent, depth, role, text.

    ``messages`` has (conv_id, turn, role, text), where turns are numbered in the order of sending.
    The result is sorted by conv_id, thread, turn, role and text.  A thread is named by the turn that opened
    it, and within it every message follows the one that it answers.  A message that quotes nothing
    known opens a thread: its parent is null and its depth 0.

    A null text stays null, and a text of quotes alone becomes empty.  A message without conv_id or
    turn can't be placed: it is returned without thread and parent, with depth 0.  Different messages under one turn are all returned: their lines count together
    when replies are linked, so they share parent, thread and depth.  Equal rows are returned once.
    Other columns are ignored.
    """
    work = WorkTables(messages.sparkSession)
    placed = F.col("conv_id").isNotNull() & F.col("turn").isNotNull()
    numbered = messages.where(placed)
    own = F.filter(F.split("text", r"\r?\n"), lambda line: ~line.rlike(QUOTE))
    known = messages.select("conv_id", "turn", "role", "text").distinct().withColumn(
        "text", F.regexp_replace(F.array_join(own, "\n"), r"^\s+|\s+$", ""))
    parents = work.save(numbered.select("conv_id", "turn").distinct().join(
        parent_turns(quoted_lines(numbered)), ["conv_id", "turn"], "left"), "reply-parents")
    linked = threads(parents, work).join(parents, ["conv_id", "turn"]).join(known, ["conv_id", "turn"])
    loose = known.where(~placed).withColumns({
        "thread": F.lit(None).cast("bigint"), "parent": F.lit(None).cast("bigint"), "depth": F.lit(0).cast("bigint")})
    return linked.unionByName(loose).select(
        "conv_id", "thread", "turn", "parent", "depth", "role", "text").orderBy("conv_id", "thread", "turn", "role", "text")
