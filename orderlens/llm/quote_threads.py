"""Conversations from messages that quote each other.

Replies carry what they answer as lines marked with ``>``, nested once more for
every earlier message. The quote levels are parsed, each quoted passage is
normalised and hashed, and the hash finds the original message. Following
these links gives conversations in reply order, without the quotes. Built-in
column functions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.common import let, stored

# A quote mark, perhaps after others, and the one space that follows it.
QUOTE = r"^(?: {0,3}+>)++ ?"


def _lines(text: Column) -> Column:
    """The lines with their quote level, as (level, line)."""
    def parse(line: Column) -> Column:
        return let(F.regexp_extract(line, QUOTE, 0), lambda mark: F.struct(
            F.length(F.regexp_replace(mark, "[^>]", "")).alias("level"),
            F.substring(line, F.length(mark) + 1, F.lit(2**31 - 1)).alias("line")))

    return F.transform(F.split(F.regexp_replace(text, "\r\n?", "\n"), "\n"), parse)


def _levels(lines: Column) -> Column:
    """The normalised text of each quote level that occurs, from 0 on."""
    def normal(level: Column) -> Column:
        own = F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"])
        return F.trim(F.regexp_replace(F.lower(F.array_join(own, " ")), r"\s+", " "))

    present = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0)), F.transform(lines, lambda x: x["level"]))))
    return F.transform(present, normal)


def _key(texts: Column) -> Column:
    return F.md5(F.array_join(texts, "\x01"))


def parse_messages(messages: DataFrame, id_col: str, text: str, author: str) -> DataFrame:
    """One row per distinct message, with the hashes that link it.

    ``whole`` stands for the message with all its quotes. ``start`` is its own
    text with the passage that it quotes first, and ``answers`` the same two of
    the message that it answers, as its quotes show them; deeper quotes may have
    been trimmed. ``own`` and ``passage`` are the first of each alone.
    """
    parsed = (messages.select(F.col(id_col).alias("id"), F.col(author).alias("author"),
                              _lines(F.coalesce(F.col(text), F.lit(""))).alias("lines"))
              .select("id", "author", "lines", _levels(F.col("lines")).alias("levels")))
    body = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    quotes = F.size("levels") > 1
    return (parsed.select(
        "id", "author", F.trim(F.regexp_replace(body, r"^\s+|\s+$", "")).alias("text"), _key(F.col("levels")).alias("whole"),
        _key(F.slice("levels", 1, 2)).alias("start"), F.when(quotes, _key(F.slice("levels", 2, 2))).alias("answers"),
        F.md5(F.get("levels", F.lit(0))).alias("own"), F.when(quotes, F.md5(F.get("levels", F.lit(1)))).alias("passage"))
        .groupBy("whole").agg(F.min("id").alias("id"), F.count("*").alias("copies"),
                              F.min_by(F.struct("author", "text", "start", "answers", "own", "passage"),
                                       F.struct(F.col("id").isNull(), "id")).alias("m"))
        .select("id", "copies", "m.*"))


def link_replies(parsed: DataFrame) -> DataFrame:
    """Each message's ``parent``: the oldest message with the text and quote that
    it answers, or else with the passage alone. An original must have a smaller
    id than the reply; otherwise ``parent`` is null."""
    texts = parsed.where("text != ''")
    starts = texts.groupBy(F.col("start").alias("answers")).agg(F.min("id").alias("exact"))
    owns = texts.groupBy(F.col("own").alias("passage")).agg(F.min("id").alias("part"))
    older = lambda c: F.when(F.col(c) < F.col("id"), F.col(c))
    linked = (parsed.where("passage IS NOT NULL").join(starts, "answers", "left").join(owns, "passage", "left")
              .withColumn("parent", F.coalesce(older("exact"), older("part"))))
    # Messages without a quote have no key to join on.
    first = parsed.where("passage IS NULL").withColumn("parent", F.lit(None).cast(parsed.schema["id"].dataType))
    columns = ["id", "copies", "author", "text", "parent"]
    return linked.select(*columns).unionByName(first.select(*columns))


def first_messages(links: DataFrame) -> DataFrame:
    """``id``, ``first`` (the message that its conversation began with) and
    ``hops`` (how many replies lie between).

    Every pass doubles the distance looked back, and messages that have reached
    the first one drop out.
    """
    state = stored(links.select("id", F.coalesce("parent", "id").alias("first"),
                                F.col("parent").isNotNull().cast("long").alias("hops"),
                                F.col("parent").isNull().alias("done")), "threads")
    while not state.where("NOT done").isEmpty():
        known = state.select(F.col("id").alias("first"), F.col("first").alias("next"), F.col("hops").alias("more"),
                             F.col("done").alias("ends"))
        moved = state.where("NOT done").join(known, "first").select(
            "id", F.col("next").alias("first"), (F.col("hops") + F.col("more")).alias("hops"), F.col("ends").alias("done"))
        state = stored(state.where("done").unionByName(moved), "threads")
    return state.drop("done")


def build_conversations(messages: DataFrame, id_col: str = "message_id", text: str = "text",
                        author: str = "author") -> DataFrame:
    """The messages without quotes, placed in their conversations.

    Columns: ``conversation_id`` (the id of the first message), ``turn`` (from 1,
    in reply order), ``message_id``, ``parent_id`` (tells branches apart),
    ``copies``, ``author`` and ``text``. Ids must rise with time. Messages that
    are equal with all their quotes are one, under the smallest id. Null texts
    count as empty; texts, lines and quote levels may have any length; a message
    whose original is missing starts a conversation.
    A message without an id can't be placed in time: it is a conversation of its
    own, with a null ``conversation_id``, and no reply is linked to it.
    """
    linked = stored(link_replies(stored(parse_messages(messages, id_col, text, author), "messages")), "replies")
    known = linked.where("id IS NOT NULL")
    alone = linked.where("id IS NULL").select("*", F.col("id").alias("first"), F.lit(0).cast("long").alias("hops"))
    return known.join(first_messages(known.select("id", "parent")), "id").unionByName(alone).select(
        F.col("first").alias("conversation_id"), (F.col("hops") + 1).alias("turn"), F.col("id").alias("message_id"),
        F.col("parent").alias("parent_id"), "copies", "author", "text")
