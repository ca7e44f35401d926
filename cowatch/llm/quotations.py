"""Chat formatting from quoted replies: link quotations, order replies, drop the quotes.

Mail and forum messages repeat what they answer, with one ``>`` more at each
reply.  A message's lines are parsed into quote levels; the lines of a level
form a passage, whose normalised text is hashed and joined to the message of
the thread that wrote it.  The passage at level one names the parent, and
parents chain messages into conversations.  A quote that was trimmed equals no
message; its lines and sentences are then joined to those of the thread, and the
most telling one names the parent.  All of it is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cowatch.llm.groups import stored

_MARKS = r"^(?:>[ \t]?)+"


def _fingerprint(text: Column) -> Column:
    """Hash of a passage without regard to case and white space; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def _lines_at(level: Column) -> Column:
    return F.array_join(F.transform(F.filter("_lines", lambda x: x["level"] == level), lambda x: x["text"]), "\n")


def _pieces(text: Column) -> Column:
    """Each line and each sentence of a text by ``hash``, with its ``size``; mail programs may have wrapped lines anew."""
    unwrapped = F.trim(F.regexp_replace(text, r"\s+", " "))
    parts = F.concat(F.split(text, "\n"), F.split(unwrapped, r"(?<=[.!?]) "))
    return F.filter(F.transform(parts, lambda part: F.struct(_fingerprint(part).alias("hash"), F.length(F.trim(part)).alias("size"))), lambda p: p["hash"].isNotNull())


def _beginnings(passages: Column) -> Column:
    """Chained hashes of the first 1, 2, ... passages, and one of all with an end mark, which counts as the longest."""
    start = F.struct(F.lit(0).alias("length"), F.lit(0).cast("long").alias("hash"))
    chain = F.aggregate(F.concat(passages, F.array(F.lit(0).cast("long"))), F.array(start), lambda done, passage: F.concat(done, F.array(F.struct(
        (F.element_at(done, -1)["length"] + 1).alias("length"), F.xxhash64(F.element_at(done, -1)["hash"], passage).alias("hash")))))
    return F.when(F.size(passages) > 0, F.slice(chain, 2, F.size(passages) + 1))


def parsed(messages: DataFrame) -> DataFrame:
    """Add ``text`` (lines without quote marks), ``passages`` (each quote level with its hash) and ``quote`` (the lowest level's lines) to messages."""
    lines = F.transform(F.split(F.coalesce("body", F.lit("")), r"\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), r"[ \t]", "")).alias("level"), F.regexp_replace(line, _MARKS, "").alias("text")))
    levels = F.array_sort(F.array_distinct(F.transform("_lines", lambda x: x["level"])))
    passages = F.transform(F.filter(levels, lambda n: n > 0), lambda n: F.struct(n.alias("level"), _fingerprint(_lines_at(n)).alias("hash")))
    return (messages.withColumn("_lines", lines).withColumn("text", F.trim(_lines_at(F.lit(0)))).withColumn("passages", passages)
                    .withColumn("quote", _lines_at(F.get("passages", F.lit(0))["level"])).drop("_lines"))


def _chained(parents: DataFrame) -> DataFrame:
    """Root and number of replies since it, for each message.

    Each round doubles the way that open messages have gone towards their root,
    and settles those that reach it.  Messages still open after more steps than
    any thread has replies lead into a circle; its least message loses its
    parent, and they are chained again.
    """
    parents = parents.select("thread_id", "message_id", "parent_id")
    state = stored(parents.select("thread_id", "message_id", F.coalesce("parent_id", "message_id").alias("root"), F.col("parent_id").alias("least"),
                                  F.col("parent_id").isNotNull().cast("long").alias("depth"), F.col("parent_id").isNull().alias("settled")), "replies")
    settled, still_open, steps = state.where("settled"), state.where("not settled"), 1
    replies = still_open.groupBy("thread_id").count().agg(F.max("count")).first()[0]
    while not still_open.isEmpty():
        if steps > replies:
            cut = still_open.select("thread_id", "message_id", (F.col("least") == F.col("message_id")).alias("_cut")).join(parents, ["thread_id", "message_id"])
            again = _chained(cut.withColumn("parent_id", F.when(~F.col("_cut"), F.col("parent_id"))))
            return settled.drop("settled", "least").unionByName(again)
        further = settled.unionByName(still_open).select("thread_id", F.col("message_id").alias("root"), F.col("root").alias("_root"), F.col("least").alias("_least"),
                                                         F.col("depth").alias("_depth"), F.col("settled").alias("_settled"))
        moved = stored(still_open.join(further, ["thread_id", "root"]).select(
            "thread_id", "message_id", F.col("_root").alias("root"), F.least("least", "_least").alias("least"),
            (F.col("depth") + F.col("_depth")).alias("depth"), F.col("_settled").alias("settled")), "replies")
        settled, still_open, steps = settled.unionByName(moved.where("settled")), moved.where("not settled"), 2 * steps
    return settled.drop("settled", "least")


def _parents_by_parts(unmatched: DataFrame, texts: DataFrame) -> DataFrame:
    """``thread_id, message_id, parent_id`` for messages whose ``quote`` holds a line or sentence that others of the thread wrote.

    Each piece counts by its length over the number of messages that wrote it, so a
    greeting decides only where nothing else is known.  Writers are counted before the
    join, which so keeps one row for each quoted piece however often it was written.
    """
    wanted = unmatched.select("thread_id", "message_id", F.inline(_pieces(F.col("quote"))))
    written = (texts.join(unmatched.select("thread_id").distinct(), "thread_id", "left_semi")
                    .select("thread_id", "message_id", F.explode(F.transform(_pieces(F.col("text")), lambda p: p["hash"])).alias("hash")).distinct()
                    .groupBy("thread_id", "hash").agg(F.count(F.lit(1)).alias("writers"), F.min("message_id").alias("_first"), F.max("message_id").alias("_last")))
    other = _other_than_itself()
    return (wanted.join(written, ["thread_id", "hash"]).where(other.isNotNull()).groupBy("thread_id", "message_id")
                  .agg(F.min(F.struct((-F.col("size") / F.col("writers")).alias("rank"), other.alias("parent_id"))).alias("_best"))
                  .select("thread_id", "message_id", "_best.parent_id"))


def _other_than_itself() -> Column:
    """The least or else the greatest id that wrote a passage, whichever is not the quoting message."""
    return F.coalesce(*[F.when(F.col(c) != F.col("message_id"), F.col(c)) for c in ("_first", "_last")])


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Link every message (``thread_id``, ``message_id``, ``body``) to what it quotes.

    Returns each row with ``text`` (without quotes) in place of ``body``,
    ``n_levels`` (quote levels), ``parent_id`` (the message quoted at the
    lowest level), ``conversation_id`` (the first message that parents lead to)
    and ``depth`` (replies since it); sorted by ``depth``, a conversation reads
    in reply order.

    Where several messages of a thread wrote a passage, it belongs to one that
    itself quotes what follows the passage at most of the deeper levels, best of
    all if it quotes nothing more, and among those to the least id that is not
    the quoting message.  A passage that no message consists of, such as a trimmed
    quote, belongs to the writer of the line or sentence in it that is longest for
    the number of its writers; ties go to the least id.  Messages that quote
    nothing known start a conversation
    of their own, and so do rows without an id and the least message of those
    that quote each other in a circle.  Null bodies have empty texts.  Repeated rows get equal
    results.  Existing columns of the added names are replaced.
    """
    added = ["text", "passages", "quote", "n_levels", "parent_id", "conversation_id", "depth"]
    rows = stored(parsed(messages.drop(*added)).drop("body"), "messages")
    quoted = F.transform(F.filter("passages", lambda p: p["hash"].isNotNull()), lambda p: p["hash"])
    known = rows.where("message_id is not null and thread_id is not null").select("thread_id", "message_id", "text", "quote", _fingerprint(F.col("text")).alias("_own"), quoted.alias("_quoted"))
    written = (known.where("_own is not null").select("thread_id", "message_id", F.explode(_beginnings(F.concat(F.array("_own"), "_quoted"))).alias("_b"))
                    .groupBy("thread_id", "_b.hash").agg(F.min("message_id").alias("_first"), F.max("message_id").alias("_last")))
    wanted = known.select("thread_id", "message_id", F.explode(_beginnings(F.col("_quoted"))).alias("_b")).select("thread_id", "message_id", "_b.*")
    other = _other_than_itself()
    found = stored(wanted.join(written, ["thread_id", "hash"]).where(other.isNotNull()).groupBy("thread_id", "message_id")
                         .agg(F.min(F.struct((-F.col("length")).alias("rank"), other.alias("parent_id"))).alias("_best"))
                         .select("thread_id", "message_id", "_best.parent_id"), "whole-quotes")
    unmatched = known.where(F.size("_quoted") > 0).join(found, ["thread_id", "message_id"], "left_anti")
    found = found.unionByName(_parents_by_parts(unmatched, known))
    parents = stored(known.select("thread_id", "message_id").distinct().join(found, ["thread_id", "message_id"], "left"), "parents")
    placed = _chained(parents).withColumnRenamed("root", "_root").join(parents, ["thread_id", "message_id"]).withColumn(
        "parent_id", F.when(F.col("depth") > 0, F.col("parent_id")))
    return (rows.withColumn("n_levels", F.size("passages")).drop("passages", "quote").join(placed, ["thread_id", "message_id"], "left")
                .withColumn("conversation_id", F.coalesce("_root", "message_id")).withColumn("depth", F.coalesce("depth", F.lit(0).cast("long"))).drop("_root"))
