"""Chat turns as training text: every assistant turn is an example with all turns before it as context.

A conversation is formatted once, with how many of its characters are each example's
context and which are the reply.  ``written_examples`` stores every example with its whole
context, which grows with the square of a conversation's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.session import materialize, new_output_dir

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escaped(text: Column) -> Column:
    """Text without the opening ``<|`` of control strings: a backslash more before the bar."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each ``conv_id``: ``formatted`` and ``examples`` (context_chars, reply_chars), in order.

    ``turns`` has conv_id, turn, role and text.  An example's context is the first
    ``context_chars`` characters of ``formatted``; the ``reply_chars`` after them are the
    only ones to train on.  Rows go by turn (null first), role and text; repeated rows are
    turns of their own; a null role or text is empty; a null conv_id is one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    grouped = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text"), head.alias("head"), escaped(text).alias("body")).alias("t")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    chars = F.length(F.lit(END))

    def step(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(turn["head"])
        reply = F.struct(begin.alias("context_chars"), F.length(turn["body"]).alias("reply_chars"))
        return F.struct((begin + F.length(turn["body"]) + chars).alias("at"),
                        F.when(turn["role"] == "assistant", F.concat(state["examples"], F.array(reply))).otherwise(state["examples"]).alias("examples"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<context_chars: int, reply_chars: int>>)").alias("examples"))
    pieces = F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    return grouped.select("conv_id", F.array_join(pieces, "").alias("formatted"),
                          F.aggregate("turns", nothing, step, lambda s: s["examples"]).alias("examples"))


def example_texts(formatted: DataFrame) -> DataFrame:
    """A row for each example of ``format_conversations``: its ``context`` and its ``reply``."""
    return formatted.select("conv_id", "formatted", F.posexplode("examples").alias("example", "e")).select(
        "conv_id", "example", F.expr("substring(formatted, 1, e.context_chars)").alias("context"),
        F.expr("substring(formatted, e.context_chars + 1, e.reply_chars)").alias("reply"))


def written_examples(formatted: DataFrame) -> DataFrame:
    """``example_texts``, stored and read back.

    A context begins with the one before it; unlike the default codec, zstd looks back far
    enough to store such repeats once.
    """
    folder = new_output_dir(formatted.sparkSession, "chat_examples")
    example_texts(formatted).write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return formatted.sparkSession.read.parquet(folder)


def parsed_turns(formatted: Column) -> Column:
    """The turns' roles and texts from a formatted conversation, unescaped."""
    parts = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1_000_000_000)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - len(END)
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(part, F.length(role) + 2, size)).alias("text"))

    return F.transform(parts, turn)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format ``turns``, store conversations and examples, and hash what can be read back from them.

    For each conversation: its turns, the SHA-256 of their roles and texts, length and
    SHA-256 of all that its examples train on, and the characters of all its examples,
    contexts included.
    """
    stored = materialize(format_conversations(turns), "chat_conversations")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    read = stored.select("conv_id", parsed_turns(F.col("formatted")).alias("turns")).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"))
    examples = written_examples(stored).groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
        F.sum(F.length("context") + F.length("reply")).alias("formatted_chars")) \
        .withColumnRenamed("conv_id", "example_conv_id")
    loss = F.coalesce(F.array_join(F.transform("replies", lambda e: unescaped(e["reply"])), ""), F.lit(""))
    # A conversation without a reply has no example.
    return read.join(examples, F.col("conv_id").eqNullSafe(F.col("example_conv_id")), "left").withColumn("loss", loss).select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.coalesce("formatted_chars", F.lit(0)).cast("bigint").alias("formatted_chars"))
