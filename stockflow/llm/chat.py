"""Conversations as single training texts with a loss mask.

The template marks who speaks and where a turn ends::

    <|im_start|>user
    first message<|im_sep|>second message of the same role<|im_end|>
    <|im_start|>assistant
    reply<|im_end|>

A text that itself holds such a mark could pretend to be another turn, so
``<|`` inside texts and roles is written ``<\\|``, and one backslash more is put
into ``<\\|``, ``<\\\\|`` and so on.  Taking one backslash away restores the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """``text`` without any control mark; ``unescape`` gives it back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _role_line(role: Column) -> Column:
    """A role on one line: backslashes and newlines in it are written as two characters."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))


def _role_of(line: Column) -> Column:
    # A doubled backslash is set aside first, so that it cannot join a following n.
    aside = F.replace(line, F.lit("\\\\"), F.lit("\n\n"))
    return unescape(F.replace(F.replace(F.replace(aside, F.lit("\\n"), F.lit("\n \n")), F.lit("\n\n"), F.lit("\\")),
                              F.lit("\n \n"), F.lit("\n")))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``segments``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are sorted by number (nulls first), then role, then text,
    so ties and repeated rows have a fixed order; repeated rows all stay.
    Null roles and texts count as empty, and rows without a ``conv_id`` form
    one conversation.  Neighbouring turns of one role become one block whose
    messages stay apart.

    ``segments`` cuts ``formatted`` into (``text``, ``trained``): only the
    messages of ``trained_role`` count towards the loss.  A conversation is
    one value in Spark and so must stay below 2 GB.
    """
    rows = turns.select("conv_id", F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # Where the role changes, a block begins.
    starts = sorted_turns.withColumn("starts", F.filter(
        F.sequence(F.lit(1), F.size("turns")),
        lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"])))
    blocks = starts.withColumn("blocks", F.transform("starts", lambda i, n: F.slice(
        "turns", i, F.coalesce(F.get("starts", n + 1), F.size("turns") + 1) - i)))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def block_segments(block: Column) -> Column:
        role = block[0]["role"]
        messages = F.flatten(F.transform(block, lambda t, n: F.array(
            piece(F.when(n == 0, F.concat(F.lit(START), _role_line(role), F.lit("\n"))).otherwise(F.lit(BETWEEN)), F.lit(False)),
            piece(escape(t["text"]), role == trained_role))))
        return F.concat(messages, F.array(piece(F.lit(END), F.lit(False))))

    segments = blocks.select("conv_id", F.flatten(F.transform("blocks", block_segments)).alias("segments"))
    return segments.select("conv_id", F.array_join(F.col("segments")["text"], "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The (``role``, ``text``) turns that a formatted conversation was made of."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")

    def messages(block: Column) -> Column:
        line = F.substring_index(block, "\n", 1)
        role = _role_of(F.substr(line, F.lit(len(START) + 1)))
        return F.transform(F.split(F.substr(block, F.length(line) + 2), r"<\|im_sep\|>"),
                           lambda m: F.struct(role.alias("role"), unescape(m).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), messages))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Size and checksums of what formatted conversations say, read back from the format.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` all text that is trained on.
    """
    read = conversations.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "").alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
