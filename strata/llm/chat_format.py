"""Write conversations as training text with marked turns, and read them back.

A turn is ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a
line break. Each turn is read again as it is written. Where that doesn't give
the same role and text, its text is escaped, then its role too, until it does.
A start mark never stands inside a written turn, so turns that read back one by
one also do in a row. Everything is built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"

# Escaping adds a backslash to each mark, also to one that has some already; reading takes one away.
ESCAPE = r"<(\\*)\|(im_start|im_end)\|>", r"<\\$1|$2|>"
UNESCAPE = r"<\\(\\*)\|(im_start|im_end)\|>", r"<$1|$2|>"


def _escaped_role(role: Column) -> Column:
    """A role without marks and line breaks; its backslashes become ``\\b``, so that ``\\n`` is only a line break."""
    one_line = F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))
    return F.regexp_replace(one_line, *ESCAPE)


def _read_role(role: Column) -> Column:
    plain = F.regexp_replace(role, *UNESCAPE)
    return F.replace(F.replace(plain, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def _written(role: Column, text: Column) -> Column:
    return F.concat(F.lit(f"{START}"), role, F.lit("\n"), text, F.lit(f"{END}\n"))


def _read_turn(turn: Column) -> Column:
    """The role and text of what follows a start mark; null if it isn't a whole turn."""
    body = F.substring_index(turn, END, 1)
    role = F.substring_index(body, "\n", 1)
    text = F.substr(body, F.length(role) + 2)
    whole = F.concat(role, F.lit("\n"), text, F.lit(f"{END}\n")) == turn
    return F.when(whole, F.struct(_read_role(role).alias("role"), F.regexp_replace(text, *UNESCAPE).alias("text")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of role and text, with null for text that isn't a turn."""
    parts = F.split(formatted, r"<\|im_start\|>")
    before = F.when(parts[0] != "", F.array(F.lit(None))).otherwise(F.array())
    return F.concat(before, F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), _read_turn))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): conv_id, formatted and loss.

    ``loss`` lists the byte ranges (start, end) of ``formatted`` in UTF-8 that
    hold the assistant's texts, which a model is trained to write. Turns stand
    by number, those without one first, and equal numbers by role and text.
    Null roles and texts are empty, repeated rows are repeated turns, and rows
    without conv_id are one conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    source = F.array(F.struct(role.alias("role"), text.alias("text")))
    escaped = F.regexp_replace(text, *ESCAPE)
    forms = [(role, text), (role, escaped), (_escaped_role(role), escaped)]
    same = [
        F.when(read_turns(_written(*form)) == source, F.struct(form[0].alias("role"), form[1].alias("text"))) for form in forms
    ]
    turns = conversations.select("conv_id", "turn", F.coalesce(*same).alias("form")).select("conv_id", "turn", "form.*")
    turns = turns.withColumn("written", _written(F.col("role"), F.col("text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    text_start = F.col("start") + F.octet_length("role") + len(START) + 1
    spoken = F.struct(text_start.alias("start"), (text_start + F.octet_length("text")).alias("end"))
    placed = turns.withColumn("start", F.coalesce(F.sum(F.octet_length("written")).over(before), F.lit(0).cast("bigint")))
    turn = F.struct("start", "written", F.when(F.col("role") == "assistant", spoken).alias("spoken"))
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return whole.select(
        "conv_id",
        F.array_join("turns.written", "").alias("formatted"),
        F.filter("turns.spoken", lambda span: span.isNotNull()).alias("loss"),
    )


def trained_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, unescaped, joined without anything between them."""

    def cut(data: Column) -> Column:
        return F.transform(
            loss,
            lambda span: F.regexp_replace(
                F.substring(data, (span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")).cast("string"),
                *UNESCAPE,
            ),
        )

    # The text is turned into bytes once, as the one element of an array.
    return F.array_join(F.flatten(F.transform(F.array(formatted.cast("binary")), cut)), "")


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold when read back: their turns, and the text under the loss mask, as SHA-256."""
    read = formatted.select(
        "conv_id",
        read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss")).alias("trained"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
