"""Conversations as marked-up training text with a loss mask, in native Spark expressions.

A conversation is written turn by turn as

    <turn ROLE>
    TEXT</turn>

The parser cuts the text at every ``</turn>`` that ends a line, takes the role up to the
first ``>`` that ends a line, and reads the escapes ``\\b``, ``\\l`` and ``\\g`` as ``\\``, ``<`` and
``>``. Every turn is written as it is, then parsed again; if the result differs from the
source, its text is escaped, and if that is not enough, its role too. Escaped text holds
no ``<`` or ``>``, so it cannot form a marker and always reads back as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START = "<turn "
HEAD_END = ">\n"
TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"

_CODES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    for plain, code in _CODES:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for plain, code in reversed(_CODES):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def _turn(part: Column) -> Column:
    head = F.substring_index(part, HEAD_END, 1)
    role = F.substring(head, F.lit(len(TURN_START) + 1), F.length(head))
    text = F.substring(part, F.length(head) + len(HEAD_END) + 1, F.length(part))
    return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), _turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans), one row per conversation.

    ``conversations`` has conv_id, turn, role and text; other columns are not read.
    ``loss_spans`` lists where the assistant's texts lie in ``formatted``: start (from 0)
    and length, in code points. Rows go by turn, null turns first, ties by role and text;
    repeated rows stay. Null roles and texts are empty. Rows with a null conv_id form one
    conversation. An empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))

    def written(role: Column, text: Column) -> Column:
        return F.concat(F.lit(TURN_START), role, F.lit(HEAD_END), text, F.lit(TURN_END))

    source = F.array(F.struct("role", "text"))
    shown = F.struct(F.col("role").alias("role"), F.col("text").alias("text"))
    for role, text in ((F.col("role"), escape(F.col("text"))), (escape(F.col("role")), escape(F.col("text")))):
        same = parse(written(shown.role, shown.text)) == source
        shown = F.when(same, shown).otherwise(F.struct(role.alias("role"), text.alias("text")))
    rows = rows.withColumn("shown", shown).withColumn("piece", written(F.col("shown.role"), F.col("shown.text")))

    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    head = len(TURN_START) + F.length("shown.role") + len(HEAD_END)
    span = F.struct(
        (F.coalesce(before, F.lit(0)) + head).cast("int").alias("start"), F.length("shown.text").alias("length")
    )
    rows = rows.select(
        "conv_id",
        F.row_number().over(order).alias("n"),
        "piece",
        F.when(F.col("role") == TRAINED_ROLE, span).alias("span"),
    )
    pieces = F.array_sort(F.collect_list(F.struct("n", "piece", "span")))
    return rows.groupBy("conv_id").agg(pieces.alias("pieces")).select(
        "conv_id",
        F.array_join("pieces.piece", "").alias("formatted"),
        F.filter("pieces.span", lambda s: s.isNotNull()).alias("loss_spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations, read them back, and give counts and SHA-256 digests of what
    was read: of all turns (role, line end, text, line end each), and of the unescaped
    text under the loss mask."""
    formatted = format_conversations(conversations).withColumn("turns", parse(F.col("formatted")))
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    trained = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s.start + 1, s.length)))
    return formatted.withColumn("trained", F.array_join(trained, "")).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
