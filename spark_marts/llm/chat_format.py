"""Chat formatting with a loss mask, and its exact inverse, in Spark expressions only.

A message opens with ``<|im_start|>role`` and a line break and closes with
``<|im_end|>`` and a line break.  Adjacent turns of one role form one message,
with ``<|im_turn|>`` between their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, NEXT, BREAK = "<|im_start|>", "<|im_end|>", "<|im_turn|>", "<|im_break|>"


def escape(text: Column) -> Column:
    """Put a backslash into each ``<|``, and one more where backslashes stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Inverse of escape."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format each conversation of the rows (conv_id, turn, role, text) as one string.

    Returns conv_id, formatted and loss_spans: an array of (start, length) in
    code points of ``formatted``, one for each text of ``trained_role``, without
    markers.

    Turns stand in the order of ``turn``, nulls first, then of role and text, so
    ties and repeated rows have a fixed place and all of them stay.  Null roles
    and texts count as empty.  Rows without conv_id form one conversation.
    Other columns are ignored.
    """
    rows = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))

    def role_at(i: Column) -> Column:
        return F.get("t", i)["role"]

    def piece(t: Column, i: Column) -> Column:
        opens = (i == 0) | (role_at(i - 1) != t["role"])
        closes = (i == F.size("t") - 1) | (role_at(i + 1) != t["role"])
        role = F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK))
        return F.struct(F.when(opens, F.concat(F.lit(START), role, F.lit("\n"))).otherwise("").alias("head"),
                        escape(t["text"]).alias("body"),
                        F.when(closes, F.lit(END + "\n")).otherwise(NEXT).alias("tail"),
                        (t["role"] == trained_role).alias("loss"))

    def add(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        span = F.struct(start.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct((start + F.length(p["body"]) + F.length(p["tail"])).alias("at"),
                        F.when(p["loss"], F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pieces = chats.select("conv_id", F.transform("t", piece).alias("p"))
    empty = F.struct(F.lit(0).alias("at"),
                     F.array().cast("array<struct<start:int,length:int>>").alias("spans"))
    return pieces.select(
        "conv_id",
        F.array_join(F.transform("p", lambda p: F.concat(p["head"], p["body"], p["tail"])), "").alias("formatted"),
        F.aggregate("p", empty, add, lambda state: state["spans"]).alias("loss_spans"))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back.

    Returns conv_id, turns (an array of role and text, one for each original
    turn), loss_texts (the texts under the loss mask), both unescaped, and
    formatted_chars.
    """
    messages = F.slice(F.split("formatted", r"<\|im_start\|>"), 2, 1 << 30)

    def turns_of(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(BREAK), F.lit("\n")))
        body = F.substring(message, F.length(F.substring_index(message, "\n", 1)) + 2,
                           F.length(message) - F.length(F.substring_index(message, "\n", 1))
                           - 2 - len(END))
        return F.transform(F.split(body, r"<\|im_turn\|>"),
                           lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return formatted.select(
        "conv_id", F.flatten(F.transform(messages, turns_of)).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
        .alias("loss_texts"), F.length("formatted").cast("long").alias("formatted_chars"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation, read it back, and return digests of what was read.

    Columns: conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break per turn), loss_chars and loss_sha256 (of all text under the loss
    mask) and formatted_chars.
    """
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return read_chats(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars")
