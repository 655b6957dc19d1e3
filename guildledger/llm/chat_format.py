"""Conversations as training text, with attachments as placeholders and a mask of what to learn.

A turn is written as ``<|turn|>role<|text|>content<|end|>`` and a line break. Control strings
inside roles and texts, also those of other common templates, are escaped by a backslash after their first
character, one more if there are some already, so they can be restored exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"
# What a unit of each kind of attachment takes up in a model's context: an image tile, a second, a page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

_CONTROL = r"(\||/?s>|/?INST\]|/?SYS>)"


def escape(text: Column) -> Column:
    """``text`` without any working control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _CONTROL, "$1$2$3")


def _tokens(part: Column) -> Column:
    """Tokens that an attachment expands to; 0 for text."""
    count = F.lit(0)
    for kind, n in TOKENS_PER_UNIT.items():
        count = F.when(part["type"] == kind, F.ceil(F.coalesce(part["units"], F.lit(1.0)) * n)).otherwise(count)
    return count.cast("long")


def _flattened(parts: Column) -> Column:
    """The parts of a turn in order: texts escaped, attachments as numbered placeholders.

    Texts that follow each other are joined first, so a control string can't hide in two halves.
    """
    numbered = F.transform(
        parts, lambda p, i: F.struct(p["type"].alias("type"), F.coalesce(p["text"], F.lit("")).alias("text"), i.alias("i"))
    )
    start = F.struct(F.lit("").alias("written"), F.lit("").alias("text"))

    def visit(done: Column, part: Column) -> Column:
        placeholder = F.concat(F.lit("<|"), part["type"], F.lit(":"), part["i"].cast("string"), F.lit("|>"))
        attached = F.struct(F.concat(done["written"], escape(done["text"]), placeholder).alias("written"), F.lit("").alias("text"))
        longer = F.struct(done["written"].alias("written"), F.concat(done["text"], part["text"]).alias("text"))
        return F.when(part["type"].isin(*TOKENS_PER_UNIT), attached).otherwise(longer)

    return F.aggregate(numbered, start, visit, lambda done: F.concat(done["written"], escape(done["text"])))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans, attachments``.

    ``turns`` needs ``conv_id, turn, role`` and either ``text`` or ``parts``, an array of structs with
    ``type`` (text, image, audio or document), ``text``, ``ref`` and ``units`` (tiles, seconds or
    pages). Other columns are ignored. Turns are written by number; equal numbers by role and
    text. ``loss_spans`` are the code points that hold the assistant's texts, the end exclusive. ``attachments`` lists
    ``turn, part, type, ref, tokens`` in order. Null roles and texts are empty; an unknown type counts as text.
    """
    if "parts" in turns.columns:
        parts = F.coalesce("parts", F.expr("cast(array() as array<struct<type:string,text:string,ref:string,units:double>>)"))
    else:
        part = F.struct(
            F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("double").alias("units"),
        )
        parts = F.array(part)
    held = F.filter(
        F.transform(
            F.col("_parts"),
            lambda p, i: F.struct(
                F.col("turn").cast("long").alias("turn"), i.alias("part"), p["type"].alias("type"), p["ref"].alias("ref"), _tokens(p).alias("tokens")
            ),
        ),
        lambda a: a["type"].isin(*TOKENS_PER_UNIT),
    )
    role = F.coalesce("role", F.lit(""))
    head = F.concat(F.lit(TURN), escape(role), F.lit(TEXT))
    rows = turns.withColumn("_parts", parts).select(
        "conv_id",
        F.struct(
            F.col("turn").cast("long").alias("turn"), head.alias("head"), _flattened(F.col("_parts")).alias("content"),
            (role == LEARNED_ROLE).alias("learned"), held.alias("attachments"),
        ).alias("turn"),
    )
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    start = F.struct(F.lit(0).cast("long").alias("at"), F.expr("cast(array() as array<struct<start:long,end:long>>)").alias("spans"))

    def advance(done: Column, turn: Column) -> Column:
        begin = done["at"] + F.length(turn["head"])
        end = begin + F.length(turn["content"])
        span = F.array(F.struct(begin.cast("long").alias("start"), end.cast("long").alias("end")))
        return F.struct(
            (end + len(END)).cast("long").alias("at"),
            F.when(turn["learned"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    return whole.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(END))), "").alias("formatted"),
        F.aggregate("turns", start, advance, lambda done: done["spans"]).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    written = F.filter(F.split(formatted, r"<\|end\|>\n"), lambda t: t != "")

    def parse(turn: Column) -> Column:
        sides = F.split(turn, r"<\|text\|>", 2)
        return F.struct(
            unescape(F.substring(sides[0], len(TURN) + 1, 1 << 30)).alias("role"), unescape(sides[1]).alias("text")
        )

    return F.transform(written, parse)


def read_learned(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, in a row."""
    return F.array_join(
        F.transform(
            spans,
            lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
        ),
        "",
    )


def conversation_checksums(conversations: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations.

    ``conv_id, n_turns, turns_sha256`` (each turn's role, line break, text, line break), ``loss_chars,
    loss_sha256`` (all text under the loss mask), ``formatted_chars``.
    """
    read = conversations.select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"), F.length("formatted").alias("chars"),
    )
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conv_id").cast("long"), F.size("turns").cast("long").alias("n_turns"), F.sha2(listed, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("chars").cast("long").alias("formatted_chars"),
    )
