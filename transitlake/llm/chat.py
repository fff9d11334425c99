"""Chat formatting with typed content parts.

A message is a list of parts, each text, image, audio or document.  Parts are
visited in order: a text is escaped, an attachment becomes a numbered
placeholder while its reference and the tokens it expands to are recorded.
The conversation then becomes one string for training,

    <|user|>What is on <|image:0|>?<|end|><|assistant|>A cat.<|end|>

together with the segments it consists of, of which those with ``loss`` are
trained on: the texts of the assistant.

Control strings inside texts get a backslash after their first character
(``<|`` becomes ``<\\|``); where texts already have backslashes there, one
more is added, so unescaping gives the text back exactly.  Strings that mark
turns in other common templates are escaped as well, because a tokenizer may
read them as control tokens.

All of it is DataFrame functions.  Turns are formatted in their own rows; only
the finished segments of a conversation meet in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings as (first character, rest) patterns.
CONTROL = ((r"<", r"\||/?s>"), (r"\[", r"/?INST\]"), (r"\|", r">"))
END = "<|end|>"
TRAINED_ROLE = "assistant"

# What a message part holds; fields that its type does not use are null.
PART = ("struct<type: string, text: string, ref: string, width: int, height: int, "
        "seconds: double, pages: int>")

# Tokens that an attachment expands to: an image by its patches, audio by its
# length, a document by its pages.
PATCH_PIXELS = 14
TOKENS_PER_SECOND = 25
TOKENS_PER_PAGE = 256


def escape(text: Column) -> Column:
    """Part control strings with one backslash more than they have."""
    for first, rest in CONTROL:
        text = F.regexp_replace(text, rf"({first}\\*)(?={rest})", r"$1\\")
    return text


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    for first, rest in reversed(CONTROL):
        text = F.regexp_replace(text, rf"({first}\\*)\\(?={rest})", "$1")
    return text


def text_part(text: Column) -> Column:
    """A message of one text part; a null text is empty."""
    return F.array(F.struct(
        F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"),
        *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"),
            ("pages", "int"))]))


def expanded_tokens(part: Column) -> Column:
    """Tokens that an attachment stands for; 0 where its size is not known."""
    patches = F.ceil(part["width"] / PATCH_PIXELS) * F.ceil(part["height"] / PATCH_PIXELS)
    count = (F.when(part["type"] == "image", patches)
             .when(part["type"] == "audio", F.ceil(part["seconds"] * TOKENS_PER_SECOND))
             .when(part["type"] == "document", part["pages"] * F.lit(TOKENS_PER_PAGE)))
    return F.coalesce(count, F.lit(0)).cast("long")


def _segment(text: Column, loss: Column, part: Column | None = None) -> Column:
    held = F.lit(None).cast(PART) if part is None else part.cast(PART)
    return F.struct(text.alias("text"), loss.alias("loss"), held.alias("part"))


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role``, ``parts``.

    Returns ``conv_id``; ``formatted``; ``segments`` (``text``, ``loss``), whose
    texts joined are ``formatted``; and ``attachments`` (``type``, ``ref``,
    ``tokens``, ``segment``) in their order.  A placeholder's number is its
    place among the segments.  Turns are ordered by ``turn``, equal ones by role
    and content, null first.  A null role, text
    or list of parts is empty; parts of other types are left out.
    """
    role = F.coalesce("role", F.lit(""))
    parts = F.filter(F.coalesce("parts", F.array().cast(f"array<{PART}>")),
                     lambda p: p["type"].isin("text", "image", "audio", "document"))

    def visit(part: Column) -> Column:
        text = _segment(escape(F.coalesce(part["text"], F.lit(""))), role == TRAINED_ROLE)
        opening = F.concat(F.lit("<|"), part["type"], F.lit(":"))
        return F.when(part["type"] == "text", text).otherwise(
            _segment(opening, F.lit(False), part))

    def number(segment: Column, place: Column) -> Column:
        closing = F.when(segment["part"].isNull(), F.lit("")).otherwise(
            F.concat(place.cast("string"), F.lit("|>")))
        return F.struct(F.concat(segment["text"], closing).alias("text"),
                        segment["loss"].alias("loss"))

    def attachment(segment: Column, place: Column) -> Column:
        part = segment["part"]
        return F.when(part.isNotNull(), F.struct(
            part["type"].alias("type"), part["ref"].alias("ref"),
            expanded_tokens(part).alias("tokens"), place.alias("segment")))

    head = _segment(F.concat(F.lit("<|"), escape(role), F.lit("|>")), F.lit(False))
    turn = F.concat(F.array(head), F.transform(parts, visit),
                    F.array(_segment(F.lit(END), F.lit(False))))
    rows = messages.select("conv_id", F.struct("turn", "role", turn.alias("visited")).alias("_turn"))
    whole = (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
             .select("conv_id", F.flatten("_turns.visited").alias("_visited")))
    return (whole.withColumn("segments", F.transform("_visited", number))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments",
                    F.filter(F.transform("_visited", attachment), lambda a: a.isNotNull())
                    .alias("attachments")))


def read_turns(formatted: Column) -> Column:
    """The turns (``role``, ``text``) of a formatted conversation.

    Texts come back as they were; placeholders of attachments stay in them.
    """
    turns = F.split(formatted, r"<\|end\|>", -1)
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), lambda t: F.struct(
        unescape(F.regexp_extract(t, r"(?s)^<\|(.*?)\|>", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"(?s)^<\|.*?\|>", "")).alias("text")))


def read_trained_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format text-only conversations and sum up what their output holds.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``.  Everything returned is
    read back from the formatted output: the turns and a digest of them, the
    length and digest of the text trained on, and the length of the whole.
    """
    output = format_conversations(conversations.withColumn("parts", text_part(F.col("text"))))
    turns = read_turns(F.col("formatted"))
    read = output.select("conv_id", "formatted", turns.alias("_turns"),
                         read_trained_text(F.col("segments")).alias("_loss"))
    lines = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"],
                                                     F.lit("\n")))
    return read.select(
        "conv_id", F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
