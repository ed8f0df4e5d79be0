"""Format conversations as training text with a loss mask.

A message holds typed parts: text, image, audio or document.  The formatter
visits them in order and flattens each message into text in which every
attachment is one placeholder, while the attachments themselves go to a
separate ordered list with the number of tokens that each placeholder expands
to.  Control strings inside texts are escaped, so a text can neither end its
turn nor start another, and the formatted output can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}

# Size of one message part: ``type`` picks which of the other fields count.
PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"


def escape(text: Column) -> Column:
    """Put a backslash into every ``<|``; one more where backslashes already stand between."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def text_part(text: Column) -> Column:
    """A text part; null text counts as empty."""
    blank = [F.lit(None).cast(kind).alias(name) for name, kind in
             (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"), *blank)


def expanded_tokens(part: Column, patch: int = 14, per_second: float = 25.0, per_page: int = 1000) -> Column:
    """Tokens that an attachment's placeholder stands for; 0 when its size is unknown."""
    tokens = (
        F.when(part["type"] == "image", F.ceil(part["width"] / patch) * F.ceil(part["height"] / patch))
        .when(part["type"] == "audio", F.ceil(part["seconds"] * per_second))
        .when(part["type"] == "document", part["pages"] * per_page)
    )
    return F.coalesce(tokens, F.lit(0)).cast("long")


def _visit(part: Column) -> Column:
    placeholder = F.lit("")
    for kind, mark in PLACEHOLDERS.items():
        placeholder = F.when(part["type"] == kind, F.lit(mark)).otherwise(placeholder)
    return F.when(part["type"] == "text", escape(F.coalesce(part["text"], F.lit("")))).otherwise(placeholder)


def format_conversations(messages: DataFrame, key: str = "conv_id", train_on: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: ``<key>, pieces, attachments, n_tokens_attached, formatted``.

    ``messages`` has the key, ``turn``, ``role`` and ``parts``, an array of
    ``PART_TYPE``.  Turns are ordered by ``turn``, ties by role and content;
    repeated rows stay.  ``formatted`` is the whole text; ``pieces`` cuts it
    into runs with and without loss, so that a trainer can tokenize run by
    run; only the contents of ``train_on`` roles carry loss.  Null roles and
    parts count as empty.  A conversation is assembled in one task because it
    is one output text; nothing else is gathered.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", "<|nl|>")
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    attachments = F.transform(
        F.filter(parts, lambda p: p["type"].isin(*PLACEHOLDERS)),
        lambda p: F.struct(p["type"].alias("type"), p["uri"].alias("uri"), expanded_tokens(p).alias("n_tokens")),
    )
    turns = messages.select(
        F.col(key),
        F.struct(
            "turn",
            role.alias("role"),
            F.array_join(F.transform(parts, _visit), "").alias("content"),
            F.coalesce(F.col("role").isin(*train_on), F.lit(False)).alias("loss"),
            attachments.alias("attachments"),
        ).alias("message"),
    )
    pieces = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                F.struct(F.concat(F.lit(START), m["role"], F.lit("\n")).alias("text"), F.lit(False).alias("loss")),
                F.struct(m["content"].alias("text"), m["loss"].alias("loss")),
                F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return (
        turns.groupBy(key)
        .agg(F.sort_array(F.collect_list("message")).alias("messages"))
        .select(key, pieces.alias("pieces"), F.flatten(F.col("messages.attachments")).alias("attachments"))
        .withColumn("n_tokens_attached", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["n_tokens"]))
        .withColumn("formatted", F.array_join(F.col("pieces.text"), ""))
    )


def read_turns(formatted: Column) -> Column:
    """Roles and contents of a formatted text: an array of ``role, text``, unescaped."""
    chunks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda chunk: chunk != "")

    def turn(chunk: Column) -> Column:
        role = F.substring_index(chunk, "\n", 1)
        return F.struct(
            unescape(F.replace(F.substr(role, F.lit(len(START) + 1)), F.lit("<|nl|>"), F.lit("\n"))).alias("role"),
            unescape(F.substr(chunk, F.length(role) + 2)).alias("text"),
        )

    return F.transform(chunks, turn)


def masked_text(pieces: Column) -> Column:
    """All text that carries loss, in order, unescaped."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescape(p["text"])), "")


def conversation_digests(messages: DataFrame, key: str = "conv_id") -> DataFrame:
    """Format conversations, read the output back and digest it for audits.

    Returns ``<key>, n_turns, turns_sha256`` (over role, newline, text,
    newline of each turn), ``loss_chars, loss_sha256`` (of all text under the
    loss mask) and ``formatted_chars``.
    """
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return (
        format_conversations(messages, key)
        .select(key, turns.alias("turns"), masked_text(F.col("pieces")).alias("masked"), F.length("formatted").alias("n"))
        .select(
            key,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
            F.length("masked").cast("long").alias("loss_chars"),
            F.sha2("masked", 256).alias("loss_sha256"),
            F.col("n").cast("long").alias("formatted_chars"),
        )
    )
