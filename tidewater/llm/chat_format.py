"""One training text per conversation, from turns whose content is a list of typed parts.

A turn reads ``[TURN]role[SAYS]content</s>``.  Text parts go into the content as they are; an
image, audio clip or document leaves a placeholder such as ``[IMAGE]``, its reference, and
the number of tokens that the placeholder expands to.  Control strings inside a text or role are
escaped with a backslash after their first character, and ``read_turns`` undoes that, so
no text can end a turn or begin one.  All work is done with column functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "[TURN]", "[SAYS]", "</s>"
#: Kinds of attachments and the placeholders that stand for them.
PLACEHOLDERS = {"image": "[IMAGE]", "audio": "[AUDIO]", "document": "[DOCUMENT]"}
#: Control strings of other chat templates; tokenizers may read them as commands too.
FOREIGN = ("<s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
#: A content part.  ``width`` and ``height`` are pixels of an image.
PARTS = "array<struct<kind: string, text: string, reference: string, width: int, height: int, seconds: double, pages: int>>"


@dataclass(frozen=True)
class Expansion:
    """How many tokens an attachment takes in the model's input."""

    patch_pixels: int = 28
    tokens_per_second: float = 12.5
    tokens_per_page: int = 1024


def _control_strings() -> tuple[str, str]:
    """Patterns for the first character of a control string and for the rest of it."""
    rests = {c: [] for c in "<["}
    for control in (TURN, SAYS, END, *PLACEHOLDERS.values(), *FOREIGN):
        rests[control[0]].append("".join(f"\\{c}" if not c.isalnum() and c != "_" else c for c in control[1:]))
    return tuple("|".join(rests[c]) for c in "<[")


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string, escaped ones included."""
    angle, square = _control_strings()
    return F.regexp_replace(text, rf"(<\\*)(?={angle})|(\[\\*)(?={square})", r"$1$2\\")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    angle, square = _control_strings()
    return F.regexp_replace(text, rf"(<\\*)\\(?={angle})|(\[\\*)\\(?={square})", "$1$2")


def text_part(text: Column) -> Column:
    """The content of a turn that is nothing but a text."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (
        ("reference", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), *nothing))


def _flattened(part: Column, expansion: Expansion) -> Column:
    """What a part leaves in the content, and what it refers to and expands to if it is an attachment."""
    patches = F.ceil(part["width"] / expansion.patch_pixels) * F.ceil(part["height"] / expansion.patch_pixels)
    tokens = {"image": patches, "audio": F.ceil(part["seconds"] * expansion.tokens_per_second),
              "document": part["pages"] * expansion.tokens_per_page}
    body, size = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    for kind, placeholder in PLACEHOLDERS.items():
        body = F.when(part["kind"] == kind, placeholder).otherwise(body)
        size = F.when(part["kind"] == kind, F.coalesce(tokens[kind], F.lit(1)).cast("bigint")).otherwise(size)
    return F.struct(F.coalesce(body, escape(part["text"]), F.lit("")).alias("body"), part["kind"].alias("kind"),
                    part["reference"].alias("reference"), size.alias("tokens"))


def format_chats(turns: DataFrame, learned_roles: tuple[str, ...] = ("assistant",), expansion: Expansion | None = None) -> DataFrame:
    """One row per conversation from rows ``(conv_id, turn, role, parts)``; ``parts`` is an array as in ``PARTS``.

    Returns ``conv_id``, ``formatted``, ``loss`` (spans ``from`` to ``to``, end exclusive, of the texts to learn:
    those of ``learned_roles``), ``attachments`` (``kind``, ``reference``, ``at`` and ``tokens`` of each
    placeholder, in order) and ``expanded_tokens`` (their sum).  Positions are code points in ``formatted``.

    Turns go by number, null first; equal numbers by role, then content.  Null roles, parts and texts are
    empty, and a part of an unknown kind counts as text.  An attachment of unknown size takes one token.  Rows
    without a conversation id are left out, as are other columns.  An empty table gives an empty one.  A
    conversation becomes one string, which Spark limits to 2 GB.
    """
    role = F.coalesce("role", F.lit(""))
    flat = F.transform(F.coalesce("parts", F.array().cast(PARTS)), lambda part: _flattened(part, expansion or Expansion()))
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.concat(F.lit(TURN), escape(role), F.lit(SAYS)).alias("head"), flat.alias("flat"))
    content = F.array_join(F.transform("flat", lambda part: part["body"]), "")
    rows = rows.withColumn("line", F.concat("head", content, F.lit(END)))

    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "line", "flat")
    rows = rows.withColumn("at", F.sum(F.length("line")).over(in_order) - F.length("line"))

    def placed(part: Column, number: Column) -> Column:
        before = F.aggregate(F.slice("flat", 1, number), F.lit(0).cast("bigint"), lambda n, p: n + F.length(p["body"]))
        begin = F.col("at") + F.length("head") + before
        return F.struct(begin.alias("from"), (begin + F.length(part["body"])).alias("to"), part.alias("part"))

    rows = rows.withColumn("placed", F.transform("flat", placed))
    learned = F.filter("placed", lambda p: F.col("role").isin(*learned_roles) & p["part"]["tokens"].isNull() & (p["from"] < p["to"]))
    attached = F.filter("placed", lambda p: p["part"]["tokens"].isNotNull())
    line = F.struct("at", "line", F.transform(learned, lambda p: F.struct(p["from"].alias("from"), p["to"].alias("to"))).alias("loss"),
                    F.transform(attached, lambda p: F.struct(p["part"]["kind"].alias("kind"), p["part"]["reference"].alias("reference"),
                                                             p["from"].alias("at"), p["part"]["tokens"].alias("tokens"))).alias("attachments"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(line)).alias("lines"))
    attachments = F.flatten(F.transform("lines", lambda x: x["attachments"]))
    return chats.select("conv_id", F.array_join(F.transform("lines", lambda x: x["line"]), "").alias("formatted"),
                        F.flatten(F.transform("lines", lambda x: x["loss"])).alias("loss"), attachments.alias("attachments"),
                        F.aggregate(attachments, F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: ``role`` and ``parts``, each with its ``kind`` and, if a text, its ``text``.

    Texts that stood next to each other come back as one.
    """
    marks = "|".join(f"\\[{placeholder[1:-1]}\\]" for placeholder in PLACEHOLDERS.values())

    def part(piece: Column) -> Column:
        kind = F.lit("text")
        for name, placeholder in PLACEHOLDERS.items():
            kind = F.when(piece == placeholder, name).otherwise(kind)
        return F.struct(kind.alias("kind"), F.when(kind == "text", unescape(piece)).alias("text"))

    def turn(line: Column) -> Column:
        head = F.substring_index(line, SAYS, 1)
        content = F.substring(line, F.length(head) + len(SAYS) + 1, F.length(line))
        role = unescape(F.substring(head, F.lit(len(TURN) + 1), F.length(head)))
        return F.struct(role.alias("role"), F.transform(F.split(content, f"(?={marks})|(?<={marks})"), part).alias("parts"))

    lines = F.split(formatted, END)
    return F.transform(F.slice(lines, 1, F.size(lines) - 1), turn)


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, without escapes."""
    return F.transform(loss, lambda span: unescape(F.substring(formatted, (span["from"] + 1).cast("int"), (span["to"] - span["from"]).cast("int"))))
