"""Turn conversations of typed content parts into training text with a loss mask.

A visitor flattens the parts of each turn (text, image, audio, document) into one string: texts as they
are, other parts as placeholders in their place, with a reference to the attachment and the number of
tokens that it expands to. The template then marks the turns:

    <s>[SYSTEM_PROMPT]...[/SYSTEM_PROMPT][INST] ... [/INST]...</s>

and any other role as ``[ROLE]name[/ROLE]...[/TURN]``. A control string inside a text gets a backslash
after its first character (``[\\INST]``), one more than it had, so that texts can neither fake a turn nor
lose a character. Everything is built from Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A content part. ``text`` is set for texts, ``ref`` (where the file lies) and a size for the others.
PART_TYPE = ("struct<kind:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>")
PLACEHOLDERS = {"image": "[IMG]", "audio": "[AUDIO]", "document": "[DOC]"}
# Tokens that an attachment expands to: one per image patch of this many pixels a side, per second of audio
# and per page of a document.
PATCH_PIXELS, TOKENS_PER_SECOND, TOKENS_PER_PAGE = 28, 12.5, 1024

# What may follow the opening bracket of a control string.
_NAMES = r"/?(?:s>|(?:INST|SYSTEM_PROMPT|ROLE|TURN|IMG|AUDIO|DOC)\])"
_TURN_ENDS = r"(?<=\[/INST\]|</s>|\[/SYSTEM_PROMPT\]|\[/TURN\])"


def escape(text: Column) -> Column:
    """``text`` with a backslash more in each control string."""
    return F.regexp_replace(text, rf"([\[<])(\\*{_NAMES})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, rf"([\[<])\\(\\*{_NAMES})", "$1$2")


def text_part(text: Column) -> Column:
    """A text as the only content part of a turn."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"))).cast(
        "array<struct<kind:string,text:string>>")


def _fields(turns: DataFrame) -> set[str]:
    return set(turns.schema["parts"].dataType.elementType.fieldNames())


def _expanded_tokens(part: Column, fields: set[str]) -> Column:
    size = {f: part[f] if f in fields else F.lit(None).cast("double") for f in ("width", "height", "seconds", "pages")}
    patches = F.ceil(size["width"] / PATCH_PIXELS) * F.ceil(size["height"] / PATCH_PIXELS)
    return F.coalesce(F.when(part["kind"] == "image", patches)
                      .when(part["kind"] == "audio", F.ceil(size["seconds"] * TOKENS_PER_SECOND))
                      .when(part["kind"] == "document", size["pages"] * TOKENS_PER_PAGE).cast("long"), F.lit(0))


def _visit(part: Column) -> Column:
    """What a part contributes to the turn's text. A part of unknown kind counts as text."""
    shown = F.coalesce(escape(part["text"]), F.lit(""))
    for kind, mark in PLACEHOLDERS.items():
        shown = F.when(part["kind"] == kind, F.lit(mark)).otherwise(shown)
    return shown


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, segments, attachments, expanded_tokens``.

    ``turns`` has ``conv_id, turn, role, parts`` with parts of ``PART_TYPE`` (fields after ``text`` may be
    missing). ``segments`` are the pieces of the formatted text in order, each with a flag that tells
    whether it is trained on: assistants' contents are, marks and other roles are not. ``attachments``
    are the parts behind the placeholders, in the order of these.

    Turns are ordered by ``turn`` (null first), then by role and content, so repeated numbers and rows
    keep a fixed order and all stay. A null role counts as an empty one; null parts and texts are empty.
    Parts of one turn stand on lines of their own.
    """
    fields = _fields(turns)
    parts = F.coalesce(F.col("parts"), F.array().cast(turns.schema["parts"].dataType))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*PLACEHOLDERS)), lambda p: F.struct(
        p["kind"].alias("kind"), (p["ref"] if "ref" in fields else F.lit(None).cast("string")).alias("ref"),
        _expanded_tokens(p, fields).alias("tokens")))
    flat = turns.select("conv_id", F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.array_join(F.transform(parts, _visit), "\n").alias("text"), attached.alias("attached")).alias("turn"))
    talks = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(t: Column) -> Column:
        role, text = t["role"], t["text"]
        before = F.when(role == "user", F.lit("[INST] ")).when(role == "system", F.lit("[SYSTEM_PROMPT]")) \
            .when(role == "assistant", F.lit("")).otherwise(F.concat(F.lit("[ROLE]"), escape(role), F.lit("[/ROLE]")))
        after = F.when(role == "user", F.lit(" [/INST]")).when(role == "system", F.lit("[/SYSTEM_PROMPT]")) \
            .when(role == "assistant", F.lit("</s>")).otherwise(F.lit("[/TURN]"))
        return F.array(*[F.struct(x.alias("text"), loss.alias("in_loss")) for x, loss in (
            (before, F.lit(False)), (text, role == "assistant"), (after, F.lit(False)))])

    start = F.array(F.struct(F.lit("<s>").alias("text"), F.lit(False).alias("in_loss")))
    attachments = F.flatten(F.transform("turns", lambda t: t["attached"]))
    return talks.select(
        "conv_id", F.concat(start, F.flatten(F.transform("turns", segments))).alias("segments"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"))


def formatted_text(segments: Column) -> Column:
    """The whole text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """The text that is trained on, without escapes."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``: the way back from ``formatted_text``."""
    turns = F.filter(F.split(F.substr(formatted, F.lit(4)), _TURN_ENDS), lambda t: t != "")

    def between(t: Column, before: str, after: str) -> Column:
        return F.substr(t, F.lit(len(before) + 1), F.length(t) - len(before) - len(after))

    def turn(t: Column) -> Column:
        role = F.when(t.endswith("[/INST]"), F.lit("user")).when(t.endswith("</s>"), F.lit("assistant")) \
            .when(t.endswith("[/SYSTEM_PROMPT]"), F.lit("system")) \
            .otherwise(unescape(F.regexp_extract(t, r"(?s)^\[ROLE\](.*?)\[/ROLE\]", 1)))
        text = F.when(t.endswith("[/INST]"), between(t, "[INST] ", " [/INST]")) \
            .when(t.endswith("</s>"), between(t, "", "</s>")) \
            .when(t.endswith("[/SYSTEM_PROMPT]"), between(t, "[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]")) \
            .otherwise(F.regexp_extract(t, r"(?s)^\[ROLE\].*?\[/ROLE\](.*)\[/TURN\]$", 1))
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(turns, turn)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations of plain texts and digest what is read back from the result.

    ``turns`` has ``conv_id, turn, role, text``. Returns ``conv_id, n_turns, turns_sha256`` (of each turn's
    role and text, a line break after each), ``loss_chars, loss_sha256`` (of the text that is trained on)
    and ``formatted_chars``.
    """
    done = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    done = done.select("conv_id", formatted_text(F.col("segments")).alias("formatted"),
                       loss_text(F.col("segments")).alias("loss"))
    done = done.select("conv_id", parse_turns(F.col("formatted")).alias("turns"),
                       F.length("formatted").cast("long").alias("formatted_chars"), "loss")
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256)
        .alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
