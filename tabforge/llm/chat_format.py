"""Render conversations as training text that reads back exactly, in Spark expressions.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  Each rendered turn is parsed again and
compared with its source; content that does not come back identical, because it
holds something that looks like a control string, is escaped and checked again.

Escaping puts one more ``~`` into every ``<|``, ``<~|``, ``<~~|`` and so on, and
reading takes one out, so any text survives and escaped text never holds ``<|``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "<(~*)(nl)?\\|", "<~$1$2|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "<~(~*)(nl)?\\|", "<$1$2|")


def _escape_role(role: Column) -> Column:
    """A role ends at the line break, so its own line breaks are written ``<nl|``."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<nl|"))


def _parse_turn(rendered: Column) -> Column:
    """The role and text of what follows a start mark, up to the first end mark."""
    body = F.split(rendered, "<\\|im_end\\|>\\n", 2)[0]
    parts = F.split(body, "\\n", 2)
    return F.struct(
        unescape(F.replace(parts[0], F.lit("<nl|"), F.lit("\n"))).alias("role"), unescape(parts[1]).alias("text")
    )


def _reads_back(rendered: Column, role: Column, text: Column) -> Column:
    """Whether the parser finds exactly this one turn."""
    after_start = F.split(rendered, "<\\|im_start\\|>")
    parsed = _parse_turn(after_start[1])
    return (F.size(after_start) == 2) & (parsed["role"] == role) & (parsed["text"] == text) & rendered.endswith(END) & (
        F.size(F.split(rendered, "<\\|")) == 3
    )


def render_turns(turns: DataFrame) -> DataFrame:
    """Add ``rendered``, ``loss_start`` and ``loss_length`` to rows with ``role`` and ``text``.

    The loss mask covers an assistant's content and nothing else; its start
    counts characters after the turn's start mark.  NULL roles and texts are
    written as empty ones.  A turn that could not be read back even when escaped
    would stop the job.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))

    def render(r: Column, t: Column) -> Column:
        return F.concat(F.lit(START), r, F.lit("\n"), t, F.lit(END))

    tried = turns.withColumns({"role": role, "text": text}).withColumn("rendered", render(F.col("role"), F.col("text")))
    checked = tried.withColumn("plain", _reads_back(F.col("rendered"), F.col("role"), F.col("text")))
    head = F.when(F.col("plain"), F.col("role")).otherwise(_escape_role(F.col("role")))
    content = F.when(F.col("plain"), F.col("text")).otherwise(escape(F.col("text")))
    escaped = checked.withColumns({"head": head, "content": content}).withColumn(
        "rendered", render(F.col("head"), F.col("content"))
    )
    proven = F.when(
        F.col("plain") | _reads_back(F.col("rendered"), F.col("role"), F.col("text")), F.col("rendered")
    ).otherwise(F.raise_error(F.lit("a turn does not read back identically")))
    trained = F.col("role") == TRAINED_ROLE
    return escaped.select(
        *turns.columns,
        proven.alias("rendered"),
        F.when(trained, F.char_length("head") + 1).alias("loss_start"),
        F.when(trained, F.char_length("content")).alias("loss_length"),
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """One training text per conversation with its loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Rows of a conversation follow each other by ``turn``, NULL first;
    rows with the same number by role, then text, and repeated rows all count.
    Returns ``conv_id``, ``formatted`` and ``loss_mask``, an array of spans (turn
    from 0, start after that turn's start mark, length).  A conversation is one
    training text, so its rendered turns meet in one row; everything before that
    is done turn by turn.
    """
    rendered = render_turns(turns.select("conv_id", "turn", "role", "text"))
    place = [F.col("turn"), *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))]
    gathered = rendered.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct(*place, "rendered", "loss_start", "loss_length"))).alias("turns")
    )
    spans = F.filter(
        F.transform(
            "turns",
            lambda t, i: F.struct(i.alias("turn"), t["loss_start"].alias("start"), t["loss_length"].alias("length")),
        ),
        lambda s: s["start"].isNotNull(),
    )
    return gathered.select(
        "conv_id", F.array_join(F.transform("turns", lambda t: t["rendered"]), "").alias("formatted"), spans.alias("loss_mask")
    )


def parse_conversations(formatted: DataFrame) -> DataFrame:
    """Read training texts back: ``turns`` (role, text) and ``trained``, the unescaped texts under the mask."""
    pieces = formatted.withColumn("pieces", F.slice(F.split("formatted", "<\\|im_start\\|>"), 2, 2**31 - 1))
    return pieces.select(
        "conv_id",
        "formatted",
        F.transform("pieces", _parse_turn).alias("turns"),
        F.transform(
            "loss_mask",
            lambda s: unescape(F.substring(F.get("pieces", s["turn"]), s["start"] + 1, s["length"])),
        ).alias("trained"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations and fingerprint what reads back from the result.

    Per conversation: its number of turns, the SHA-256 of their roles and texts,
    length and SHA-256 of all text under the loss mask, and the formatted length.
    """
    read = parse_conversations(format_conversations(turns))
    all_turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(all_turns, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
