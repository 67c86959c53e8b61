"""Chat formatting with a grammar round trip.

Turns are written as ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and a line
feed. Each rendered turn is parsed again by the same grammar. Where the parser does not
return the turn it came from, because role or text hold control strings or look like escaped
ones, the turn is escaped and checked again, so every conversation reads back unchanged.

Escaping puts one more backslash between ``<`` and ``|``; reading takes one away. Texts
without such sequences stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
NEWLINE = "<|newline|>"  # a line feed inside a role name
CONTROL = r"<\|im_(?:start|end)\|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"))


def _turn(body: Column) -> Column:
    """Role and text of what stands between the marks of one turn."""
    role = F.substring_index(body, "\n", 1)
    return F.struct(
        unescape(F.replace(role, F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(body, F.length(role) + 2, F.length(body))).alias("text"),
    )


def _reads_back(role: Column, text: Column, rendered_role: Column, rendered_text: Column) -> Column:
    """Whether the parser recovers exactly this one turn from its rendered form."""
    parts = F.split(F.concat(_header(rendered_role), rendered_text, F.lit(f"{END}\n")), CONTROL)
    turn = _turn(parts[1])
    return (
        (F.size(parts) == 3)
        & (parts[0] == "")
        & (parts[2] == "\n")
        & (turn["role"] == role)
        & (turn["text"] == text)
    )


def format_conversations(
    turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``id, segments``: each conversation as consecutive pieces ``(text, loss)`` of its formatted text.

    ``loss`` marks what a model is trained to produce: the assistant's texts. Joined, the
    pieces are the formatted conversation (``formatted``). Turns are ordered by number (null
    first), then role and text; repeated rows are repeated turns. A null role or text is
    empty, a null id is a conversation of its own. Other columns are ignored.

    Turns are rendered and checked row by row; only the finished pieces of one conversation
    meet in one row.
    """
    spoken, said = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    turns = turns.select(F.col(id).alias("id"), F.col(turn).alias("turn"), spoken.alias("role"), said.alias("text"))
    r, t = F.col("role"), F.col("text")
    escaped_role, escaped_text = F.replace(_escape(r), F.lit("\n"), F.lit(NEWLINE)), _escape(t)
    plain = _reads_back(r, t, r, t)
    checked = (
        F.when(plain, F.struct(r.alias("role"), t.alias("text")))
        .when(
            _reads_back(r, t, escaped_role, escaped_text),
            F.struct(escaped_role.alias("role"), escaped_text.alias("text")),
        )
        .otherwise(F.raise_error(F.lit("a conversation turn does not survive formatting")))
    )
    rendered = turns.select("id", "turn", r, checked.alias("out"))
    pieces = F.array(
        F.struct(_header(F.col("out.role")).alias("text"), F.lit(False).alias("loss")),
        F.struct(F.col("out.text").alias("text"), (r == "assistant").alias("loss")),
        F.struct(F.lit(f"{END}\n").alias("text"), F.lit(False).alias("loss")),
    )
    together = F.sort_array(F.collect_list(F.struct("turn", "role", pieces.alias("pieces"))))
    return (
        rendered.groupBy("id")
        .agg(together.alias("turns"))
        .select(F.col("id").alias(id), F.flatten(F.col("turns.pieces")).alias("segments"))
    )


def formatted(segments: Column) -> Column:
    return F.concat_ws("", segments["text"])


def read_turns(conversation: Column) -> Column:
    """The turns ``(role, text)`` that a formatted conversation holds, in order."""
    bodies = F.filter(F.split(conversation, CONTROL), lambda part, i: i % 2 == 1)
    return F.transform(bodies, _turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.concat_ws("", F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Counts and digests of each conversation, read back from its formatted form."""
    out = format_conversations(turns)
    out = out.select("conv_id", formatted(F.col("segments")).alias("text"), loss_text(F.col("segments")).alias("loss"))
    out = out.withColumn("turns", read_turns(F.col("text")))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return out.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", said), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
