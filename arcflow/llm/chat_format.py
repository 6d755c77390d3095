"""Chat formatting from a declarative template, with a loss flag for each text segment.

A finite-state machine over roles checks the order of turns.  A conversation becomes segments:
marks that the template puts around a turn, and the turn's text, flagged for the loss if the
template trains on its role.  Strings of the template inside texts are escaped reversibly, so
the formatted conversation can be read back without loss.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks around turns, roles whose texts are trained on, and the roles that may follow each.

    ``start`` and ``end`` must begin with ``<|``; the key "" of ``follows`` lists first roles.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("", ("system", "user")),
        ("system", ("user",)),
        ("user", ("assistant",)),
        ("assistant", ("user",)),
    )


CHAT = Template()


def escaped(text: Column) -> Column:
    """Put one more backslash between each ``<`` and ``|``, so that no mark is left."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_turns(
    turns: DataFrame,
    template: Template = CHAT,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """(id, turn, valid, segments array<struct<text, loss>>) of each row.

    ``valid`` tells whether the role may follow the one before it.  Null roles and texts count
    as empty; line breaks in roles become spaces.  Turns that share a number are ordered by role and text.
    """
    allowed = F.lit(False)
    order = Window.partitionBy(id_col).orderBy(F.col(turn_col).asc_nulls_first(), "role", "text")
    before = F.lag("role", 1, "").over(order)
    for state, roles in template.follows:
        allowed = allowed | ((F.col("before") == state) & F.col("role").isin(*roles))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    return (
        turns.select(
            id_col,
            turn_col,
            F.translate(F.coalesce(role_col, F.lit("")), "\r\n", "  ").alias("role"),
            F.coalesce(text_col, F.lit("")).alias("text"),
        )
        .withColumn("before", before)
        .select(
            id_col,
            turn_col,
            allowed.alias("valid"),
            F.array(
                segment(F.concat(F.lit(template.start), escaped(F.col("role")), F.lit("\n")), no),
                segment(escaped(F.col("text")), F.col("role").isin(*template.trained)),
                segment(F.lit(template.end + "\n"), no),
            ).alias("segments"),
        )
    )


def format_conversations(turns: DataFrame, template: Template = CHAT, **columns: str) -> DataFrame:
    """(id, valid, segments, formatted) of each conversation; its turns are joined in order."""
    id_col, turn_col = columns.get("id_col", "conv_id"), columns.get("turn_col", "turn")
    return (
        format_turns(turns, template, **columns)
        .groupBy(id_col)
        .agg(
            F.min("valid").alias("valid"),
            F.array_sort(F.collect_list(F.struct(turn_col, "segments"))).alias("turns"),
        )
        .select(id_col, "valid", F.flatten("turns.segments").alias("segments"))
        .withColumn("formatted", F.array_join("segments.text", ""))
    )


def read_turns(formatted: str, template: Template = CHAT) -> Column:
    """The turns of a formatted conversation: array<struct<role, text>>."""
    parts = F.split(F.col(formatted), F.lit(r"\Q" + template.start + r"\E"))
    close = len(template.end) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        size = F.length(part) - F.length(role) - 1 - close
        return F.struct(
            unescaped(role).alias("role"),
            unescaped(F.substring(part, F.length(role) + 2, size)).alias("text"),
        )

    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def loss_text(segments: str) -> Column:
    """All text under the loss flag, unescaped, with nothing between."""
    flagged = F.filter(F.col(segments), lambda s: s["loss"])
    return F.array_join(F.transform(flagged, lambda s: unescaped(s["text"])), "")
