"""Chat formatting: recognise the layout of conversation records and write them in one template.

The nested field paths of a table are hashed, and the hash selects a declarative mapping from that layout to
canonical turns.  The template marks turns with control strings; the same strings inside texts are escaped in a way
that can be undone, so no text can end a turn or start another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def field_paths(schema: DataType, prefix: str = "") -> set[str]:
    """Paths of the leaf fields of a schema in lower case; ``[]`` stands for an array's elements."""
    if isinstance(schema, ArrayType):
        return field_paths(schema.elementType, prefix + "[]")
    if isinstance(schema, StructType):
        dot = "." if prefix else ""
        return set().union(*(field_paths(f.dataType, f"{prefix}{dot}{f.name.lower()}") for f in schema.fields))
    return {prefix}


def fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


class Layout(NamedTuple):
    """SQL for the turns of a record that has these ``paths``; with ``order``, a record is one turn and rows are grouped."""

    paths: frozenset[str]
    turns: str
    order: str | None = None


LAYOUTS = (
    Layout(frozenset({"turn", "role", "text"}), "named_struct('role', role, 'text', text)", "turn"),
    Layout(frozenset({"messages[].role", "messages[].content"}), "transform(messages, m -> named_struct('role', m.role, 'text', m.content))"),
    Layout(
        frozenset({"conversations[].from", "conversations[].value"}),
        "transform(conversations, m -> named_struct('role', CASE m.from WHEN 'human' THEN 'user' WHEN 'gpt' THEN 'assistant' ELSE m.from END, 'text', m.value))",
    ),
    Layout(
        frozenset({"instruction", "input", "output"}),
        "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', instruction, nullif(input, ''))), named_struct('role', 'assistant', 'text', output))",
    ),
    Layout(frozenset({"prompt", "response"}), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', response))"),
    Layout(frozenset({"prompt", "completion"}), "array(named_struct('role', 'user', 'text', prompt), named_struct('role', 'assistant', 'text', completion))"),
)


def layout_of(schema: StructType, layouts: Iterable[Layout] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema has, columns that no layout mentions or that it need not have left out."""
    present = field_paths(schema)
    fitting = [x for x in layouts if fingerprint(present & x.paths) == fingerprint(x.paths)]
    if not fitting:
        raise ValueError(f"no layout for the fields {sorted(present)}")
    return max(fitting, key=lambda x: len(x.paths))


def canonical_turns(records: DataFrame, id_col: str, layouts: Iterable[Layout] = LAYOUTS) -> DataFrame:
    """One row per conversation: ``id_col`` and ``turns``, an array of role and text.

    Layouts with one row per turn are ordered by turn, rows of the same turn by role and text, a missing turn first;
    repeated rows stay repeated turns.  Missing roles and texts are empty and a record without messages has no turns.
    """
    layout = layout_of(records.schema, layouts)
    turns = F.expr(layout.turns)
    if layout.order:
        rows = records.select(id_col, F.struct(F.col(layout.order).alias("at"), turns.alias("turn")).alias("turn"))
        grouped = rows.groupBy(id_col).agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        found = grouped.select(id_col, F.transform("turns", lambda t: t["turn"]).alias("turns"))
    else:
        found = records.select(id_col, F.coalesce(turns, F.array()).alias("turns"))
    filled = F.transform("turns", lambda t: F.struct(*(F.coalesce(t[k], F.lit("")).alias(k) for k in ("role", "text"))))
    return found.withColumn("turns", filled)


def escape(text: Column) -> Column:
    """One more backslash between every ``<`` and ``|`` that have none or only backslashes between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_turns(conversations: DataFrame, trained_roles: Iterable[str] = ("assistant",)) -> DataFrame:
    """``turns`` written as ``segments``: pieces of formatted text, each with ``in_loss``, whether training learns it.

    The segments joined are the formatted conversation.  Only texts of ``trained_roles`` are in the loss, without
    their control strings.
    """

    def segments(turn: Column) -> Column:
        role, text = escape(turn["role"]), escape(turn["text"])
        head = F.struct(F.concat(F.lit(START), role, F.lit(SEPARATOR)).alias("text"), F.lit(False).alias("in_loss"))
        body = F.struct(text.alias("text"), turn["role"].isin(*trained_roles).alias("in_loss"))
        return F.array(head, body, F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("in_loss")))

    return conversations.withColumn("segments", F.flatten(F.transform("turns", segments))).drop("turns")


def formatted(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def parse_turns(text: Column) -> Column:
    """The turns of a formatted conversation, texts as they were before formatting."""

    def turn(part: Column) -> Column:
        body = F.substring_index(part, END, 1)
        return F.struct(
            unescape(F.substring_index(body, SEPARATOR, 1)).alias("role"),
            unescape(F.regexp_replace(body, r"(?s)^.*?<\|im_sep\|>", "")).alias("text"),
        )

    parts = F.split(text, r"<\|im_start\|>")
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def trained_text(segments: Column) -> Column:
    """All text under the loss, unescaped, nothing in between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescape(s["text"])), "")
