"""Conversations as training text, with markers that texts cannot forge.

A turn is rendered as ``### role: text`` and a line ``</turn>``. The rendered
turn is read back by a parser for exactly this grammar. If that does not give
the turn back, the control strings inside its text are escaped with a
backslash, and it is read back again.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "\n</turn>\n"
LEARNED_ROLE = "assistant"

_CONTROL = re.compile(r"### |</turn>")
_ESCAPED = re.compile(r"\\(### |</turn>)")
_UNESCAPED = re.compile(r"(?<!\\)(?:### |</turn>)")
_ROLE_ESCAPES = str.maketrans({"\\": "\\\\", ":": "\\:", "\n": "\\n"})
_ROLE = re.compile(r"### ((?:[^\\:\n]|\\.)*): ")


class Turn(NamedTuple):
    """A turn read back from rendered text; ``start`` and ``end`` enclose its text there."""

    role: str
    text: str
    start: int
    end: int


def parse(rendered: str) -> list[Turn]:
    """The turns of a rendered conversation; a ValueError where it breaks the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        head = _ROLE.match(rendered, at)
        end = _UNESCAPED.search(rendered, head.end()) if head else None
        stop = end.start() - 1 if end else -1
        if stop < (head.end() if head else 0) or not rendered.startswith(CLOSE, stop):
            raise ValueError(f"no turn at character {at}")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head[1])
        turns.append(Turn(role, unescape(rendered[head.end() : stop]), head.end(), stop))
        at = stop + len(CLOSE)
    return turns


def unescape(text: str) -> str:
    """The source of text cut from a rendered turn."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> str:
    """One turn as text that :func:`parse` gives back as exactly this turn."""
    head = OPEN + role.translate(_ROLE_ESCAPES) + AFTER_ROLE
    body = text
    while True:
        rendered = head + body + CLOSE
        try:
            found = [(t.role, t.text) for t in parse(rendered)]
        except ValueError:
            found = []
        if found == [(role, text)]:
            return rendered
        escaped = _CONTROL.sub(r"\\\g<0>", text)
        if escaped == body:
            raise ValueError("the turn cannot be rendered reversibly")
        body = escaped


@F.arrow_udf(T.StructType().add("formatted", "string").add("loss_start", "integer").add("loss_end", "integer"))
def _rendered(role: pa.Array, text: pa.Array) -> pa.Array:
    texts, starts, ends = [], [], []
    for r, t in zip(role, text):
        rendered = render(r.as_py(), t.as_py())
        (turn,) = parse(rendered)
        learned = turn.role == LEARNED_ROLE
        texts.append(rendered)
        starts.append(turn.start if learned else None)
        ends.append(turn.end if learned else None)
    return pa.StructArray.from_arrays([pa.array(texts, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())], ["formatted", "loss_start", "loss_end"])


def format_turns(conversations: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Render every turn of ``conversations`` (id, ``turn``, ``role``, ``text``).

    Returns per turn the id, ``turn``, ``formatted`` and the loss mask: the
    characters from ``loss_start`` to ``loss_end`` of an assistant's text, null
    for other roles. A conversation's training text is its turns' ``formatted``
    joined in the order of ``turn``; no row holds a whole conversation, so its
    length is not limited.

    A null role or text counts as empty; other columns are left out. Repeated
    rows are turns of their own.
    """
    turns = conversations.select(id_col, "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return turns.select(id_col, "turn", _rendered("role", "text").alias("_r")).select(id_col, "turn", "_r.*")


def in_order(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Formatted turns with each conversation in one partition, its turns in order.

    Turns without a number come last; ties are ordered by the formatted text.
    The sort spills to disk, so a conversation may exceed a task's memory.
    """
    return formatted.repartition(id_col).sortWithinPartitions(id_col, F.asc_nulls_last("turn"), "formatted")
