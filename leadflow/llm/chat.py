"""Chat formatting with templates that are treated as black boxes.

A template turns a list of turns into one text. Rendering the turns so far, and
then one more, shows what that turn adds; a template that changes earlier
output is noticed. Rendering the last turn with two other texts shows where its
own text stands, which gives the loss mask. Any template can thus be used
without knowing its markers.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType


class Turn(NamedTuple):
    role: str
    text: str


Template = Callable[[list[Turn]], str]


def renders_turns_apart(template: Template) -> Template:
    """Declare that what a template makes of a turn depends on no earlier turn."""
    template.turns_apart = True
    return template


def escape(text: str) -> str:
    """Keep control strings in a text from being read as such: every ``<|``
    gets a backslash inside, one more if it has some already."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """Like ``escape``, and on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    """The role that ``escape_role`` was given."""
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


@renders_turns_apart
def marked_turns(turns: list[Turn]) -> str:
    """A template with a marker before and after each turn."""
    return "".join(f"<|im_start|>{escape_role(t.role)}\n{escape(t.text)}<|im_end|>\n" for t in turns)


def read_marked_turn(rendered: str) -> Turn:
    """The turn that ``marked_turns`` rendered."""
    role, _, text = rendered.removeprefix("<|im_start|>").partition("\n")
    return Turn(unescape_role(role), unescape(text.removesuffix("<|im_end|>\n")))


class Span(NamedTuple):
    """What a turn adds to the output, and where its own text stands in that."""

    added: str
    text_start: int
    text_end: int
    rewrites: bool


def locate(template: Template, earlier: list[Turn], turn: Turn) -> Span:
    """Find what ``turn`` adds after the turns ``earlier``.

    If the template changes its earlier output, ``rewrites`` is true and
    ``added`` is all from the first change on.
    """
    before, after = template(earlier) if earlier else "", template([*earlier, turn])
    rewrites = not after.startswith(before)
    start = len(os.path.commonprefix([before, after])) if rewrites else len(before)
    probes = [template([*earlier, turn._replace(text=x)]) for x in "01"]
    text_start = next((i for i, (x, y) in enumerate(zip(*probes)) if x != y), len(probes[0]))
    text_end = len(after) - max(len(probes[0]) - text_start - 1, 0)
    text_start = max(text_start, start)
    return Span(after[start:], text_start - start, max(text_end, text_start) - start, rewrites)


def format_conversations(turns: DataFrame, template: Template = marked_turns, *, id_column: str = "conv_id",
                         turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
                         loss_role: str = "assistant", history: int = 8) -> DataFrame:
    """Format conversations, a row per turn in order.

    A conversation's output is its rows' ``formatted`` joined. ``loss_start``
    and ``loss_end`` bound the text that bears loss in a row, null for roles
    other than ``loss_role``; ``rewrites`` marks turns at which the template
    changed earlier output. Turns are ordered by their number, null last, then
    role and text. Null roles and texts are empty, null ids one conversation.

    The template sees all earlier turns, so time grows with the square of a
    conversation's length. One declared with ``renders_turns_apart`` sees the last
    ``history`` ones only: conversations of any length are then rendered in linear
    time and never held whole. The result keeps each conversation's rows together
    and in order within one partition.
    """
    window = history if getattr(template, "turns_apart", False) else None
    id_type = turns.schema[id_column].dataType
    schema = StructType([StructField(id_column, id_type), StructField("position", LongType()),
                         StructField("formatted", StringType()), StructField("loss_start", LongType()),
                         StructField("loss_end", LongType()), StructField("rewrites", BooleanType())])

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, position, earlier = object(), 0, deque(maxlen=window)
        for batch in batches:
            rows = []
            for key, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != current:
                    current, position = key, 0
                    earlier.clear()
                turn = Turn(role, text)
                span = locate(template, list(earlier), turn)
                learns = role == loss_role
                rows.append((key, position, span.added, span.text_start if learns else None,
                             span.text_end if learns else None, span.rewrites))
                earlier.append(turn)
                position += 1
            if rows:
                kinds = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.bool_()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=schema.names)

    ordered = turns.select(F.col(id_column).alias("id"), F.col(turn_column).alias("turn"),
                           F.coalesce(F.col(role_column), F.lit("")).alias("role"),
                           F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    ordered = ordered.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("id", "role", "text").mapInArrow(formatted, schema)


def conversation_digests(formatted: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read conversations back from ``format_conversations`` with its own
    template and sum them up: number of turns, digests of all turns and of the
    text that bears loss, and lengths in characters."""
    import hashlib

    id_type = formatted.schema[id_column].dataType
    schema = StructType([StructField(id_column, id_type), StructField("n_turns", LongType()),
                         StructField("turns_sha256", StringType()), StructField("loss_chars", LongType()),
                         StructField("loss_sha256", StringType()), StructField("formatted_chars", LongType())])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, types = None, None, None

        def summed(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), types)], names=schema.names)

        def closed() -> tuple:
            n, turns, loss_chars, loss, chars = state
            return key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        for batch in batches:
            types = [batch.schema.types[0], pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            rows = []
            for own, position, text, start, end in zip(*(c.to_pylist() for c in batch.columns)):
                if position == 0:
                    if state:
                        rows.append(closed())
                    key, state = own, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turn = read_marked_turn(text)
                state[0] += 1
                state[1].update(f"{turn.role}\n{turn.text}\n".encode())
                if start is not None:
                    learned = unescape(text[start:end])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(text)
            if rows:
                yield summed(rows)
        if state:
            yield summed([closed()])

    return formatted.select(id_column, "position", "formatted", "loss_start", "loss_end").mapInArrow(digests, schema)
