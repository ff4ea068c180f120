"""Format conversations with any chat template and locate each turn in the result.

The template is a black box: a function from a list of turns to one string.
Rendering successive prefixes of a conversation and comparing each output with
the one before gives the span that each turn added.  A template that changes
earlier output when a turn arrives is detected and reported, because spans and
loss masks of such a template can't be trusted."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
Render = Callable[[list[Turn]], str]

#: Earlier turns that a template sees if it formats each turn by itself.
CONTEXT_TURNS = 32
#: A private-use character that stands in for a turn's text to find its place.
PROBE = "\ue000"
FORMATTED_SCHEMA = (
    "conv_id string, position long, role string, formatted string, text_start int, text_end int, rewrites_history boolean"
)


def _escape(text: str, control: str) -> str:
    return re.sub(control, lambda found: "\\" + found[0], text)


def marked_turns(turns: list[Turn]) -> str:
    """``### role: text</turn>`` and a line break for each turn.

    A backslash before control strings inside roles and texts keeps them apart
    from the template's own; ``read_marked_turn`` takes it away again."""
    return "".join(f"### {_escape(role, r'[\\:]|</turn>')}: {_escape(text, r'\\|###|</turn>')}</turn>\n" for role, text in turns)


_MARKED = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)


def unescaped(text: str) -> str:
    """``text`` without the backslashes that ``marked_turns`` has put in."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_marked_turn(formatted: str) -> Turn:
    """The role and text that ``marked_turns`` has formatted."""
    role, text = _MARKED.fullmatch(formatted).groups()
    return unescaped(role), unescaped(text)


def _added(render: Render, before: list[Turn], turn: Turn) -> tuple[str, int, int, bool]:
    """What ``turn`` adds after ``before``, where its text lies in that, and
    whether the earlier output has changed."""
    old, new = render(before) if before else "", render([*before, turn])
    probe = render([*before, (turn[0], PROBE)])
    rewrites = not new.startswith(old)
    start, tail = probe.rfind(PROBE), len(probe) - probe.rfind(PROBE) - 1
    if rewrites:
        return new, 0, 0, True
    if start < len(old):  # the template leaves the text out
        return new[len(old) :], 0, 0, False
    return new[len(old) :], start - len(old), len(new) - tail - len(old), False


def format_conversations(turns: DataFrame, render: Render = marked_turns, context: int = CONTEXT_TURNS, turn_by_turn: bool = False) -> DataFrame:
    """One row per turn of ``turns`` (``conv_id, turn, role, text``).

    ``formatted`` is what the turn adds to its conversation's output: joined by
    ``position`` they give the whole.  ``text_start`` to ``text_end`` is the
    turn's text in it, for a loss mask.  Turns go by ``turn``, nulls first;
    those that tie go by role and text, and repeated rows are turns of their
    own.  A null role or text is empty.  With ``rewrites_history`` the template
    has changed earlier output: ``formatted`` is then the whole output up to
    this turn, without a text span.

    A template sees all turns up to the newest, so its work grows with the
    square of a conversation's length.  ``turn_by_turn`` declares that it formats
    each turn by itself, as ``marked_turns`` does: it then sees the last
    ``context`` turns only, and no conversation is held as a whole."""
    kept = context if turn_by_turn or render is marked_turns else None

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        out = []
        for conv_id, own in groupby(rows, key=lambda row: row[0]):
            seen: deque[Turn] = deque(maxlen=kept)
            for position, (_, role, text) in enumerate(own):
                turn = (role, text)
                added = _added(render, list(seen), turn)
                seen.append(turn)
                out.append((conv_id, position, role, *added))
                if len(out) == 1_000:
                    yield pd.DataFrame(out, columns=names)
                    out = []
        yield pd.DataFrame(out, columns=names)

    names = [field.split()[0] for field in FORMATTED_SCHEMA.split(", ")]
    empty = F.lit("")
    plain = turns.select("conv_id", "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    ordered = plain.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # As text, because pandas turns whole numbers beside a null into floating-point ones.
    named = ordered.select(F.col("conv_id").cast("string").alias("conv_id"), "role", "text")
    return named.mapInPandas(formatted, FORMATTED_SCHEMA).withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))
