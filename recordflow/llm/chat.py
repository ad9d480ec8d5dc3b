"""Conversations rendered by a chat template, with the place of every turn.

The template is a black box that turns a list of turns into one text.  It is given
the first turn, the first two, and so on.  What an output adds to the one before is
the span of the new turn.  If an output does not begin with the one before, the
template rewrites history, and spans and loss mask would be wrong for it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
_PROBE = "\ue000"
_ESCAPED = {"\\": "\\\\", "<|": "<\\|", "\n": "\\n"}


def escape(text: str) -> str:
    """``text`` without control strings: backslashes are doubled and ``<|`` is parted."""
    return text.replace("\\", _ESCAPED["\\"]).replace("<|", _ESCAPED["<|"])


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda mark: "\n" if mark[1] == "n" else mark[1], text, flags=re.DOTALL)


def render_marked(turns: Sequence[Turn]) -> str:
    """Turns between ``<|im_start|>`` and ``<|im_end|>``, the role on a line of its own."""
    return "".join(
        f"<|im_start|>{escape(role).replace('\n', _ESCAPED['\n'])}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


@dataclass(frozen=True)
class ChatTemplate:
    """``render`` makes the text, ``role`` finds a turn's role in its span, ``unescape`` restores what was escaped."""

    render: Callable[[Sequence[Turn]], str] = render_marked
    role: str = r"<\|im_start\|>([^\n]*)\n"
    unescape: Callable[[str], str] = unescape


@dataclass(frozen=True)
class TurnSpan:
    """A turn read back from the output, and where its text stands there."""

    role: str
    text: str
    start: int
    end: int


def locate_turns(turns: Sequence[Turn], template: ChatTemplate) -> tuple[str, list[TurnSpan] | None]:
    """The rendered conversation and its turns, or None for them if the template rewrites history."""
    output, spans = template.render([]), []
    for count, (role, _) in enumerate(turns, 1):
        before, output = output, template.render(turns[:count])
        # a character that stands for the whole text shows where texts go in this turn
        probe = template.render([*turns[: count - 1], (role, _PROBE)])
        start = probe.rfind(_PROBE)
        if start < len(before) or not output.startswith(before) or not probe.startswith(before):
            return template.render(turns), None
        end = len(output) - (len(probe) - start - len(_PROBE))
        found = re.search(template.role, output[len(before) : start])
        spans.append(TurnSpan(template.unescape(found[1]) if found else "", template.unescape(output[start:end]), start, end))
    return output, spans


_RESULT = "formatted string, rewrites_history boolean, turns array<struct<role: string, text: string, start: long, end: long, in_loss: boolean>>"


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate | None = None,
    *,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    loss_roles: tuple[str, ...] = ("assistant",),
) -> DataFrame:
    """``(conv_col, formatted, rewrites_history, turns)``, one row for each conversation.

    ``turns`` are read back from ``formatted``: role, text, the span of the escaped
    text in code points, and whether it counts for the loss.  They are NULL if the
    template rewrites history.  NULL roles and texts are empty.  Rows are ordered by
    turn, then role and text, and repeated rows are turns of their own.  A row without
    a conversation is one by itself.  A conversation is one text, so one task renders
    it, in time that grows with the square of its turns.
    """
    template = template or ChatTemplate()

    @F.pandas_udf(_RESULT)
    def render(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for conversation in conversations:
            output, spans = locate_turns([(turn["role"], turn["text"]) for turn in conversation], template)
            rows.append((output, spans is None, spans and [
                {"role": span.role, "text": span.text, "start": span.start, "end": span.end, "in_loss": span.role in loss_roles}
                for span in spans
            ]))
        return pd.DataFrame(rows, columns=["formatted", "rewrites_history", "turns"])

    filled = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(alias) for name, alias in ((role_col, "role"), (text_col, "text"))]
    alone = F.when(F.isnull(conv_col), F.monotonically_increasing_id()).alias("_alone")
    grouped = turns.select(F.col(conv_col), alone, F.struct(F.col(turn_col).alias("turn"), *filled).alias("said")).groupBy(conv_col, "_alone").agg(
        F.sort_array(F.collect_list("said")).alias("said")
    )
    return grouped.select(conv_col, render("said").alias("_chat")).select(conv_col, "_chat.*")
