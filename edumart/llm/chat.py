"""Format conversations for training with a compiled chat template and compute their loss mask spans."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edumart.llm.batches import Batches, map_rows, iter_rows
from edumart.llm.corpus import text_or_empty
from edumart.llm.steps import stored
from edumart.llm.template_compiler import Message, Template
from edumart.operators.frames import counted
from edumart.operators.joins import lookup_join
from edumart.operators.ordering import add_row_number_per_key

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
CHATML_SOURCE = r"""
{%- for message in messages -%}
    {{ turn_start ~ message.role ~ '\n' }}
    {%- if message.role == 'assistant' -%}
        {% generation %}{{ message.content }}{% endgeneration %}
    {%- else -%}
        {{ message.content }}
    {%- endif -%}
    {{ turn_end ~ '\n' }}
{%- endfor -%}
{%- if add_generation_prompt %}{{ turn_start ~ 'assistant\n' }}{% endif -%}
"""

_FORMATTED_SCHEMA = "conv_id long, part long, parts long, text string, loss_spans array<struct<start: long, end: long>>"


class Escaper:
    """Reversibly escapes control tokens by inserting a backslash after their first character.

    Sequences that already look escaped get an additional backslash. All other text is unchanged.
    """

    def __init__(self, control_tokens: Sequence[str]):
        suffixes = "".join(token[1:] for token in control_tokens)
        if min(map(len, control_tokens), default=0) < 2 or any(
            t[0] in suffixes or "\\" in t for t in control_tokens
        ):
            raise ValueError(
                "control strings need a first character that they do not use again, and no backslash"
            )
        pattern = "|".join(
            rf"(?<={re.escape(t[0])})(?=\\*{re.escape(t[1:])})" for t in control_tokens
        )
        self._unescaped = re.compile(pattern)
        self._escaped = re.compile(rf"(?:{pattern})\\")

    def escape(self, text: str) -> str:
        return self._unescaped.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub("", text)

    def escape_role(self, role: str) -> str:
        """Escape a role, including its newlines, since a role must stay on one line."""
        return self.escape(role.replace("\\", r"\\").replace("\n", r"\n"))

    def unescape_role(self, role: str) -> str:
        return re.sub(
            r"\\(.)",
            lambda match: "\n" if match[1] == "n" else match[1],
            self.unescape(role),
        )


@dataclass(frozen=True)
class ChatFormat:
    """A chat template and the escaper for the control tokens that delimit its turns."""

    template: Template
    escaper: Escaper

    def message(self, turn: dict) -> Message:
        return {
            "role": self.escaper.escape_role(turn["role"]),
            "content": self.escaper.escape(turn["text"]),
        }


CHATML = ChatFormat(
    Template(
        CHATML_SOURCE,
        {
            "turn_start": TURN_START,
            "turn_end": TURN_END,
            "add_generation_prompt": False,
        },
    ),
    Escaper([TURN_START, TURN_END]),
)


def format_chats(
    turns: DataFrame, form: ChatFormat = CHATML, part_turns: int = 256
) -> DataFrame:
    """Render rows (`conv_id`, `turn`, `role`, `text`) as `conv_id`, `part`, `parts`, `text` and `loss_spans`.

    Conversations with more than `part_turns` turns are split into parts, so no conversation has to fit in one
    task. Parts are numbered from 0 and concatenate to the full text. Spans are end-exclusive code point offsets
    within their own part.

    Null roles and texts are treated as empty strings. Rows are ordered by turn (nulls last), then by role and
    text, and duplicate rows count as separate turns. Rows with a null id form one conversation. Other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    turn = F.struct(
        F.isnull("turn").alias("last"),
        "turn",
        *(text_or_empty(c).alias(c) for c in ("role", "text")),
    )
    # Wrap the id in a struct to make the join key null-safe.
    df = turns.select(
        F.struct(F.col("conv_id").cast("long").alias("id")).alias("conversation"),
        turn.alias("turn"),
    )
    long_convs = stored(
        counted(df, ["conversation"], "total").filter(F.col("total") > part_turns)
    )
    render = partial(_render_batches, form, part_turns)

    short_conv_turns = df.join(long_convs, "conversation", "left_anti")
    short_convs = short_conv_turns.groupBy("conversation").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    # Set `parts` as a literal so that a filter on it can skip these conversations entirely.
    formatted = map_rows(short_convs, render, _FORMATTED_SCHEMA).withColumn(
        "parts", F.lit(1).cast("long")
    )
    if long_convs.isEmpty():
        return formatted
    parts = _split_long_conversations(
        stored(lookup_join(df, long_convs, "conversation")), part_turns
    )
    return formatted.unionByName(map_rows(parts, render, _FORMATTED_SCHEMA))


def _split_long_conversations(df: DataFrame, part_turns: int) -> DataFrame:
    """Return one row per `part` with its `turns`, plus the conversation's `total` turn count and `first` turn."""
    numbered = add_row_number_per_key(df, "conversation", ["turn"], "position")
    part = F.expr(f"(position - 1) div {part_turns:d}").alias("part")
    parts = numbered.groupBy("conversation", "total", part).agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    return lookup_join(
        parts,
        df.groupBy("conversation").agg(F.min("turn").alias("first")),
        "conversation",
    )


def _render_batches(
    form: ChatFormat, part_turns: int, batches: Batches
) -> Iterator[tuple]:
    for row in iter_rows(batches):
        messages = [form.message(turn) for turn in row["turns"]]
        part = row.get("part", 0)
        total_turns = row.get("total", len(messages))
        first_message = form.message(row["first"]) if part else None
        rendered = form.template.render(
            messages, part * part_turns, total_turns, first_message
        )
        yield row["conversation"]["id"], part, -(
            -total_turns // part_turns
        ), rendered.text, rendered.spans
