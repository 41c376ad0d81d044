"""Format conversations with any chat template and locate each turn in the output.

The template is a black box: a function from a list of messages to text. Turn boundaries are found
by rendering successive prefixes of a conversation and comparing the outputs. A turn's text is
located by rendering two different placeholders for it, which works regardless of escaping.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, isnull, sort_array, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.tasks import Batches, sanitize_text
from tallyhouse.operators.numbering import with_row_numbers
from tallyhouse.operators.sizing import apply_join_strategy
from tallyhouse.runtime import materialize

# Each message is a dict with "role" and "text" keys.
Template = Callable[[Sequence[dict]], str]

# Preceding turns rendered as context for later parts. An even number keeps roles alternating.
_CONTEXT_TURNS = 2
_PARTS_PER_BATCH = 256
_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")
_RESULT_SCHEMA = """conv_id long, part long, whole boolean, text string, rewrites_history boolean,
    turns array<struct<
        role: string, start: long, end: long, text_start: long, text_end: long, loss: boolean>>"""


def format_conversations(
    turns: DataFrame,
    template: Template,
    loss_roles: Collection[str] = ("assistant",),
    turns_per_part: int = 32,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text`; other columns are ignored.

    Each output row is a zero-indexed `part` of at most `turns_per_part` turns, which bounds how
    much of a conversation a task holds. Concatenating the parts gives the full text if the template
    is append-only and looks back at most two turns. `turns` holds the span of each turn and of its
    text, as code point offsets into the part, and whether the text is included in the `loss` mask.
    `rewrites_history` is true if a later turn changed earlier output; spans then refer to the final
    text. `whole` is true if the conversation has only one part.

    Turns are ordered by `turn` (nulls last), then by role and text. Duplicate rows are kept as
    separate turns. A null role or text is treated as empty, and rows with a null `conv_id` form
    one conversation.
    """
    if turns_per_part < _CONTEXT_TURNS:
        raise ValueError(f"a part needs at least {_CONTEXT_TURNS} turns")
    normalized_turns = turns.select(
        col("conv_id").cast("long"),
        isnull("turn"),
        "turn",
        sanitize_text("role"),
        sanitize_text(),
    ).toDF("conv_id", *_SORT_COLUMNS)
    parts = (
        _assign_turns_to_parts(normalized_turns, turns_per_part)
        .groupBy("conv_id", "part", "whole")
        .agg(sort_array(collect_list(struct(*_SORT_COLUMNS))).alias("turns"))
        .withColumn("turns", expr("transform(turns, it -> struct(it.role, it.text))"))
    )
    schema = StructType.fromDDL(_RESULT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    render = partial(_render_part, template, loss_roles)

    def render_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                chunk = batch.slice(start, _PARTS_PER_BATCH).to_pylist()
                yield pa.RecordBatch.from_pylist([*map(render, chunk)], arrow_schema)

    return parts.mapInArrow(render_batches, schema)


def locate_turns(
    template: Template, messages: list[dict]
) -> tuple[str, list[tuple], bool]:
    """Return the text, each turn's (end, text_start, text_end), and whether history changed."""
    prefixes = [messages[:count] for count in range(1, len(messages) + 1)]
    outputs = [template(prefix) for prefix in prefixes]
    final_text = outputs[-1]
    rewrites_history = any(
        not current.startswith(previous) for previous, current in pairwise(outputs)
    )
    spans, turn_end = [], 0
    for index, (prefix, output) in enumerate(zip(prefixes, outputs, strict=True)):
        start, end = _find_text_span(template, prefix, index, output) or (
            len(output),
            len(output),
        )
        suffix = output[end:]
        if rewrites_history:
            start, end = _find_text_span(template, messages, index, final_text) or (
                turn_end,
                turn_end,
            )
        turn_end = end + _common_prefix_length(
            suffix, final_text[end : end + len(suffix)]
        )
        spans.append((turn_end, start, end))
    return final_text, spans, rewrites_history


def _find_text_span(
    template: Template, messages: list[dict], index: int, output: str
) -> tuple | None:
    """Find the span of a message's text in `output` by diffing two placeholder renderings."""
    probe_a, probe_b = (
        template(
            [
                *messages[:index],
                {**messages[index], "text": placeholder},
                *messages[index + 1 :],
            ]
        )
        for placeholder in "01"
    )
    if probe_a == probe_b:
        return None
    prefix_length = _common_prefix_length(probe_a, probe_b)
    suffix_length = _common_prefix_length(
        probe_a[prefix_length:][::-1], probe_b[prefix_length:][::-1]
    )
    start = _common_prefix_length(probe_a[:prefix_length], output)
    return start, max(start, len(output) - suffix_length)


def _common_prefix_length(left: str, right: str) -> int:
    return bisect_left(
        range(len(left)), True, key=lambda i: not right.startswith(left[: i + 1])
    )


def _render_part(template: Template, loss_roles: Collection[str], part: dict) -> dict:
    text, spans, rewrites_history = locate_turns(template, part["turns"])
    context_turns = _CONTEXT_TURNS if part["part"] else 0
    base_offset = start = spans[context_turns - 1][0] if context_turns else 0
    turns = []
    for message, span in zip(
        part["turns"][context_turns:], spans[context_turns:], strict=True
    ):
        offsets = (offset - base_offset for offset in (start, *span))
        turns.append((message["role"], *offsets, message["role"] in loss_roles))
        start = span[0]
    return part | {
        "text": text[base_offset:],
        "rewrites_history": rewrites_history,
        "turns": turns,
    }


def _assign_turns_to_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Assign each turn a `part`, duplicating a part's last turns as context for the next.

    Row numbers are only needed for conversations that do not fit in a single part.
    """
    long_conversations = (
        turns.groupBy(col("conv_id").alias("long_id"))
        .count()
        .where(col("count") > part_size)
    )
    long_conversations = apply_join_strategy(
        materialize(long_conversations, "long-conversations")
    )
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    single_part_df = turns.join(
        long_conversations, join_condition, "left_anti"
    ).selectExpr("*", "0L AS part", "true AS whole")

    numbered_turns = with_row_numbers(
        turns.join(long_conversations, join_condition, "left_semi"),
        "number",
        turns.columns,
    )
    row_ranges = numbered_turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.min("number").alias("first"), F.max("number").alias("last")
    )
    row_sql = "number"
    lookahead_sql = f"least(number + {_CONTEXT_TURNS}, last)"
    parts_sql = f"explode(sequence(({row_sql} - first) DIV {part_size}, ({lookahead_sql} - first) DIV {part_size})) AS part"
    multi_part_df = numbered_turns.join(
        apply_join_strategy(materialize(row_ranges, "long-spans")), join_condition
    )
    return single_part_df.union(
        multi_part_df.selectExpr(*turns.columns, parts_sql, "false AS whole")
    )
