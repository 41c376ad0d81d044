"""Round-trip tests for conversation formatting across chat templates, using synthetic turns."""

from __future__ import annotations

import json
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.chat import format_conversations, locate_turns
from tallyhouse.llm.chat_template import (
    CONTROL_STRINGS,
    escape,
    parse,
    compute_round_trip_digests,
    render,
    unescape,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, create_df

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [*CONTROL_STRINGS, *"&<[01/\n", "amp;", "lt;", "s>"]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS)).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS


def make_messages(pairs):
    return [{"role": role, "text": text} for role, text in pairs]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXTS), min_size=1, max_size=4))
def test_escaping_prevents_turn_injection(pairs):
    text, spans, rewrites = locate_turns(render, make_messages(pairs))
    assert list(parse(text)) == pairs and not rewrites and spans[-1][0] == len(text)
    for (_, content), (_, start, end) in zip(pairs, spans):
        assert (
            text[start:end] == escape(content) and unescape(text[start:end]) == content
        )
        assert not any(marker in text[start:end] for marker in CONTROL_STRINGS)


def json_lines(messages):
    return "".join(json.dumps(message) + "\n" for message in messages)


def closing_mark(messages):
    return (
        "".join(f"{turn['role']}: {turn['text'].strip()}\n" for turn in messages)
        + "END"
    )


def forgetful(messages):
    """Render messages, dropping system turns and the reasoning of all but the last turn."""
    contents = [message["text"].split("|")[-1] for message in messages[:-1]] + [
        messages[-1]["text"]
    ]
    return "".join(
        f"({text})" for m, text in zip(messages, contents) if m["role"] != "system"
    )


@pytest.mark.parametrize(
    ("template", "shown", "rewrites"),
    [
        (json_lines, ["0", 'say \\"1\\" ', "hm|1", "so|"], False),
        (closing_mark, ["0", 'say "1"', "hm|1", "so|"], True),
        (forgetful, ["", 'say "1" ', "1", "so|"], True),
    ],
)
def test_locates_turns_and_detects_rewrites_in_custom_templates(
    template, shown, rewrites
):
    pairs = [
        ("system", "0"),
        ("user", 'say "1" '),
        ("assistant", "hm|1"),
        ("assistant", "so|"),
    ]
    text, spans, actual_rewrites = locate_turns(template, make_messages(pairs))
    assert ([text[start:end] for _, start, end in spans], actual_rewrites) == (
        shown,
        rewrites,
    )


@pytest.mark.parametrize("turns_per_part", [2, 32])
def test_conversations_round_trip_regardless_of_part_size(spark, turns_per_part):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"</s>{turn}") for turn in range(97)
    ]
    rows += [
        (2, turn // 2, "assistant", text) for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        (3, None, None, "last"),
        (3, 5, "tool", "x"),
        *[(None, 0, "assistant", "again")] * 40,
    ]

    def make_expected_row(conv_id):
        conv_turns = [
            (t is None, t or 0, r or "", s or "") for c, t, r, s in rows if c == conv_id
        ]
        pairs = [turn[2:] for turn in sorted(conv_turns)]
        assistant_text = "".join(text for role, text in pairs if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in pairs)
        turns_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
        )
        length = len(render(make_messages(pairs)))
        return (
            conv_id,
            len(pairs),
            turns_digest,
            len(assistant_text),
            loss_digest,
            length,
            False,
        )

    turns_df = with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    formatted_df = format_conversations(turns_df, render, turns_per_part=turns_per_part)
    assert formatted_df.selectExpr("max(size(turns))").first()[0] == turns_per_part
    part_counts_df = formatted_df.groupBy("conv_id", "whole").count()
    assert part_counts_df.filter("whole <> (count = 1)").isEmpty()
    assert_rows_equal(
        compute_round_trip_digests(formatted_df),
        map(make_expected_row, (1, 2, 3, None)),
    )


def test_handles_empty_input(spark):
    assert compute_round_trip_digests(
        format_conversations(create_df(spark, TURNS_SCHEMA, []), render)
    ).isEmpty()
