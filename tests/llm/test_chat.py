"""Tests that formatted conversations round-trip exactly, including adversarial and very long ones."""

import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linetally.llm.chat import (
    TAGGED_FORMAT,
    ChatFormat,
    format_conversations,
    parse_tagged_turns,
    unescape,
)
from linetally.sources.inline import from_rows
from tests.llm.support import EDGE_CASE_TEXTS, with_colliding_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Fragments used to generate the synthetic turns in these tests.
FRAGMENTS = [
    *TAGGED_FORMAT.control_strings,
    "\\",
    "<",
    "/turn>",
    "<\\",
    "\n",
    "a",
    "😀",
]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_escaping_removes_control_strings_reversibly(text):
    escaped = TAGGED_FORMAT.escape(text)
    assert unescape(escaped) == text
    assert not any(control in escaped for control in TAGGED_FORMAT.control_strings)


@pytest.mark.parametrize("session, part_turns", [("spark", 1024), ("cluster_like", 5)])
def test_turns_and_loss_masks_round_trip(request, session, part_turns):
    spark = request.getfixturevalue(session)
    rng = random.Random(12)
    texts = EDGE_CASE_TEXTS + ["".join(rng.choices(FRAGMENTS, k=6)) for _ in range(300)]
    roles = ["user", "assistant", "assistant", "Assistant", None, "</role>\n"]
    conv_ids = [None, *[0] * 30, *range(60)]
    turn_numbers = [None, *range(-2, 30)]
    turns = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts
    ]
    turns += turns[20:40]
    parts = format_conversations(
        with_colliding_columns(from_rows(spark, turns, TURN_SCHEMA).repartition(3)),
        part_turns=part_turns,
    )

    actual_turns = defaultdict(list)
    loss_texts = defaultdict(list)
    for part in sorted(parts.collect(), key=lambda row: row.part):
        parsed_turns = list(parse_tagged_turns(part.text))
        assert len(parsed_turns) == part_turns or (
            len(parsed_turns) < part_turns and part.part == part.n_parts - 1
        )
        actual_turns[part.conv_id] += parsed_turns
        loss_texts[part.conv_id] += [
            unescape(part.text[start:end]) for start, end in part.loss_spans
        ]
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(
        turns, key=lambda row: (row[1] is None, row[1], row[2] or "", row[3] or "")
    ):
        expected[conv_id].append((role or "", text or ""))
    assert actual_turns == expected
    assert loss_texts == {
        key: [text for role, text in conv_turns if role == "assistant"]
        for key, conv_turns in expected.items()
    }


def test_parts_render_with_conversation_level_positions(spark):
    template = "{{ bos }}{% for m in messages %}{{ loop.index }}/{{ loop.length }}{{ escape(m.content) }};{% endfor %}."
    turns = from_rows(spark, [(1, 10 * n, "user", "##") for n in range(3)], TURN_SCHEMA)
    parts = format_conversations(
        turns, ChatFormat(template, ["##"], {"bos": "^"}), part_turns=2
    ).orderBy("part")
    assert [part.text for part in parts.collect()] == [r"^1/3#\#;2/3#\#;", r"3/3#\#;."]


def test_empty_input(spark):
    assert format_conversations(from_rows(spark, [], TURN_SCHEMA)).isEmpty()
