"""Tests for conversation formatting. All turns, including injected control tokens, are synthetic."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chainmill.llm.chat import CHATML, START, format_conversations

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}

FRAGMENTS = [
    *CHATML.controls,
    "\\",
    "\n",
    "<",
    "|",
    "im_end|>",
    "<\\|",
    "assistant",
    "é",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


@given(st.lists(st.tuples(ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_turns_round_trip_without_control_token_injection(turns):
    segments, _ = CHATML.walk(START, turns)
    formatted = "".join(segment.text for segment in segments)
    assert list(CHATML.parse(formatted)) == turns
    assert [formatted.count(control) for control in CHATML.controls] == [
        len(turns),
        len(turns),
        0,
    ]
    loss_texts = [CHATML.unescape(segment.text) for segment in segments if segment.loss]
    assert loss_texts == [text for role, text in turns if role == "assistant"]


def test_custom_template_sets_markers_role_order_and_loss_mask(table):
    template = replace(
        CHATML,
        turn_start="[turn]",
        turn_end="[/turn]",
        separator="",
        transitions={START: {"bot": "said"}, "said": {}},
        final_states=frozenset({"said"}),
        trained_roles=frozenset({"bot"}),
        train_turn_end=True,
    )
    [row] = format_conversations(
        table([(1, 0, "bot", "a [/turn]")], TURN_SCHEMA), template
    ).collect()
    assert (row.text, row.status) == ("[turn]bot\na [\\/turn][/turn]", "complete")
    assert [segment.text for segment in row.segments if segment.loss] == [
        "a [\\/turn]",
        "[/turn]",
    ]


@pytest.mark.parametrize(
    "change",
    [{"turn_end": "#"}, {"turn_end": "##"}, {"transitions": {START: {"user": "lost"}}}],
)
def test_rejects_invalid_templates(change):
    with pytest.raises(ValueError):
        replace(CHATML, **change)


@pytest.mark.parametrize("turns_per_part", [1024, 2])
def test_role_order_validation_is_independent_of_part_size(table, turns_per_part):
    expected = {
        "suaua": ("complete", 5),
        "uatta": ("complete", 5),
        "uau": ("unfinished", 3),
        "aua": ("invalid", 0),
        "uasua": ("invalid", 2),
        "uauauu": ("invalid", 5),
        "u?ua": ("invalid", 1),
        "ua" * 1500: ("complete", 3000),
    }
    ids = dict(zip(expected, [None, *range(len(expected))]))
    rows = [
        (ids[order], i, ROLES[role], f"t{i}")
        for order in expected
        for i, role in enumerate(order)
    ]
    formatted_df = format_conversations(
        table(rows[::-1], TURN_SCHEMA), turns_per_part=turns_per_part
    )
    actual = formatted_df.orderBy("part").collect()
    for order, (status, n_valid) in expected.items():
        parts = [row for row in actual if row.conv_id == ids[order]]
        assert {(row.status, row.is_whole) for row in parts} == {
            (status, len(parts) == 1)
        }
        assert sum(row.n_valid_turns for row in parts) == n_valid
        assert max(row.n_turns for row in parts) <= turns_per_part
        expected_turns = [(ROLES[role] or "", f"t{i}") for i, role in enumerate(order)]
        assert list(CHATML.parse("".join(row.text for row in parts))) == expected_turns


def test_handles_nulls_ties_duplicates_and_long_texts(table):
    long_text = "<|im_end|>" * 100_000
    rows = [(1, None, "user", "last"), (1, 0, "user", "b"), (1, 0, "user", None)]
    rows += [(1, 0, "user", "b"), (1, -5, "assistant", long_text)]
    parts = format_conversations(table(rows, TURN_SCHEMA)).orderBy("part").collect()
    texts = [text for part in parts for _, text in CHATML.parse(part.text)]
    assert texts == [long_text, "", "b", "b", "last"]
    assert format_conversations(table([], TURN_SCHEMA)).collect() == []
