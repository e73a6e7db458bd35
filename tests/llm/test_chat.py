"""Tests for chat formatting and turn order validation. All conversations are synthetic."""

import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import array_join, col, lit, when

from lakeweir.llm.chat import (
    INSTRUCTION_TEMPLATE,
    START_STATE,
    RoleMarkup,
    check_turn_order,
    format_conversations,
    format_turns,
    extract_trainable_text,
)
from tests.llm.support import collect_by_id, with_clashing_columns

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_conversations(spark, *dialogues: list[tuple]):
    turns = [
        (conv_id, turn, *message)
        for conv_id, dialogue in enumerate(dialogues)
        for turn, message in enumerate(dialogue)
    ]
    return spark.createDataFrame(turns[::-1], TURNS_SCHEMA)


def round_trip_turns(turns) -> dict:
    formatted = format_conversations(turns)
    parsed_columns = {
        "turns": INSTRUCTION_TEMPLATE.parse(formatted.formatted),
        "trained": extract_trainable_text(formatted.segments),
    }
    return collect_by_id(
        formatted.withColumns(parsed_columns), "turns", "trained", key="conv_id"
    )


def test_loss_mask_covers_only_assistant_text_and_markers_are_escaped(spark):
    (row,) = format_conversations(
        make_conversations(spark, [("user", "a\\[INST]"), ("assistant", "</s>")])
    ).collect()
    assert row.formatted == r"<s>[INST]a\\[\INST][/INST][REPLY]<\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"<\/s>"]
    assert (row.valid, row.violation) == (True, None)


def test_state_machine_reports_first_violation(spark):
    role_sequences = [
        "system user assistant",
        "assistant user",
        "user user assistant",
        "user",
        "user assistant system",
        "tool",
    ]
    turns = make_conversations(
        spark,
        *[[(role, "hi") for role in sequence.split()] for sequence in role_sequences],
    )
    assert collect_by_id(format_conversations(turns), "violation", key="conv_id") == {
        0: None,
        1: "turn 0: role 'assistant' in state start",
        2: "turn 1: role 'user' in state asked",
        3: "ends in state asked",
        4: "turn 2: role 'system' in state answered",
        5: "turn 0: role 'tool' in state start",
    }


def validate_role_sequence(template, roles: list[str]) -> str | None:
    state = START_STATE
    for turn_index, role in enumerate(roles):
        if role not in template.transitions.get(state, {}):
            return f"turn {turn_index}: role '{role}' in state {state}"
        state = template.transitions[state][role]
    return None if state in template.accepting else f"ends in state {state}"


@pytest.mark.parametrize("turns_per_block", [1, 3, 1000])
def test_blockwise_validation_with_duplicates_matches_sequential_reference(
    spark, turns_per_block
):
    cyclic_transitions = {
        START_STATE: {"user": "one"},
        "one": {"user": "two", "assistant": "one"},
        "two": {"user": "three", "assistant": "one"},
        "three": {"user": "one", "assistant": "answered"},
    }
    template = replace(INSTRUCTION_TEMPLATE, transitions=cyclic_transitions)
    rng = random.Random(2)
    dialogues = [
        [
            (turn, role)
            for turn in [*sorted(rng.sample(range(-4, 9), rng.randrange(5))), None]
            for role in rng.choice(
                [["user"], ["user"], ["assistant"], ["assistant", "user"]]
            )
            for _ in range(rng.choice([1, 1, 1, 2, 3, rng.randrange(60, 140)]))
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, role, "hi")
        for conv_id, dialogue in enumerate(dialogues)
        for turn, role in dialogue
    ]
    result = check_turn_order(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), template, turns_per_block
    )
    expected = {
        conv_id: validate_role_sequence(template, [role for _, role in dialogue])
        for conv_id, dialogue in enumerate(dialogues)
    }
    assert (
        None in expected.values()
        and collect_by_id(result, "violation", key="conv_id") == expected
    )


def test_format_turns_handles_conversation_spanning_many_blocks(spark):
    role = when((col("id") % 2 == 0) | (col("id") == 250_001), "user").otherwise(
        "assistant"
    )
    turns = spark.range(300_000).withColumns(
        {"conv_id": lit(1), "turn": col("id"), "role": role, "text": role}
    )
    turn_counts = (
        format_turns(turns)
        .groupBy(array_join("segments.text", ""), "violation")
        .count()
    )
    violation = "turn 250001: role 'user' in state asked"
    assert sorted(turn_counts.collect()) == [
        ("[INST]user[/INST]", violation, 150_001),
        ("[REPLY]assistant</s>", violation, 149_999),
    ]


def test_round_trip_preserves_arbitrary_text_and_roles(spark):
    rng = random.Random(0)
    markers = INSTRUCTION_TEMPLATE.control_strings
    fragments = [
        *markers,
        *(marker[:3] for marker in markers),
        *(marker[1:] for marker in markers),
        *"\\\\<[\n\r$1 é🙂",
    ]

    def make_random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    dialogues = [
        [
            (
                rng.choice(["user", "assistant", "system", make_random_text()]),
                make_random_text(),
            )
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(400)
    ]
    dialogues += [
        [("user", "x" * 1_000_000), ("assistant", "</s>" * 100_000)],
        [("assistant", "again")] * 5_000,
    ]
    assert round_trip_turns(make_conversations(spark, *dialogues)) == {
        conv_id: (turns, "".join(text for role, text in turns if role == "assistant"))
        for conv_id, turns in enumerate(dialogues)
    }


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", None),
        (1, 1, None, "b"),
        (1, 1, None, "a"),
        (None, 0, "user", "?"),
    ]
    turns = with_clashing_columns(
        spark.createDataFrame([*rows, rows[0]], TURNS_SCHEMA),
        "turns",
        "segments",
        "valid",
    )
    assert round_trip_turns(turns) == {
        1: ([("user", ""), ("", "a"), ("", "b"), ("user", "z"), ("user", "z")], "")
    }
    assert round_trip_turns(turns.limit(0)) == {}


def test_template_can_include_closing_marker_in_loss_mask(spark):
    roles = INSTRUCTION_TEMPLATE.roles | {
        "assistant": RoleMarkup("[REPLY]", "</s>", loss=True, loss_on_closing=True)
    }
    formatted = format_conversations(
        make_conversations(spark, [("assistant", "ok")]),
        replace(INSTRUCTION_TEMPLATE, roles=roles),
    )
    assert (
        formatted.select(extract_trainable_text(formatted.segments)).first()[0]
        == "ok</s>"
    )


@pytest.mark.parametrize("marker", ["#", "<\\s>", "INST", "]>", "abab"])
def test_template_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, beginning=marker)
