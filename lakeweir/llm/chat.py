"""Format conversation turns as training text with a loss mask.

A template defines each role's markers, which roles contribute to the loss, and the allowed role order.
Role order is validated by a finite-state machine. Each block of turns is evaluated from every state and the
block results are then composed, so no task needs a whole conversation. Everything uses native Spark expressions,
and the text is shuffled once.
"""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    flatten,
    floor,
    format_string,
    least,
    lit,
    pmod,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    struct,
    substring_index,
    try_element_at,
    when,
    zip_with,
)

from lakeweir.llm.corpus import join_annotations, hint_shuffle_join

START_STATE = "start"
ESCAPE = "\\"
TURNS_PER_BLOCK = 2**16


@dataclass(frozen=True)
class RoleMarkup:
    """The markers around a role's text, and whether the text and the closing marker contribute to the loss."""

    opening: str
    closing: str
    loss: bool = False
    loss_on_closing: bool = False


@dataclass(frozen=True)
class ChatTemplate:
    """The markers and role order rules of a chat format.

    ``transitions`` maps a state and the next turn's role to the next state, starting from :data:`START_STATE`.
    A conversation is valid if it ends in one of the ``accepting`` states. A role missing from ``roles`` falls back
    to the ``other`` markup, with the role name and ``name_end`` before the text.
    """

    beginning: str
    roles: Mapping[str, RoleMarkup]
    other: RoleMarkup
    name_end: str
    transitions: Mapping[str, Mapping[str, str]]
    accepting: frozenset[str]

    def __post_init__(self) -> None:
        openings = [markup.opening for markup in self._markups]
        if len(set(openings)) < len(openings):
            raise ValueError("Each role needs an opening marker of its own")
        for left, right in product(self.control_strings, repeat=2):
            if len(left) < 2 or ESCAPE in left:
                raise ValueError(f"The marker {left!r} cannot be escaped")
            # Reject overlaps, or the end of a text could combine with the next marker to form a different marker.
            if (left != right and left in right) or any(
                right.startswith(left[i:]) for i in range(1, len(left))
            ):
                raise ValueError(f"The markers {left!r} and {right!r} overlap")

    @property
    def control_strings(self) -> list[str]:
        markers = chain.from_iterable(
            (markup.opening, markup.closing) for markup in self._markups
        )
        return sorted({self.beginning, self.name_end, *markers})

    @property
    def states(self) -> list[str]:
        target_states = chain.from_iterable(
            by_role.values() for by_role in self.transitions.values()
        )
        return sorted({START_STATE, *target_states})

    @property
    def _markups(self) -> list[RoleMarkup]:
        return [*self.roles.values(), self.other]

    def escape(self, text: Column) -> Column:
        """Double each backslash and insert a backslash after the first character of each control string."""
        doubled = replace(text, lit(ESCAPE), lit(2 * ESCAPE))
        return regexp_replace(
            doubled, f"(?s)(?={_regex_alternation(self.control_strings)})(.)", r"$1\\"
        )

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def segments(self, turn: Column) -> Column:
        """Render a turn as ``(text, loss)`` segments: the opening marker, the escaped text and the closing marker."""

        def build_segments(markup: RoleMarkup, header: Column) -> Column:
            return array(
                _segment(header, False),
                _segment(self.escape(turn["text"]), markup.loss),
                _segment(lit(markup.closing), markup.loss_on_closing),
            )

        role_cases = [
            when(turn["role"] == role, build_segments(spec, lit(spec.opening)))
            for role, spec in self.roles.items()
        ]
        fallback_header = concat(
            lit(self.other.opening), self.escape(turn["role"]), lit(self.name_end)
        )
        return coalesce(*role_cases, build_segments(self.other, fallback_header))

    def advance(self, state: str, runs: Column) -> Column:
        """Run the state machine from ``state`` over turns that are run-length encoded as ``(role, repeats)``.

        Returns the final ``state``, the number of accepted ``turns``, and the ``refused`` role, if any.
        """
        transition_map = _map_literal(
            {name: _map_literal(by_role) for name, by_role in self.transitions.items()}
        )
        # On a repeated role, the machine soon rejects it or enters a cycle, so full cycles can be skipped.
        num_states = len(self.states)
        period = min(math.lcm(*range(1, num_states + 1)), 2**62)

        def apply_transition(acc: Column, role: Column) -> Column:
            next_state = try_element_at(
                try_element_at(transition_map, acc["state"]), role
            )
            is_accepted = acc["refused"].isNull() & next_state.isNotNull()
            rejected = acc.withField("refused", coalesce(acc["refused"], role))
            return when(
                is_accepted, _validation_progress(next_state, acc["turns"] + 1)
            ).otherwise(rejected)

        def apply_run(acc: Column, run: Column) -> Column:
            steps = least(
                run["repeats"],
                num_states + pmod(run["repeats"] - num_states, lit(period)),
            )

            def add_skipped_turns(progress: Column) -> Column:
                return _merge_progress(
                    progress,
                    _validation_progress(progress["state"], run["repeats"] - steps),
                )

            return aggregate(
                array_repeat(run["role"], steps.cast("int")),
                acc,
                apply_transition,
                add_skipped_turns,
            )

        return aggregate(runs, _validation_progress(lit(state), lit(0)), apply_run)

    def violation(self, result: Column) -> Column:
        """Return the validation error for a result of :meth:`advance`, or null if the conversation is valid."""
        rejected = format_string(
            "turn %d: role '%s' in state %s",
            result["turns"],
            result["refused"],
            result["state"],
        )
        incomplete = concat(lit("ends in state "), result["state"])
        return when(result["refused"].isNotNull(), rejected).when(
            ~result["state"].isin(*self.accepting), incomplete
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into ``(role, text)`` turns. This is the exact inverse of formatting."""
        openings = _regex_alternation([markup.opening for markup in self._markups])
        closings = _regex_alternation([markup.closing for markup in self._markups])
        pattern = lit(f"(?s)({openings})(.*?)(?:{closings})")
        role_map = _map_literal(
            {markup.opening: role for role, markup in self.roles.items()}
        )

        def parse_turn(opening: Column, body: Column) -> Column:
            name = self.unescape(substring_index(body, self.name_end, 1))
            text = self.unescape(substring_index(body, self.name_end, -1))
            return struct(
                coalesce(try_element_at(role_map, opening), name).alias("role"),
                text.alias("text"),
            )

        return zip_with(
            *(regexp_extract_all(formatted, pattern, group) for group in (1, 2)),
            parse_turn,
        )


INSTRUCTION_TEMPLATE = ChatTemplate(
    beginning="<s>",
    roles={
        "system": RoleMarkup("<<SYS>>", "<</SYS>>"),
        "user": RoleMarkup("[INST]", "[/INST]"),
        "assistant": RoleMarkup("[REPLY]", "</s>", loss=True),
    },
    other=RoleMarkup("[ROLE]", "[/TURN]"),
    name_end="[/ROLE]",
    transitions={
        START_STATE: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
    accepting=frozenset({"answered"}),
)


def format_turns(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Add ``segments`` and the result of :func:`check_turn_order` to ``(conv_id, turn, role, text)`` rows.

    ``segments`` is an array of ``(text, loss)``; prepend ``template.beginning`` to a conversation's first turn.
    Invalid conversations are also formatted, so the caller decides how to handle them. A null role or text
    is formatted as an empty string. Rows with a null ``conv_id`` are dropped.

    Conversations can be of any size because each turn remains a separate row.
    """
    validated = join_annotations(
        turns.dropna(subset="conv_id"),
        hint_shuffle_join(check_turn_order(turns, template)),
        "conv_id",
    )
    return validated.withColumn(
        "segments",
        template.segments(struct(_null_to_empty("role"), _null_to_empty("text"))),
    )


def check_turn_order(
    turns: DataFrame,
    template: ChatTemplate = INSTRUCTION_TEMPLATE,
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Validate the role order of each ``conv_id``, returning a ``valid`` flag and the first ``violation``, if any.

    Rows are ordered by turn (nulls last), then by role. Duplicate rows count as repeated turns. Text is not read.
    ``turns_per_block`` limits how many turn numbers are collected into one row and does not affect the result.
    """
    runs = (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id", "turn", _null_to_empty("role"))
        .count()
    )
    blocks = runs.groupBy(
        "conv_id", floor(col("turn") / turns_per_block).alias("block")
    ).agg(_collect_sorted("turn", "role", col("count").alias("repeats")).alias("runs"))
    outcomes = array(
        *[template.advance(state, col("runs")) for state in template.states]
    )
    state_to_index = _map_literal(
        {state: lit(i) for i, state in enumerate(template.states)}
    )
    final_progress = aggregate(
        _collect_sorted("block", "outcomes"),
        _validation_progress(lit(START_STATE), lit(0)),
        lambda acc, block: _merge_progress(
            acc, block["outcomes"][state_to_index[acc["state"]]]
        ),
    )
    results = (
        blocks.withColumn("outcomes", outcomes)
        .groupBy("conv_id")
        .agg(final_progress.alias("end"))
    )
    violation = template.violation(col("end"))
    return results.select(
        "conv_id", violation.isNull().alias("valid"), violation.alias("violation")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = INSTRUCTION_TEMPLATE
) -> DataFrame:
    """Aggregate the output of :func:`format_turns` into one row per ``conv_id``, ignoring extra columns.

    ``segments`` holds ``template.beginning`` followed by every turn's segments; ``formatted`` concatenates their text.
    Rows are ordered by turn (nulls last), then by role and text. Each conversation becomes one training text and,
    like a document, must fit in a single row. If it might not, write the output of :func:`format_turns` instead.
    """
    sorted_turns = _collect_sorted(
        "turn", _null_to_empty("role"), _null_to_empty("text"), "segments"
    )
    segments = concat(
        array(_segment(lit(template.beginning), False)),
        flatten(sorted_turns["segments"]),
    )
    rendered = (
        format_turns(turns, template)
        .groupBy("conv_id", "valid", "violation")
        .agg(segments.alias("segments"))
    )
    formatted = array_join("segments.text", "").alias("formatted")
    return rendered.select("conv_id", formatted, "segments", "valid", "violation")


def extract_trainable_text(segments: Column) -> Column:
    """Concatenate and unescape the text of all segments that contribute to the loss."""
    trainable = F.filter(segments, lambda segment: segment["loss"])
    return ChatTemplate.unescape(array_join(trainable["text"], ""))


def _validation_progress(state: Column, num_turns: Column) -> Column:
    null_role = lit(None).cast("string")
    return struct(
        state.alias("state"),
        num_turns.cast("long").alias("turns"),
        null_role.alias("refused"),
    )


def _merge_progress(first: Column, second: Column) -> Column:
    """Merge the validation progress of two consecutive turn ranges, ignoring everything after a rejected turn."""
    merged = second.withField("turns", first["turns"] + second["turns"])
    return when(first["refused"].isNull(), merged).otherwise(first)


def _collect_sorted(sort_key: str, *fields: Column | str) -> Column:
    """Collect a group's rows into an array sorted by ``sort_key`` (nulls last), then by the other fields."""
    return sort_array(
        collect_list(
            struct(col(sort_key).isNull().alias("unnumbered"), sort_key, *fields)
        )
    )


def _null_to_empty(name: str) -> Column:
    return coalesce(col(name), lit("")).alias(name)


def _segment(text: Column, loss: bool) -> Column:
    return struct(text.alias("text"), lit(loss).alias("loss"))


def _regex_alternation(strings: list[str]) -> str:
    return "|".join(map(re.escape, strings))


def _map_literal(entries: Mapping[str, str | Column]) -> Column:
    return create_map(*[lit(part) for entry in entries.items() for part in entry])
