"""Format conversations for training, with a loss mask flag on every text segment.

A template declares the turn delimiters, the roles to train on, and a finite-state machine that
validates the role order. Long conversations are formatted in parts of bounded length: each part
first computes its exit state for every possible entry state, which determines the next part's
entry state without any task loading the whole conversation.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainmill.llm.jobs import Batches, map_batches, save, text_or_empty

START = "start"
INVALID = "invalid"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_ROLE_LINE = re.compile(r"((?:[^\\\n]|\\.)*)\n", re.DOTALL)
_SEGMENTS = pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()}))
_PARTS_SCHEMA = (
    "id long, part long, is_whole boolean, n_turns long, n_valid_turns long, status string,"
    " segments array<struct<text: string, loss: boolean>>"
)


class Segment(NamedTuple):
    text: str
    loss: bool


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, a line break, the text, ``turn_end`` and ``separator``.

    ``transitions`` maps each state and allowed role to the next state. The state machine begins in
    ``START``, and a disallowed role moves it permanently to ``INVALID``. The loss covers the text
    of ``trained_roles``, plus their end delimiter if ``train_turn_end`` is set. Both delimiters
    and all ``further_controls`` are escaped in the text to prevent control token injection.
    """

    turn_start: str
    turn_end: str
    transitions: Mapping[str, Mapping[str, str]]
    final_states: frozenset[str]
    trained_roles: frozenset[str]
    separator: str = "\n"
    train_turn_end: bool = False
    further_controls: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        targets = {
            state for by_role in self.transitions.values() for state in by_role.values()
        }
        if INVALID in self.transitions or not {START, *targets} <= set(
            self.transitions
        ):
            raise ValueError(
                f"transitions must list {START!r} and all states it leads to"
            )
        for control in self.controls:
            if len(control) < 2 or "\\" in control or "\n" in control:
                raise ValueError(
                    f"{control!r} is too short, or has a backslash or a line break"
                )
            suffixes = [control[i:] for i in range(1, len(control))]
            if any(
                other.startswith(suffix)
                for suffix in suffixes
                for other in self.controls
            ):
                raise ValueError(
                    f"the end of {control!r} could be taken for another's start"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.turn_end, *self.further_controls)

    @functools.cached_property
    def _needs_escape(self) -> re.Pattern[str]:
        patterns = [
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in self.controls
        ]
        return re.compile("|".join([r"\\", *patterns]))

    def escape(self, text: str) -> str:
        """Double each backslash, and insert one after the first character of each control token."""
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return _ESCAPED.sub(r"\1", text)

    def advance(self, state: str, role: str) -> str:
        return self.transitions.get(state, {}).get(role, INVALID)

    def status(self, state: str) -> str:
        """Return the status of a conversation that ends in ``state``."""
        if state == INVALID:
            return INVALID
        return "complete" if state in self.final_states else "unfinished"

    def walk(
        self, state: str, turns: Iterable[tuple[str, str]]
    ) -> tuple[list[Segment], list[str]]:
        """Render (role, text) turns, returning their segments and the state after each turn."""
        segments, states = [], []
        for role, text in turns:
            state = self.advance(state, role)
            states.append(state)
            is_trained = role in self.trained_roles
            escaped_role = self.escape(role).replace("\n", "\\\n")
            segments += [
                Segment(f"{self.turn_start}{escaped_role}\n", False),
                Segment(self.escape(text), is_trained),
                Segment(self.turn_end, is_trained and self.train_turn_end),
                Segment(self.separator, False),
            ]
        return segments, states

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text back into (role, text) turns."""
        for turn in formatted.split(self.turn_start)[1:]:
            body = turn.removesuffix(self.turn_end + self.separator)
            header = _ROLE_LINE.match(body)
            yield self.unescape(header[1]), self.unescape(body[header.end() :])


CHATML = ChatTemplate(
    turn_start="<|im_start|>",
    turn_end="<|im_end|>",
    further_controls=("<|endoftext|>",),
    transitions={
        START: {"system": "briefed", "user": "asked"},
        "briefed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked", "tool": "informed"},
        "informed": {"tool": "informed", "assistant": "answered"},
    },
    final_states=frozenset({"answered"}),
    trained_roles=frozenset({"assistant"}),
)


def _compute_part_states(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """For multi-part conversations, return each part's ``entry`` state and the ``last`` state."""
    states = [*template.transitions, INVALID]

    def compute_exit_states(batches: Batches) -> Batches:
        for batch in batches:
            exits = [
                [functools.reduce(template.advance, roles, state) for state in states]
                for roles in batch["roles"].to_pylist()
            ]
            exits_array = pa.array(exits, pa.list_(pa.string()))
            yield batch.drop_columns("roles").append_column("exits", exits_array)

    def propagate_states(batches: Batches) -> Batches:
        current_id, state = object(), START
        for batch in batches:
            entries, exits = [], []
            for conv_id, transitions in zip(
                batch["id"].to_pylist(), batch["exits"].to_pylist()
            ):
                entries.append(state if conv_id == current_id else START)
                current_id = conv_id
                state = transitions[states.index(entries[-1])]
                exits.append(state)
            cols = {
                "entry": pa.array(entries, pa.string()),
                "exit": pa.array(exits, pa.string()),
            }
            yield pa.record_batch({"id": batch["id"], "part": batch["part"], **cols})

    multipart_ids = (
        turns.groupBy(F.col("id").alias("lengthy_id"))
        .agg(F.expr("min(part) < max(part) AS is_lengthy"))
        .filter("is_lengthy")
    )
    roles_df = (
        turns.join(multipart_ids, F.expr("id <=> lengthy_id"), "left_semi")
        .groupBy("id", "part")
        .agg(F.expr("sort_array(collect_list(struct(turn, role))).role AS roles"))
    )
    exits_df = map_batches(
        roles_df, compute_exit_states, "id long, part long, exits array<string>"
    )
    sorted_df = exits_df.repartition("id").sortWithinPartitions("id", "part")
    return map_batches(
        sorted_df, propagate_states, "id long, part long, entry string, exit string"
    ).selectExpr(
        "id", "part", "entry", "max_by(exit, part) OVER (PARTITION BY id) AS last"
    )


def _render_batches(batches: Batches, template: ChatTemplate) -> Batches:
    for batch in batches:
        inputs = (
            batch[name].to_pylist() for name in ("entry", "last", "roles", "texts")
        )
        segments = []
        n_turns = []
        n_valid = []
        statuses = []
        for entry_state, last_state, roles, texts in zip(*inputs):
            part_segments, states = template.walk(
                entry_state or START, zip(roles, texts)
            )
            segments.append(part_segments)
            n_turns.append(len(states))
            n_valid.append(len(states) - states.count(INVALID))
            statuses.append(template.status(last_state or states[-1]))
        yield pa.record_batch(
            {
                "id": batch["id"],
                "part": batch["part"],
                "is_whole": batch["entry"].is_null(),
                "n_turns": pa.array(n_turns, pa.int64()),
                "n_valid_turns": pa.array(n_valid, pa.int64()),
                "status": pa.array(statuses, pa.string()),
                "segments": pa.array(segments, _SEGMENTS),
            }
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    *,
    turns_per_part: int = 1024,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per conversation and ``part``, a range of ``turns_per_part`` turn numbers.

    ``segments`` holds the part's (text, loss) pairs, and ``text`` is their concatenation.
    ``is_whole`` is true for single-part conversations. Of the part's ``n_turns``, the first
    ``n_valid_turns`` precede any invalid role transition. ``status`` applies to the whole
    conversation: complete, unfinished or invalid. Conversations are formatted regardless of status.

    A null text or role is treated as empty, and an empty role is invalid. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows count as separate turns. All rows
    with a null conversation id form one conversation.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    normalized = turns.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(2**63 - 1)).alias("turn"),
        text_or_empty(role_col).alias("role"),
        text_or_empty(text_col).alias("text"),
    ).withColumn("part", F.expr(f"turn DIV {turns_per_part}"))

    # A struct key makes the join null-safe and lets it reuse the groupBy shuffle.
    join_key = F.struct("id", "part").alias("key")
    part_states = save(
        _compute_part_states(normalized.drop("text"), template).select(
            join_key, "entry", "last"
        )
    ).rows
    parts = (
        normalized.groupBy(join_key)
        .agg(F.expr("sort_array(collect_list(struct(turn, role, text))) AS turns"))
        .join(part_states, "key", "left")
        .selectExpr(
            "key.*", "entry", "last", "turns.role AS roles", "turns.text AS texts"
        )
    )
    return (
        map_batches(
            parts, lambda batches: _render_batches(batches, template), _PARTS_SCHEMA
        )
        .withColumn("text", F.array_join("segments.text", ""))
        .withColumnRenamed("id", id_col)
    )
