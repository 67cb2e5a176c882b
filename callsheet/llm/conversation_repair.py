"""Repair malformed conversations with a minimum-cost sequence of edits.

A valid conversation is either empty, or an optional system turn followed by alternating user and assistant turns,
ending with the assistant. A turn can be kept, assigned another role or deleted, and an empty turn can be inserted. A
Viterbi search over the four states of that grammar finds the minimum-cost edits. Ties go to the lexicographically
smallest *audit* string, which is the sequence of one-letter edit codes.

The best paths to each state form a backpointer tree. Once they all share an ancestor, the edits up to it are final and
are emitted, so only the unresolved suffix of a conversation is held in memory. A tie can stay unresolved until the last
turn, so a conversation that is too long for one task is searched in slices, with the same result.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from callsheet.functions.frames import materialize
from callsheet.functions.ranking import with_row_number
from callsheet.functions.skew import detect_hot_groups

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
BLANK, DUPLICATE, TRUNCATED = FAULTS = ("blank", "duplicate", "truncated")
VALID_ROLE_PAIRS = {("s", "u"), ("u", "a"), ("a", "u")}
TURNS_PER_SLICE = 20_000

# The state is the role of the last speaker.
NOBODY, SYSTEM, USER, ASSISTANT = STATES = ("", "system", "user", "assistant")
_EXPECTED_NEXT_ROLE = {NOBODY: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_CLOSING_ROLES = {
    NOBODY: (),
    SYSTEM: (USER, ASSISTANT),
    USER: (ASSISTANT,),
    ASSISTANT: (),
}
# Two inserts and a delete let any path continue like any other, so a path that trails by more can never tie.
_PRUNING_MARGIN = 2 * COSTS[INSERT] + COSTS[DELETE]

_EDITS_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "place", "turn"], pa.int64())
    | dict.fromkeys(["role", "text", "fault", "edit", "new_role"], pa.string())
    | {"cost": pa.int64()}
)
_SLICE_TRANSITIONS_TYPE = pa.list_(
    pa.struct({"entering": pa.string(), "leaving": pa.string(), "cost": pa.int64()})
)
_REPORT_SCHEMA = pa.schema(
    dict.fromkeys(["conv_id", "gaps", *FAULTS, "illegal", "cost"], pa.int64())
    | dict.fromkeys(["audit", "repaired_sha256"], pa.string())
)


class Turn(NamedTuple):
    position: int
    turn: int | None
    role: str
    text: str
    fault: str | None


@dataclass(slots=True, eq=False)
class RepairStep:
    """A node in the backpointer tree: the ``edits`` for one turn, with the resulting state and cumulative cost."""

    parent: RepairStep | None
    turn: Turn | None
    edits: str
    state: str
    cost: int
    references: int = 0  # number of child steps that point to this one


def _edit_cost(edit: str, fault: str | None) -> int:
    return COSTS[edit] + (
        TRUNCATED_COST if fault == TRUNCATED and edit in (KEEP, REROLE) else 0
    )


@cache
def _get_transitions(
    state: str, initial: str, fault: str | None
) -> list[tuple[str, str, int]]:
    """Return the possible transitions for a turn as (edits, next state, cost) tuples, sorted by edits.

    An insert before a delete is omitted because it would lose the tie-break to an insert after it. Two consecutive
    inserts are omitted because they are only useful at the end of a conversation.
    """
    transitions = [(DELETE, state)]
    if fault not in (BLANK, DUPLICATE):
        expected_role = _EXPECTED_NEXT_ROLE[state]
        for prefix, role in (
            ("", expected_role),
            (INSERT, _EXPECTED_NEXT_ROLE[expected_role]),
        ):
            transitions.append(
                (prefix + (KEEP if initial == role[0] else REROLE), role)
            )
        if state == NOBODY and initial == SYSTEM[0]:
            transitions.append((KEEP, SYSTEM))
    return [
        (edits, next_state, sum(_edit_cost(edit, fault) for edit in edits))
        for edits, next_state in sorted(transitions)
    ]


class OnlineViterbi:
    """A Viterbi search that consumes one turn at a time and emits steps as soon as they are final.

    The ``survivors`` are ordered by their full unresolved audit strings and are extended in that order. Of two tied
    paths, the one with the smaller audit string is therefore visited first, however early they diverged.
    """

    def __init__(self, state: str = NOBODY) -> None:
        self.root = RepairStep(None, None, "", state, 0)
        self.survivors = [self.root]

    def advance(self, turn: Turn) -> list[RepairStep]:
        best: dict[str, RepairStep] = {}
        for parent in self.survivors:
            for edits, state, cost in _get_transitions(
                parent.state, turn.role[:1], turn.fault
            ):
                if state not in best or parent.cost + cost < best[state].cost:
                    best.pop(state, None)
                    best[state] = RepairStep(
                        parent, turn, edits, state, parent.cost + cost
                    )
        max_cost = min(step.cost for step in best.values()) + _PRUNING_MARGIN
        prev_survivors, self.survivors = self.survivors, [
            step for step in best.values() if step.cost <= max_cost
        ]
        for step in self.survivors:
            step.parent.references += 1
        for step in prev_survivors:
            while not step.references:
                step = step.parent
                step.references -= 1
        if self.root.references > 1:
            return []
        # The root has one child, so all survivors share a prefix up to the first step with multiple references.
        path = self.path_to(self.survivors[0])
        prefix_length = next(
            n for n, step in enumerate(path, 1) if step.references != 1
        )
        self.root = path[prefix_length - 1]
        self.root.parent = None
        return path[:prefix_length]

    def path_to(self, step: RepairStep) -> list[RepairStep]:
        """Return the steps on the path to a survivor that have not been emitted yet."""
        path = []
        while step is not self.root:
            path.append(step)
            step = step.parent
        return path[::-1]


def _ending_cost(state: str) -> int:
    return COSTS[INSERT] * len(_CLOSING_ROLES[state])


def find_min_cost_path(
    turns: Iterable[Turn], entering: str = NOBODY, leaving: str | None = None
) -> Iterator[RepairStep]:
    """Yield the minimum-cost path from state ``entering`` to ``leaving``, or to the best end state if that is None."""
    search = OnlineViterbi(entering)
    for turn in turns:
        yield from search.advance(turn)
    final_steps = [step for step in search.survivors if leaving in (None, step.state)]
    yield from search.path_to(
        min(final_steps, key=lambda step: step.cost + _ending_cost(step.state))
    )


def _rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*batch.to_pydict().values())


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, 1_000)):
        yield pa.record_batch(list(zip(*chunk)), schema=schema)


def _iter_edit_rows(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield the edit rows for each conversation or slice, given its sorted turns and boundary states."""
    for (conv_id, _, entering, leaving), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        state = entering or NOBODY
        for step in find_min_cost_path(
            (Turn(*row[4:]) for row in group), state, leaving
        ):
            turn = step.turn
            edit = step.edits[-1]
            sort_key = 2 * step.turn.position
            if step.edits[0] == INSERT:
                yield conv_id, sort_key - 1, None, None, "", None, INSERT, _EXPECTED_NEXT_ROLE[
                    state
                ], COSTS[
                    INSERT
                ]
            new_role = {KEEP: turn.role, REROLE: step.state, DELETE: None}[edit]
            yield conv_id, sort_key, *turn[1:], edit, new_role, _edit_cost(
                edit, turn.fault
            )
            state = step.state
        if leaving is None:
            for offset, role in enumerate(_CLOSING_ROLES[state], 1):
                yield conv_id, sort_key + offset, None, None, "", None, INSERT, role, COSTS[
                    INSERT
                ]


def _find_slice_boundary_states(turns: DataFrame) -> DataFrame:
    """Return the entry and exit states of the best path for each slice. The last slice has a null exit state.

    Each slice is searched from every state, which gives at most 16 transitions. One task per conversation then picks
    the minimum-cost sequence of transitions, breaking ties at each slice by the smallest audit string.
    """

    def compute_slice_transitions(slice_turns: pa.Table) -> pa.Table:
        sorted_turns = [
            Turn(*row)
            for row in _rows([slice_turns.sort_by("position").select(Turn._fields)])
        ]
        transitions = []
        for state in STATES:
            search = OnlineViterbi(state)
            for turn in sorted_turns:
                search.advance(turn)
            transitions += [(state, step.state, step.cost) for step in search.survivors]
        return slice_turns.select(["conv_id", "slice"])[:1].append_column(
            "crossings", pa.array([transitions], _SLICE_TRANSITIONS_TYPE)
        )

    def select_boundary_states(slices: pa.Table) -> pa.Table:
        slices = slices.sort_by("slice")
        cost_to_go, exit_state_maps = {
            state: _ending_cost(state) for state in STATES
        }, []
        for transitions in reversed(slices["crossings"]):
            sorted_edges = sorted(
                transitions.as_py(),
                key=lambda edge: edge["cost"] + cost_to_go[edge["leaving"]],
            )
            best = {edge["entering"]: edge for edge in reversed(sorted_edges)}
            exit_state_maps.append(
                {state: edge["leaving"] for state, edge in best.items()}
            )
            cost_to_go = {
                state: edge["cost"] + cost_to_go[edge["leaving"]]
                for state, edge in best.items()
            }
        states = [NOBODY]
        for exit_state_map in exit_state_maps[:0:-1]:
            states.append(exit_state_map[states[-1]])
        leaving = pa.array([*states[1:], None], pa.string())
        return (
            slices.drop_columns("crossings")
            .append_column("entering", [states])
            .append_column("leaving", leaving)
        )

    key_fields = "conv_id long, slice long"
    state_fields = "entering string, leaving string"
    slices = turns.withColumn("text", F.lit("")).groupBy("conv_id", "slice")
    transitions_df = slices.applyInArrow(
        compute_slice_transitions,
        f"{key_fields}, crossings array<struct<{state_fields}, cost long>>",
    )
    return materialize(
        transitions_df.groupBy("conv_id").applyInArrow(
            select_boundary_states, f"{key_fields}, {state_fields}"
        )
    )


def find_faults(turns: DataFrame) -> DataFrame:
    """Return each turn with its 1-based ``position`` in the conversation and its first matching ``fault``, if any.

    A turn is blank if it contains only whitespace, a duplicate if an earlier turn has the same role and text, and
    truncated if its last non-whitespace character is not sentence-ending punctuation.
    """
    turns = turns.select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text"
    ).fillna(" ")
    # Length-prefix the role so that the boundary between role and text is unambiguous.
    hashed = turns.withColumn(
        "message", F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    )
    with_position = with_row_number(
        hashed, "position", ["conv_id"], ["turn", "role", "text"], sized_by=turns
    )
    numbered = with_row_number(
        with_position, "repeat", ["conv_id", "message"], ["position"], sized_by=turns
    )
    last_char = F.right(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), F.lit(1))
    fault = (
        F.when(last_char == "", BLANK)
        .when(F.col("repeat") > 1, DUPLICATE)
        .when(~last_char.isin(".", "!", "?"), TRUNCATED)
    )
    return numbered.withColumn("fault", fault).select("conv_id", *Turn._fields)


def plan_edits(turns: DataFrame) -> DataFrame:
    """Return one row per edit for the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Every turn is returned with its ``fault``, its one-letter ``edit`` code, its ``new_role`` (null if deleted) and its
    ``cost``. Inserted turns have a null ``turn`` and ``role``, and ``place`` is the sort key. Blank and duplicate turns
    are always deleted. Roles are identified by their first character.

    Turns are ordered by ``turn``, nulls first, then by role and text. Among identical rows, all but one are duplicates.
    A null role or text becomes a single space, and rows with a null ``conv_id`` form one conversation. Texts may be of
    any length. An empty table produces no edits, and other columns are ignored.
    """
    flagged = find_faults(turns)
    is_hot = detect_hot_groups(turns.select(F.col("conv_id").cast("long")), ["conv_id"])
    if is_hot is None:
        null_state = F.lit(None).cast("string")
        partitioned = flagged.repartition("conv_id").withColumns(
            {"slice": F.lit(0), "entering": null_state, "leaving": null_state}
        )
    else:
        slice_number = F.when(
            is_hot, F.floor(F.col("position") / TURNS_PER_SLICE)
        ).otherwise(0)
        sliced = materialize(flagged.withColumn("slice", slice_number))
        # Wrap the join key in a struct to make the comparison null-safe.
        join_key = F.struct("conv_id", "slice")
        boundary_states = _find_slice_boundary_states(sliced.where(is_hot)).select(
            join_key.alias("key"), "entering", "leaving"
        )
        partitioned = sliced.join(
            boundary_states, join_key == F.col("key"), "left"
        ).repartition("conv_id", "slice")
    search_input = partitioned.select(
        "conv_id", "slice", "entering", "leaving", *Turn._fields
    )
    return search_input.sortWithinPartitions("conv_id", "position").mapInArrow(
        lambda batches: _to_record_batches(
            _iter_edit_rows(_rows(batches)), _EDITS_SCHEMA
        ),
        from_arrow_schema(_EDITS_SCHEMA),
    )


def apply_edits(edits: DataFrame) -> DataFrame:
    """Apply materialized ``edits`` and renumber turns from 0. Conversations with no remaining turns are dropped."""
    numbered = with_row_number(
        edits.where(F.col("edit") != DELETE), "number", ["conv_id"], ["place"]
    )
    return numbered.select(
        "conv_id",
        (F.col("number") - 1).alias("turn"),
        F.col("new_role").alias("role"),
        "text",
    )


def _iter_report_rows(edits: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, group in groupby(edits, itemgetter(0)):
        counts, audit, digest = Counter(), bytearray(), hashlib.sha256()
        last_turn, last_role, separator = None, None, ""
        for _, _, turn, role, text, fault, edit, new_role, cost in group:
            audit += edit.encode()
            counts[fault] += 1
            counts["cost"] += cost
            if edit != INSERT:
                counts["gaps"] += (
                    0 if last_turn is None else max(turn - last_turn - 1, 0)
                )
                counts["illegal"] += (
                    last_role is not None
                    and (last_role[:1], role[:1]) not in VALID_ROLE_PAIRS
                )
                last_turn, last_role = turn, role
            if edit != DELETE:
                digest.update(f"{separator}{new_role}:{text}".encode())
                separator = "\n"
        yield conv_id, *(
            counts[name] for name in _REPORT_SCHEMA.names[1:-2]
        ), audit.decode(), digest.hexdigest()


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Summarize the faults, edits and repair cost of each conversation.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent turns with an invalid role transition.
    ``repaired_sha256`` is the hash of the repaired ``role:text`` lines. Partial hashes cannot be merged, so the edits
    of a conversation stream through a single task, which holds at most one byte per edit.
    """
    sorted_edits = (
        edits.select(_EDITS_SCHEMA.names)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "place")
    )
    return sorted_edits.mapInArrow(
        lambda batches: _to_record_batches(
            _iter_report_rows(_rows(batches)), _REPORT_SCHEMA
        ),
        from_arrow_schema(_REPORT_SCHEMA),
    )
