"""Test conversation repair against hand-computed results and a brute-force search. All conversations are synthetic."""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm import conversation_repair as repair
from callsheet.llm.conversation_repair import OnlineViterbi, Turn
from tests.llm import slow_repair

SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ROLES = ("system", "user", "assistant", "tool")


def make_conversations(spark, rows):
    turns = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )
    return turns.withColumns(
        {
            name: F.lit("extra")
            for name in ("position", "fault", "slice", "edit", "key", "a.b")
        }
    )


def collect_reports(edits):
    return {
        row[0]: tuple(row[1:]) for row in repair.build_repair_report(edits).collect()
    }


def expected_reports(rows):
    return {
        conv_id: slow_repair.report_on(turns)
        for conv_id, turns in slow_repair.group_by_conversation(rows).items()
    }


def make_random_turns(rng, conv_id, n_turns):
    texts = [None, "", " \t\n", "Yes.", "Why? \x0b", "no ", "Ünï 😀!"]
    return [
        (
            conv_id,
            rng.choice([None, i - 1, i, i, i, i + 2]),
            rng.choice([*ROLES, *3 * [ROLES[1 + i % 2]], "admin", "", None]),
            rng.choice([*texts, *5 * [f"Turn {i}."], *2 * [f"Cut {i}"]]),
        )
        for i in range(n_turns)
    ]


def test_repairs_match_hand_computed_results(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 1, "user", "Hello?"),
        (1, 4, "user", "Hi there."),
        (1, 5, "user", "And then"),
        (2, 0, "assistant", "Unasked."),
        (3, 0, "user", " "),
    ]
    edits = materialize(repair.plan_edits(make_conversations(spark, rows)))
    assert {
        conv_id: report[:-1] for conv_id, report in collect_reports(edits).items()
    } == {
        1: (2, 0, 1, 1, 3, 11, "KKDRD"),
        2: (0, 0, 0, 0, 0, 3, "IK"),
        3: (0, 1, 0, 0, 0, 4, "D"),
    }
    assert sorted(map(tuple, repair.apply_edits(edits).collect())) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hello?"),
        (1, 2, "assistant", "Hi there."),
        (2, 0, "user", ""),
        (2, 1, "assistant", "Unasked."),
    ]


def test_all_short_conversations_get_min_cost_repair_with_ties_broken_by_audit():
    turn_types = [*product(ROLES, (None, "truncated")), ("user", "blank")]
    for pattern in (
        pattern
        for length in range(1, 5)
        for pattern in product(turn_types, repeat=length)
    ):
        rows = [
            (1, 0, None, None, i, i, role, "", fault)
            for i, (role, fault) in enumerate(pattern)
        ]
        edits = list(repair._iter_edit_rows(iter(rows)))
        cost, audit, lines = slow_repair.find_min_cost_repair(
            [row[5:8] for row in rows], [row[8] for row in rows]
        )
        assert (sum(edit[8] for edit in edits), "".join(edit[6] for edit in edits)) == (
            cost,
            audit,
        )
        assert [edit[7] for edit in edits if edit[7]] == [role for role, _ in lines]


@pytest.mark.parametrize("roles", [ROLES, ["user"], ["user", "assistant"]])
def test_online_viterbi_emits_edits_incrementally(roles):
    rng = random.Random(0)
    decoder = OnlineViterbi()
    n_pending = 0
    for i in range(20_000):
        fault = rng.choice([None, None, None, "truncated", "blank"])
        n_pending += 1 - len(decoder.advance(Turn(i, i, rng.choice(roles), "", fault)))
        assert n_pending < 100
    assert (
        decoder.root.parent is None
        and len(decoder.path_to(decoder.survivors[0])) == n_pending
    )


@pytest.mark.parametrize("n_turns, start", [(100_000, "KRKR"), (100_001, "KIKR")])
def test_tie_at_second_turn_is_resolved_by_last_turn(n_turns, start):
    turns = (Turn(i, i, "user", "", None) for i in range(n_turns))
    audit = "".join(step.edits for step in repair.find_min_cost_path(turns))
    assert audit == start + "KR" * ((n_turns - 3) // 2)


def test_repair_handles_edge_cases_and_empty_input(spark):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in [None, *range(400)]
        for row in make_random_turns(rng, conv_id, rng.randint(1, 14))
    ]
    rows += [*rows[:40], (7, 3, "user", "long " * 200_000 + ".")]
    rng.shuffle(rows)
    assert collect_reports(
        repair.plan_edits(make_conversations(spark, rows))
    ) == expected_reports(rows)
    assert collect_reports(repair.plan_edits(make_conversations(spark, []))) == {}


def test_slicing_long_conversations_preserves_results(strained, monkeypatch):
    monkeypatch.setattr(repair, "TURNS_PER_SLICE", 3)
    rng = random.Random(2)
    lengths = {
        None: 30,
        -1: 150,
        **{conv_id: 1 + conv_id % 12 for conv_id in range(150)},
    }
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in make_random_turns(rng, conv_id, length)
    ]
    rows += [(-1, 70, "user", "Again.")] * 60
    edits = materialize(repair.plan_edits(make_conversations(strained, rows)))
    assert collect_reports(edits) == expected_reports(rows)


def test_sample_conversations_are_valid_after_repair(spark, small_dir):
    path = f"{small_dir}/conversations.parquet"
    edits = materialize(repair.plan_edits(spark.read.parquet(path)))
    rows = [
        tuple(row.values())
        for row in pq.read_table(path, columns=SCHEMA.names).to_pylist()
    ]
    assert collect_reports(edits) == expected_reports(rows)
    for turns in slow_repair.group_by_conversation(
        repair.apply_edits(edits).collect()
    ).values():
        assert slow_repair.find_min_cost_repair(turns, [None] * len(turns))[0] == 0
