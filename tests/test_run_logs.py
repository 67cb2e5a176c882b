"""Tests for run log parsing and grading on a synthetic assistant session, with hand-written expected values."""

import json
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from callsheet.functions import json_values
from callsheet.functions.frames import materialize, create_literal_df
from callsheet.operators.runlogs import claims, grounding, runs
from callsheet.operators.runlogs.house_rules import DEFAULT_RULES, GradingRules
from callsheet.plans.run_logs import SCORECARD, SCORECARD_CSV, RunLogs, grade_logs
from callsheet.sources.tables import SCHEMAS
from callsheet.sources.warehouse import Warehouse
from tests.compare import rows, to_sorted_tuples
from tests.made_up import (
    make_log_rows,
    make_message,
    text,
    make_tool_call,
    make_tool_result,
)

ANSWER = """\
As of 2026-08-31 (08-31, fetched 2026-09-02T10:00:00Z), org_0057 has 1,234.5 points in 90 days.
1. It ranks at 0.67, not 0.6. The v0 score has not yet been validated.
Openers:

- “What are you building?” and "Is your build slow?"
- How may we help?

- This one comes after a blank line."""
RESULT = {
    "run_date": "2026-08-31",
    "a": [[{"b": {"points_90d": 1234.54, "note": "rank 0.6666", "ok": True}}]],
}


def usage(message_id: str, output_tokens: int) -> dict:
    token_counts = {
        "input_tokens": 10,
        "cache_read_input_tokens": 100,
        "output_tokens": output_tokens,
    }
    return {"id": message_id, "model": "lm-1", "usage": token_counts}


SESSION = [
    make_message("assistant", "Said before anything was asked."),
    make_message(
        "user",
        "<context file='a'>\nignored</context> Whom do I call? ",
        "2026-08-31T09:00:00Z",
    ),
    make_message(
        "assistant",
        [text("Let me look."), make_tool_call("first")],
        "2026-08-31T09:00:05Z",
        usage("m1", 5),
    ),
    '{"type": "assistant", "cut off',
    make_message(
        "assistant",
        [make_tool_call("never answered", "Read")],
        "2026-08-31T09:00:06Z",
        usage("m1", 7),
    ),
    make_message(
        "user",
        [make_tool_result("first", "Timed out", is_error=True)],
        "2026-08-31T09:00:08Z",
    ),
    make_message(
        "user",
        [make_tool_result("first", [text(json.dumps(RESULT))])],
        "2026-08-31T09:00:01Z",
    ),
    make_message("user", "A helper's question.", isSidechain=True),
    make_message("user", "Caveat: added by the client."),
    make_message(
        "assistant",
        [{"type": "thinking"}, text(ANSWER)],
        "2026-08-31T09:00:12.5Z",
        usage("m2", 30),
    ),
    make_message("user", "What is it worth?"),
    make_message("assistant", "About €40 to Brindle Wick."),
]


@pytest.fixture(scope="module")
def logs(spark):
    return RunLogs(
        create_literal_df(
            spark, make_log_rows("0123456789.jsonl", *SESSION), SCHEMAS["run_logs"]
        )
    )


@pytest.fixture(scope="module")
def checked(logs):
    return materialize(logs.checked(DEFAULT_RULES))


def test_run_spans_from_prompt_to_text_after_last_tool_call(logs):
    assert to_sorted_tuples(
        logs.runs, "run_id", "question", "models", "thinking_blocks", "answer"
    ) == [
        ("01234567-01", "Whom do I call?", ["lm-1"], 1, ANSWER),
        ("01234567-02", "What is it worth?", [], 0, "About €40 to Brindle Wick."),
    ]


def test_steps_use_last_tool_result_and_keep_unanswered_calls(logs):
    assert to_sorted_tuples(
        logs.steps, "step_no", "ended_at", "seconds", "result", "failed"
    ) == [
        (1, datetime(2026, 8, 31, 9, 0, 1), 0, json.dumps(RESULT), False),
        (2, None, None, None, False),
    ]


def test_token_usage_is_deduplicated_by_message_id(logs):
    assert to_sorted_tuples(
        runs.add_token_usage(logs.keys, logs.turns).drop("file_name")
    ) == [(1, 2, 220, 200, 37), (2, 0, 0, 0, 0)]


def test_claims_exclude_identifiers_timestamps_and_list_markers(logs):
    assert to_sorted_tuples(
        claims.extract_answer_claims(logs.runs.where("run_no = 1")), "kind", "claim"
    ) == [
        ("date", "2026-08-31"),
        *(("number", claim) for claim in ("0.6", "0.67", "1234.5", "90")),
        ("short_date", "08-31"),
    ]


def test_numeric_claims_are_grounded_at_their_stated_precision(logs):
    scores = grounding.add_grounding_scores(
        logs.keys,
        claims.extract_answer_claims(logs.runs),
        claims.extract_result_values(logs.steps),
    )
    assert to_sorted_tuples(scores.drop("file_name")) == [
        (1, 6, 5, ["0.6"], 83.3),
        (2, 1, 0, ["40"], 0),
    ]


def test_each_opener_rule_flags_violations(spark):
    expected = {
        "Seen our PRICING?": ["mentions pricing"],
        "Which page helped?": ["mentions page visits"],
        "You have been on our site.": ["mentions what we watched"],
        "Were the docs useful?": ["mentions docs reading"],
        "How are your pipelines?": ["mentions activity"],
        "Got 5 minutes?": ["contains a number"],
        "Since last month?": ["contains a date"],
        "Are you stuck?": ["assumes a need"],
        "May I ask about Docker, Spain or your homepage?": [],
    }
    openers_df = create_literal_df(
        spark, [{"opener": opener} for opener in expected], "opener string"
    )
    assert (
        dict(
            to_sorted_tuples(
                openers_df.withColumn(
                    "faults", DEFAULT_RULES.opener_faults(F.col("opener"))
                )
            )
        )
        == expected
    )


def make_session_logs(
    spark, *calls: tuple[str, str | None, bool], tool_input: str = "{}"
) -> RunLogs:
    """Build logs with one run per (tool, result, failed) tuple. A result of None leaves the call unanswered."""
    lines = []
    for tool, result, failed in calls:
        call = json.dumps(
            make_message("assistant", [make_tool_call("id", tool)])
        ).replace('"input": {}', f'"input": {tool_input}')
        reply = make_message("user", [make_tool_result("id", result, is_error=failed)])
        lines += [
            make_message("user", "Well?"),
            call,
            *([] if result is None else [reply]),
        ]
    return RunLogs(
        spark.createDataFrame(
            pa.Table.from_pylist(make_log_rows("session.jsonl", *lines))
        )
    )


def test_only_json_exceeding_spark_limits_uses_python_fallback(spark):
    within_limits = [json.dumps(line) for line in SESSION] + [
        None,
        "",
        '{"cut off": "' + "x" * 5000,
        "not JSON " * 99,
    ]
    within_limits += [
        json.dumps({"long": "x" * 99_000}),
        json.dumps([{"many": [n]} for n in range(900)]),
    ]
    over_limits = [
        "[" * 3000 + "]" * 3000,
        f"0.{'5' * 1500}",
        json.dumps({"k" * 60_000: 1}),
    ]
    needs_fallback = json_values._needs_fallback_parser(F.col("text"))
    texts_df = spark.createDataFrame(pa.table({"text": within_limits + over_limits}))
    assert [row.text for row in texts_df.where(needs_fallback).collect()] == over_limits
    parsed_df = json_values.with_parsed_json(texts_df, "document", F.col("text"))
    assert "Python" not in parsed_df._jdf.queryExecution().executedPlan().toString()
    assert to_sorted_tuples(parsed_df.agg(F.count("*"), F.count("document"))) == [
        (len(within_limits) + 3, len(within_limits) - 4 + 3)
    ]


def test_partial_write_failure_preserves_previous_scorecard(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    original_write = Warehouse._write
    previous_df = create_literal_df(spark, [{"run_id": "earlier"}], "run_id string")
    warehouse.replace_all({SCORECARD: previous_df, SCORECARD_CSV: previous_df})

    def fail_on_csv_write(self, name, *args):
        if (self.root, name) == (warehouse.root, SCORECARD_CSV):
            raise OSError("lost the machine")
        return original_write(self, name, *args)

    monkeypatch.setattr(Warehouse, "_write", fail_on_csv_write)
    with pytest.raises(OSError, match="lost the machine"):
        grade_logs(
            create_literal_df(
                spark, make_log_rows("a.jsonl", *SESSION), SCHEMAS["run_logs"]
            ),
            warehouse,
        )
    assert (
        to_sorted_tuples(warehouse.read(SCORECARD))
        == to_sorted_tuples(warehouse.read(SCORECARD_CSV))
        == [("earlier",)]
    )


def test_grading_rules_are_configurable(logs):
    lenient_rules = GradingRules(banned_name="another name", min_evidence_pct=80)
    assert to_sorted_tuples(
        logs.checked(lenient_rules), "run_no", "grounded", "no_banned_name"
    ) == [(1, True, True), (2, False, True)]
