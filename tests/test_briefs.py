"""Tests for brief draft validation, model-based drafting and publishing. All drafts are synthetic."""

import json
import shlex
import sys
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from callsheet.functions.frames import materialize, create_literal_df
from callsheet.operators.runlogs.house_rules import DEFAULT_RULES
from callsheet.plans import briefs
from callsheet.plans.marts import Marts
from callsheet.sources.log_files import RUN_RECORDS_TABLE, read_run_records
from callsheet.sources.warehouse import Warehouse
from tests.compare import by, rows, to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, A

BRIEF_RUN_DATE = date(2026, 8, 31)


def test_draft_violations_are_listed_in_order(spark, data_dir):
    sentences = {
        (None, "summary"): "1 of 4 accounts on 08-31.",
        (A, "why"): "Their 2 users spent $45 with Brindlewick.",
        (A, "opener"): "How is the trial going?",
    }
    drafts = [
        dict(
            draft_id=draft_id,
            run_date=BRIEF_RUN_DATE,
            organization_id=org_id,
            field=field,
            sentence=sentence,
        )
        for draft_id, ((org_id, field), sentence) in enumerate(sentences.items())
    ]
    assert to_sorted_tuples(
        briefs.brief_draft_checks(
            spark, data_dir(**EXAMPLE_TABLES, brief_drafts=drafts)
        ),
        "field",
        "problems",
    ) == [
        ("opener", []),
        ("summary", []),
        ("why", ["ungrounded", "banned_name", "money"]),
    ]


@pytest.fixture(scope="module")
def example(spark, example_dir):
    return Marts(spark, example_dir)


@pytest.fixture(scope="module")
def example_lines(example):
    return materialize(briefs.build_template_lines(example, BRIEF_RUN_DATE))


def test_drafting_falls_back_to_templates_without_model(spark, example_dir):
    assert to_sorted_tuples(
        briefs.draft_brief_sentences(spark, example_dir), "writer"
    ) == 3 * [("template",)]


def read_part_files(directory: str) -> str:
    return "".join(path.read_text() for path in sorted(Path(directory).glob("part-*")))


def read_published_brief(spark, warehouse_dir) -> briefs.PublishedBrief:
    return briefs.read_brief(Warehouse(spark, str(warehouse_dir)), BRIEF_RUN_DATE)


def read_single_run_record(spark, warehouse_dir) -> dict:
    return json.loads(
        read_part_files(read_published_brief(spark, warehouse_dir).records_folder)
    )


def test_empty_call_list_still_has_validated_summary(spark, data_dir, tmp_path):
    draft = dict(
        draft_id=1,
        run_date=BRIEF_RUN_DATE,
        field="summary",
        sentence="All 7 accounts are keen.",
    )
    input_dir = data_dir(
        organizations=EXAMPLE_TABLES["organizations"], brief_drafts=[draft]
    )
    graded_df = briefs.graded_brief_runs(
        spark, input_dir, BRIEF_RUN_DATE, out_dir=str(tmp_path)
    )
    assert to_sorted_tuples(graded_df) == [
        (BRIEF_RUN_DATE, 0, 0, 0, 1, 1, "model", True, True, "", 100)
    ]
    assert (
        "0 accounts to call from the 2026-08-31 list"
        in read_single_run_record(spark, tmp_path)["answer"]
    )


def test_paginated_run_record_is_graded_as_single_record(spark, tmp_path):
    # Only page 1 has the disclaimer, and its 12 is supported by the tool result on page 2. The 99 is unsupported.
    answers = {1: "v0, unvalidated: 12 accounts.", 2: "12 accounts, worth $99."}
    results = {1: "{}", 2: '{"pqa_count": 12}'}
    common_fields = dict(run_date=BRIEF_RUN_DATE, openers=[], drafted=0, replaced=[])
    steps = {
        page: [{"name": "mcp__scores__list_pqas", "result": result}]
        for page, result in results.items()
    }
    pages = [
        dict(
            common_fields,
            record_id=f"brief-{BRIEF_RUN_DATE}-page-{n}",
            answer=answers[n],
            steps=steps[n],
        )
        for n in answers
    ]
    schema = (
        "record_id string, run_date date, answer string, steps array<struct<name string, result string>>, "
        "openers array<string>, drafted int, replaced array<string>"
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_runs(
        {RUN_RECORDS_TABLE: create_literal_df(spark, pages, schema)}, [BRIEF_RUN_DATE]
    )
    graded_df = briefs.grade_briefs(warehouse, [BRIEF_RUN_DATE])
    assert to_sorted_tuples(
        graded_df, "finished", "met_goal", "failed_checks", "evidence_pct"
    ) == [(True, False, "grounded; no_money", 50)]
