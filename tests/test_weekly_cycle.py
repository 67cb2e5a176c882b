"""End-to-end CLI tests for consecutive weekly runs. The tests share one output directory and run in order."""

import re
from datetime import date
from pathlib import Path

import pytest

from callsheet.cli import EXIT_CHECK_FAILED, EXIT_INVALID_REQUEST, main
from callsheet.errors import CheckFailed
from callsheet.plans import metrics
from callsheet.plans.marts import StoredMarts
from callsheet.sources.csv_files import read_csv
from callsheet.sources.warehouse import Warehouse
from tests.compare import rows, to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, A, B, outcome, make_user


@pytest.fixture(scope="module")
def out(spark, example_dir, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("out")
    assert (
        main(
            [
                "refresh",
                "--data",
                example_dir,
                "--out",
                str(output_dir),
                "--run-date",
                "2026-08-24",
            ]
        )
        == 0
    )
    return output_dir


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.mark.parametrize(
    "command, shown",
    [
        (["call-list"], "start_trial: 1 in 90 days"),
        (["explain", B], "previous_usage_beats_pct"),
        (
            [
                "metric",
                "user_scores.user_count",
                "--by",
                "org_scores.plan_type",
                "--where",
                "org_scores.is_pqa",
                "set",
            ],
            "scale",
        ),
        (["review"], "enough_evidence"),
        (["show-brief"], "You started a trial with us."),
    ],
)
def test_query_commands_read_from_export(out, capsys, command, shown):
    assert main([*command, "--out", str(out)]) == 0
    stdout = capsys.readouterr().out
    assert shown in stdout and "v0, unvalidated" in stdout
    assert ("Never mention page visits" in stdout) == (
        command[0] in ("call-list", "explain")
    )


def test_full_result_is_saved_when_output_is_truncated(spark, out, capsys):
    assert main(["--show", "1", "explain", A, B, "--out", str(out)]) == 0
    result_path = re.search("All rows are in (.*)", capsys.readouterr().out)[1]
    assert to_sorted_tuples(
        spark.read.parquet(result_path), "organization_id", "quadrant"
    ) == [(A, "pqa"), (B, "heavy_user")]


def test_invalid_requests_are_rejected(out, example_dir):
    for command in (
        ["call-list", "--run-date", "2026-08-25"],
        ["metric", "org_scores.revenue"],
        [
            "log-outcome",
            A,
            "maybe",
            "--outcome-log",
            str(out / "log"),
            "--by",
            "a caller",
        ],
        [
            "propose",
            "view_docs",
            "3",
            "A made-up rationale for which there is no evidence yet.",
            "--data",
            example_dir,
        ],
    ):
        assert main([*command, "--out", str(out)]) == EXIT_INVALID_REQUEST
    assert not (out / "log").exists() and not (out / "proposals").exists()


def test_scorecard_reads_run_record_written_by_brief(spark, out):
    assert main(["scorecard", "--records", str(out / "brief"), "--out", str(out)]) == 0
    (scorecard_dir,) = Warehouse(spark, str(out)).folders("scorecard.csv")
    assert to_sorted_tuples(read_csv(spark, scorecard_dir), "session", "met_goal") == [
        ("monday-brief", "true")
    ]


def test_published_answers_pass_reconciliation(spark, out):
    assert Warehouse(spark, str(out / "checks")).runs("answer_checks") == [
        date(2026, 8, 24)
    ]
    assert main(["verify", "--out", str(out)]) == 0
    reconciliation_df = Warehouse(spark, str(out / "checks")).read(
        "answer_reconciliation"
    )
    columns = (
        "organization_id",
        "ready_to_call",
        "quadrant_change",
        "usage_change",
        "score_label",
    )
    assert to_sorted_tuples(reconciliation_df, *columns) == [
        (A, True, "pqa -> pqa", "100 -> 100", "v0, unvalidated")
    ]


def test_explain_reports_missing_previous_run(out, capsys):
    assert main(["explain", A, "--run-date", "2026-07-20", "--out", str(out)]) == 0
    assert "no previous run" in capsys.readouterr().out


def test_failed_source_check_leaves_export_and_brief_unchanged(spark, out, data_dir):
    invalid_data_dir = data_dir(
        **{
            **EXAMPLE_TABLES,
            "org_users": [*EXAMPLE_TABLES["org_users"], make_user("u7", "org_unknown")],
        }
    )
    original_mtimes = get_file_mtimes(out / "export") | get_file_mtimes(out / "brief")
    assert (
        main(["refresh", "--data", invalid_data_dir, "--out", str(out)])
        == EXIT_CHECK_FAILED
    )
    assert (
        get_file_mtimes(out / "export") | get_file_mtimes(out / "brief")
        == original_mtimes
    )
    errors_df = (
        Warehouse(spark, str(out / "checks"))
        .read("source_checks")
        .where("status = 'error'")
    )
    assert to_sorted_tuples(errors_df, "run_date", "table_name", "check_name") == [
        (date(2026, 8, 31), "org_users", "relationships")
    ]


def test_export_fails_before_writing_if_mart_is_missing(spark, tmp_path):
    with pytest.raises(CheckFailed, match="is missing"):
        StoredMarts(Warehouse(spark, str(tmp_path))).save(
            StoredMarts(Warehouse(spark)), [date(2026, 8, 31)]
        )
    assert not any(tmp_path.iterdir())
