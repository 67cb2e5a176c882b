"""Command-line interface: build and publish with ``load`` and ``refresh``, then query the published export."""

from __future__ import annotations

import logging
import sys
import uuid
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.errors import CheckFailed, Refused
from callsheet.functions.frames import create_literal_df
from callsheet.operators.metrics import Filter, MetricLayer, MetricRequest, catalog
from callsheet.operators.metrics.requests import DEFAULT_LIMIT
from callsheet.operators.what_if import Proposal
from callsheet.plans import (
    briefs,
    ingest,
    live,
    refresh,
    release,
    reviews,
    run_logs,
    sales,
    syncs,
    weekly_sync,
)
from callsheet.plans.marts import StoredMarts
from callsheet.run_calendar import HISTORY_WEEKS, LATEST_RUN, as_date, resolve_run_date
from callsheet.session import build_session
from callsheet.sources.log_files import read_run_records, read_session_logs
from callsheet.sources.tables import build_string_schema
from callsheet.sources.warehouse import Warehouse
from callsheet.vocabulary import OPENERS_RULE, SCORE_LABEL

Command = Callable[[SparkSession, Namespace], list[DataFrame]]

EXIT_INVALID_REQUEST = 2
EXIT_CHECK_FAILED = 1
STARTING_WEIGHTS_ARG = "starting"


def _get_exported_marts(spark: SparkSession, options: Namespace) -> StoredMarts:
    return StoredMarts(Warehouse(spark, options.out).folder(refresh.EXPORT_FOLDER))


def _get_brief_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    return Warehouse(spark, options.out).folder(refresh.BRIEF_FOLDER)


def _run_load(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Load the seven CSV exports into the data folder."""
    return [
        ingest.load_raw_files(spark, options.csv, options.data)
        .select("table_name", "row_count")
        .distinct()
    ]


def _run_load_weights(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Load the active weights from a CSV, such as an approved proposal."""
    return [
        ingest.load_weights(
            spark,
            None if options.csv == STARTING_WEIGHTS_ARG else options.csv,
            options.data,
        )
    ]


def _run_refresh(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Build, validate and publish a weekly run, and write its call brief."""
    settings = {
        name: getattr(options, name)
        for name in ("run_date", "allowance", "outcome_log", "weeks", "strict")
    }
    accounts_df = refresh.weekly_refresh(
        spark, options.data, out_dir=options.out, **settings
    )
    _require_published_brief(accounts_df, options)
    return [accounts_df.groupBy("run_date", "quadrant").count().orderBy("quadrant")]


def _require_published_brief(accounts_df: DataFrame, options: Namespace) -> None:
    if not accounts_df.where(~F.col("published")).isEmpty():
        raise CheckFailed(
            f"run {options.run_date} was built but not published; see {options.out}/checks"
        )
    brief = briefs.read_brief(
        _get_brief_warehouse(accounts_df.sparkSession, options), options.run_date
    )
    if not brief.verdict.first().met_goal:
        raise CheckFailed(
            f"run {options.run_date} is published, but the pages of its brief missed their goal"
        )
    print(f"The brief is in {brief.pages_folder}")


def _run_release(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Publish a weekly run, validate its query results, sync that build and write its call brief."""
    settings = {
        name: getattr(options, name)
        for name in ("run_date", "allowance", "outcome_log", "weeks")
    }
    accounts_df = release.monday_release(
        spark, options.data, out_dir=options.out, destination_dir=options.to, **settings
    )
    _require_published_brief(accounts_df, options)
    release_warehouse = Warehouse(spark, options.out).folder(release.RELEASE_FOLDER)
    if crm_note := release.crm_note(
        release.last_synced(release_warehouse), as_date(options.run_date)
    ):
        raise CheckFailed(
            f"the brief is out, but the sync failed. {crm_note}; see sync_failures in {release_warehouse.root}"
        )
    return [
        accounts_df.drop("published", "synced_through", "crm_note").orderBy("position")
    ]


def _run_verify(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Verify that the published call list, explanations, metrics and review are consistent."""
    warehouse = Warehouse(spark, options.out)
    run_date = resolve_run_date(
        options.run_date, _get_exported_marts(spark, options).run_dates
    )
    refresh.check_answers(warehouse, run_date)
    return [
        warehouse.folder(refresh.CHECKS_FOLDER)
        .read("answer_checks")
        .where(F.col("run_date") == run_date)
    ]


def _run_brief(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Publish the brief for a published run from validated drafts, and grade its run record."""
    marts = _get_exported_marts(spark, options)
    release_warehouse = Warehouse(spark, options.out).folder(release.RELEASE_FOLDER)
    run_date = resolve_run_date(options.run_date, marts.run_dates)
    synced_through = release.last_synced(release_warehouse)
    crm_notes = {
        day: release.crm_note(synced_through, day)
        for day in release_warehouse.runs("released_accounts")
    }
    dir_kwargs = {
        "history_dir": marts.warehouse.root,
        "out_dir": _get_brief_warehouse(spark, options).root,
    }
    graded_df = briefs.graded_brief_runs(
        spark, options.data, run_date, crm_notes=crm_notes, **dir_kwargs
    )
    if not (grade := graded_df.first()).met_goal:
        raise CheckFailed(
            f"the brief of {run_date} missed its goal; failed checks: {grade.failed_checks}"
        )
    return [graded_df]


def _run_show_brief(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Show a published brief and the paths to its pages and run record."""
    brief = briefs.read_brief(_get_brief_warehouse(spark, options), options.run_date)
    print(f"Pages: {brief.pages_folder}\nRun record: {brief.records_folder}")
    return [
        brief.lines.orderBy("position").select(
            "heading", "why", "opener", "logged_outcome", "crm_note"
        )
    ]


def _run_sync(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Sync accounts, call tasks and user properties from a published run, or build and validate a run to sync."""
    if options.out:
        export_dir = _get_exported_marts(spark, options).warehouse.root
        report_df = weekly_sync.sync_published_run(
            spark, options.data, export_dir, options.run_date, options.to
        )
    else:
        allowances = {options.run_date or LATEST_RUN: options.allowance}
        report_df = weekly_sync.gated_weekly_sync(
            spark, options.data, allowances, options.to
        )
    if not (run := report_df.first()).synced:
        raise CheckFailed(
            f"run {run.run_date} was not delivered; the CRM shows {run.synced_through or 'no run yet'}"
        )
    return [report_df]


def _run_tasks(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Show which synced call tasks were completed, were late or are overdue."""
    dir_kwargs = {
        "history_dir": _get_exported_marts(spark, options).warehouse.root,
        "destination_dir": options.to,
    }
    tasks_df = syncs.call_task_outcomes(
        spark, options.data, out_dir=options.out, **dir_kwargs
    )
    return [tasks_df.orderBy(F.col("status") != "overdue", "due_date", "task_key")]


def _run_call_list(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Show the accounts to call in priority order."""
    return [
        sales.served_call_list(
            _get_exported_marts(spark, options), options.run_date
        ).orderBy("position")
    ]


def _run_explain(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Explain each account's score and show its results from its previous run."""
    account_ids_df = create_literal_df(
        spark,
        [{"organization_id": org_id.strip()} for org_id in options.accounts],
        "organization_id string",
    )
    return [
        sales.served_explanations(
            _get_exported_marts(spark, options),
            account_ids_df,
            options.run_date and as_date(options.run_date),
        )
    ]


def _run_list_metrics(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """List all available measures and dimensions."""
    members = [
        {
            "name": name,
            "kind": type(member).__name__.lower(),
            "description": member.description,
        }
        for name, (_, member) in catalog.MEMBERS.items()
    ]
    return [
        create_literal_df(
            spark, members, "name string, kind string, description string"
        )
    ]


def _run_metric(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Query measures by name."""
    if any(len(filter_args) < 2 for filter_args in options.where):
        raise Refused("--where takes a member, an operator and then its values")
    filters = [
        Filter(member, operator, values) for member, operator, *values in options.where
    ]
    request = MetricRequest(
        options.measures,
        options.by,
        filters,
        options.over,
        options.per,
        limit=options.limit,
    )
    return [MetricLayer(_get_exported_marts(spark, options)).query(request)]


def _run_log_outcome(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Log a call outcome for the next refresh to pick up."""
    outcome_row = {
        "request_id": "1",
        "organization_id": options.account,
        "outcome": options.outcome,
        "note": options.note,
        "is_test": str(options.test),
    }
    outcome_df = create_literal_df(
        spark, [outcome_row], build_string_schema(list(outcome_row))
    )
    validated_df = sales.record_calls(
        outcome_df,
        _get_exported_marts(spark, options).org_scores,
        options.outcome_log,
        options.by,
    )
    if rejection_reason := validated_df.first().refusal:
        raise Refused(rejection_reason)
    return [validated_df.drop("request_id", "refusal")]


def _run_review(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Review a month of call lists against the logged outcomes."""
    review = reviews.Review(
        _get_exported_marts(spark, options), options.since, options.until
    )
    return list(review.store(Warehouse(spark, options.out)).values())


def _run_propose(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Propose a change to one weight for manual approval."""
    proposal = Proposal(options.signal, options.weight, options.rationale)
    review = reviews.Review.of_inputs(
        spark, options.data, _get_exported_marts(spark, options).run_dates
    )
    export_warehouse = _get_exported_marts(spark, options).warehouse
    review.marts.build_on(
        {name: export_warehouse.read(name) for name in ("outcome_log", "clean_events")}
    )
    return [reviews.create_proposal(review, proposal, Warehouse(spark, options.out))]


def _run_scorecard(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Grade assistant sessions and brief runs from their log files."""
    log_dfs = [read_session_logs(spark, folder) for folder in options.sessions]
    log_dfs += [read_run_records(spark, folder) for folder in options.records]
    if not log_dfs:
        raise Refused("name at least one folder of logs")
    graded_df = run_logs.grade_logs(
        reduce(DataFrame.unionByName, log_dfs),
        Warehouse(spark, options.out),
        options.all,
    )
    return [
        graded_df.select(
            "run_id", "kind", "finished", "met_goal", "evidence_pct", "failed_checks"
        )
    ]


def _run_follow(spark: SparkSession, options: Namespace) -> list[DataFrame]:
    """Stream feed updates into a table between refreshes."""
    return [
        live.follow(
            spark,
            options.data,
            options.table,
            options.feeds,
            options.out,
            options.every,
            options.run_date,
        )
    ]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="callsheet", description=__doc__)
    parser.add_argument(
        "--show",
        type=int,
        default=DEFAULT_LIMIT,
        help="rows to print; a longer result is also saved",
    )
    parser.add_argument(
        "--save",
        help="a new folder for the whole result as Parquet; by default one in <out>/answers",
    )
    subparsers = parser.add_subparsers(required=True)
    folder_help = {
        "data": "folder of the input tables",
        "out": "folder of marts, checks, export and brief",
        "to": "folder of the account, task and user tables that are delivered to",
    }
    allowance_kwargs = {
        "type": float,
        "default": refresh.DEFAULT_ALLOWANCE,
        "help": "share of rows that may break a rule",
    }

    def add_command(
        name: str, handler: Command, *required_folders: str
    ) -> Callable[..., object]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for folder in required_folders:
            subparser.add_argument(
                f"--{folder}", required=True, help=folder_help[folder]
            )
        return subparser.add_argument

    add_arg = add_command("load", _run_load, "data")
    add_arg(
        "--csv",
        required=True,
        help="folder with one <table>.csv file or folder per table",
    )

    add_command("load-weights", _run_load_weights, "data")(
        "csv", help=f"a CSV file or folder, or '{STARTING_WEIGHTS_ARG}' for those of v0"
    )

    build_arg_adders = add_command("refresh", _run_refresh, "data", "out"), add_command(
        "release", _run_release, "data", "out", "to"
    )
    for add_arg in build_arg_adders:
        add_arg("--run-date", default=LATEST_RUN)
        add_arg("--allowance", **allowance_kwargs)
        add_arg(
            "--outcome-log", help="CSV outcome log; by default the call_outcomes table"
        )
        add_arg(
            "--weeks",
            type=int,
            default=HISTORY_WEEKS,
            help="also build unpublished runs of this many weeks",
        )
    build_arg_adders[0](
        "--strict",
        action="store_true",
        help="also check the declared rules on every mart",
    )

    add_command("verify", _run_verify, "out")("--run-date")

    add_command("brief", _run_brief, "data", "out")("--run-date")

    add_command("show-brief", _run_show_brief, "out")("--run-date")

    add_arg = add_command("sync", _run_sync, "data", "to")
    add_arg(
        "--out",
        help="folder of a refresh, whose published run is delivered without building it again",
    )
    add_arg("--run-date")
    add_arg("--allowance", **allowance_kwargs)

    add_command("tasks", _run_tasks, "data", "out", "to")

    add_command("call-list", _run_call_list, "out")("--run-date")

    add_arg = add_command("explain", _run_explain, "out")
    add_arg("accounts", nargs="+")
    add_arg("--run-date")

    add_command("list-metrics", _run_list_metrics)

    add_arg = add_command("metric", _run_metric, "out")
    add_arg("measures", nargs="+")
    add_arg("--by", nargs="+", default=[], metavar="DIMENSION")
    add_arg(
        "--where",
        nargs="+",
        action="append",
        default=[],
        metavar="WORD",
        help="member, operator and values",
    )
    add_arg("--over", metavar="TIME_DIMENSION")
    add_arg("--per", metavar="GRANULARITY")
    add_arg("--limit", type=int, default=DEFAULT_LIMIT)

    add_arg = add_command("log-outcome", _run_log_outcome, "out")
    add_arg("account")
    add_arg("outcome")
    add_arg("--outcome-log", required=True, help="folder of the CSV outcome log")
    add_arg("--by", required=True, help="who made the call")
    add_arg("--note")
    add_arg(
        "--test",
        action="store_true",
        help="mark the row as a test, which is never counted",
    )

    add_arg = add_command("review", _run_review, "out")
    add_arg("--since")
    add_arg("--until")

    add_arg = add_command("propose", _run_propose, "data", "out")
    add_arg("signal")
    add_arg("weight", type=int)
    add_arg("rationale")

    add_arg = add_command("scorecard", _run_scorecard, "out")
    add_arg("--sessions", nargs="+", default=[], help="folders of .jsonl session logs")
    add_arg(
        "--records",
        nargs="+",
        default=[],
        help="folders of .json run records, or <out>/brief",
    )
    add_arg(
        "--all", action="store_true", help="also grade runs that used no score tool"
    )

    add_arg = add_command("follow", _run_follow, "data", "out")
    add_arg("table", choices=live.LIVE_TABLES)
    add_arg(
        "--feeds",
        required=True,
        help="folder with one folder of arriving files per input table",
    )
    add_arg(
        "--run-date",
        default=LATEST_RUN,
        help="the coming run, which sets the window and the cutoff",
    )
    add_arg(
        "--every",
        help="batch interval such as '5 minutes'; by default, stop once caught up",
    )
    return parser


def _print_results(results: list[DataFrame], options: Namespace) -> None:
    """Print a preview of each result. Truncated results are also saved in full."""
    out_dir = getattr(options, "out", None)
    save_dir = options.save or (out_dir and f"{out_dir}/answers/{uuid.uuid4().hex}")
    for index, result_df in enumerate(results, 1):
        # Commands without an output folder only list tables, weights or metrics (a few dozen rows), so need no limit.
        display_df = result_df.drop("openers_rule")
        preview = (
            display_df.limit(options.show + 1).toArrow()
            if save_dir
            else display_df.toArrow()
        )
        result_df.sparkSession.createDataFrame(preview).show(
            options.show if save_dir else len(preview), truncate=False
        )
        if options.save or (save_dir and len(preview) > options.show):
            result_df.write.parquet(
                path := f"{save_dir}/{index}" if len(results) > 1 else save_dir
            )
            print(f"All rows are in {path}")
    if options.run in (
        _run_refresh,
        _run_release,
        _run_show_brief,
        _run_call_list,
        _run_explain,
        _run_metric,
        _run_review,
        _run_propose,
    ):
        print(f"Scores are {SCORE_LABEL}.")
    if any("openers_rule" in result_df.columns for result_df in results):
        print(OPENERS_RULE)


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("callsheet").setLevel(logging.INFO)
    try:
        _print_results(options.run(build_session(), options), options)
    except Refused as error:
        print(f"Refused: {error}", file=sys.stderr)
        return EXIT_INVALID_REQUEST
    except CheckFailed as error:
        print(f"Stopped: {error}", file=sys.stderr)
        return EXIT_CHECK_FAILED
    return 0
