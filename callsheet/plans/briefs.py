"""Generate, validate and publish the Monday call brief.

A brief consists of one run's partition in each of these warehouse tables, all published atomically:

- ``brief_lines`` and ``brief_movement``: the accounts to call, and those that entered or left the list,
- ``pages.txt``: the rendered text for Sales,
- ``run_records.json`` and ``brief_verdicts``: the records of how the brief was generated, and their grading result,
- ``brief_sentences``, ``brief_replacements`` and ``brief_model_calls``: the drafting output, if any.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import collect_at_most, materialize, create_literal_df
from callsheet.operators import brief, drafting
from callsheet.operators.call_list import (
    build_call_list,
    compute_call_list_stats,
    get_call_list_changes,
    run_totals,
)
from callsheet.operators.runlogs import grading, runs
from callsheet.operators.runlogs.parsing import parse_run_records
from callsheet.plans.marts import Marts, StoredMarts
from callsheet.plans.scores import keep_history
from callsheet.run_calendar import (
    LATEST_RUN,
    SCORED_RUNS,
    DateLike,
    resolve_run_date,
    previous_run,
    with_previous_run,
)
from callsheet.session import map_concurrently, run_concurrently
from callsheet.sources.log_files import RUN_RECORDS_TABLE, read_run_records
from callsheet.sources.tables import SCHEMAS, read_table
from callsheet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MODEL_COMMAND_SETTING = "spark.callsheet.modelCommand"
PAGES_FILE = "pages.txt"
_DRAFTING_TABLES = ("brief_sentences", "brief_replacements", "brief_model_calls")
_RECORDED_STATS_SCHEMA = (
    "run_date date, entered bigint, dropped bigint, drafted bigint, openers array<string>, "
    "replaced array<struct<original string>>"
)

# A source of draft sentences: a DataFrame with the drafts table schema, or a model that generates them.
Drafts = DataFrame | drafting.Model


class PublishedBrief(NamedTuple):
    run_date: date
    lines: DataFrame
    movement: DataFrame
    verdict: DataFrame
    pages_folder: str  # contains text files whose names sort in page order
    records_folder: str


def read_brief(
    warehouse: Warehouse, run_date: DateLike | None = None
) -> PublishedBrief:
    """Read a run's brief (the latest by default) from a single snapshot, isolated from concurrent publishes."""
    snapshot = warehouse.snapshot()
    run_date = resolve_run_date(run_date, snapshot.runs(PAGES_FILE))
    tables = [
        snapshot.read(name)
        for name in ("brief_lines", "brief_movement", "brief_verdicts")
    ]
    folders = [
        folder
        for name in (PAGES_FILE, RUN_RECORDS_TABLE)
        for folder in snapshot.folders(name, [run_date])
    ]
    return PublishedBrief(
        run_date,
        *[table.where(F.col("run_date") == run_date) for table in tables],
        *folders,
    )


def build_template_lines(marts: Marts | StoredMarts, run_date: date) -> DataFrame:
    return brief.brief_lines(
        materialize(build_call_list(marts.org_scores, marts.signal_reasons, run_date))
    )


def _validate_and_store_drafts(
    lines: DataFrame,
    totals: DataFrame,
    drafts: DataFrame,
    run_date: date,
    warehouse: Warehouse,
) -> DataFrame:
    """Publish only validated text. Rejected drafts are stored separately, with reasons, to help tune the model."""
    validated = materialize(
        brief.check_drafts(lines, totals, drafts.where(F.col("run_date") == run_date))
    )
    sentences = validated.withColumn("run_date", F.lit(run_date))
    tables = {
        "brief_sentences": sentences.drop("draft", "problems"),
        "brief_replacements": sentences.where(F.col("replaced")),
    }
    warehouse.replace_runs(tables, [run_date])
    return validated


def _write_brief(
    marts: Marts | StoredMarts,
    run_date: date,
    warehouse: Warehouse,
    drafts: Drafts | None,
    crm_note: str | None = None,
) -> None:
    """Write every table of a run's brief except ``brief_verdicts``."""
    spark = warehouse.spark
    started_at = datetime.now(UTC)
    outcomes = marts.org_outcomes
    warehouse.empty_run(_DRAFTING_TABLES, run_date)
    lines, stats = run_concurrently(
        spark,
        lambda: build_template_lines(marts, run_date),
        lambda: compute_call_list_stats(
            outcomes, run_date, previous_run(run_date, marts.run_dates)
        ),
    )
    totals = create_literal_df(
        spark, [asdict(stats)], "run_date date, eligible_orgs bigint, pqa_count bigint"
    )
    summary = totals.select(brief.template_summary().alias("summary"))
    responses = None
    authorship = None
    if callable(drafts):
        responses = warehouse.replace_run(
            "brief_model_calls", drafting.ask_model(lines, drafts), run_date
        )
        drafts = drafting.drafts_of(responses)
    if drafts is not None:
        validated = _validate_and_store_drafts(
            lines, totals, drafts, run_date, warehouse
        )
        lines = brief.with_checked_text(lines, validated)
        authorship = brief.page_authorship(validated, responses)
        summary = validated.where(F.col("field") == "summary").select(
            F.col("final_text").alias("summary")
        )

    annotated_lines = brief.with_logged_outcomes(lines, outcomes).withColumn(
        "crm_note", F.lit(crm_note).cast("string")
    )
    lines = warehouse.replace_run("brief_lines", annotated_lines, run_date)
    pages = brief.brief_pages(lines, summary, stats, crm_note)
    tables = {
        PAGES_FILE: pages.orderBy("page")
        .select(F.concat("text", F.lit("\n")), F.lit(run_date))
        .toDF("text", "run_date"),
        "brief_movement": get_call_list_changes(outcomes, stats),
        RUN_RECORDS_TABLE: brief.page_records(
            pages, stats, authorship, started_at, datetime.now(UTC), crm_note
        ),
    }
    warehouse.replace_runs(tables, [run_date])


def grade_briefs(warehouse: Warehouse, run_dates: Sequence[date]) -> DataFrame:
    """Grade the briefs' run records using the scorecard logic, and write one verdict per brief to ``brief_verdicts``."""
    spark = warehouse.spark
    raw_records = read_run_records(
        spark, *warehouse.folders(RUN_RECORDS_TABLE, run_dates)
    )
    page_records = materialize(parse_run_records(raw_records))
    brief_key = F.substring_index("file_name", "-page-", 1)
    grades = grading.grade_whole_runs(
        runs.build_workflow_runs(page_records),
        runs.build_workflow_steps(page_records),
        brief_key,
    )
    replaced_drafts = F.filter(
        "replaced", lambda sentence: sentence["original"].isNotNull()
    )
    stats = (
        raw_records.select(
            brief_key.alias("file_name"),
            F.from_json("content", _RECORDED_STATS_SCHEMA).alias("record"),
        )
        .select("file_name", "record.*")
        .groupBy("file_name", "run_date")
        .agg(
            F.count("*").alias("pages"),
            F.sum(F.size("openers")).alias("accounts"),
            F.max("entered").alias("entered"),
            F.max("dropped").alias("dropped"),
            F.sum("drafted").alias("drafted"),
            F.sum(F.size(replaced_drafts)).alias("replaced"),
        )
        .withColumn(
            "writer", F.when(F.col("drafted") > 0, "model").otherwise("template")
        )
    )
    warehouse.replace_runs(
        {"brief_verdicts": stats.join(grades, "file_name").drop("file_name")}, run_dates
    )
    verdicts = warehouse.read("brief_verdicts").where(
        F.col("run_date").isin(list(run_dates))
    )
    for verdict in collect_at_most(
        verdicts, len(run_dates), "the verdicts on the briefs"
    ):
        if verdict.met_goal:
            log.info("The brief of %s met its goal", verdict.run_date)
        else:
            log.warning(
                "The brief of %s missed its goal; failed checks: %s",
                verdict.run_date,
                verdict.failed_checks,
            )
    return verdicts


def prepare_brief(
    marts: Marts | StoredMarts,
    run_date: date,
    warehouse: Warehouse,
    drafts: Drafts | None = None,
    crm_note: str | None = None,
) -> Warehouse:
    """Write and grade a run's brief in an uncommitted warehouse draft. Commit the returned draft to publish it."""
    transaction = warehouse.draft()
    _write_brief(marts, run_date, transaction, drafts, crm_note)
    grade_briefs(transaction, [run_date])
    return transaction


def publish_brief(
    marts: Marts | StoredMarts,
    run_date: date,
    warehouse: Warehouse,
    drafts: Drafts | None = None,
    crm_note: str | None = None,
) -> DataFrame:
    """Publish a run's brief and return its lines. Uses templates if ``drafts`` is not provided.

    Atomically replaces any existing brief for the run. If any step fails, readers still see the complete previous one.
    """
    prepare_brief(marts, run_date, warehouse, drafts, crm_note).commit()
    return read_brief(warehouse, run_date).lines


def graded_brief_runs(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = None,
    drafts: Drafts | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    history_dir: str | None = None,
    out_dir: str | None = None,
    crm_notes: Mapping[date, str | None] | None = None,
) -> DataFrame:
    """Publish the brief for one run, or for every scored run, from validated drafts, and grade its run records.

    Drafts default to the configured model, falling back to the ``brief_drafts`` table. Scores are read from the
    export in ``history_dir``, if provided. Returns one row per brief, derived from its stored run records: the call
    list size, accounts added and dropped, drafted and replaced sentence counts, and the verdict.
    """
    if history_dir:
        marts = StoredMarts(Warehouse(spark, history_dir))
    else:
        required_dates = (
            with_previous_run(run_date, run_dates) if run_date else run_dates
        )
        marts = keep_history(
            spark,
            data_dir,
            required_dates,
            None,
            ["org_scores", "signal_reasons", "org_outcomes"],
        )
    target_dates = (
        [resolve_run_date(run_date, marts.run_dates)]
        if run_date or not marts.run_dates
        else marts.run_dates
    )
    if drafts is None:
        drafts = get_configured_model(spark) or read_table(
            spark, data_dir, "brief_drafts"
        )
    transaction = Warehouse(spark, out_dir).draft()
    map_concurrently(
        spark,
        lambda day: _write_brief(
            marts, day, transaction, drafts, (crm_notes or {}).get(day)
        ),
        target_dates,
    )
    verdicts = grade_briefs(transaction, target_dates)
    transaction.commit()
    return verdicts.drop("pages")


def monday_brief(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike | None = None,
    run_dates: Sequence[DateLike] = SCORED_RUNS,
    out_dir: str | None = None,
) -> DataFrame:
    """Publish the call brief from templates: heading, call reason, opening question and any logged outcome per account."""
    marts = Marts(spark, data_dir, with_previous_run(run_date, run_dates))
    lines = publish_brief(marts, marts.latest_run, Warehouse(spark, out_dir))
    return lines.select(
        "organization_id",
        "position",
        "heading",
        "why",
        "opener",
        "logged_outcome",
        "summary",
    )


def brief_draft_checks(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = LATEST_RUN,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate the sentences in the drafts table, replacing each invalid one with its template text."""
    marts = Marts(spark, data_dir, [run_date])
    lines = build_template_lines(marts, marts.latest_run)
    totals = run_totals(marts.org_scores)
    return _validate_and_store_drafts(
        lines,
        totals,
        marts.raw("brief_drafts"),
        marts.latest_run,
        Warehouse(spark, out_dir),
    )


def get_configured_model(spark: SparkSession) -> drafting.Model | None:
    """Return a model that runs the command in ``spark.callsheet.modelCommand``, or None if it is not set."""
    command = spark.conf.get(MODEL_COMMAND_SETTING, None)
    return drafting.command_model(command) if command else None


def draft_brief_sentences(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = LATEST_RUN,
    model: drafting.Model | None = None,
) -> DataFrame:
    """Return each sentence of a run's brief and its ``writer``: the model if its draft is valid, else the template.

    If no model is provided or configured, all sentences come from templates.
    """
    marts = Marts(spark, data_dir, [run_date])
    lines = build_template_lines(marts, marts.latest_run)
    model = model or get_configured_model(spark)
    empty_drafts = create_literal_df(spark, [], SCHEMAS["brief_drafts"])
    drafts = (
        drafting.drafts_of(drafting.ask_model(lines, model)) if model else empty_drafts
    )
    return brief.check_drafts(lines, run_totals(marts.org_scores), drafts).select(
        "position",
        "field",
        "organization_id",
        F.col("final_text").alias("sentence"),
        F.when(F.col("replaced"), "template").otherwise("model").alias("writer"),
        "problems",
    )
