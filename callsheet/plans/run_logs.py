"""Jobs that parse and grade assistant sessions and brief runs from raw logs."""

from __future__ import annotations

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.operators.runlogs import (
    claims,
    grading,
    grounding,
    openers,
    parsing,
    runs,
)
from callsheet.operators.runlogs.house_rules import DEFAULT_RULES, GradingRules
from callsheet.session import map_concurrently, run_concurrently
from callsheet.sources.log_files import RECORD_EXTENSION
from callsheet.sources.tables import read_table
from callsheet.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORECARD = "scorecard"
SCORECARD_CSV = "scorecard.csv"


class RunLogs:
    """Runs, steps and model turns from session logs and run records. JSON is parsed once, on construction."""

    def __init__(self, raw: DataFrame) -> None:
        self.lines, self.records = run_concurrently(
            raw.sparkSession,
            lambda: materialize(
                runs.sessionize(parsing.parse_session_lines(raw), sized_by=raw)
            ),
            lambda: materialize(parsing.parse_run_records(raw)),
        )

    @cached_property
    def keys(self) -> DataFrame:
        prompts_df = self.lines.where(F.col("prompt").isNotNull())
        return prompts_df.select(*parsing.RUN_KEYS).unionByName(
            self.records.select(*parsing.RUN_KEYS)
        )

    @cached_property
    def runs(self) -> DataFrame:
        return runs.build_agent_runs(self.lines).unionByName(
            runs.build_workflow_runs(self.records), allowMissingColumns=True
        )

    @cached_property
    def steps(self) -> DataFrame:
        return runs.build_agent_steps(self.lines).unionByName(
            runs.build_workflow_steps(self.records)
        )

    @cached_property
    def turns(self) -> DataFrame:
        return runs.build_agent_turns(self.lines).unionByName(
            runs.build_workflow_turns(self.records)
        )

    def checked(self, rules: GradingRules, grade_all: bool = True) -> DataFrame:
        """Return runs with their check results, limited to runs eligible for grading unless ``grade_all`` is set."""
        spark = self.lines.sparkSession
        runs_df, steps_df = map_concurrently(
            spark, materialize, [self.runs, self.steps]
        )
        if not grade_all:
            score_tool_keys_df = steps_df.where(
                rules.is_score_tool(F.col("name"))
            ).select(*parsing.RUN_KEYS)
            eligible_keys_df = score_tool_keys_df.union(
                self.records.select(*parsing.RUN_KEYS)
            ).distinct()
            # Materialize the joins, or their partitioning by run would pull all later sorts and aggregations into their tasks.
            filtered_dfs = [
                df.join(eligible_keys_df, parsing.RUN_KEYS, "left_semi")
                for df in (runs_df, steps_df)
            ]
            runs_df, steps_df = map_concurrently(spark, materialize, filtered_dfs)
        return grading.check_runs(runs_df, steps_df, rules)


def session_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user prompts with client-injected text removed."""
    return runs.extract_prompts(
        parsing.parse_session_lines(read_table(spark, data_dir, "run_logs"))
    )


def agent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split assistant sessions into runs, each spanning one prompt through its final answer.

    The aggregation reuses the sessionization shuffle unless a session is too large for a single task.
    """
    raw = read_table(spark, data_dir, "run_logs")
    lines_df = runs.sessionize(
        parsing.parse_session_lines(raw).drop("replies", "usage", "turn_id"),
        sized_by=raw,
    )
    return runs.build_agent_runs(lines_df).drop("kind", "session", "prompt_line_no")


def workflow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return brief run records normalized to the assistant run schema."""
    return runs.build_workflow_runs(
        parsing.parse_run_records(read_table(spark, data_dir, "run_logs"))
    ).drop("kind")


def tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every run step with its result, error flag and duration."""
    return RunLogs(read_table(spark, data_dir, "run_logs")).steps.drop("own_summary")


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return token usage per run, deduplicating messages that were logged in multiple chunks."""
    logs = RunLogs(read_table(spark, data_dir, "run_logs"))
    return runs.add_token_usage(logs.keys, logs.turns)


def step_summaries(
    spark: SparkSession, data_dir: str, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return a one-line summary of each step."""
    return grading.step_summaries(
        materialize(RunLogs(read_table(spark, data_dir, "run_logs")).steps), rules
    )


def answer_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the numbers and dates stated in each answer."""
    return claims.extract_answer_claims(
        RunLogs(read_table(spark, data_dir, "run_logs")).runs
    )


def evidence_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all numbers and dates from each run's tool results, at any JSON nesting depth."""
    logs = RunLogs(read_table(spark, data_dir, "run_logs"))
    return claims.build_evidence_pool(
        logs.keys, claims.extract_result_values(materialize(logs.steps))
    )


def grounding_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each answer's numbers and dates that are supported by the same run's tool results."""
    logs = RunLogs(read_table(spark, data_dir, "run_logs"))
    result_values_df = claims.extract_result_values(materialize(logs.steps))
    return grounding.add_grounding_scores(
        logs.keys, claims.extract_answer_claims(logs.runs), result_values_df
    )


def answer_openers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the opening questions suggested by each run."""
    return openers.answer_openers(RunLogs(read_table(spark, data_dir, "run_logs")).runs)


def opener_violations(
    spark: SparkSession, data_dir: str, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Return opening questions that reveal tracked behaviour or assume a need."""
    return openers.opener_violations(answer_openers(spark, data_dir), rules)


def run_checks(
    spark: SparkSession, data_dir: str, rules: GradingRules = DEFAULT_RULES
) -> DataFrame:
    """Evaluate the seven answer rules for every run. Each result is pass, fail, or null if not applicable."""
    return grading.check_results(
        RunLogs(read_table(spark, data_dir, "run_logs")).checked(rules)
    )


def grade_logs(
    raw: DataFrame,
    warehouse: Warehouse,
    grade_all: bool = False,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Grade the runs in raw log lines, write the scorecard as a table and as CSV with a header, and return it.

    Both outputs are committed atomically as new versions, so readers see the previous scorecard until both are complete.
    """
    logs, draft = RunLogs(raw), warehouse.draft()
    scorecard_df = draft.replace(
        SCORECARD,
        grading.scorecard(logs.checked(rules, grade_all), logs.turns, grade_all),
    )
    _, ungraded_count, malformed_count = run_concurrently(
        raw.sparkSession,
        lambda: draft.replace(SCORECARD_CSV, scorecard_df),
        lambda: logs.keys.count() - scorecard_df.count(),
        lambda: raw.where(F.col("file_name").endswith(RECORD_EXTENSION)).count()
        - logs.records.count(),
    )
    draft.commit()
    log.info("The scorecard is in %s", *warehouse.folders(SCORECARD_CSV))
    log.info("%d runs used no score tool and were not graded", ungraded_count)
    if malformed_count:
        log.warning(
            "%d run records are not JSON objects and were skipped", malformed_count
        )
    return scorecard_df


def run_scorecard(
    spark: SparkSession,
    data_dir: str,
    grade_all: bool = False,
    rules: GradingRules = DEFAULT_RULES,
    out_dir: str | None = None,
) -> DataFrame:
    """Grade all brief runs and the assistant runs that called a score tool, or every run if ``grade_all`` is set."""
    return grade_logs(
        read_table(spark, data_dir, "run_logs"),
        Warehouse(spark, out_dir),
        grade_all,
        rules,
    )


def run_summary(
    spark: SparkSession,
    data_dir: str,
    grade_all: bool = False,
    rules: GradingRules = DEFAULT_RULES,
) -> DataFrame:
    """Return a single-row summary of all graded runs, including the most frequently failed checks."""
    return grading.summary(
        RunLogs(read_table(spark, data_dir, "run_logs")).checked(rules), grade_all
    )
