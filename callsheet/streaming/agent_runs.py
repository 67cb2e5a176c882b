"""Track assistant run progress from streaming log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.skew import lookup
from callsheet.operators.runlogs import runs
from callsheet.operators.runlogs.parsing import RUN_KEYS, parse_session_lines
from callsheet.sources.keyed_table import KeyedTable, build_key_range_filter
from callsheet.streaming.feeds import FeedJob

_LINE_SCHEMA = (
    "file_name string, line_no bigint, is_assistant boolean, at timestamp, prompt string, model string, "
    "thinking_blocks int, calls array<struct<call_id string, name string>>, closing_texts array<string>, "
    "replies array<struct<call_id string, result string, failed boolean>>"
)

# Progress depends only on whether text is present, so stored lines use this placeholder instead of the content.
_MARK = "."


class LiveRuns(FeedJob):
    """Track the progress of every run, including unfinished ones, keyed by file and prompt line number.

    Lines can arrive out of order, and a late prompt splits an existing run. Each batch therefore re-sessionizes the
    affected files, starting from the last known prompt before each file's first new line.
    """

    schema = (
        "file_name string, prompt_line_no bigint, started_at timestamp, ended_at timestamp, step_count bigint, "
        "failed_steps bigint, unanswered_steps bigint, finished boolean"
    )
    keys = ("file_name", "prompt_line_no")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.lines = KeyedTable(
            spark, f"{folder}/lines", _LINE_SCHEMA, ["file_name", "line_no"]
        )

    def merge(self, batch_df: DataFrame, version: int) -> None:
        placeholder = F.lit(_MARK)
        masked_df = parse_session_lines(batch_df).withColumns(
            {
                "prompt": F.when(F.col("prompt").isNotNull(), placeholder),
                "closing_texts": F.transform("closing_texts", lambda text: placeholder),
                "replies": F.transform(
                    "replies", lambda reply: reply.withField("result", placeholder)
                ),
            }
        )
        changed_files = (
            self.lines.upsert(version, masked_df)
            .groupBy("file_name")
            .agg(F.min("line_no").alias("first_new"))
        )
        file_filter = build_key_range_filter(changed_files, "file_name")
        # Look up earlier prompts in the runs table to avoid scanning the stored lines for them.
        prompts = self.table.read(version, within=file_filter).select(*self.keys)
        preceding_prompts = (
            lookup(prompts, changed_files, ["file_name"], "inner")
            .where(F.col("prompt_line_no") < F.col("first_new"))
            .groupBy("file_name")
            .agg(F.max("prompt_line_no").alias("restart"))
        )
        restart_line = F.coalesce("restart", "first_new").alias("restart")
        restart_points = materialize(
            changed_files.join(preceding_prompts, "file_name", "left").select(
                "file_name", restart_line
            )
        )
        min_line_no = restart_points.agg(F.min("restart")).first()[0]
        candidate_lines = self.lines.read(
            version + 1, within=file_filter & (F.col("line_no") >= (min_line_no or 0))
        )
        affected_lines = lookup(
            candidate_lines, restart_points, ["file_name"], "inner"
        ).where(F.col("line_no") >= F.col("restart"))
        self.table.upsert(
            version,
            _compute_run_progress(
                materialize(runs.sessionize(affected_lines, sized_by=candidate_lines))
            ),
        )


def _compute_run_progress(run_lines: DataFrame) -> DataFrame:
    step_counts = (
        runs.build_agent_steps(run_lines)
        .groupBy(*RUN_KEYS)
        .agg(
            F.count("*").alias("step_count"),
            F.count_if("failed").alias("failed_steps"),
            F.count_if(F.col("result").isNull()).alias("unanswered_steps"),
        )
    )
    progress_df = (
        runs.build_agent_runs(run_lines).join(step_counts, RUN_KEYS, "left").fillna(0)
    )
    return progress_df.withColumn(
        "finished", (F.col("answer") != "") & (F.col("failed_steps") == 0)
    )
