"""Build runs, steps and token usage from session lines and run records.

Lines are always ordered by ``line_no``, since logged timestamps can be missing or out of order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import with_pushdown_barrier, total
from callsheet.functions.ranking import with_running_totals
from callsheet.functions.text import strip
from callsheet.functions.times import elapsed_seconds
from callsheet.operators.runlogs.parsing import RUN_KEYS, TOKEN_COUNTERS, file_stem

LINES_PER_BUCKET = 2_000
RUN_ID_LENGTH = 8


def _line_bucket() -> Column:
    return F.floor(F.col("line_no") / LINES_PER_BUCKET)


def extract_prompts(lines: DataFrame) -> DataFrame:
    """Return one row per user prompt."""
    prompts = with_pushdown_barrier(lines, "prompt", F.col("prompt")).where(
        F.col("prompt").isNotNull()
    )
    return prompts.select(
        "file_name", "line_no", F.col("at").alias("asked_at"), "prompt"
    )


def sessionize(lines: DataFrame, sized_by: DataFrame | None = None) -> DataFrame:
    """Assign each line a ``run_no``; every prompt starts a new run. Lines before a file's first prompt are dropped."""
    start_flags = {"run_no": F.col("prompt").isNotNull().cast("int")}
    numbered = with_running_totals(
        lines, start_flags, ["file_name"], ["line_no"], _line_bucket(), sized_by
    )
    return numbered.where(F.col("run_no") > 0)


def build_agent_runs(run_lines: DataFrame) -> DataFrame:
    """Aggregate sessionized lines into one row per run. The answer is the assistant's text after its last tool call.

    Lines are pre-aggregated by bucket to avoid skew: a long run is spread across many tasks, and little more than its
    answer is shuffled to the final aggregation.
    """
    line_no = F.col("line_no")
    last_call = F.col("last_call")
    bucket_aggs = run_lines.groupBy(*RUN_KEYS, _line_bucket()).agg(
        F.min(F.struct("line_no", "at", "prompt")).alias("first"),
        F.max(
            F.when(
                F.col("is_assistant") & F.col("at").isNotNull(),
                F.struct("line_no", "at"),
            )
        ).alias("last"),
        F.collect_set("model").alias("models"),
        F.sum("thinking_blocks").alias("thinking_blocks"),
        F.max(F.when(F.size("calls") > 0, line_no)).alias("last_call"),
        F.collect_list(
            F.when(F.size("closing_texts") > 0, F.struct("line_no", "closing_texts"))
        ).alias("texts"),
    )
    final_texts = F.filter(
        "texts", lambda text: last_call.isNull() | (text["line_no"] >= last_call)
    )
    run_aggs = (
        bucket_aggs.withColumn("texts", final_texts)
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("last_call").alias("last_call"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("models")))).alias(
                "models"
            ),
            total("thinking_blocks").alias("thinking_blocks"),
            F.sort_array(F.flatten(F.collect_list("texts"))).alias("texts"),
        )
    )
    return run_aggs.select(
        *RUN_KEYS,
        F.format_string(
            "%s-%02d", F.substring(file_stem(), 1, RUN_ID_LENGTH), "run_no"
        ).alias("run_id"),
        F.col("first.prompt").alias("question"),
        F.col("first.at").alias("started_at"),
        F.coalesce("last.at", "first.at").alias("ended_at"),
        "models",
        "thinking_blocks",
        strip(F.array_join(F.flatten(final_texts["closing_texts"]), "\n\n")).alias(
            "answer"
        ),
        F.lit("agent").alias("kind"),
        file_stem().alias("session"),
        F.col("first.line_no").alias("prompt_line_no"),
    )


def build_workflow_runs(records: DataFrame) -> DataFrame:
    """Project run records onto the run schema shared with assistant runs."""
    return records.select(
        *RUN_KEYS,
        "run_id",
        "session",
        "question",
        "started_at",
        "ended_at",
        F.size("steps").cast("bigint").alias("step_count"),
        "answer",
        "openers",
        "models",
        "writer",
        "cost_usd",
        F.lit("workflow").alias("kind"),
    )


def _select_step_columns(steps: DataFrame) -> DataFrame:
    seconds = elapsed_seconds("started_at", "ended_at").alias("seconds")
    return steps.select(
        *RUN_KEYS,
        "step_no",
        "name",
        "started_at",
        "ended_at",
        seconds,
        "result",
        "failed",
        "own_summary",
    )


def build_agent_steps(run_lines: DataFrame) -> DataFrame:
    """Join each tool call to its last subsequent reply by run and ``call_id``. Unmatched calls are retained."""

    def explode_blocks(column: str) -> DataFrame:
        exploded = run_lines.select(
            *RUN_KEYS, "line_no", "at", F.posexplode(column).alias("block_no", "block")
        )
        return exploded.select(*RUN_KEYS, "line_no", "at", "block_no", "block.*")

    order_by = ["line_no", "block_no"]
    calls = with_running_totals(
        explode_blocks("calls"),
        {"step_no": F.lit(1)},
        RUN_KEYS,
        order_by,
        _line_bucket(),
        sized_by=run_lines,
    )
    replies = (
        explode_blocks("replies")
        .groupBy(*RUN_KEYS, "call_id")
        .agg(
            F.max(F.struct("line_no", "block_no", "at", "result", "failed")).alias(
                "reply"
            )
        )
    )
    reply_after_call = F.when(F.col("reply.line_no") > F.col("line_no"), F.col("reply"))
    joined = calls.join(replies, [*RUN_KEYS, "call_id"], "left").withColumn(
        "reply", reply_after_call
    )
    return _select_step_columns(
        joined.select(
            *RUN_KEYS,
            "step_no",
            "name",
            F.col("at").alias("started_at"),
            F.col("reply.at").alias("ended_at"),
            "reply.result",
            F.col("reply.failed").eqNullSafe(True).alias("failed"),
            F.lit(None).cast("string").alias("own_summary"),
        )
    )


def build_workflow_steps(records: DataFrame) -> DataFrame:
    step_no = (F.col("pos").cast("bigint") + 1).alias("step_no")
    return _select_step_columns(
        records.select(*RUN_KEYS, F.posexplode("steps")).select(
            *RUN_KEYS, step_no, "col.*"
        )
    )


def build_agent_turns(run_lines: DataFrame) -> DataFrame:
    """Return one row per model turn. Token counts are cumulative across a message's chunks, so the max is the total."""
    counters = [F.max(f"usage.{name}").alias(name) for name in TOKEN_COUNTERS]
    return (
        run_lines.where(F.col("usage").isNotNull())
        .groupBy(*RUN_KEYS, "turn_id")
        .agg(*counters)
        .drop("turn_id")
    )


def build_workflow_turns(records: DataFrame) -> DataFrame:
    return records.where(F.col("usage").isNotNull()).select(*RUN_KEYS, "usage.*")


def add_token_usage(runs: DataFrame, turns: DataFrame) -> DataFrame:
    """Add turn and token counts to each run. Input tokens include cache writes and cache reads."""
    total_input = (
        F.col("input_tokens")
        + F.col("cache_creation_input_tokens")
        + F.col("cache_read_input_tokens")
    )
    totals = turns.groupBy(*RUN_KEYS).agg(
        F.count("*").alias("model_turns"),
        F.sum(total_input).alias("input_tokens"),
        F.sum("cache_read_input_tokens").alias("cached_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
    )
    return runs.join(totals, RUN_KEYS, "left").fillna(0, totals.columns)
