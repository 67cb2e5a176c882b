"""Parse raw logs into typed rows. Malformed lines and records are skipped without dropping the rest of the file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions import json_values as J
from callsheet.functions.frames import repartition_small_scan
from callsheet.functions.parsing import parse_instant
from callsheet.functions.text import null_if_empty, replace_all, strip
from callsheet.sources.log_files import RECORD_EXTENSION, SESSION_EXTENSION

RUN_KEYS = ["file_name", "run_no"]
TOKEN_COUNTERS = (
    "input_tokens",
    "cache_creation_input_tokens",
    "cache_read_input_tokens",
    "output_tokens",
)
UNNAMED_TOOL = "?"

# Text that the assistant's client injects into user lines: tagged spans and notices with these prefixes.
TAGGED_SPAN_PATTERN = r"(?s)<([A-Za-z][\w-]*)[^>]*>.*?</\1>"
NOTICE_PREFIXES = ("<", "[Request interrupted", "Caveat:")


def _get_text(value: Column, path: str) -> Column:
    return J.as_text(J.member(value, path))


def _get_boolean(value: Column, path: str) -> Column:
    return J.is_true(J.member(value, path))


def _get_timestamp(value: Column, path: str) -> Column:
    return parse_instant(F.try_variant_get(value, f"$.{path}", "string"))


def _token_counts(usage: Column) -> Column:
    counts = [
        J.as_number(J.member(usage, name)).try_cast("bigint") for name in TOKEN_COUNTERS
    ]
    return F.struct(
        *[
            F.coalesce(count, F.lit(0)).alias(name)
            for name, count in zip(TOKEN_COUNTERS, counts)
        ]
    )


def file_stem() -> Column:
    return F.regexp_replace("file_name", r"\.[^.]*\z", "")


def _parse_documents(raw_logs: DataFrame, extension: str) -> DataFrame:
    """Filter to files with the given extension and parse their content as JSON."""
    filtered = repartition_small_scan(
        raw_logs.where(F.col("file_name").endswith(extension)), "file_name", "line_no"
    )
    return J.with_parsed_json(filtered, "content", F.col("content"))


def _filter_blocks_by_type(blocks: Column | str, block_type: str) -> Column:
    return F.filter(
        blocks, lambda block: F.try_variant_get(block, "$.type", "string") == block_type
    )


def _extract_texts(content: Column) -> Column:
    """Extract the texts from message or result content, which is either a string or a list of typed blocks."""
    block_texts = F.transform(
        _filter_blocks_by_type(J.as_list(content), "text"),
        lambda block: F.coalesce(_get_text(block, "text"), F.lit("")),
    )
    return F.coalesce(block_texts, F.array(F.coalesce(J.as_text(content), F.lit(""))))


def _parse_tool_call(block: Column) -> Column:
    return F.struct(
        _get_text(block, "id").alias("call_id"),
        F.coalesce(_get_text(block, "name"), F.lit(UNNAMED_TOOL)).alias("name"),
    )


def _parse_tool_result(block: Column) -> Column:
    result = F.array_join(_extract_texts(J.member(block, "content")), "\n")
    return F.struct(
        _get_text(block, "tool_use_id").alias("call_id"),
        result.alias("result"),
        _get_boolean(block, "is_error").alias("failed"),
    )


def _extract_user_prompt(content: Column) -> Column:
    """Return the user's prompt with client-injected text removed, or null if nothing remains."""

    def is_user_text(text: Column) -> Column:
        return (text != "") & ~F.array_contains(
            F.array(*[text.startswith(prefix) for prefix in NOTICE_PREFIXES]), True
        )

    untagged = F.transform(
        _extract_texts(content),
        lambda text: strip(replace_all(text, TAGGED_SPAN_PATTERN, "")),
    )
    return null_if_empty(F.array_join(F.filter(untagged, is_user_text), "\n"))


def _extract_final_texts(content: Column) -> Column:
    """Return the non-blank texts after the last tool call in the content."""

    def append_or_reset(texts: Column, block: Column) -> Column:
        block_type = F.try_variant_get(block, "$.type", "string")
        return (
            F.when(block_type == "tool_use", F.array())
            .when(block_type == "text", F.array_append(texts, _get_text(block, "text")))
            .otherwise(texts)
        )

    block_texts = F.aggregate(
        J.as_list(content), F.array().cast("array<string>"), append_or_reset
    )
    return F.filter(
        F.coalesce(block_texts, F.array(J.as_text(content))),
        lambda text: strip(text) != "",
    )


def parse_session_lines(raw_logs: DataFrame) -> DataFrame:
    """Parse the main conversation's user and assistant lines into the columns needed for grading.

    User lines have a ``prompt`` (if the user entered one) and tool ``replies``. Assistant lines have the ``model``,
    token ``usage``, tool ``calls`` and the ``closing_texts`` after the last call.
    """
    line = F.col("content")
    content = F.col("said")
    blocks = F.col("blocks")
    role = _get_text(line, "type")
    messages = (
        _parse_documents(raw_logs, SESSION_EXTENSION)
        .where(role.isin("user", "assistant") & ~_get_boolean(line, "isSidechain"))
        .withColumns(
            {
                "is_assistant": role == "assistant",
                "said": J.member(line, "message.content"),
                "counters": J.member(line, "message.usage"),
            }
        )
        .withColumn("blocks", F.coalesce(J.as_list(content), F.array()))
    )
    results = _filter_blocks_by_type(blocks, "tool_result")
    is_prompt = (
        ~_get_boolean(line, "isMeta")
        & ~_get_boolean(line, "isCompactSummary")
        & (F.size(results) == 0)
    )
    user_cols = {
        "prompt": F.when(is_prompt, _extract_user_prompt(content)),
        "replies": F.transform(results, _parse_tool_result),
    }
    assistant_cols = {
        "model": null_if_empty(_get_text(line, "message.model")),
        "turn_id": F.coalesce(
            null_if_empty(_get_text(line, "message.id")), _get_text(line, "uuid")
        ),
        "usage": F.when(
            J.is_object(F.col("counters")), _token_counts(F.col("counters"))
        ),
        "thinking_blocks": F.size(_filter_blocks_by_type(blocks, "thinking")),
        "calls": F.transform(
            _filter_blocks_by_type(blocks, "tool_use"), _parse_tool_call
        ),
        "closing_texts": _extract_final_texts(content),
    }
    return messages.select(
        "file_name",
        "line_no",
        "is_assistant",
        _get_timestamp(line, "timestamp").alias("at"),
        *[
            F.when(~F.col("is_assistant"), value).alias(name)
            for name, value in user_cols.items()
        ],
        *[
            F.when(F.col("is_assistant"), value).alias(name)
            for name, value in assistant_cols.items()
        ],
    )


def _parse_step(step: Column) -> Column:
    return F.struct(
        F.coalesce(_get_text(step, "name"), F.lit(UNNAMED_TOOL)).alias("name"),
        _get_timestamp(step, "start").alias("started_at"),
        _get_timestamp(step, "end").alias("ended_at"),
        _get_text(step, "result").alias("result"),
        _get_boolean(step, "error").alias("failed"),
        null_if_empty(_get_text(step, "summary")).alias("own_summary"),
    )


def parse_run_records(raw_logs: DataFrame) -> DataFrame:
    """Parse each brief run record into a typed row with nested ``steps`` and token ``usage``."""
    document = F.col("content")
    usage = J.member(document, "usage")
    records = _parse_documents(raw_logs, RECORD_EXTENSION).where(J.is_object(document))
    return records.select(
        "file_name",
        F.col("line_no").alias("run_no"),
        file_stem().alias("run_id"),
        F.coalesce(_get_text(document, "name"), F.lit("workflow")).alias("session"),
        F.coalesce(_get_text(document, "question"), file_stem()).alias("question"),
        _get_timestamp(document, "started_at").alias("started_at"),
        _get_timestamp(document, "ended_at").alias("ended_at"),
        F.coalesce(_get_text(document, "answer"), F.lit("")).alias("answer"),
        J.as_strings(J.member(document, "openers")).alias("openers"),
        F.sort_array(
            F.array_distinct(
                F.coalesce(J.as_strings(J.member(document, "models")), F.array())
            )
        ).alias("models"),
        _get_text(document, "writer").alias("writer"),
        J.as_number(J.member(document, "cost_usd")).alias("cost_usd"),
        F.coalesce(
            F.transform(J.as_list(J.member(document, "steps")), _parse_step), F.array()
        ).alias("steps"),
        F.when(
            J.is_object(usage) & (J.entry_count(usage) > 0), _token_counts(usage)
        ).alias("usage"),
    )
