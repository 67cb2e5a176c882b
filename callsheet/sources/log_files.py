"""Read assistant session logs and brief run records into DataFrames of (file_name, line_no, content)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.functions.ranking import with_previous_non_null
from callsheet.sources.text_files import line_slice, read_lines
from callsheet.sources.warehouse import Warehouse

SESSION_EXTENSION = ".jsonl"
RECORD_EXTENSION = ".json"
# Warehouse table that stores run records, one per line.
RUN_RECORDS_TABLE = f"run_records{RECORD_EXTENSION}"


def _file_name() -> Column:
    """Return the file's decoded base name. Spark percent-encodes paths but leaves plus signs unescaped."""
    return F.url_decode(
        F.replace(F.substring_index("file", "/", -1), F.lit("+"), F.lit("%2B"))
    )


def read_session_logs(spark: SparkSession, log_dir: str) -> DataFrame:
    """Read the session files in ``log_dir``, one row per line. Malformed lines are left for the parser to skip."""
    lines_df = read_lines(
        spark, [log_dir], pathGlobFilter=f"*{SESSION_EXTENSION}"
    ).lines
    return lines_df.select(
        _file_name().alias("file_name"), "line_no", F.col("text").alias("content")
    )


def _last_non_whitespace_char() -> Column:
    return F.right(F.rtrim("text", F.lit(" \t\r")), F.lit(1))


def _merge_multiline_json(lines_df: DataFrame) -> DataFrame:
    """Merge lines into JSON records, each keyed by its file and first line number.

    A nested JSON object can only follow a comma, a colon or an opening bracket. Any other opening brace at the start
    of a line begins a new record.
    """
    window_args = {
        "partition_by": ["file"],
        "order_by": ["line_no"],
        "slice_by": line_slice(),
        "sized_by": lines_df,
    }
    previous_char = F.col("before")
    record_start = F.when(
        previous_char.isNull()
        | (F.col("text").startswith("{") & ~previous_char.isin(",", ":", "[")),
        F.col("line_no"),
    )
    record_starts_df = with_previous_non_null(
        with_previous_non_null(
            lines_df, "before", _last_non_whitespace_char(), **window_args
        ),
        "start",
        record_start,
        **window_args,
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "text")))["text"], "\n"
    )
    return record_starts_df.groupBy(
        "file", F.coalesce(record_start, "start").alias("line_no")
    ).agg(text.alias("text"))


def read_run_records(spark: SparkSession, *record_dirs: str) -> DataFrame:
    """Read one row per run record. For a warehouse directory, such as the brief's, read the published records.

    A file in which most non-blank lines are complete objects is treated as JSON Lines: it is read in parallel without
    a shuffle, and a malformed line does not affect other records. Any other file may contain multiline records.

    Spark's part file names are not meaningful, so ``file_name`` is derived from ``record_id`` when present.
    """
    snapshots = [Warehouse(spark, record_dir).snapshot() for record_dir in record_dirs]
    paths = [
        path
        for snapshot in snapshots
        for path in (
            snapshot.folders(RUN_RECORDS_TABLE)
            if snapshot.has(RUN_RECORDS_TABLE)
            else [snapshot.root]
        )
    ]
    is_non_blank = _last_non_whitespace_char() != ""
    line_predicates = {
        "filled": is_non_blank,
        "whole": F.col("text").startswith("{") & (_last_non_whitespace_char() == "}"),
    }
    lines_df, file_stats_df = read_lines(
        spark,
        paths,
        line_predicates,
        pathGlobFilter=f"*{RECORD_EXTENSION}",
        lineSep="\n",
    )

    is_json_lines = 2 * F.col("whole.lines") > F.col("filled.lines")
    records_df = lines_df.where(is_non_blank & is_json_lines).drop(*line_predicates)
    if not file_stats_df.where(~is_json_lines).isEmpty():
        multiline_df = materialize(
            lines_df.where(is_non_blank & ~is_json_lines).drop(*line_predicates)
        )
        records_df = records_df.unionByName(
            materialize(_merge_multiline_json(multiline_df))
        )
    file_name = F.coalesce(
        F.concat(F.get_json_object("text", "$.record_id"), F.lit(RECORD_EXTENSION)),
        _file_name(),
    )
    return records_df.select(
        file_name.alias("file_name"),
        "line_no",
        F.rtrim("text", F.lit("\r")).alias("content"),
    )
