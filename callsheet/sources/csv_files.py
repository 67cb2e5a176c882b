"""Round-trip-safe CSV with headers: quotes are doubled, whitespace is preserved, and nulls are empty fields.

Spark's built-in reader cannot split a file across tasks in multiline mode, and it normalizes line endings inside
quoted fields. This module instead reads files as numbered lines and reassembles the multiline records.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.errors import CheckFailed
from callsheet.functions.frames import with_pushdown_barrier, materialize
from callsheet.functions.ranking import with_previous_non_null, with_running_totals
from callsheet.sources.text_files import line_slice, read_lines

# Spark escapes quotes with a backslash by default.
CSV_DIALECT_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
}
WRITE_OPTIONS = {**CSV_DIALECT_OPTIONS, "header": True, "emptyValue": ""}
# Options for Spark's built-in reader, which is used to stream small files.
STRICT_READ_OPTIONS = {
    **CSV_DIALECT_OPTIONS,
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Only a leading quote opens a quoted field. Quotes elsewhere in an unquoted field are literal characters.
_UNCLOSED_FIELD_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_UNCLOSED_FIELD_PATTERN}"|(?!")[^,]*+)'


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write CSV files with headers to a new directory, or append them to an existing one."""
    df.write.options(**WRITE_OPTIONS).csv(path, mode="append" if append else "error")


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & line.rlike(
        rf"\A(?:{_FIELD_PATTERN},)*+{_UNCLOSED_FIELD_PATTERN}\z"
    )


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Map each line of a multiline record to the record's first line number, in the ``record`` column.

    Only a line containing a quote can change the in-quotes state: it either toggles the state or resets it to a fixed
    value. The state at any line therefore follows from the last reset and the parity of the toggles since then.
    """
    text = F.col("text")
    opens_quote = F.col("opens")
    stays_quoted = F.col("stays")
    window_args = {
        "partition_by": ["file"],
        "order_by": ["line_no"],
        "slice_by": line_slice(),
    }
    transitions = {
        "opens": _ends_inside_quotes(text),
        "stays": _ends_inside_quotes(F.concat(F.lit('"'), text)),
    }
    quoted_df = materialize(
        lines_df.where(text.contains('"'))
        .withColumns(transitions)
        .select("file", "line_no", *transitions)
    )

    toggle = (opens_quote & ~stays_quoted).cast("int")
    toggles_df = with_running_totals(quoted_df, {"flips": toggle}, **window_args)
    reset_offset = F.when(
        opens_quote == stays_quoted, opens_quote.cast("int") - F.col("flips")
    )
    state_df = with_previous_non_null(
        toggles_df, "settled", reset_offset, **window_args, sized_by=quoted_df
    )
    starts_in_quotes = (
        F.pmod(F.coalesce("settled", F.lit(0)) + F.col("flips") - toggle, F.lit(2)) == 1
    )
    record_starts_df = with_previous_non_null(
        state_df,
        "record",
        F.when(~starts_in_quotes & opens_quote, F.col("line_no")),
        **window_args,
        sized_by=quoted_df,
    )
    line_numbers = F.explode(F.sequence("record", "line_no")).alias("line_no")
    return materialize(
        record_starts_df.where(starts_in_quotes & ~stays_quoted).select(
            "file", "record", line_numbers
        )
    )


def _merge_multiline_records(lines_df: DataFrame, multiline_df: DataFrame) -> DataFrame:
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "text")))
    merged_df = (
        lines_df.join(multiline_df, ["file", "line_no"])
        .groupBy("file", F.col("record").alias("line_no"))
        .agg(
            F.bool_or("is_header").alias("is_header"),
            F.array_join(sorted_lines["text"], "\n").alias("text"),
        )
    )
    return lines_df.join(multiline_df, ["file", "line_no"], "left_anti").unionByName(
        materialize(merged_df)
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read non-blank records as ``file``, ``line_no``, ``is_header``, ``text`` and ``fields`` (null if misquoted)."""
    text = F.col("text")
    is_non_blank = ~text.isin("", "\r")
    has_line_breaks = F.col("open.lines") > 0
    lines_df, file_stats_df = read_lines(
        spark,
        [path],
        {"filled": is_non_blank, "open": _ends_inside_quotes(text)},
        lineSep="\n",
    )
    records_df = lines_df.select(
        "file",
        "line_no",
        (F.col("line_no") == F.col("filled.first")).alias("is_header"),
        "text",
    )
    if not file_stats_df.where(has_line_breaks).isEmpty():
        records_df = _merge_multiline_records(
            records_df, _find_multiline_records(lines_df.where(has_line_breaks))
        )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({_FIELD_PATTERN})")),
        unquote,
    )
    fields = F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), parsed_fields
    )
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return with_pushdown_barrier(
        records_df.where(is_non_blank).withColumn("text", text_without_cr),
        "fields",
        fields,
    )


class CsvFiles:
    """A CSV file or directory, read once on construction so that validation and loading see the same data.

    If ``columns`` is omitted, column names are taken from the first file's header.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] | None = None
    ) -> None:
        self.records = _read_records(spark, path)
        if columns is None:
            columns = (
                self.records.where(F.col("is_header"))
                .agg(F.min_by("fields", "file"))
                .first()[0]
            )
            if not columns or "\r" in "".join(columns):
                raise CheckFailed(f"{path} has no header line")
            if len({name.lower() for name in columns if name}) < len(columns):
                raise CheckFailed(f"the header of {path} has an empty or repeated name")
        self.columns = list(columns)

    @property
    def _problem(self) -> Column:
        fields = F.col("fields")
        expected_count = len(self.columns)
        return (
            F.when(
                F.col("is_header") & ~fields.eqNullSafe(F.lit(self.columns)),
                "is another header",
            )
            .when(fields.isNull(), "has a quote that is out of place or never closed")
            .when(
                F.size(fields) != expected_count,
                F.format_string(
                    f"has %d fields instead of {expected_count}", F.size(fields)
                ),
            )
        )

    @property
    def misfits(self) -> DataFrame:
        """The ``file``, ``line_no``, ``problem`` and ``text`` of every malformed record or mismatched header."""
        return self.records.select(
            "file", "line_no", self._problem.alias("problem"), "text"
        ).dropna(subset="problem")

    @cached_property
    def contents(self) -> DataFrame:
        """Statistics per ``file``: header validity (``header_fits``), ``row_count`` and malformed row count (``misfits``)."""
        is_header = F.col("is_header")
        is_valid = self._problem.isNull()
        file_stats_df = self.records.groupBy("file").agg(
            F.bool_or(is_header & is_valid).alias("header_fits"),
            F.count_if(~is_header).alias("row_count"),
            F.count_if(~is_header & ~is_valid).alias("misfits"),
        )
        return materialize(file_stats_df)

    @property
    def rows(self) -> DataFrame:
        """The data rows, with string columns. Malformed records fail the read instead of being misaligned or dropped."""
        problem, fields = self._problem, F.col("fields")
        error_message = F.format_string("line %d of %s %s", "line_no", "file", problem)
        error_expr = F.raise_error(
            F.concat(
                error_message,
                F.lit(f", so it does not fit the columns {','.join(self.columns)}"),
            )
        )
        valid_df = self.records.where(
            F.when(problem.isNull(), ~F.col("is_header")).otherwise(error_expr)
        )
        return valid_df.select(
            *[
                F.nullif(fields[index], F.lit("")).alias(name)
                for index, name in enumerate(self.columns)
            ]
        )


def read_csv(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a CSV file or directory into a DataFrame; see ``CsvFiles``."""
    return CsvFiles(spark, path, columns).rows
