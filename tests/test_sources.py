"""Tests for file and table I/O: round trips, input validation and recovery from failed writes. All data is synthetic."""

import csv
import gzip
import json
import random
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callsheet.errors import CheckFailed
from callsheet.functions.frames import create_literal_df
from callsheet.operators.runlogs import parsing, runs
from callsheet.plans import run_logs
from callsheet.sources import log_files
from callsheet.sources.csv_files import CsvFiles, read_csv, write_csv
from callsheet.sources.keyed_table import KeyedTable, build_key_range_filter
from callsheet.sources.tables import RAW_COLUMNS, read_table
from callsheet.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, by, rows, to_sorted_tuples
from tests.made_up import EXAMPLE_TABLES, A, outcome

HEADER = ",".join(RAW_COLUMNS["call_outcomes"])
FIRST = date(2026, 8, 24)
SECOND = date(2026, 8, 31)


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    values = [
        "a,b",
        '"quoted"',
        '""',
        " padded ",
        "back\\",
        '\\"',
        "two\nlines",
        "cr\r\nlf",
        "#hash",
        "名前🙂",
        "\t",
        None,
    ]
    df = create_literal_df(
        spark,
        [{"text": value, "again": value} for value in values],
        "text string, again string",
    )
    write_csv(df, str(tmp_path / "table"))
    assert_same_rows(read_csv(spark, str(tmp_path / "table")), df)
    with next((tmp_path / "table").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [row["text"] or None for row in csv.DictReader(file)] == values


@pytest.mark.parametrize("row", ["1,2,3", "1", '"1"x,2', '1,"never closed'])
def test_read_csv_fails_on_malformed_row(spark, tmp_path, row):
    (tmp_path / "table.csv").write_text(f"x,y\n{row}\n4,5\n")
    with pytest.raises(
        Exception, match="line 2 of .*table.csv .* does not fit the columns x,y"
    ):
        read_csv(spark, str(tmp_path / "table.csv")).select("x").collect()


def test_malformed_rows_are_reported_with_physical_line_numbers(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64")
    # The header is past the first input split, and a later row identical to it must be treated as data.
    lines = [
        *[""] * 70,
        "x,y",
        '1,"two',
        "",
        'lines"',
        "x,y",
        "short",
        *["5,6"] * 50,
        '"a"b,7',
        '8,"9',
        '",10',
    ]
    (tmp_path / "plain.csv").write_text("\n".join(lines))
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress("\ufeffx,y\n1,2\n".encode()))
    (tmp_path / "swapped.csv").write_text("y,x\n1,2\n")
    csv_files = CsvFiles(session, str(tmp_path))
    file_name = F.substring_index("file", "/", -1)
    assert to_sorted_tuples(csv_files.misfits.withColumn("file", file_name)) == [
        ("plain.csv", 76, "has 1 fields instead of 2", "short"),
        (
            "plain.csv",
            127,
            "has a quote that is out of place or never closed",
            '"a"b,7',
        ),
        ("plain.csv", 128, "has 3 fields instead of 2", '8,"9\n",10'),
        ("swapped.csv", 1, "is another header", "y,x"),
    ]
    assert to_sorted_tuples(csv_files.contents.withColumn("file", file_name)) == [
        ("packed.csv.gz", True, 1, 0),
        ("plain.csv", True, 55, 3),
        ("swapped.csv", False, 1, 0),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [("\n", "no header"), ("a,A\n", "repeated"), ("a,,b\n", "empty")],
)
def test_csv_requires_header_with_unique_non_empty_column_names(
    spark, tmp_path, content, complaint
):
    (tmp_path / "table.csv").write_text(content)
    with pytest.raises(CheckFailed, match=complaint):
        CsvFiles(spark, str(tmp_path))


def test_session_log_line_numbers_are_preserved_across_splits(strained, tmp_path):
    lines = [
        json.dumps({"line": line_no}) if line_no % 7 else ""
        for line_no in range(1, 201)
    ]
    (tmp_path / "a b+c.jsonl").write_text("\n".join(lines) + "\n")
    (tmp_path / "short.jsonl").write_text("not json\n")
    (tmp_path / "ignored.txt").write_text("ignored\n")
    session = strained.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "500")
    expected = [
        ("a b+c.jsonl", line_no, line) for line_no, line in enumerate(lines, 1)
    ] + [("short.jsonl", 1, "not json")]
    assert (
        to_sorted_tuples(log_files.read_session_logs(session, str(tmp_path)))
        == expected
    )


def test_large_run_record_file_is_read_in_parallel_and_yields_same_runs(
    spark, small_dir, tmp_path, capsys
):
    expected = sorted(
        rows(run_logs.workflow_runs(spark, small_dir)), key=lambda run: run["file_name"]
    )
    contents = {
        row["file_name"]: row["content"]
        for row in pq.read_table(f"{small_dir}/run_logs.parquet").to_pylist()
    }
    lines = [
        json.dumps(
            json.loads(contents[run["file_name"]]) | {"record_id": run["run_id"]}
        )
        for run in expected
    ]
    # The first line is deliberately truncated at a point where the JSON record could validly continue.
    (tmp_path / "all.json").write_text("\n".join(['{"steps": [', *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    records_df = log_files.read_run_records(session, str(tmp_path))
    records_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert records_df.select(F.spark_partition_id()).distinct().count() > 3
    renumbered = [run | {"run_no": line_no} for line_no, run in enumerate(expected, 2)]
    assert_same_rows(
        runs.build_workflow_runs(parsing.parse_run_records(records_df)).drop("kind"),
        renumbered,
    )


def snapshot(spark, value: int, *run_dates: date):
    return create_literal_df(
        spark,
        [{"run_date": day, "value": value} for day in run_dates],
        "value int, run_date date",
    )


def inject_failure(df):
    return df.where(F.raise_error("stopped half way").isNull())


def test_replace_runs_overwrites_only_given_run_dates(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.replace_runs(
        {"scores": snapshot(spark, 1, FIRST, SECOND)}, [FIRST, SECOND]
    )
    warehouse.replace_runs({"scores": snapshot(spark, 2, SECOND)}, [SECOND])
    assert to_sorted_tuples(Warehouse(spark, str(tmp_path)).read("scores")) == [
        (1, FIRST),
        (2, SECOND),
    ]
    warehouse.replace_runs({"scores": snapshot(spark, 3)}, [FIRST])
    assert to_sorted_tuples(Warehouse(spark, str(tmp_path)).read("scores")) == [
        (2, SECOND)
    ]


def test_failed_build_leaves_all_runs_unchanged(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    old_df = snapshot(spark, 1, FIRST, SECOND)
    warehouse.replace_runs({"scores": old_df, "reasons": old_df}, [FIRST, SECOND])
    new_df = snapshot(spark, 2, SECOND)
    with pytest.raises(Exception, match="stopped half way"):
        warehouse.replace_runs(
            {"scores": new_df, "reasons": inject_failure(new_df)}, [SECOND]
        )
    assert (
        to_sorted_tuples(warehouse.read("scores"))
        == to_sorted_tuples(warehouse.read("reasons"))
        == [(1, FIRST), (1, SECOND)]
    )


def test_draft_is_visible_only_after_commit_and_superseded_versions_are_listed(
    spark, tmp_path
):
    source = Warehouse(spark, str(tmp_path / "built"))
    export = Warehouse(spark, str(tmp_path / "export"))
    original_df = source.replace("table", snapshot(spark, 1, FIRST))
    export.adopt(source, ["table"])
    source.replace("table", snapshot(spark, 2, FIRST))
    draft = export.draft()
    draft.adopt(source, ["table"])
    assert (
        to_sorted_tuples(export.read("table")) == [(1, FIRST)]
        and source.superseded(export) == []
    )
    draft.commit()
    assert to_sorted_tuples(export.read("table")) == [(2, FIRST)] and to_sorted_tuples(
        original_df
    ) == [(1, FIRST)]
    assert len(source.superseded(export)) == 1


@pytest.mark.parametrize("name", ["grades.csv", "records.json"])
def test_failed_write_leaves_existing_csv_and_json_files_readable(
    spark, tmp_path, name
):
    warehouse = Warehouse(spark, str(tmp_path))
    old_df = snapshot(spark, 1, FIRST).withColumn("note", F.lit(' "a",\nb\\'))
    warehouse.replace(name, old_df)
    old_snapshot = warehouse.snapshot()
    with pytest.raises(Exception, match="stopped half way"):
        warehouse.replace(name, inject_failure(old_df))
    (table_dir,) = warehouse.folders(name)
    (path,) = Path(table_dir).glob(f"*{Path(name).suffix}")
    with path.open(newline="") as file:
        (row,) = (
            csv.DictReader(file) if name.endswith(".csv") else map(json.loads, file)
        )
    assert (int(row["value"]), row["run_date"], row["note"]) == (
        1,
        str(FIRST),
        ' "a",\nb\\',
    )
    warehouse.replace(name, snapshot(spark, 2, SECOND))
    assert to_sorted_tuples(warehouse.read(name)) == [(2, SECOND)] and to_sorted_tuples(
        old_snapshot.read(name)
    ) == to_sorted_tuples(old_df)


def test_failed_initial_build_creates_no_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    new_df = snapshot(spark, 1, FIRST)
    with pytest.raises(Exception, match="stopped half way"):
        warehouse.replace_runs(
            {"scores": new_df, "reasons": inject_failure(new_df)}, [FIRST]
        )
    assert not warehouse.has("scores") and not warehouse.has("reasons")


def changes(spark, **values):
    """Build a DataFrame of change records to upsert. A value of None marks its key as deleted."""
    records = [
        {"key": key, "value": value, "_deleted": value is None}
        for key, value in values.items()
    ]
    return create_literal_df(spark, records, "key string, value int, _deleted boolean")


@pytest.mark.parametrize("compact_every", [2, 100])
def test_keyed_table_keeps_latest_row_per_key(spark, tmp_path, compact_every):
    table = KeyedTable(
        spark, str(tmp_path), "key string, value int", ["key"], compact_every
    )
    assert table.read().isEmpty()
    table.upsert(0, changes(spark, a=1, b=1))
    table.upsert(1, changes(spark, a=2, b=None, c=2))
    table.upsert(2, changes(spark, b=3, c=None))
    assert to_sorted_tuples(table.read()) == [("a", 2), ("b", 3)]
    assert to_sorted_tuples(table.read(before=2)) == [("a", 2), ("c", 2)]
    assert to_sorted_tuples(table.read(matching=changes(spark, b=0).select("key"))) == [
        ("b", 3)
    ]


def test_keyed_table_deletes_own_superseded_directories_and_lists_others(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(
            spark, str(tmp_path), "key string, value int", ["key"], compact_every=2
        )

    open_table().upsert(0, changes(spark, a=0, gone=0))
    reopened_table = open_table()
    for version in range(1, 6):
        reopened_table.upsert(
            version, changes(spark, a=version, gone=None if version >= 3 else version)
        )
    assert to_sorted_tuples(open_table().read()) == [("a", 5)] and to_sorted_tuples(
        open_table().read(before=5)
    ) == [("a", 4)]
    version_ranges = [
        tuple(map(int, path.name.split("-from-")))
        for path in sorted(tmp_path.iterdir())
    ]
    assert version_ranges == [(0, 0), (3, 0), (4, 4), (5, 5)]
    assert [Path(version_dir).name for version_dir in reopened_table.superseded()] == [
        "00000000-from-00000000"
    ]


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None, "", "a"],
        [f"id-{n:05d}" for n in range(900)],
        [f"{n**7:x}\U0010ffff" for n in range(900)],
    ],
)
def test_key_range_filter_matches_all_lookup_keys(spark, keys):
    keys_df = create_literal_df(spark, [{"key": key} for key in keys], "key string")
    assert keys_df.where(build_key_range_filter(keys_df, "key")).count() == len(keys)


def test_uncommitted_version_is_ignored_and_rewritten(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])
    table.upsert(0, changes(spark, a=1))
    table.upsert(1, changes(spark, a=2, b=2))
    max(Path(tmp_path).glob("*/_SUCCESS")).unlink()
    assert table.next_version() == 1 and to_sorted_tuples(table.read()) == [("a", 1)]
    table.upsert(1, changes(spark, b=3))
    assert to_sorted_tuples(table.read()) == [("a", 1), ("b", 3)]


def test_retried_version_preserves_files_from_previous_runs_even_on_failure(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), "key string, value int", ["key"])

    open_table().upsert(0, changes(spark, a=1))
    original_df = open_table().read()
    original_files = set(tmp_path.rglob("*"))
    with pytest.raises(Exception, match="stopped"):
        open_table().upsert(
            0,
            changes(spark, a=2).withColumn(
                "value", F.raise_error("stopped").cast("int")
            ),
        )
    assert (
        to_sorted_tuples(open_table().read()) == [("a", 1)]
        and open_table().superseded() == []
    )

    assert to_sorted_tuples(
        open_table().upsert(0, changes(spark, b=3)).drop("_deleted")
    ) == [("b", 3)]
    assert to_sorted_tuples(open_table().read()) == [("b", 3)] and to_sorted_tuples(
        original_df
    ) == [("a", 1)]
    for version in (1, 2):
        open_table().upsert(version, changes(spark, c=version))
    assert original_files <= set(tmp_path.rglob("*"))
    superseded_dirs = [
        Path(version_dir).name for version_dir in open_table().superseded()
    ]
    assert superseded_dirs == ["00000000-from-00000000", "00000000-from-00000000-try-1"]
