"""Tests for the generic column and DataFrame helpers."""

import json
from datetime import date, datetime
from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from callsheet import session
from callsheet.errors import CheckFailed, Refused
from callsheet.functions import json_values, parsing, ranking, rounding, skew, times
from callsheet.functions.frames import (
    collect_at_most,
    materialize,
    scratch_scope,
    create_literal_df,
)
from tests.compare import assert_same_rows, rows


def evaluate(spark, function, cases: dict, data_type="string") -> dict:
    input_df = create_literal_df(
        spark, [{"given": case} for case in cases], f"given {data_type}"
    )
    return dict(
        zip(
            cases,
            (
                row["got"]
                for row in rows(input_df.select(function(F.col("given")).alias("got")))
            ),
        )
    )


PARSER_CASES = {
    parsing.parse_instant: {
        "2026-08-14 09:30:00+00:00": datetime(2026, 8, 14, 9, 30),
        " 2026-08-14T09:30:00 ": datetime(2026, 8, 14, 9, 30),
        "2026-08-14T09:30:00.25Z": datetime(2026, 8, 14, 9, 30, 0, 250_000),
        "2026-08-14 22:30:00-05:30": datetime(2026, 8, 15, 4, 0),
        **dict.fromkeys(
            [
                "2026-02-30 09:30:00",
                "2026-08-14",
                "2026-08-14 09:30",
                "2026-08-14 09:30:00\n",
                "",
                None,
            ]
        ),
    },
    parsing.parse_date: {
        "2026-08-31": date(2026, 8, 31),
        **dict.fromkeys(["2026-8-31", "2026", "2026-02-30", None]),
    },
    parsing.parse_boolean: {
        "TRUE": True,
        " False ": False,
        **dict.fromkeys(["yes", "1", "t", "", None]),
    },
    parsing.parse_int: {
        "-5": -5,
        " 7 ": 7,
        **dict.fromkeys(["1.0", "1e3", "2147483648", "٣", "", None]),
    },
}


@pytest.mark.parametrize("parser", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parsers_are_strict_and_ignore_session_time_zone(strained, parser):
    assert evaluate(strained, parser, PARSER_CASES[parser]) == PARSER_CASES[parser]


def test_utc_day_returns_utc_date(strained):
    cases = {
        "2026-08-31 23:59:59.999Z": date(2026, 8, 31),
        "1969-12-31 23:59:59.5Z": date(1969, 12, 31),
    }
    assert (
        evaluate(
            strained, lambda text: times.utc_day(parsing.parse_instant(text)), cases
        )
        == cases
    )


def test_half_up_and_half_even_differ_on_ties(spark):
    rank_df = create_literal_df(spark, [{"rank": 0.125}], "rank double")
    percents = [
        rounding.whole_percent("rank", round_fn)
        for round_fn in (rounding.half_up, rounding.half_even)
    ]
    assert rank_df.select(percents).first() == (13, 12)


def test_quotients_are_rounded_exactly(spark):
    cases = {80: 0.012, 2000: 0.0, 3: 0.333, 0: None}
    assert (
        evaluate(
            spark,
            lambda count: rounding.quotient_half_even(F.lit(1), count, 3),
            cases,
            "bigint",
        )
        == cases
    )


@pytest.mark.parametrize("kind", ["spark", "strained"])
def test_previous_non_null_carries_across_all_null_slices(request, kind):
    records = [
        {"key": key, "at": at, "value": at if at % 17 == 3 else None}
        for key in ("a", None)
        for at in range(50)
    ]
    df = create_literal_df(
        request.getfixturevalue(kind), records, "key string, at int, value int"
    )
    actual = ranking.with_previous_non_null(
        materialize(df),
        "before",
        F.col("value"),
        ["key"],
        ["at"],
        F.floor(F.col("at") / 4),
    )
    assert_same_rows(
        actual,
        [
            row | {"before": max(range(3, row["at"], 17), default=None)}
            for row in records
        ],
    )


def test_scope_exit_restores_settings_and_retains_only_kept_tables(spark):
    isolated_session = spark.newSession()
    overrides = {"spark.sql.shuffle.partitions": "2", "spark.callsheet.madeUp": "yes"}
    with session.session_settings(isolated_session, overrides), scratch_scope(
        isolated_session
    ) as keep:
        intermediate_df = materialize(isolated_session.range(3))
        result = keep(intermediate_df)
        assert {
            name: isolated_session.conf.get(name) for name in overrides
        } == overrides
    assert [isolated_session.conf.get(name, None) for name in overrides] == ["8", None]
    assert (
        result.count() == 3
        and not Path(urlparse(intermediate_df.inputFiles()[0]).path).exists()
    )


def test_strict_json_parser_requires_one_complete_document(spark):
    cases = {
        **dict.fromkeys(['{"a": 1}', " [1, 2]\n", "3", "null", '"words"'], True),
        **dict.fromkeys(
            ["3 files", '{"a": 1} more', "1, 2", "1] 2", '{"a": ', "", " ", None], False
        ),
    }
    assert (
        evaluate(
            spark, lambda text: json_values.parse_json_strict(text).isNotNull(), cases
        )
        == cases
    )


def test_iterative_json_parser_matches_json_loads():
    def try_parse(parser, text):
        try:
            return parser(text)
        except ValueError:
            return "rejected"

    rng = Random(0)
    tokens = [
        *"[[]]{},,: \n",
        '"a"',
        '"a":',
        '{"b":',
        '"\\n"',
        '"',
        "1",
        "-0.5e3",
        "01",
        "null",
        "tru",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 8))) for _ in range(60_000)]
    actual = [try_parse(json_values._read_any_depth, text) for text in texts]
    assert (
        actual == [try_parse(json.loads, text) for text in texts]
        and len(actual) - actual.count("rejected") > 1000
    )


@pytest.fixture(scope="module")
def lopsided(strained):
    """Return a skewed DataFrame with one dominant group, a null group, many small groups and many ties at zero."""
    rng = Random(1)
    records = [
        {
            "id": row_id,
            "team": rng.choice(
                ["hot", "hot", "hot", None, f"small-{rng.randrange(60)}"]
            ),
            "value": rng.choice(
                [
                    0.0,
                    0.0,
                    0.0,
                    -2.5,
                    1e300,
                    1 + rng.random() / 500,
                    rng.uniform(-50, 50),
                ]
            ),
        }
        for row_id in range(600)
    ]
    return materialize(
        create_literal_df(
            strained, records, "id bigint, team string, value double"
        ).repartition(5)
    )


def test_only_large_groups_are_detected_as_hot(lopsided):
    group_sizes = lopsided.groupBy("team").count()
    assert_same_rows(
        group_sizes.where(skew.detect_hot_groups(lopsided, ["team"])),
        group_sizes.where("count > 4"),
    )
    assert skew.detect_hot_groups(lopsided, ["id"]) is None


def test_row_number_on_skewed_data_matches_plain_window(lopsided):
    order_by = [F.desc("value"), "id"]
    expected = lopsided.withColumn(
        "n", F.row_number().over(Window.partitionBy("team").orderBy(*order_by))
    )
    assert_same_rows(
        ranking.with_row_number(lopsided, "n", ["team"], order_by), expected
    )


def test_row_number_splits_hot_group_across_partitions(lopsided):
    numbered_df = ranking.with_row_number(
        lopsided, "n", ["team"], ["value", "id"]
    ).where("team = 'hot'")
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_percent_ranks_on_skewed_data_match_plain_window(lopsided):
    non_null_df = lopsided.dropna()
    expected = non_null_df.withColumn(
        "share", F.percent_rank().over(Window.partitionBy("team").orderBy("value"))
    )
    assert_same_rows(
        ranking.with_percent_ranks(non_null_df, {"share": "value"}, ["team"]), expected
    )


def test_running_totals_carry_across_slices(lopsided):
    is_odd = F.col("id") % 2
    actual = ranking.with_running_totals(
        lopsided, {"odd_so_far": is_odd}, ["team"], ["id"], F.expr("id DIV 7")
    )
    assert_same_rows(
        actual,
        lopsided.withColumn(
            "odd_so_far", F.sum(is_odd).over(Window.partitionBy("team").orderBy("id"))
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(strained, lopsided, how):
    teams = create_literal_df(
        strained,
        [{"team": name, "size": 1} for name in ("hot", "small-3", None)],
        "team string, size int",
    )
    assert_same_rows(
        skew.lookup(lopsided, teams, ["team"], how), lopsided.join(teams, "team", how)
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "the range")) == 3
    with pytest.raises(CheckFailed):
        collect_at_most(spark.range(4), 3, "the range")


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    unscoped_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = session.map_concurrently(spark, materialize, [spark.range(1)])[
            0
        ].inputFiles()[0]
    unscoped_file, scoped_file, shared_dir = (
        Path(urlparse(uri).path)
        for uri in (unscoped_file, scoped_file, session.get_shared_folder(spark))
    )
    assert unscoped_file.is_relative_to(shared_dir) and unscoped_file.exists()
    assert scoped_file.is_relative_to(shared_dir) and not scoped_file.exists()


def test_local_temp_dir_is_rejected_on_cluster():
    with pytest.raises(Refused, match="spark.checkpoint.dir"):
        session._create_local_temp_dir("yarn")
