"""Track the status of CRM call tasks (done, late, open or overdue) from logged call outcomes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callsheet.functions.frames import typed_literal
from callsheet.functions.times import utc_day
from callsheet.operators.outcomes import get_latest_outcomes
from callsheet.vocabulary import ACCOUNT_RUN_KEY, NOT_CALLED

PROGRESS_COLUMNS = (
    "weeks_listed",
    "called_runs",
    "outcome",
    "meeting_booked",
    "first_logged_at",
    "status",
)


def match_runs_to_tasks(
    tasks: DataFrame, org_scores: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Map each run in which an account is a PQA to the ``task_key`` that covers it, if any.

    An account that stays on the list gets no new task, so a task covers the streak of consecutive PQA runs from its
    own run onwards. ``run_dates`` must list all scored runs, oldest first. Expects at most one row per account and run.
    """
    run_index = F.array_position(
        typed_literal(run_dates, "array<date>"), F.col("run_date")
    )
    streak_id = run_index - F.row_number().over(
        Window.partitionBy("organization_id").orderBy("run_date")
    )
    streak_window = Window.partitionBy("organization_id", "stretch").orderBy("run_date")
    return (
        org_scores.where(F.col("is_pqa"))
        .select(*ACCOUNT_RUN_KEY)
        .join(tasks.select(*ACCOUNT_RUN_KEY, "task_key"), ACCOUNT_RUN_KEY, "left")
        .withColumn("stretch", streak_id)
        .select(
            *ACCOUNT_RUN_KEY,
            F.last("task_key", ignorenulls=True).over(streak_window).alias("task_key"),
        )
    )


def add_task_progress(
    tasks: DataFrame, task_runs: DataFrame, outcome_log: DataFrame, as_of_date: date
) -> DataFrame:
    """Add ``PROGRESS_COLUMNS`` to each task by aggregating the calls in the runs it covers.

    ``outcome`` comes from the latest run with a call, and ``meeting_booked`` is true if any run booked a meeting.
    A called task is ``done``, or ``late`` if its first call was logged after the due date; a later correction does not
    make it late. An uncalled task is ``open``, or ``overdue`` if its due date is before ``as_of_date``.
    """
    first_logged_at = F.min("logged_at_utc").alias("first_logged_at")
    calls = get_latest_outcomes(outcome_log, first_logged_at).dropna(subset="outcome")
    progress = (
        task_runs.join(calls, ACCOUNT_RUN_KEY, "left")
        .groupBy("task_key")
        .agg(
            F.count("*").alias("weeks_listed"),
            F.count("outcome").alias("called_runs"),
            F.max_by(
                "outcome", F.when(F.col("outcome").isNotNull(), F.col("run_date"))
            ).alias("outcome"),
            F.bool_or(F.col("outcome") == "meeting_booked").alias("meeting_booked"),
            F.min("first_logged_at").alias("first_logged_at"),
        )
    )
    status = (
        F.when(utc_day("first_logged_at") > F.col("due_date"), "late")
        .when(F.col("called_runs") > 0, "done")
        .when(F.col("due_date") < as_of_date, "overdue")
        .otherwise("open")
    )
    defaults = {
        "weeks_listed": 0,
        "called_runs": 0,
        "outcome": NOT_CALLED,
        "meeting_booked": False,
    }
    return (
        tasks.drop(*PROGRESS_COLUMNS)
        .join(progress, "task_key", "left")
        .fillna(defaults)
        .withColumn("status", status)
    )
