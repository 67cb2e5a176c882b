"""Run date defaults and validation of caller-supplied dates."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import date, timedelta

from callsheet.errors import Refused

DateLike = date | str

LATEST_RUN = date(2026, 8, 31)
# The run in the default sync schedule that tolerates no rule violations.
AUDITED_RUN = date(2026, 8, 10)
DATA_CUTOFF = date(2026, 9, 1)
WINDOW_DAYS = 90
HISTORY_WEEKS = 6
REVIEW_DAYS = 30


def as_date(value: DateLike) -> date:
    """Convert a date or YYYY-MM-DD string to a date, raising ``Refused`` for any other value."""
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(value)):
        with suppress(ValueError):
            return date.fromisoformat(str(value))
    raise Refused(f"{value!r} is not a date written YYYY-MM-DD")


def weekly_runs(
    end_date: DateLike = LATEST_RUN, weeks: int = HISTORY_WEEKS
) -> tuple[date, ...]:
    """Return weekly run dates ending on ``end_date``, oldest first."""
    return tuple(
        as_date(end_date) - timedelta(weeks=offset) for offset in reversed(range(weeks))
    )


def daily_runs(start_date: DateLike, end_date: DateLike) -> tuple[date, ...]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    start_date, end_date = as_date(start_date), as_date(end_date)
    return tuple(
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )


SCORED_RUNS = weekly_runs()


def resolve_run_date(
    requested_date: DateLike | None, scored_runs: Sequence[DateLike]
) -> date:
    """Return the requested run date, validating that it was scored. Defaults to the latest scored run."""
    scored_dates = sorted(map(as_date, scored_runs), reverse=True)
    if not scored_dates:
        raise Refused("no run has been scored yet")
    run_date = scored_dates[0] if requested_date is None else as_date(requested_date)
    if run_date not in scored_dates:
        raise Refused(
            f"no run was scored on {run_date}; the scored runs are {', '.join(map(str, scored_dates))}"
        )
    return run_date


def previous_run(run_date: date, scored_runs: Sequence[DateLike]) -> date | None:
    """Return the latest scored run date before ``run_date``, or None if there is no earlier run."""
    return max(
        (day for day in map(as_date, scored_runs) if day < run_date), default=None
    )


def with_previous_run(
    requested_date: DateLike | None, scored_runs: Sequence[DateLike]
) -> tuple[date, ...]:
    """Return the dates to score for a week-on-week comparison: the previous run, if any, and the requested run."""
    run_date = resolve_run_date(requested_date, scored_runs)
    return tuple(day for day in (previous_run(run_date, scored_runs), run_date) if day)


def review_period(
    since: DateLike | None, until: DateLike | None, scored_runs: Sequence[DateLike]
) -> tuple[date, date]:
    """Return a review's start and end dates, defaulting to the latest run and the 30 days before it."""
    end_date = resolve_run_date(None, scored_runs) if until is None else as_date(until)
    start_date = (
        end_date - timedelta(days=REVIEW_DAYS) if since is None else as_date(since)
    )
    if start_date > end_date:
        raise Refused(
            f"the review would start on {start_date}, after it ends on {end_date}"
        )
    return start_date, end_date
