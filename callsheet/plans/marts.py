"""Data marts shared by all jobs, built on demand from the input tables or read from a warehouse."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsheet.errors import Refused
from callsheet.functions.frames import (
    typed_literal,
    materialize,
    materialize_in_small_tasks,
)
from callsheet.operators import (
    activation,
    behavior,
    cleaning,
    outcomes,
    reasons,
    scoring,
    staging,
)
from callsheet.operators.run_windows import ONE_DAY, RunWindows
from callsheet.run_calendar import (
    DATA_CUTOFF,
    LATEST_RUN,
    WINDOW_DAYS,
    DateLike,
    as_date,
)
from callsheet.session import map_concurrently, run_concurrently
from callsheet.sources.tables import read_table
from callsheet.sources.warehouse import Warehouse
from callsheet.sources.weights import Weights

DIMENSIONS = ("organization_dimension", "user_dimension")
BEHAVIOR_MARTS = ("user_behavior", "org_behavior")
SYNC_MARTS = ("crm_account_fields", "user_properties")
SCORE_MARTS = ("user_scores", "org_scores", "signal_reasons")
SNAPSHOT_MARTS = (*SCORE_MARTS, "org_outcomes")
EXPORTED_MARTS = ("clean_events", *SNAPSHOT_MARTS)
_CONTAINED_MARTS = {
    "clean_events": ("trusted_events", "recent_events"),
    "trusted_events": ("recent_events",),
}


class Inputs:
    """Access to the raw and staged tables in a data directory."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self._staged: dict[str, DataFrame] = {}

    def raw(self, table: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, table)

    def staged(self, table: str) -> DataFrame:
        if table == "call_outcomes":
            return self.outcome_log
        return (
            self._stage(table, self.raw(table))
            if table in staging.TYPED_COLUMNS
            else self.raw(table)
        )

    def raw_core(self, table: str) -> DataFrame:
        """Read a raw table, pruning events and CI runs to their core columns to halve the shuffle size."""
        return self.raw(table).select(*staging.CORE_COLUMNS.get(table, ["*"]))

    def staged_core(self, table: str) -> DataFrame:
        return self._stage(table, self.raw_core(table))

    def stage_once(self) -> None:
        """Deduplicate, cast and materialize events and CI runs for jobs that read them several times."""
        raw_tables = {
            "product_events": self.raw_core("product_events"),
            "ci_pipelines": self.raw("ci_pipelines"),
        }

        def stage_table(table: str) -> DataFrame:
            return materialize(
                staging.apply_types(
                    table, staging.drop_sparse_duplicates(table, raw_tables[table])
                )
            )

        self._staged = dict(
            zip(raw_tables, map_concurrently(self.spark, stage_table, raw_tables))
        )

    def _stage(self, table: str, raw_df: DataFrame) -> DataFrame:
        if table in self._staged and set(raw_df.columns) <= set(
            self._staged[table].columns
        ):
            return self._staged[table].select(*raw_df.columns)
        return staging.stage_table(table, raw_df)

    @cached_property
    def users(self) -> DataFrame:
        return self.raw("org_users").select("user_id", "organization_id")

    @cached_property
    def outcome_log(self) -> DataFrame:
        return staging.stage_outcomes(self.raw("call_outcomes"))

    @cached_property
    def calls(self) -> DataFrame:
        return outcomes.calls(self.outcome_log)

    @cached_property
    def signal_weights(self) -> DataFrame:
        return self.raw("signal_weights")

    @cached_property
    def weights(self) -> Weights:
        return Weights.from_frame(self.signal_weights)


class Marts(Inputs):
    """Marts for a set of run dates, each built on first access.

    Shared intermediate results are materialized: recent events, account activity and ranked accounts. The rest stay
    lazy so that Spark can prune unused columns. The default cutoff never falls inside a scoring window.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        run_dates: Iterable[DateLike] = (LATEST_RUN,),
        cutoff: DateLike | None = None,
        window_days: int = WINDOW_DAYS,
    ) -> None:
        super().__init__(spark, data_dir)
        self.run_dates = sorted(set(map(as_date, run_dates)))
        if not self.run_dates:
            raise Refused("give at least one run date")
        self.cutoff = (
            as_date(cutoff) if cutoff else max(DATA_CUTOFF, self.latest_run + ONE_DAY)
        )
        self.windows = RunWindows(tuple(self.run_dates), window_days)

    @property
    def latest_run(self) -> date:
        return self.run_dates[-1]

    def named(self, *names: str) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in names}

    def build_on(self, tables: Mapping[str, DataFrame]) -> None:
        """Override each named mart, and any mart that is a subset of it, with the given precomputed table."""
        for name, df in tables.items():
            for mart_name in (name, *_CONTAINED_MARTS.get(name, ())):
                setattr(self, mart_name, df)

    def materialize(self, *names: str) -> None:
        """Materialize the named marts so that repeated reads do not recompute them."""
        materialized_dfs = map_concurrently(
            self.spark, materialize_in_small_tasks, self.named(*names).values()
        )
        self.build_on(dict(zip(names, materialized_dfs)))

    def store_behavior(self, warehouse: Warehouse) -> dict[str, DataFrame]:
        """Write both behavior marts from a single scan of the events and return the stored tables."""
        member_counts_df = materialize(
            behavior.aggregate_member_events(self.trusted_events)
        )
        tables = {
            "user_behavior": behavior.join_user_event_counts(
                self.users, behavior.aggregate_counts_by_user(member_counts_df)
            ),
            "org_behavior": behavior.build_org_behavior(
                self.raw("organizations"), self.users, member_counts_df
            ),
        }
        return warehouse.replace_all(tables)

    def store_scores(self, warehouse: Warehouse) -> None:
        """Atomically overwrite these runs in the three score marts, reusing user scores for ranks and contacts."""
        draft = warehouse.draft()

        def write_mart(name: str) -> None:
            draft.replace_runs(self.named(name), self.run_dates)

        map_concurrently(self.spark, write_mart, ["user_scores", "signal_reasons"])
        contacts_df = scoring.get_flagged_contacts(
            draft.read("user_scores").where(F.col("run_date").isin(self.run_dates))
        )
        draft.replace_runs(
            {"org_scores": scoring.org_scores(self.ranked_accounts, contacts_df)},
            self.run_dates,
        )
        draft.commit()

    @cached_property
    def organization_dimension(self) -> DataFrame:
        return self.staged("organizations")

    @cached_property
    def user_dimension(self) -> DataFrame:
        return staging.user_dimension(
            self.staged("org_users"), self.organization_dimension
        )

    @cached_property
    def trusted_events(self) -> DataFrame:
        return cleaning.trusted_events(
            self.staged_core("product_events"), self.users, self.cutoff
        )

    @cached_property
    def clean_events(self) -> DataFrame:
        return cleaning.add_occurrence_number(
            self.trusted_events, sized_by=self.raw("product_events")
        )

    def events_around(self, since: date | None, until: date | None) -> DataFrame:
        """Return all clean events regardless of the period. Unlike stored events, they have no month partitions to prune."""
        return self.clean_events

    @cached_property
    def user_behavior(self) -> DataFrame:
        return behavior.user_behavior(self.users, self.trusted_events)

    @cached_property
    def org_behavior(self) -> DataFrame:
        return behavior.org_behavior(
            self.raw("organizations"), self.users, self.trusted_events
        )

    @cached_property
    def recent_events(self) -> DataFrame:
        """Trusted events prefiltered for scoring across all runs. Both user and account scores aggregate them."""
        event_names = [
            rule.behavior
            for rule in self.weights.events
            if rule.in_org_score or rule.in_user_score
        ]
        staged_df = cleaning.select_relevant_events(
            self.staged_core("product_events"),
            event_names,
            self.windows.spans("event_timestamp"),
        )
        return cleaning.trusted_events(
            materialize(staged_df), self.users, self.cutoff
        ).drop("event_id")

    @cached_property
    def recent_runs(self) -> DataFrame:
        ci_runs_df = self.staged_core("ci_pipelines").where(
            self.windows.spans("created_at")
        )
        return materialize(ci_runs_df.select("organization_id", "created_at"))

    @cached_property
    def user_points(self) -> DataFrame:
        scored_events_df = scoring.scored_events(
            self.recent_events, self.weights, self.windows
        )
        return scoring.user_points(self.users, scored_events_df, self.windows)

    @cached_property
    def user_scores(self) -> DataFrame:
        return scoring.user_scores(self.user_points, sized_by=self.users)

    @cached_property
    def eligible_accounts(self) -> DataFrame:
        return scoring.eligible_accounts(self.staged("organizations"), self.users)

    @cached_property
    def scored_keys(self) -> DataFrame:
        """The (organization_id, run_date) keys of all scored accounts, derived without computing scores."""
        run_date_col = F.explode(typed_literal(self.run_dates, "array<date>")).alias(
            "run_date"
        )
        return self.eligible_accounts.select("organization_id", run_date_col)

    @cached_property
    def account_activity(self) -> DataFrame:
        behaviors = self.weights.account_behaviors
        events_df, ci_runs_df = run_concurrently(
            self.spark, lambda: self.recent_events, lambda: self.recent_runs
        )
        actions_df = scoring.union_account_actions(events_df, ci_runs_df)
        return materialize(
            scoring.account_activity(
                self.eligible_accounts, actions_df, behaviors, self.windows
            )
        )

    @cached_property
    def account_scores(self) -> DataFrame:
        return scoring.score_accounts(self.account_activity, self.weights)

    @cached_property
    def ranked_accounts(self) -> DataFrame:
        return materialize(
            scoring.rank_accounts(self.account_scores.drop("counts", "last_seen"))
        )

    @cached_property
    def org_scores(self) -> DataFrame:
        return scoring.org_scores(
            self.ranked_accounts, scoring.compute_contacts(self.user_points)
        )

    @cached_property
    def signal_points(self) -> DataFrame:
        return reasons.signal_points(self.account_activity, self.weights)

    @cached_property
    def signal_reasons(self) -> DataFrame:
        return reasons.signal_reasons(
            self.signal_points, self.ranked_accounts, window_days=self.windows.days
        )

    @cached_property
    def org_outcomes(self) -> DataFrame:
        return outcomes.org_outcomes(self.org_scores, self.outcome_log)

    @cached_property
    def crm_account_fields(self) -> DataFrame:
        return activation.crm_account_fields(
            self.org_scores, self.signal_reasons, self.latest_run
        )

    @cached_property
    def user_properties(self) -> DataFrame:
        return activation.user_properties(self.users, self.org_scores, self.latest_run)


class StoredMarts:
    """Marts stored in a warehouse, exposed under the same attribute names as ``Marts``."""

    def __init__(
        self, warehouse: Warehouse, names: Sequence[str] = EXPORTED_MARTS
    ) -> None:
        self.warehouse = warehouse
        self.names = names

    @property
    def run_dates(self) -> list[date]:
        """The run dates that are complete in every snapshot mart, oldest first."""
        run_dates_per_mart = [
            set(self.warehouse.runs(name))
            for name in self.names
            if name in SNAPSHOT_MARTS
        ]
        return sorted(set.intersection(*run_dates_per_mart))

    def save(self, marts: Marts | StoredMarts, run_dates: Collection[date]) -> None:
        """Overwrite ``run_dates`` in the snapshot marts and fully overwrite the other marts in one atomic commit."""
        tables = {name: getattr(marts, name) for name in self.names}
        run_date_filter = F.col("run_date").isin(list(run_dates))
        snapshots = {
            name: tables.pop(name).where(run_date_filter)
            for name in self.names
            if name in SNAPSHOT_MARTS
        }
        draft = self.warehouse.draft()
        run_concurrently(
            draft.spark,
            lambda: draft.replace_all(tables),
            lambda: draft.replace_runs(snapshots, run_dates),
        )
        draft.commit()

    def events_around(self, since: date | None, until: date | None) -> DataFrame:
        """Read clean events from the month partitions that overlap the period."""
        return self.warehouse.read("clean_events", since, until)

    @property
    def clean_events(self) -> DataFrame:
        return self.warehouse.read("clean_events")

    @property
    def user_scores(self) -> DataFrame:
        return self.warehouse.read("user_scores")

    @property
    def org_scores(self) -> DataFrame:
        return self.warehouse.read("org_scores")

    @property
    def signal_reasons(self) -> DataFrame:
        return self.warehouse.read("signal_reasons")

    @property
    def org_outcomes(self) -> DataFrame:
        return self.warehouse.read("org_outcomes")
