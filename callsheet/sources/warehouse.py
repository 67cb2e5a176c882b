"""Directory-based warehouse of named tables with atomic multi-table commits."""

from __future__ import annotations

import json
import logging
import posixpath
import threading
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsheet import files
from callsheet.errors import CheckFailed
from callsheet.functions.frames import materialize, scratch_scope, table_writer
from callsheet.functions.times import utc_day
from callsheet.session import map_concurrently, new_scratch_path
from callsheet.sources import csv_files

log = logging.getLogger(__name__)

# Tables partitioned by the month of a timestamp column and sorted by it, so date-range reads are cheap.
MONTHLY_PARTITION_COLUMNS = {"clean_events": "event_timestamp"}
# A table name's extension selects an export format for users and external tools. The default is Parquet.
_FORMAT_OPTIONS = {
    ".csv": {"format": "csv", "timeZone": "UTC", **csv_files.WRITE_OPTIONS},
    ".json": {"format": "json", "timeZone": "UTC"},
    ".txt": {"format": "text"},
}
_UNPARTITIONED_KEY = "all"
# Month partition for rows with a null timestamp.
_NULL_DATE_PARTITION = "0001-01-01"

# Maps each table name to its "schema" and "parts": the path of each run or month partition, or of the whole table.
# An empty run may have a path of None. Month-partitioned tables also store per-month "digests".
Manifest = dict[str, dict]

_commit_lock = threading.RLock()


def _is_partitioned_by_run_date(entry: dict) -> bool:
    return _UNPARTITIONED_KEY not in entry["parts"] and "digests" not in entry


def _merge_manifests(base: Manifest, updates: Manifest) -> Manifest:
    merged = dict(base)
    for name, entry in updates.items():
        existing_parts = (
            base[name]["parts"]
            if name in base
            and _is_partitioned_by_run_date(base[name])
            and _is_partitioned_by_run_date(entry)
            else {}
        )
        merged[name] = entry | {"parts": existing_parts | entry["parts"]}
    return merged


def _get_format_options(name: str) -> dict:
    return _FORMAT_OPTIONS.get(posixpath.splitext(name)[1], {"format": "parquet"})


def _compute_month_digests(df: DataFrame) -> dict[str, str]:
    """Return an order-independent digest for each month, built from its row count and the sum of its row hashes."""
    # xxhash64 skips nulls, so hash each column's null flag as well.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(20,0)")
    digest = F.concat_ws(":", F.count("*"), F.sum(row_hash))
    return dict(df.groupBy(F.col("month").cast("string")).agg(digest).collect())


class Warehouse:
    """Versioned tables under ``root``, some with one snapshot per run date. Defaults to a new shared scratch path.

    Each write goes to a new ``<root>/<table>/version=<id>`` directory and is committed once a new file in
    ``_manifests`` references it. Readers use the latest manifest, so a failed or interrupted write changes no table.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or new_scratch_path(spark, "warehouse")
        self._pending: Manifest | None = None
        self._pinned: Manifest | None = None

    def folder(self, name: str) -> Warehouse:
        """Return a warehouse rooted at the given subdirectory."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def draft(self) -> Warehouse:
        """Return a view for staging and validating changes, which stay hidden from other readers until ``commit``."""
        draft = Warehouse(self.spark, self.root)
        draft._pending = {}
        return draft

    def commit(self) -> None:
        """Atomically publish a draft's pending changes."""
        Warehouse(self.spark, self.root)._record(self._pending)
        self._pending = {}

    def snapshot(self) -> Warehouse:
        """Return a view pinned to the current table versions, for consistent reads across tables."""
        snapshot = Warehouse(self.spark, self.root)
        snapshot._pinned = self._tables()
        return snapshot

    def has(self, name: str) -> bool:
        return name in self._tables()

    def runs(self, name: str) -> list[date]:
        """Return the run dates of a snapshot table, oldest first."""
        return sorted(
            map(date.fromisoformat, self._tables().get(name, {}).get("parts", ()))
        )

    def folders(
        self, name: str, run_dates: Collection[date] | None = None
    ) -> list[str]:
        """Return a table's current data directories, optionally limited to ``run_dates``."""
        parts = self._table(name)["parts"]
        partition_keys = parts if run_dates is None else map(str, run_dates)
        return [
            f"{self.root}/{parts[key]}" for key in sorted(partition_keys) if parts[key]
        ]

    def read(
        self, name: str, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read the current version of a table. Later writes do not affect the returned DataFrame.

        For month-partitioned tables, only the partitions from ``since`` to ``until`` are read.
        """
        entry = self._table(name)
        schema = StructType.fromJson(entry["schema"])
        paths_by_base_dir = defaultdict(list)
        for part in filter(None, entry["parts"].values()):
            paths_by_base_dir[part.rpartition("/version=")[0]].append(
                f"{self.root}/{part}"
            )
        if not paths_by_base_dir:
            return self.spark.range(0).select(
                *[
                    F.lit(None).cast(field.dataType).alias(field.name)
                    for field in schema
                ]
            )
        read_schema = (
            StructType(list(schema)).add("month", "date")
            if name in MONTHLY_PARTITION_COLUMNS
            else schema
        )
        scans = [
            self.spark.read.load(
                paths,
                schema=read_schema,
                basePath=f"{self.root}/{base_dir}",
                **_get_format_options(name),
            )
            for base_dir, paths in paths_by_base_dir.items()
        ]
        df = reduce(DataFrame.unionByName, scans)
        if since:
            df = df.where(F.col("month") >= since.replace(day=1))
        if until:
            df = df.where(F.col("month") <= until)
        return df.to(schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and read it back."""
        return self.replace_all({name: df})[name]

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Atomically create or replace multiple tables and read them back."""
        entries = map_concurrently(
            self.spark, lambda name: self._write(name, tables[name]), tables
        )
        self._record(dict(zip(tables, entries)))
        return {name: self.read(name) for name in tables}

    def replace_runs(
        self, tables: Mapping[str, DataFrame], run_dates: Collection[date]
    ) -> None:
        """Atomically overwrite the given run partitions in multiple snapshot tables, preserving all other runs."""
        entries = map_concurrently(
            self.spark, lambda name: self._write(name, tables[name], run_dates), tables
        )
        self._record(dict(zip(tables, entries)))

    def replace_run(self, name: str, df: DataFrame, run_date: date) -> DataFrame:
        """Overwrite one run partition of a snapshot table and read it back with the columns of ``df``."""
        self.replace_runs(
            {name: df.withColumn("run_date", F.lit(run_date))}, [run_date]
        )
        return self.read(name).where(F.col("run_date") == run_date).select(*df.columns)

    def empty_run(self, names: Iterable[str], run_date: date) -> None:
        """Mark a run partition as empty in the named snapshot tables, skipping tables that do not exist."""
        tables = self._tables()
        self._record(
            {
                name: tables[name] | {"parts": {str(run_date): None}}
                for name in names
                if name in tables
            }
        )

    def adopt(
        self,
        source: Warehouse,
        names: Iterable[str],
        run_dates: Collection[date] | None = None,
    ) -> None:
        """Shallow-clone tables, or selected runs, from a warehouse on the same file system. No files are copied."""
        cloned_entries = {}
        for name in names:
            entry = source._table(name)
            parts = (
                entry["parts"]
                if run_dates is None
                else {str(day): entry["parts"][str(day)] for day in run_dates}
            )
            rebased = {
                key: part and posixpath.relpath(f"{source.root}/{part}", self.root)
                for key, part in parts.items()
            }
            cloned_entries[name] = entry | {"parts": rebased}
        self._record(cloned_entries)

    def superseded(self, *dependents: Warehouse) -> list[str]:
        """List directories no longer referenced by this warehouse or ``dependents``, for a retention job.

        Includes entire versions as well as the replaced run or month partitions of versions still partly in use.
        """
        entries = [
            entry
            for warehouse in (self, *dependents)
            for entry in warehouse._tables().values()
        ]
        in_use = {
            part.rpartition("/version=")[2]
            for entry in entries
            for part in entry["parts"].values()
            if part
        }
        partitioned_versions, candidates = {
            part.partition("/")[0] for part in in_use if "/" in part
        }, []
        for path in files.find_paths(self.spark, self.root, "*/version=*"):
            has_live_partitions = (
                path.rpartition("/version=")[2] in partitioned_versions
            )
            candidates += (
                files.find_paths(self.spark, path, "*=*")
                if has_live_partitions
                else [path]
            )
        return [
            path for path in candidates if path.rpartition("/version=")[2] not in in_use
        ]

    def _write(
        self, name: str, df: DataFrame, run_dates: Collection[date] | None = None
    ) -> dict:
        version_dir = f"{name}/version=v{uuid.uuid4().hex}"
        entry = {"schema": df.schema.toNullable().jsonValue()}
        if run_dates is not None:
            return entry | {
                "parts": self._write_runs(
                    df, run_dates, version_dir, _get_format_options(name)
                )
            }
        if name in MONTHLY_PARTITION_COLUMNS:
            previous_entry = self._tables().get(name, {})
            schema_matches = previous_entry.get("schema") == entry["schema"]
            return entry | self._write_months(
                name, df, version_dir, previous_entry if schema_matches else {}
            )
        table_writer(df).save(f"{self.root}/{version_dir}", **_get_format_options(name))
        return entry | {"parts": {_UNPARTITIONED_KEY: version_dir}}

    def _write_runs(
        self,
        df: DataFrame,
        run_dates: Collection[date],
        version_dir: str,
        options: dict,
    ) -> dict:
        path = f"{self.root}/{version_dir}"
        parts = {str(day): f"{version_dir}/run_date={day}" for day in run_dates}
        if len(run_dates) == 1:
            # Writing directly to the partition directory avoids another sort and preserves row order.
            (day,) = run_dates
            run_df = df.where(F.col("run_date") == day)
            # Keep run_date in JSON, since records are also read individually, without their partition path.
            output_df = (
                run_df if options["format"] == "json" else run_df.drop("run_date")
            )
            table_writer(output_df).save(f"{path}/run_date={day}", **options)
            return parts
        table_writer(df).save(path, partitionBy="run_date", **options)
        written_dates = {
            folder.rpartition("=")[2]
            for folder in files.find_paths(self.spark, path, "run_date=*")
        }
        return {
            day: part if day in written_dates else None for day, part in parts.items()
        }

    def _write_months(
        self, name: str, df: DataFrame, version_dir: str, previous_entry: dict
    ) -> dict:
        """Write the month partitions that differ from ``previous_entry`` and reuse existing files for the rest."""
        path = f"{self.root}/{version_dir}"
        previous_digests = previous_entry.get("digests", {})
        day = F.coalesce(
            utc_day(MONTHLY_PARTITION_COLUMNS[name]),
            F.lit(_NULL_DATE_PARTITION).cast("date"),
        )
        with_month_df = df.withColumn("month", F.trunc(day, "month"))

        def write_partitions(output_df: DataFrame) -> None:
            # Without rebalancing, every task would write a small file for each month.
            sorted_df = output_df.hint("rebalance", "month").sortWithinPartitions(
                "month", MONTHLY_PARTITION_COLUMNS[name]
            )
            table_writer(sorted_df).partitionBy("month").parquet(path)

        if previous_digests:
            with scratch_scope(self.spark):
                materialized_df = materialize(with_month_df)
                digests = _compute_month_digests(materialized_df)
                if changed := [
                    month
                    for month in digests
                    if digests[month] != previous_digests.get(month)
                ]:
                    write_partitions(
                        materialized_df.where(
                            F.col("month").cast("string").isin(changed)
                        )
                    )
        else:
            write_partitions(with_month_df)
            changed = digests = _compute_month_digests(
                self.spark.read.schema(with_month_df.schema).parquet(path)
            )
        log.info(
            "Wrote %d of the %d months of %s; the others are unchanged",
            len(changed),
            len(digests),
            name,
        )
        reused = {
            month: previous_entry["parts"][month]
            for month in digests
            if month not in changed
        }
        return {
            "parts": reused
            | {month: f"{version_dir}/month={month}" for month in changed},
            "digests": digests,
        }

    def _newest_manifest(self) -> tuple[int, Manifest]:
        path = files.find_last_path(self.spark, self.root, "_manifests/*.json")
        if not path:
            return 0, {}
        sequence_number = int(posixpath.basename(path).removesuffix(".json"))
        return sequence_number, json.loads(files.read_text(self.spark, path))

    def _tables(self) -> Manifest:
        return _merge_manifests(
            self._newest_manifest()[1] if self._pinned is None else self._pinned,
            self._pending or {},
        )

    def _table(self, name: str) -> dict:
        if name not in (tables := self._tables()):
            raise CheckFailed(f"table {name} is missing from {self.root}")
        return tables[name]

    def _record(self, changes: Manifest) -> None:
        with _commit_lock:
            if self._pending is not None:
                self._pending = _merge_manifests(self._pending, changes)
            elif changes:
                sequence_number, tables = self._newest_manifest()
                path = f"{self.root}/_manifests/{sequence_number + 1:08d}.json"
                files.write_text_atomically(
                    self.spark, path, json.dumps(_merge_manifests(tables, changes))
                )
