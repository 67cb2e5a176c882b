"""A Parquet table with upsert support, for syncs and streams that must avoid full table rewrites."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from callsheet import files
from callsheet.functions.frames import create_literal_df
from callsheet.functions.repeats import DuplicateKeyBitmap
from callsheet.functions.skew import lookup

TOMBSTONE_COLUMN = "_deleted"
COMPACTION_INTERVAL = 8
ROWS_PER_PAGE = 1_000
# Maximum number of key ranges a lookup pushes down to the scan. Each range covers keys with a common prefix.
MAX_KEY_RANGES = 128
_KEY_SUFFIX_LENGTHS = (0, 1, 2, 3, 4, 6, 8)
_VERSION_FOLDER_PATTERN = re.compile(r"/(\d+)-from-(\d+)(?:-try-(\d+))?(?:/_SUCCESS)?$")


class VersionRange(NamedTuple):
    """Identifies a data directory by its inclusive version range and zero-based write attempt."""

    first: int
    last: int
    attempt: int = 0

    @property
    def name(self) -> str:
        return f"{self.last:08d}-from-{self.first:08d}" + (
            f"-try-{self.attempt}" if self.attempt else ""
        )


def _prefixes(wanted: DataFrame, key: str, levels: Sequence[int]) -> DataFrame:
    """Return each key's ``prefix`` for every ``dropped`` suffix length in ``levels``."""
    key_string = F.col(key).cast("string")
    exploded_df = wanted.select(key, F.explode(F.lit(list(levels))).alias("dropped"))
    return exploded_df.select(
        "dropped",
        F.left(key_string, F.length(key_string) - F.col("dropped")).alias("prefix"),
    )


def build_key_range_filter(wanted: DataFrame, key: str) -> Column:
    """Build a pushdown predicate that matches every key in ``wanted`` with few false positives.

    Time-ordered IDs cluster into a few ranges, and a late-arriving ID adds only one more. If the keys are too widely
    scattered, the predicate is always true.
    """
    key_col = F.col(key)
    data_type = wanted.schema[key].dataType
    levels = _KEY_SUFFIX_LENGTHS if data_type == StringType() else (0,)
    # The finest levels have about one range per key. An approximate count rules them out without shuffling the keys.
    approx_count = F.approx_count_distinct("prefix", rsd=0.1)
    range_counts = dict(
        _prefixes(wanted, key, levels).groupBy("dropped").agg(approx_count).collect()
    )
    levels = [
        suffix_length
        for suffix_length in levels
        if range_counts.get(suffix_length, 0) <= 2 * MAX_KEY_RANGES
    ]
    if not levels:
        return F.lit(True)
    prefixes_df = _prefixes(wanted, key, levels).distinct()
    # Sort the widest ranges first, so the limit only truncates levels that have too many ranges anyway.
    prefix_rows = prefixes_df.orderBy(F.desc("dropped")).take(
        len(levels) * MAX_KEY_RANGES + 1
    )
    selected_ranges = None
    for suffix_length in reversed(levels):
        prefixes = [row.prefix for row in prefix_rows if row.dropped == suffix_length]
        if len(prefixes) > MAX_KEY_RANGES:
            break
        selected_ranges = suffix_length, prefixes
    if selected_ranges is None:
        return F.lit(True)
    suffix_length, prefixes = selected_ranges
    predicates = [key_col.isNull() if None in prefixes else F.lit(False)]
    prefixes = [prefix for prefix in prefixes if prefix is not None]
    if suffix_length:
        predicates += [
            key_col.between(prefix, prefix + chr(sys.maxunicode) * suffix_length)
            for prefix in prefixes
        ]
    else:
        predicates.append(
            key_col.isin([F.lit(prefix).cast(data_type) for prefix in prefixes])
        )
    while len(predicates) > 1:
        predicates = [*predicates[2:], predicates[0] | predicates[1]]
    return predicates[0]


class KeyedTable:
    """A merge-on-read table: each write adds a versioned directory of changes, and reads keep the latest row per key.

    A directory is committed once Spark writes its ``_SUCCESS`` marker. Rewriting a version creates a new directory,
    which supersedes the old one only on commit. A writer that derives version N solely from ``read(before=N)`` can
    therefore be interrupted and retried at any point, and a failed retry does not affect readers.

    Files are sorted by key, so lookups on the first key column can skip pages using the Parquet page index.
    Tiered compaction merges every ``compact_every`` directories of the same tier, limiting write amplification.
    Superseded directories are deleted if this instance wrote them; ``superseded`` lists those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = COMPACTION_INTERVAL,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._file_schema = f"{schema}, {TOMBSTONE_COLUMN} boolean, _version bigint"
        self._compact_every = compact_every
        self._written: set[VersionRange] = set()

    def next_version(self) -> int:
        return max((span.last for span in self._spans()), default=-1) + 1

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        crowded: bool = False,
        within: Column | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding ``before``, the version being written.

        ``matching`` contains the first key column and optionally others. Only matching rows are merged and returned.
        Set ``crowded`` to use a skew-aware join when one lookup value may match a large share of the table.
        ``within`` is an additional predicate on key columns.
        """
        spans = self._in_force(before)
        df = self._scan(spans)
        if within is not None:
            df = df.where(within)
        if matching is not None and spans:
            # Wrap the join key in a struct for null-safe equality.
            join_key = F.struct(*matching.columns).alias("_wanted")
            join_args = (matching.distinct().select(join_key), ["_wanted"], "left_semi")
            df = df.where(build_key_range_filter(matching, self.keys[0])).select(
                "*", join_key
            )
            df = lookup(df, *join_args) if crowded else df.join(*join_args)
        return self._newest(df).where(~F.col(TOMBSTONE_COLUMN)).select(*self.columns)

    def read_contested(
        self, before: int, incoming_df: DataFrame
    ) -> tuple[DataFrame, DuplicateKeyBitmap]:
        """Return current rows that match ``incoming_df`` on the first key column, plus a few false positives.

        Also return a bitmap flagging every incoming key that already exists or is duplicated within the batch. For
        existing rows that are not flagged, only a hash is shuffled.
        """
        key, spans = self.keys[0], self._in_force(before)
        existing_df = self._scan(spans)
        if spans:
            existing_df = existing_df.where(build_key_range_filter(incoming_df, key))
        duplicate_bitmap = DuplicateKeyBitmap(
            incoming_df.select(key).union(existing_df.select(key)), key
        )
        return (
            self._newest(duplicate_bitmap.marked(existing_df))
            .where(~F.col(TOMBSTONE_COLUMN))
            .select(*self.columns),
            duplicate_bitmap,
        )

    def upsert(self, version: int, changes_df: DataFrame) -> DataFrame:
        """Upsert the changed rows and return them as written.

        A row with the optional ``_deleted`` column set to true deletes its key, unless the same version also upserts it.
        """
        written_span = self._write(version, version, self._stamp(changes_df, version))
        self._tidy(version)
        tier_size = 1
        while version and version % (tier_size * self._compact_every) == 0:
            tier_size *= self._compact_every
        first_version = version - tier_size
        if (
            len(
                spans_to_compact := [
                    span
                    for span in self._in_force(version)
                    if span.last >= first_version
                ]
            )
            > 1
        ):
            compacted_df = self._newest(
                self._scan(spans_to_compact).repartitionByRange(*self.keys)
            )
            self._write(
                first_version,
                version - 1,
                (
                    compacted_df
                    if first_version
                    else compacted_df.where(~F.col(TOMBSTONE_COLUMN))
                ),
            )
        return self._scan([written_span]).drop("_version")

    def replace(self, version: int, df: DataFrame) -> None:
        """Write a full snapshot of the table as the given version."""
        self._write(0, version, self._stamp(df, version))
        self._tidy(version)

    def superseded(self) -> list[str]:
        """List directories a retention job can delete because neither reads nor a retry of the last write need them.

        An uncommitted directory is listed only once it is so many versions behind that no writer can still be using it.
        """
        latest_version = self.next_version() - 1
        orphaned_spans = {
            span for span in self._spans("*") if span.last < latest_version - 1
        }.difference(self._spans())
        return [
            self._folder(span)
            for span in sorted(self._unneeded(latest_version) | orphaned_spans)
        ]

    def _newest(self, df: DataFrame) -> DataFrame:
        value_columns = [column for column in self.columns if column not in self.keys]
        latest_record = F.max(
            F.struct(
                "_version",
                (~F.col(TOMBSTONE_COLUMN)).alias("_live"),
                TOMBSTONE_COLUMN,
                *value_columns,
            )
        ).alias("newest")
        return (
            df.groupBy(*self.keys)
            .agg(latest_record)
            .select(*self.keys, "newest.*")
            .drop("_live")
        )

    def _spans(self, pattern: str = "*/_SUCCESS") -> list[VersionRange]:
        """List the version ranges of directories matching ``pattern``, by default the committed ones."""
        matches = map(
            _VERSION_FOLDER_PATTERN.search,
            files.find_paths(self.spark, self.path, pattern),
        )
        return [
            VersionRange(int(match[2]), int(match[1]), int(match[3] or 0))
            for match in matches
            if match
        ]

    def _in_force(self, before: int | None) -> list[VersionRange]:
        """Return the minimal set of committed ranges covering all versions earlier than ``before``."""
        active_spans = []
        for span in sorted(
            self._spans(), key=lambda span: (-span.last, span.first, -span.attempt)
        ):
            if before is None or span.last < before:
                active_spans.append(span)
                before = span.first
        return active_spans

    def _unneeded(self, version: int) -> set[VersionRange]:
        return set(self._spans()).difference(
            self._in_force(version), self._in_force(None)
        )

    def _tidy(self, version: int) -> None:
        for span in self._unneeded(version) & self._written:
            files.delete_scratch(self.spark, self._folder(span))
            self._written.remove(span)

    def _folder(self, span: VersionRange) -> str:
        return f"{self.path}/{span.name}"

    def _scan(self, spans: Sequence[VersionRange]) -> DataFrame:
        if not spans:
            return create_literal_df(self.spark, [], self._file_schema).limit(0)
        return self.spark.read.schema(self._file_schema).parquet(
            *map(self._folder, spans)
        )

    def _stamp(self, df: DataFrame, version: int) -> DataFrame:
        is_deleted = (
            F.col(TOMBSTONE_COLUMN) if TOMBSTONE_COLUMN in df.columns else F.lit(False)
        )
        return df.select(
            *self.columns,
            is_deleted.alias(TOMBSTONE_COLUMN),
            F.lit(version).cast("bigint").alias("_version"),
        )

    def _write(
        self, first_version: int, last_version: int, df: DataFrame
    ) -> VersionRange:
        previous_attempts = self._spans(
            f"{VersionRange(first_version, last_version).name}*"
        )
        span = VersionRange(
            first_version,
            last_version,
            max((previous.attempt + 1 for previous in previous_attempts), default=0),
        )
        writer = df.sortWithinPartitions(*self.keys).write.option(
            "parquet.page.row.count.limit", ROWS_PER_PAGE
        )
        # Sorted keys share long prefixes, which zstd compresses much better than the default codec.
        writer.parquet(self._folder(span), compression="zstd")
        self._written.add(span)
        return span
