"""File stream readers and the base class for all streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from callsheet.functions.frames import materialize, scratch_scope
from callsheet.sources.csv_files import STRICT_READ_OPTIONS
from callsheet.sources.keyed_table import KeyedTable
from callsheet.sources.tables import SCHEMAS


def _create_stream_reader(
    spark: SparkSession, table_name: str, files_per_batch: int | None
) -> DataStreamReader:
    options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return spark.readStream.schema(SCHEMAS[table_name]).options(**options)


def read_feed(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the schema of the given input table."""
    return _create_stream_reader(spark, table_name, files_per_batch).parquet(folder)


def read_outcome_feed(
    spark: SparkSession, log_folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream call outcomes as they are appended to the CSV log."""
    return (
        _create_stream_reader(spark, "call_outcomes", files_per_batch)
        .options(**STRICT_READ_OPTIONS)
        .csv(log_folder)
    )


def increment_counts(table: KeyedTable, version: int, increments: DataFrame) -> None:
    """Add ``increments`` to the stored counts, upserting only the affected keys."""
    increments = materialize(increments)
    existing_df = table.read(before=version, matching=increments.select(*table.keys))
    sum_exprs = [
        F.sum(column).alias(column)
        for column in table.columns
        if column not in table.keys
    ]
    table.upsert(
        version,
        increments.unionByName(existing_df).groupBy(*table.keys).agg(*sum_exprs),
    )


class FeedJob:
    """Base class for jobs that incrementally update one table from a stream. All state is stored in ``folder``.

    Batch N derives version N of each table from earlier versions. If Spark replays a batch after a restart, the
    same version is rewritten, so no rows are lost or double-counted.
    """

    schema: ClassVar[str]
    keys: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.table = KeyedTable(spark, f"{folder}/table", self.schema, self.keys)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, before ``foreachBatch``."""
        return stream_df

    def merge(self, batch_df: DataFrame, version: int) -> None:
        """Upsert one micro-batch of the transformed stream into the target table."""
        self.table.upsert(version, batch_df)

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval``, e.g. '5 minutes'. If unset, process available files and stop."""
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._merge_and_tidy)
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all data that arrived since the last checkpoint and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.table.read()

    def _merge_and_tidy(self, batch_df: DataFrame, version: int) -> None:
        with scratch_scope(self.spark):
            self.merge(batch_df, version)
