"""Test helper for counting the rows Spark reads from a DataFrame."""

from pyspark import Accumulator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that increments each time a job reads one."""
    read_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(_):
        read_counter.add(1)
        return True

    return (
        df.where(F.udf(count_row, "boolean").asNondeterministic()(df.columns[0])),
        read_counter,
    )
