"""Isolate the few rows with duplicate keys so that the remaining rows need no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

# Maximum number of 64-bit words in the bitmap, regardless of table size.
BITMAP_WORDS = 2**19


def _word_index(key_hash: Column) -> Column:
    return F.pmod(F.shiftright(key_hash, 6), F.lit(BITMAP_WORDS))


def _bit_mask(key_hash: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(key_hash, F.lit(64)).cast("int")
    )


class DuplicateKeyBitmap:
    """A bitmap that marks every value that occurs more than once in the column ``key``, including null.

    Building it shuffles only hashes. Collisions cause a few false positives, and more as the bitmap fills up, so marked
    rows must still be compared by key. An unmarked row is guaranteed to have a unique key.
    """

    def __init__(self, df: DataFrame, key: str) -> None:
        self.key = key
        key_hash = F.col("key_hash")
        duplicates = (
            df.groupBy(F.xxhash64(key).alias("key_hash"))
            .count()
            .where(F.col("count") > 1)
        )
        words = duplicates.groupBy(_word_index(key_hash).alias("_word")).agg(
            F.bit_or(_bit_mask(key_hash)).alias("_bits")
        )
        self._words = materialize(words)

    def marked(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be duplicated."""
        return self._join(df, "left_semi")

    def unmarked(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is guaranteed to be unique."""
        return self._join(df, "left_anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        key_hash = F.xxhash64(self.key)
        is_marked = (_word_index(key_hash) == F.col("_word")) & (
            _bit_mask(key_hash).bitwiseAND(F.col("_bits")) != 0
        )
        return df.join(F.broadcast(self._words), is_marked, how)
