"""Sampling of labelled rows for classifier training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame

from callsheet.functions.frames import materialize


def bottom_k_sample(df: DataFrame, row_hash: Column, k: int) -> DataFrame:
    """Return up to ``k`` rows with the lowest ``row_hash``, a 64-bit hash unique to each row, in hash order.

    A plain limit would send ``k`` rows from every partition to a single task. Since the hash is uniformly distributed,
    a filter can first reduce the input to slightly more than ``k`` rows without a shuffle.
    """
    df = materialize(df)
    fraction = (k + 8 * math.sqrt(k) + 32) / max(df.count(), 1)
    return (
        (df.where(row_hash < int((2 * fraction - 1) * 2**63)) if fraction < 1 else df)
        .orderBy(row_hash)
        .limit(k)
    )
