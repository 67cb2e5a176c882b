"""Compute the exact edit (Levenshtein) distance between two texts, up to a small bound.

The search extends each diagonal of the edit matrix as far as the texts match (Ukkonen, 1985; Landau and Vishkin, 1988),
so time is proportional to the text length and memory to the number of edits.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def _find_first_mismatch(left: str, right: str, pos: int, offset: int) -> int:
    """Return the first index ``i >= pos`` where ``left[i] != right[i + offset]``, or where either string ends."""
    end, step = min(len(left), len(right) - offset), 1
    while step:
        if (
            pos + step <= end
            and left[pos : pos + step] == right[pos + offset : pos + offset + step]
        ):
            pos, step = pos + step, 2 * step
        else:
            step //= 2
    return pos


def bounded_edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the edit distance between two texts in code points, or None if it exceeds ``max_edits``."""
    target_diagonal = len(right) - len(left)
    frontier = {0: -1}
    if abs(target_diagonal) > max_edits:
        return None
    for distance in range(max_edits + 1):
        previous, frontier = frontier, {}
        for diagonal in range(
            max(-distance, -len(left)), min(distance, len(right)) + 1
        ):
            pos = max(
                previous.get(diagonal, -1) + 1,
                previous.get(diagonal + 1, -1) + 1,
                previous.get(diagonal - 1, 0),
            )
            frontier[diagonal] = _find_first_mismatch(
                left, right, min(pos, len(left), len(right) - diagonal), diagonal
            )
        if frontier.get(target_diagonal) == len(left):
            return distance
    return None


def bounded_edit_distance_column(left: Column, right: Column, max_edits: int) -> Column:
    """Apply ``bounded_edit_distance`` to two text columns. Return null if either input is null."""

    @F.arrow_udf("int")
    def edit_distance_udf(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        pairs = (
            (left_text.as_py(), right_text.as_py())
            for left_text, right_text in zip(left_texts, right_texts)
        )
        return pa.array(
            [
                None if None in pair else bounded_edit_distance(*pair, max_edits)
                for pair in pairs
            ],
            pa.int32(),
        )

    return edit_distance_udf(left, right)
