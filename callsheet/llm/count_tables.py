"""Count and look up n-grams, which are too numerous in a corpus to store as one Spark row each.

*Entries* are an integer matrix with one column per n-gram: its key in the first rows, followed by its values. A *block*
is a Spark row with an ID, ``block``, and packed ``entries``. A table is a DataFrame with one block per shard.

Entries are sharded by a hash of the full key, and each block sends each of its keys once. A word, context or duplicated
text therefore never becomes a hot key: however frequent a key is, it adds one entry per block to one shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize

BLOCK_SCHEMA = "block long, entries binary"
_MESSAGE_SCHEMA = f"{BLOCK_SCHEMA}, sender long"
_BLOCKS_PER_TASK = 6
_NO_SENDER = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Entries = Sequence[np.ndarray]


class TableLayout(NamedTuple):
    n_keys: int
    n_values: int
    n_shards: int


class CountTable(NamedTuple):
    shards: DataFrame
    layout: TableLayout


class LookupResults(NamedTuple):
    """Materialized responses with a table's values for the keys that each block requested, in request order."""

    parcels: DataFrame
    keys_of: Callable[[np.ndarray], Entries]
    layout: TableLayout
    n_blocks: int


def pack_entries(entries: Entries, starts: Sequence[int] = (0,)) -> pa.Array:
    """Compress non-negative entries into one binary value per segment. Segments begin at the offsets in ``starts``.

    Each row is split into byte planes, and unused high-order planes are dropped. Sorted rows are delta-encoded.
    """
    formats, planes, starts = bytearray([len(entries)]), [], list(starts)
    restart_points = starts if len(entries[0]) else []
    for row in entries:
        deltas = np.diff(row, prepend=0)
        deltas[restart_points] = row[restart_points]
        is_sorted = bool(deltas.min(initial=0) == 0)
        encoded = np.ascontiguousarray(deltas if is_sorted else row, "<i8")
        byte_width = (int(encoded.max(initial=0)).bit_length() + 7) // 8
        formats.append(2 * byte_width + is_sorted)
        planes += [
            encoded.view(np.uint8)[byte_index::8] for byte_index in range(byte_width)
        ]
    planes = np.array(planes, np.uint8).reshape(len(planes), len(entries[0]))
    segments = pairwise([*starts, len(entries[0])])
    compress = zstandard.ZstdCompressor(1).compress
    payloads = [
        (end - start).to_bytes(4) + formats + compress(planes[:, start:end].tobytes())
        for start, end in segments
    ]
    return pa.array(payloads, pa.binary())


def _entry_offsets(payloads: list[bytes]) -> list[int]:
    return list(
        accumulate((int.from_bytes(payload[:4]) for payload in payloads), initial=0)
    )


@cache
def _decode_row_formats(formats: bytes) -> tuple[list[int], list[int]]:
    planes = [
        8 * row + byte_index
        for row, row_format in enumerate(formats)
        for byte_index in range(row_format // 2)
    ]
    return planes, [row for row, row_format in enumerate(formats) if row_format % 2]


def unpack_entries(column: pa.Array | pa.ChunkedArray, n_rows: int = 0) -> np.ndarray:
    """Unpack a column of packed entries into one matrix. ``n_rows`` sets the shape if the column is empty."""
    payloads = column.to_pylist()
    decompress = zstandard.ZstdDecompressor().decompress
    n_rows = payloads[0][4] if payloads else n_rows
    offsets = _entry_offsets(payloads)
    planes = np.zeros((8 * n_rows, offsets[-1]), np.uint8)
    used_planes = set()
    delta_segments = []
    for payload, (start, end) in zip(payloads, pairwise(offsets)):
        plane_indices, sorted_rows = _decode_row_formats(payload[5 : 5 + n_rows])
        body = np.frombuffer(decompress(payload[5 + n_rows :]), np.uint8)
        planes[plane_indices, start:end] = body.reshape(len(plane_indices), end - start)
        used_planes.update(plane_indices)
        delta_segments += [(row, slice(start, end)) for row in sorted_rows]
    entries = np.zeros((n_rows, offsets[-1]), "<i8")
    for plane in used_planes:
        entries.view(np.uint8)[plane // 8, plane % 8 :: 8] = planes[plane]
    for segment in delta_segments:
        entries[segment].cumsum(out=entries[segment])
    return entries


def _radix_digits(keys: Entries, digit_bits: int) -> Iterator[np.ndarray]:
    """Treat each key as one wide integer and yield its digits of ``digit_bits`` bits, least significant first."""
    digit, used_bits = 0, 0
    for row in keys[::-1]:
        bit_width = int(row.max(initial=0)).bit_length()
        digit = (row << used_bits | digit) if used_bits else row
        used_bits = used_bits + bit_width
        if used_bits > digit_bits:
            yield digit & (1 << digit_bits) - 1
            used_bits -= digit_bits
            digit = row >> bit_width - used_bits
    yield digit


def _sort_and_group_keys(keys: Entries) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that stably sort the keys, and a mask of each key's first occurrence in that order.

    Sorting radix digits with their index packed into the low bits is several times faster than ``np.lexsort``.
    """
    indices, order = np.arange(len(keys[0]), dtype=np.int32), None
    index_bits = len(indices).bit_length()
    digits = list(_radix_digits(keys, 63 - index_bits))
    for digit in digits:
        sort_keys = digit.copy() if order is None else digit.take(order)
        sort_keys <<= index_bits
        sort_keys |= indices
        sort_keys.sort()
        permutation = sort_keys & (1 << index_bits) - 1
        order = permutation if order is None else order.take(permutation)
    is_first = indices == 0
    for sorted_digit in [
        sort_keys >> index_bits,
        *(digit.take(order) for digit in digits[:-1]),
    ]:
        is_first[1:] |= sorted_digit[1:] != sorted_digit[:-1]
    return order, is_first


def _assign_group_ids(order: np.ndarray, is_first: np.ndarray) -> np.ndarray:
    group_ids = np.empty_like(order)
    group_ids[order] = np.cumsum(is_first) - 1
    return group_ids


def _hash_to_shard(keys: Entries, n_shards: int) -> np.ndarray:
    hashes = np.zeros(len(keys[0]), np.uint64)
    for row in keys:
        hashes += row.view(np.uint64)
        hashes *= _HASH_MULTIPLIER
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def _sum_by_key(
    entries: Entries, order: np.ndarray, is_first: np.ndarray, n_keys: int
) -> Entries:
    """Sum values by key. Most keys are unique, so start from each first occurrence and add only the duplicates."""
    first_indices = order.compress(is_first)
    duplicate_positions = np.flatnonzero(~is_first)
    aggregated = [row.take(first_indices) for row in entries]
    for sums, row in zip(aggregated[n_keys:], entries[n_keys:]):
        np.add.at(
            sums,
            duplicate_positions - np.arange(1, len(duplicate_positions) + 1),
            row.take(order.take(duplicate_positions)),
        )
    return aggregated


def _partition_by_shard(sender: int, entries: Entries, layout: TableLayout) -> pa.Table:
    """Build one message per destination shard, with its distinct keys in sorted order and their summed values."""
    keys = entries[: layout.n_keys]
    aggregated = _sum_by_key(
        entries,
        *_sort_and_group_keys([_hash_to_shard(keys, layout.n_shards), *keys]),
        layout.n_keys,
    )
    shard_ids = _hash_to_shard(aggregated[: layout.n_keys], layout.n_shards)
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1))
    payloads = pack_entries(aggregated, starts.tolist())
    return pa.table(
        {
            "block": shard_ids[starts],
            "entries": payloads,
            "sender": np.full(len(starts), sender),
        }
    )


def _group_blocks(df: DataFrame, n_blocks: int, *keys: str) -> GroupedData:
    """Group by ``keys``, scaling partitions with the block count: a block is far more work than its size suggests."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    return df.repartition(n_partitions, *keys).groupBy(*keys)


def _build_responses(requests: pa.Table, values: Entries) -> pa.Table:
    """Build a response to the sender of each request, with the values for its keys."""
    payloads = pack_entries(
        values, _entry_offsets(requests["entries"].to_pylist())[:-1]
    )
    return pa.table(
        {"block": requests["sender"], "entries": payloads, "sender": requests["block"]}
    )


def map_blocks(
    blocks: DataFrame,
    func: Callable[..., pa.Table],
    schema: str,
    lookups: Sequence[LookupResults] = (),
) -> DataFrame:
    """Call ``func`` on each materialized block, passing its row, its entries and its values from each lookup."""
    lookup_specs = [(lookup.keys_of, lookup.layout) for lookup in lookups]

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in (pa.table(batch.slice(row, 1)) for row in range(len(batch))):
                yield from func(block, unpack_entries(block["entries"])).to_batches()

    def apply_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
        entries = unpack_entries(block["entries"])
        lookup_values = []
        for index, (keys_of, layout) in enumerate(lookup_specs):
            keys = keys_of(entries)[: layout.n_keys]
            group_ids = _assign_group_ids(
                *_sort_and_group_keys([_hash_to_shard(keys, layout.n_shards), *keys])
            )
            lookup_responses = responses.filter(
                pc.equal(responses["answer"], index)
            ).sort_by("sender")
            lookup_values.append(
                unpack_entries(lookup_responses["entries"], layout.n_values).take(
                    group_ids, axis=1
                )
            )
        return func(block, entries, *lookup_values)

    if not lookups:
        return blocks.mapInArrow(apply_to_batches, schema)
    responses = [
        lookup.parcels.withColumn("answer", F.lit(index))
        for index, lookup in enumerate(lookups)
    ]
    grouped = [
        _group_blocks(df, lookups[0].n_blocks, "block")
        for df in (blocks, reduce(DataFrame.union, responses))
    ]
    return grouped[0].cogroup(grouped[1]).applyInArrow(apply_with_lookups, schema)


def _send_to_shards(
    blocks: DataFrame,
    entries_of: Callable[..., Entries],
    layout: TableLayout,
    lookups: Sequence[LookupResults] = (),
) -> DataFrame:
    def partition_block(block: pa.Table, *arrays: np.ndarray) -> pa.Table:
        return _partition_by_shard(
            block["block"][0].as_py(), entries_of(*arrays), layout
        )

    return map_blocks(blocks, partition_block, _MESSAGE_SCHEMA, lookups)


def look_up(
    blocks: DataFrame, keys_of: Callable[[np.ndarray], Entries], table: CountTable
) -> LookupResults:
    """Look up the keys that ``keys_of`` derives from each materialized block's entries. Missing keys return zeros."""
    layout = table.layout
    n_keys = table.layout.n_keys
    n_blocks = blocks.count()

    def look_up_in_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
        shard_entries = unpack_entries(shard["entries"], n_keys + layout.n_values)
        group_ids = _assign_group_ids(
            *_sort_and_group_keys(
                np.hstack(
                    [
                        shard_entries[:n_keys],
                        unpack_entries(requests["entries"], n_keys),
                    ]
                )
            )
        )
        values = np.zeros((layout.n_values, len(group_ids)), np.int64)
        values[:, group_ids[: shard_entries.shape[1]]] = shard_entries[n_keys:]
        return _build_responses(
            requests, values.take(group_ids[shard_entries.shape[1] :], axis=1)
        )

    # Replicate a table that is small relative to the requests, so each shard replica gets about one block of keys.
    n_replicas = max(1, n_blocks // layout.n_shards)
    replicas = table.shards.withColumn(
        "copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_replicas - 1)))
    )
    requests = _send_to_shards(blocks, keys_of, layout).withColumn(
        "copy", F.pmod(F.xxhash64("sender"), F.lit(n_replicas))
    )
    grouped = [
        _group_blocks(df, n_replicas * layout.n_shards, "block", "copy")
        for df in (replicas, requests)
    ]
    return LookupResults(
        materialize(
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(look_up_in_shard, _MESSAGE_SCHEMA)
        ),
        keys_of,
        layout,
        n_blocks,
    )


def aggregate_counts(
    blocks: DataFrame,
    entries_of: Callable[..., Entries],
    layout: TableLayout,
    *lookups: LookupResults,
) -> DataFrame:
    """Apply ``entries_of`` to each block's entries and lookup values, and sum the results by key into table shards."""

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        entries = unpack_entries(messages["entries"])
        aggregated = _sum_by_key(
            entries, *_sort_and_group_keys(entries[: layout.n_keys]), layout.n_keys
        )
        return pa.table(
            {"block": messages["block"][:1], "entries": pack_entries(aggregated)}
        )

    return _group_blocks(
        _send_to_shards(blocks, entries_of, layout, lookups), layout.n_shards, "block"
    ).applyInArrow(aggregate_shard, BLOCK_SCHEMA)


def count_and_look_up(
    blocks: DataFrame,
    entries_of: Callable[[np.ndarray], Entries],
    n_keys: int,
    materialize_fn: Callable[[DataFrame], DataFrame],
    recode_fn: Callable[[np.ndarray, int, int], np.ndarray] | None = None,
) -> tuple[CountTable, LookupResults]:
    """Sum one value by key into a table with one shard per block, and look up each block's sums in the same pass.

    Keys that sum to 0 are not stored. ``recode_fn`` can transform a shard's sums, given its ID and the shard count.
    """
    layout = TableLayout(n_keys, n_values=1, n_shards=max(1, blocks.count()))

    def aggregate_and_respond(messages: pa.Table) -> pa.Table:
        entries = unpack_entries(messages["entries"])
        shard_id = messages["block"][0].as_py()
        groups = _sort_and_group_keys(entries[:n_keys])
        *keys, sums = _sum_by_key(entries, *groups, n_keys)
        sums = recode_fn(sums, shard_id, layout.n_shards) if recode_fn else sums
        shard_row = {
            "block": [shard_id],
            "entries": pack_entries([row[sums > 0] for row in (*keys, sums)]),
            "sender": [_NO_SENDER],
        }
        return pa.concat_tables(
            [
                pa.table(shard_row),
                _build_responses(messages, [sums.take(_assign_group_ids(*groups))]),
            ]
        )

    result_df = materialize_fn(
        _group_blocks(
            _send_to_shards(blocks, entries_of, layout), layout.n_shards, "block"
        ).applyInArrow(aggregate_and_respond, _MESSAGE_SCHEMA)
    )
    is_shard = F.col("sender") == _NO_SENDER
    lookup_results = LookupResults(
        result_df.where(~is_shard), entries_of, layout, layout.n_shards
    )
    return CountTable(result_df.where(is_shard).drop("sender"), layout), lookup_results
