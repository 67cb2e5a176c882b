"""Text fingerprints that map a small edit distance to a small Hamming distance (CGK embedding).

Based on Chakraborty, Goldenberg and Koucky (2016) and Zhang and Zhang, "EmbedJoin" (2017). A random walk scans the
text: at each tick it emits the current character, and a random bit that depends on the tick and that character decides
whether to advance. All texts share the same random bits. After an edit two walks diverge, but the drift is random and
they soon realign, so edit distance becomes Hamming distance. A fingerprint is a sample of bits from several walks.

Texts that share an LSH band of sampled bits are candidates, which are verified by exact edit distance. In short texts
the edits are so close together that walks align only over short segments, so these texts get more walks, with each
band taken from a single segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsheet.functions.frames import materialize
from callsheet.llm.batches import iter_text_slices
from callsheet.llm.edit_distance import (
    bounded_edit_distance_column,
    bounded_edit_distance,
)
from callsheet.llm.linking import connected_components, build_comparison_tiles

WALKS = 4
BITS_PER_WALK = 128
HEX_DIGITS = WALKS * BITS_PER_WALK // 4
# Walks are vectorized across texts, so larger batches lower the per-text cost of each step.
_WALK_BYTES = 12 * 2**20
# With fewer texts than this remaining, a plain loop over each text is faster than a vectorized step.
_MIN_VECTORIZED_TEXTS = 8
_MAX_TICKS = 2**36
BAND_BITS = 32
# A text is considered short if it has fewer than this many characters per allowed edit.
SHORT_CHARACTERS_PER_EDIT = 128
SHORT_WALKS = 16
# In characters. Shorter segments would collide too often for unrelated texts. Each character takes about two ticks.
_MIN_SEGMENT_LENGTH = 10
_PARITY_LONGS = 4


def _deterministic_random(seed: str, count: int, dtype: str) -> np.ndarray:
    """Generate random numbers that are stable across machines and releases, so fingerprints can be persisted."""
    return np.frombuffer(
        hashlib.shake_128(seed.encode()).digest(count * np.dtype(dtype).itemsize), dtype
    )


@cache
def _random_bit_tape() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a circular tape of random bits, each walk's start position, and each character's offset from the clock."""
    tape = _deterministic_random("coins", 2**16, "u1") & 1
    return (
        tape,
        _deterministic_random("starts", WALKS, "<u2"),
        _deterministic_random("characters", 0x110000, "<u2"),
    )


@cache
def _dwell_times() -> np.ndarray:
    """Return, for each tape position, the number of ticks until a set bit advances the walk."""
    tape = _random_bit_tape()[0]
    set_bits = np.flatnonzero(np.tile(tape, 2))
    positions = np.arange(len(tape))
    return (set_bits[set_bits.searchsorted(positions)] - positions + 1).astype(np.uint8)


@cache
def _sampled_ticks() -> tuple[np.ndarray, np.ndarray]:
    """Return the walk lengths at which the sample changes and, for each length, the tick each bit is sampled from.

    A bit is resampled at tick t with probability 1 / (t + 1), as in reservoir sampling. The sample is therefore uniform
    over a walk of any length, and walks of similar length sample mostly the same ticks.
    """
    ticks_per_bit = []
    for draws in (
        _deterministic_random("ticks", BITS_PER_WALK * 100, "<u4")
        .reshape(BITS_PER_WALK, -1)
        .tolist()
    ):
        ticks = [0]
        while ticks[-1] < _MAX_TICKS:
            ticks.append(min(((ticks[-1] + 1) << 32) // (draws.pop() + 1), _MAX_TICKS))
        ticks_per_bit.append(np.array(ticks))
    boundaries = np.unique(np.concatenate(ticks_per_bit))
    return boundaries, np.column_stack(
        [ticks[ticks.searchsorted(boundaries, "right") - 1] for ticks in ticks_per_bit]
    )


def _walk_single_text(
    offsets: np.ndarray, clock: int, dwell_table: bytes
) -> Iterator[int]:
    for offset in memoryview(offsets):
        clock += (ticks := dwell_table[clock + offset & 0xFFFF])
        yield ticks


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Return each text's fingerprint as a hex string. An empty text has an all-zero fingerprint."""
    (_, starts, char_offsets), (boundaries, tick_table), dwell_table = (
        _random_bit_tape(),
        _sampled_ticks(),
        _dwell_times(),
    )
    hash_multipliers = (
        _deterministic_random("bits", WALKS * BITS_PER_WALK, "<u4").reshape(WALKS, -1)
        | 1
    )

    # Store characters by position, longest text first, so the texts still active at any position form a prefix.
    order = sorted(range(len(texts)), key=lambda row: -len(texts[row]))
    active_counts = (
        len(texts) - np.cumsum(np.bincount([len(text) for text in texts]))[:-1]
    )
    position_starts = np.cumsum(active_counts) - active_counts
    offsets = np.empty((active_counts.sum(), 1), np.uint16)
    for rank, row in enumerate(order):
        code_points = np.frombuffer(texts[row].encode("utf-32-le"), np.uint32)
        offsets[position_starts[: len(code_points)] + rank, 0] = char_offsets[
            code_points
        ]

    # Compute each walk's dwell time on each character, in ticks. The 16-bit clocks wrap around with the tape.
    dwells = np.empty((len(offsets), WALKS), np.uint8)
    clocks = np.tile(starts, (len(texts), 1))
    cursor = 0
    n_vectorized = int((active_counts >= _MIN_VECTORIZED_TEXTS).sum())
    for n_texts in active_counts[:n_vectorized].tolist():
        clocks = clocks[:n_texts]
        clocks += dwell_table.take(
            clocks + offsets[cursor : cursor + n_texts],
            out=dwells[cursor : cursor + n_texts],
            mode="wrap",
        )
        cursor += n_texts
    for rank, row in enumerate(order[: active_counts[n_vectorized:].max(initial=0)]):
        tail = position_starts[n_vectorized : len(texts[row])] + rank
        for walk, clock in enumerate(clocks[rank].tolist()):
            dwells[tail, walk] = np.fromiter(
                _walk_single_text(offsets[tail, 0], clock, dwell_table.tobytes()),
                np.uint8,
                len(tail),
            )

    bits = np.zeros((len(texts), WALKS, BITS_PER_WALK), np.uint8)
    for rank, row in enumerate(order):
        if texts[row]:
            char_indices = position_starts[: len(texts[row])] + rank
            exit_ticks = dwells.take(char_indices, axis=0).T.cumsum(
                axis=1, dtype=np.int64
            )
            sampled_ticks = tick_table[boundaries.searchsorted(exit_ticks[:, -1]) - 1]
            sampled_positions = [
                walk.searchsorted(ticks, "right")
                for walk, ticks in zip(exit_ticks, sampled_ticks)
            ]
            bits[row] = (
                offsets[char_indices[sampled_positions], 0] * hash_multipliers >> 31
            )
    return [row.tobytes().hex() for row in np.packbits(bits, axis=2)]


def _fingerprint_rows(rows: pa.ListArray, texts_per_row: int) -> pa.ListArray:
    """Fingerprint rows of ``texts_per_row`` texts each. Duplicate texts within the batch are processed only once."""
    encoded = rows.flatten().dictionary_encode()
    chunks = iter_text_slices(encoded.dictionary, _WALK_BYTES)
    fingerprints = pa.array(
        [
            fingerprint
            for chunk in chunks
            for fingerprint in fingerprint_texts(chunk.to_pylist())
        ]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * texts_per_row, fingerprints.take(encoded.indices)
    )


def add_fingerprints(
    docs: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a ``fingerprint`` column for ``text``, or one for each input-to-output name pair in ``columns``.

    Null text is treated as empty. A fingerprint depends only on the text, so it is deterministic across runs. All rows
    are preserved and there is no shuffle. Texts are never truncated; time and memory are linear in text length. Empty
    input returns no rows. Existing columns with the output names are overwritten.
    """
    columns = columns or {"text": "fingerprint"}

    @F.arrow_udf("array<string>")
    def compute_fingerprints(rows: pa.Array) -> pa.Array:
        return _fingerprint_rows(rows, len(columns))

    results = compute_fingerprints(
        F.array(*[F.coalesce(name, F.lit("")) for name in columns])
    )
    return docs.withColumns(
        {name: results[i] for i, name in enumerate(columns.values())}
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the aligned fraction (0 to 1) of two fingerprints' walks, given that half the bits match by chance."""
    hamming_distance = F.lit(0)
    for start in range(1, HEX_DIGITS, 8):
        left_bits, right_bits = (
            F.conv(F.substring(col, start, 8), 16, 10).cast("long")
            for col in (left, right)
        )
        hamming_distance += F.bit_count(left_bits.bitwiseXOR(right_bits))
    return F.greatest(1 - 2 * hamming_distance / (4 * HEX_DIGITS), F.lit(0.0))


def short_text_bands(
    text: str, max_edits: int, n_walks: int = SHORT_WALKS
) -> np.ndarray:
    """Return the LSH bands of a short text, each from one segment of one walk. Long or empty texts have no bands.

    The segment length is roughly the mean gap between edits. It scales in powers of two, and a text that edits could
    push into the next power gets the bands for both lengths.
    """
    if not 0 < len(text) < (SHORT_CHARACTERS_PER_EDIT + 1) * max_edits:
        return np.zeros(0, np.int64)
    offsets = _random_bit_tape()[2][np.frombuffer(text.encode("utf-32-le"), np.uint32)]
    dwell_table = _dwell_times().tobytes()
    powers = range(len(text).bit_length(), (len(text) + max_edits).bit_length() + 1)
    widths = {max(2**power // max_edits, 2 * _MIN_SEGMENT_LENGTH) for power in powers}
    bands = []
    hash_multipliers = _deterministic_random("stretch bits", BAND_BITS, "<u4") | 1
    for walk, start in enumerate(
        _deterministic_random("stretch starts", n_walks, "<u2").tolist()
    ):
        positions = np.repeat(
            np.arange(len(offsets)),
            np.fromiter(
                _walk_single_text(offsets, start, dwell_table), np.int64, len(offsets)
            ),
        )
        for width in widths:
            seg_starts = np.arange(0, len(positions) - width + 1, width)
            seg_starts = seg_starts[
                positions[seg_starts + width - 1] - positions[seg_starts] + 1
                >= _MIN_SEGMENT_LENGTH
            ]
            sampled = offsets[
                positions[
                    seg_starts[:, None] + np.arange(BAND_BITS) * width // BAND_BITS
                ]
            ]
            bits = (sampled * hash_multipliers >> 31).astype(np.int64) @ (
                1 << np.arange(BAND_BITS)
            )
            bands.append((seg_starts * n_walks + walk) << BAND_BITS | bits)
    return np.unique(np.concatenate(bands))


def bigram_parities(text: str) -> np.ndarray:
    """Return a bitset of the character bigram hashes that have an odd count. One edit flips at most 4 bits."""
    char_hashes = _random_bit_tape()[2][
        np.frombuffer(text.encode("utf-32-le"), np.uint32)
    ]
    counts = np.bincount(
        (char_hashes[:-1] ^ char_hashes[1:] >> 8) % (64 * _PARITY_LONGS),
        minlength=64 * _PARITY_LONGS,
    )
    return np.packbits(counts & 1).view("<i8")


def _lsh_bands(fingerprint: Column) -> Column:
    starts = range(1, HEX_DIGITS, BAND_BITS // 4)
    return F.array(
        *[
            F.xxhash64(F.lit(start), F.substring(fingerprint, start, BAND_BITS // 4))
            for start in starts
        ]
    )


def _verify_edit_distance(
    left: str, right: str, fingerprints: list[str], max_edits: int
) -> int | None:
    bands = np.frombuffer(
        "".join(fingerprints[:2]).encode(), f"S{BAND_BITS // 4}"
    ).reshape(2, -1)
    is_candidate = (
        len(left) < SHORT_CHARACTERS_PER_EDIT * max_edits
        or (bands[0] == bands[1]).any()
    )
    return bounded_edit_distance(left, right, max_edits) if is_candidate else None


def compare_versions(
    docs: DataFrame, columns: Mapping[str, str], max_edits: int = 8
) -> DataFrame:
    """Add fingerprints as in ``add_fingerprints``, plus ``edits``: the edit distance between each row's first two text
    ``columns`` if they are near-duplicates within ``max_edits``, otherwise null.

    Long texts are verified only if their fingerprints share a band. Short texts are compared directly, which is cheaper
    than extra walks for a known pair. One UDF fingerprints, bands and verifies, so texts are sent to Python only once.
    """

    @F.arrow_udf("fingerprints array<string>, edits int")
    def compare(rows: pa.Array) -> pa.Array:
        fingerprints = _fingerprint_rows(rows, len(columns))
        pairs = ((texts[0].as_py(), texts[1].as_py()) for texts in rows)
        edits = [
            _verify_edit_distance(*pair, hashes, max_edits)
            for pair, hashes in zip(pairs, fingerprints.to_pylist())
        ]
        return pa.StructArray.from_arrays(
            [fingerprints, pa.array(edits, pa.int32())], ["fingerprints", "edits"]
        )

    results = compare(F.array(*[F.coalesce(name, F.lit("")) for name in columns]))
    fingerprint_cols = {
        name: results["fingerprints"][i] for i, name in enumerate(columns.values())
    }
    return docs.withColumns(fingerprint_cols | {"edits": results["edits"]})


def _find_candidate_pairs(members: DataFrame, max_edits: int) -> DataFrame:
    """Pair each ``node`` with every lower ``root`` in its bucket, pruning pairs ruled out by length or parity."""
    left = F.col("one")

    def is_candidate(right: Column) -> Column:
        bit_flips = sum(
            F.bit_count(left["parities"][n].bitwiseXOR(right["parities"][n]))
            for n in range(_PARITY_LONGS)
        )
        is_tile_pair = (right["node"] < left["node"]) & (
            left["block"] + right["block"] == F.col("low") + F.col("high")
        )
        return (
            is_tile_pair
            & (F.abs(left["length"] - right["length"]) <= max_edits)
            & (bit_flips <= 4 * max_edits)
        )

    exploded = build_comparison_tiles(members, "length", "parities").withColumn(
        "one", F.explode("members")
    )
    return exploded.select(
        "one.node", F.explode(F.filter("members", is_candidate)["node"]).alias("root")
    )


def cluster_by_edit_distance(
    docs: DataFrame,
    max_edits: int = 8,
    short_walks: int = SHORT_WALKS,
    block_size: int = 64,
) -> DataFrame:
    """Add ``class_id``: the lowest ``doc_id`` in each connected component of texts within ``max_edits`` character edits.

    Texts that share a band are candidates and are verified by exact edit distance, so there are no false positives.
    With the default settings, recall exceeds 90% for texts of 80 characters or more; raising ``short_walks`` improves
    it. Texts with only a few characters per edit may have nothing in common and can be missed. Texts that share a long
    passage at the same position land in the same buckets, where pairs are pruned in tiles of ``block_size`` without
    carrying the text.

    Null text is treated as empty, duplicate rows share a cluster, and an existing ``class_id`` column is overwritten.
    Texts are never truncated, and empty input returns no rows.
    """

    @F.arrow_udf("stretches array<long>, parities array<long>")
    def compute_sketch(texts: pa.Array) -> pa.Array:
        sketches = [
            (short_text_bands(text, max_edits, short_walks), bigram_parities(text))
            for text in texts.to_pylist()
        ]
        return pa.array(
            sketches,
            pa.struct(dict.fromkeys(["stretches", "parities"], pa.list_(pa.int64()))),
        )

    docs = docs.drop("class_id")
    text = F.coalesce(docs["text"], F.lit(""))
    distinct_texts = add_fingerprints(
        docs.groupBy(text.alias("text")).agg(F.min("doc_id").alias("first_id"))
    )
    derived_cols = {
        "node": F.monotonically_increasing_id(),
        "digest": F.md5("text"),
        "length": F.length("text"),
    }
    texts = materialize(
        distinct_texts.withColumn("sketch", compute_sketch("text")).withColumns(
            derived_cols
        )
    )

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        node_texts = texts.select("node", "text")
        text_pairs = (
            pairs.distinct()
            .join(node_texts, "node")
            .join(node_texts.toDF("root", "root_text"), "root")
        )
        return text_pairs.where(
            bounded_edit_distance_column(
                F.col("text"), F.col("root_text"), max_edits
            ).isNotNull()
        ).select("node", "root")

    banded = texts.select(
        "node",
        F.explode(F.concat(_lsh_bands(F.col("fingerprint")), "sketch.stretches")).alias(
            "group"
        ),
    )
    buckets = banded.groupBy("group").agg(
        F.count("*").alias("size"), F.min("node").alias("root")
    )
    members = materialize(
        banded.join(materialize(buckets.where(F.col("size") > 1)), "group")
    )

    # Most members of a large bucket match its root (lowest node). Only the rest need comparing against all members.
    large_bucket_members = members.where(
        (F.col("size") > block_size) & (F.col("node") != F.col("root"))
    )
    root_matches = materialize(
        verify_pairs(large_bucket_members.select("node", "root"))
    )
    members = members.join(
        root_matches.withColumn("close", F.lit(True)), ["node", "root"], "left"
    ).withColumns(
        {
            "settled": F.col("close").isNotNull() | (F.col("node") == F.col("root")),
            "load": F.lit(1 / block_size),
        }
    )
    members = materialize(
        members.join(texts.select("node", "length", "sketch.parities"), "node")
    )
    components = connected_components(
        root_matches.unionByName(
            verify_pairs(_find_candidate_pairs(members, max_edits))
        )
    )

    clustered = texts.join(components, "node", "left").select(
        "digest", "first_id", F.coalesce("root", "node").alias("root")
    )
    class_ids = clustered.groupBy("root").agg(F.min("first_id").alias("class_id"))
    class_lookup = clustered.join(materialize(class_ids), "root").select(
        "digest", "class_id"
    )
    return docs.join(class_lookup, F.md5(text) == class_lookup["digest"]).drop(
        class_lookup["digest"]
    )
