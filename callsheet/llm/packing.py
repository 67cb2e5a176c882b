"""Pack tokenized documents into training sequences, splitting only those that exceed the sequence length.

Best-fit bin packing gives an initial solution. A local search then moves and swaps pieces between underfull sequences.
Every step increases the sum of squared bin loads, which consolidates free space until some sequences become empty.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, combinations, groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from callsheet.functions.frames import materialize
from callsheet.llm.batches import iter_text_slices

SEQUENCE_TOKENS = 2048
WORD_CACHE_BYTES = 6 * 2**20
_WORDS_PER_CALL = 2048
_TOKEN_ID_DTYPE = np.dtype("<u4")
# Characters known not to be whitespace: ASCII "!" to "~", and two-byte UTF-8 characters with a lead byte above 0xC2.
_JOINABLE = re.compile(rb"(?s)[ \n].*(?:[!-~]|[\xc3-\xdf].)")


class WordEncoder:
    """A byte-level tokenizer that caches token IDs to avoid re-encoding repeated words.

    A byte-level tokenizer always starts a new token at a space or newline that follows a non-whitespace character, and
    at a comma or full stop that follows a letter. Text can be split at these boundaries and encoded independently.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        splitter = self.tokenizer.pre_tokenizer
        vocabulary = self.tokenizer.get_vocab()
        is_supported = (
            isinstance(splitter, pre_tokenizers.ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        if (
            not is_supported
            or self.tokenizer.normalizer
            or any(" " in token for token in vocabulary)
        ):
            raise ValueError("packing needs a plain byte-level tokenizer")
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self.token_bytes[token_id] = len(token.content.encode())
        # Cache the first words seen (usually the common ones) and their IDs. Arrays use a fifth of a dict's memory.
        self.known_words = pa.array([], pa.large_binary())
        self.known_ids = pa.array([], pa.binary())

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        # Call overhead outweighs the per-word cost, so concatenate adjacent words with a token boundary at both ends.
        texts = []
        for joinable, run in groupby(
            words, lambda word: bool(_JOINABLE.fullmatch(word))
        ):
            texts += [b"".join(run)] if joinable else run
        encoded = self.tokenizer.encode_batch_fast(
            [text.decode() for text in texts], add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encoded), _TOKEN_ID_DTYPE
        )
        ends = np.searchsorted(
            np.cumsum(self.token_bytes[ids]),
            np.cumsum([0, *map(len, words)]),
            side="right",
        )
        offsets = (_TOKEN_ID_DTYPE.itemsize * ends).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token IDs of each text as little-endian 32-bit integers."""
        data = b"".join(texts.cast(pa.binary()).to_pylist())
        raw = np.frombuffer(data, np.uint8)
        text_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts).to_numpy())]
        )
        is_boundary = np.zeros(len(raw) + 1, bool)
        is_space = (raw == ord(" ")) | (raw == ord("\n"))
        is_punct = (raw == ord(",")) | (raw == ord("."))
        is_visible = (raw >= ord("!")) & (raw <= ord("~"))
        is_letter = (raw >= ord("a")) & (raw <= ord("z"))
        is_visible[1:] |= (raw[:-1] >= 0xC3) & (raw[:-1] <= 0xDF)
        is_boundary[1:-1] = (
            is_space[1:] & is_visible[:-1] | is_punct[1:] & is_letter[:-1]
        )
        is_boundary[text_starts] = True
        starts = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(starts) - 1, buffers)

        # Put cached words first so they keep their dictionary indices and new words are appended after them.
        n_cached = len(self.known_words)
        dict_encoded = pa.concat_arrays([self.known_words, words]).dictionary_encode()
        distinct_words = dict_encoded.dictionary
        batch_starts = range(n_cached, len(dict_encoded.dictionary), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(
                list(distinct_words.slice(start, _WORDS_PER_CALL).to_numpy(False))
            )
            for start in batch_starts
        ]
        ids = pa.concat_arrays([self.known_ids, *new_ids])
        if distinct_words.nbytes + ids.nbytes <= WORD_CACHE_BYTES:
            self.known_words, self.known_ids = distinct_words, ids
        ids_per_word = ids.take(dict_encoded.indices[n_cached:])
        ids_per_text = pa.ListArray.from_arrays(
            np.searchsorted(starts, text_starts), ids_per_word
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()


@cache
def word_encoder(definition: str) -> WordEncoder:
    """Return a per-process encoder so that tasks on the same Python worker share its word cache."""
    return WordEncoder(definition)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length`` and ``ids``
    (little-endian 32-bit integers). Only a document's first piece can be shorter than ``capacity``. Null or empty text
    yields just ``eos_id``. Duplicate rows and null IDs are processed normally; other columns are ignored. Each text is
    tokenized in one pass, so memory scales with its length. Empty input gives empty output.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    eos_bytes = np.array([eos_id], _TOKEN_ID_DTYPE).tobytes()
    id_width = _TOKEN_ID_DTYPE.itemsize

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(definition)
        for batch in batches:
            row_offset = 0
            for texts in iter_text_slices(batch["text"]):
                records = []
                for row, ids in enumerate(encoder.encode(texts), row_offset):
                    ids += eos_bytes
                    ends = range(len(ids) // id_width, 0, -capacity)[::-1]
                    for piece, (start, end) in enumerate(zip([0, *ends], ends)):
                        records.append(
                            (
                                row,
                                piece,
                                start,
                                end - start,
                                ids[start * id_width : end * id_width],
                            )
                        )
                rows, piece_indices, starts, lengths, token_ids = map(
                    list, zip(*records)
                )
                columns = [
                    batch["doc_id"].take(rows),
                    pa.array(piece_indices, pa.int32()),
                    starts,
                    lengths,
                    token_ids,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "piece", "start", "length", "ids"]
                )
                row_offset += len(texts)
            # The worker is reused across tasks, and Arrow's allocator would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    doc_texts = docs.select(F.col("doc_id").cast("long"), "text")
    return doc_texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(
    order: Iterable[int], lengths: list[int], capacity: int
) -> list[list[int]]:
    """Place each item, in ``order``, in the fullest bin it fits in. Return the bins as lists of item indices."""
    bins: list[list[int]] = []
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_mask = 0  # bit r is set while some bin has exactly r free capacity
    for item in order:
        length = lengths[item]
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            target_bin = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(item)
        bins_by_free_space[free_space - length].append(target_bin)
        free_space_mask |= 1 << (free_space - length)
    return bins


def improve_bins_by_swaps(
    bins: list[list[int]], lengths: list[int], capacity: int
) -> bool:
    """Fill underfull bins, fullest first, with items from emptier bins. Return True if any bin changed.

    Each swap replaces zero, one or two items with a longer one. Load only moves from an emptier bin to a fuller one,
    so the sum of squared loads increases and the search terminates. Bins are modified in place and may be left empty.
    """
    loads = [sum(lengths[item] for item in items) for items in bins]
    pending = {bin_id for bin_id, load in enumerate(loads) if 0 < load < capacity}
    load_heap = sorted((-loads[bin_id], bin_id) for bin_id in pending)
    candidates: dict[int, dict[int, int]] = defaultdict(
        dict
    )  # length -> item -> bin, for pending bins
    length_mask = 0  # bit n is set while some candidate has length n

    def add_candidate(item: int, bin_id: int) -> None:
        nonlocal length_mask
        candidates[lengths[item]][item] = bin_id
        length_mask |= 1 << lengths[item]

    def remove_candidate(item: int) -> None:
        nonlocal length_mask
        del candidates[lengths[item]][item]
        if not candidates[lengths[item]]:
            length_mask ^= 1 << lengths[item]

    def find_best_swap(
        items: list[int], free_space: int
    ) -> tuple[int, int, tuple[int, ...]]:
        best = (0, 0, ())
        # Keep at most two items per length: a third adds no new sum, and this keeps bins of many tiny items cheap.
        items = sorted(items, key=lengths.__getitem__)
        items = [
            item
            for i, item in enumerate(items)
            if i < 2 or lengths[items[i - 2]] < lengths[item]
        ]
        for outgoing in chain([()], combinations(items, 1), combinations(items, 2)):
            freed = sum(lengths[item] for item in outgoing)
            longest = (length_mask & ((2 << (freed + free_space)) - 1)).bit_length() - 1
            if longest - freed > best[0]:
                best = (longest - freed, longest, outgoing)
            if best[0] == free_space:
                break
        return best

    for _, bin_id in load_heap:
        for item in bins[bin_id]:
            add_candidate(item, bin_id)
    changed = False
    while load_heap:
        negated_load, target = heapq.heappop(load_heap)
        if target not in pending or -negated_load != loads[target]:
            continue
        pending.remove(target)
        for item in bins[target]:
            remove_candidate(item)
        while True:
            gain, length, outgoing = find_best_swap(
                bins[target], capacity - loads[target]
            )
            if not gain:
                break
            incoming, source = min(
                candidates[length].items(), key=lambda entry: loads[entry[1]]
            )
            remove_candidate(incoming)
            for item in outgoing:
                add_candidate(item, source)
            bins[target] = [item for item in bins[target] if item not in outgoing] + [
                incoming
            ]
            bins[source] = [item for item in bins[source] if item != incoming] + list(
                outgoing
            )
            loads[target] += gain
            loads[source] -= gain
            heapq.heappush(load_heap, (-loads[source], source))
            changed = True
    return changed


def minimize_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    """Run local search from best-fit decreasing, then retry in input order unless the lower bound is reached.

    Best-fit decreasing starts tighter, but can place all short items in full bins, where they cannot be swapped.
    """
    items, solutions = range(len(lengths)), []
    for order in (sorted(items, key=lambda item: -lengths[item]), items):
        bins = pack_best_fit(order, lengths, capacity)
        while improve_bins_by_swaps(bins, lengths, capacity):
            bins = [bin_items for bin_items in bins if bin_items]
        solutions.append(bins)
        if len(bins) == math.ceil(sum(lengths) / capacity):
            break
    return min(solutions, key=len)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have ``doc_id``, ``piece`` and ``length`` columns.

    Pieces are hash-partitioned into groups of about ``group_pieces``, regardless of document, and each group is packed
    by one task using only the lengths. This wastes about half a sequence per group. Ties are broken by ``doc_id`` and
    ``piece``; duplicate rows are packed separately. Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    keyed_pieces = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("id"), F.struct("*").alias("row")
        )
    )
    n_groups = max(1, math.ceil(keyed_pieces.count() / group_pieces))

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [("doc_id", "ascending"), ("piece", "ascending"), ("id", "ascending")]
        )
        lengths = group["length"].to_pylist()
        if not all(length and 0 < length <= capacity for length in lengths):
            raise ValueError(f"every piece must have 1 to {capacity} tokens")
        bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
        for bin_id, items in enumerate(minimize_bins(lengths, capacity)):
            offset = 0
            for item in items:
                bin_ids[item], offsets[item] = bin_id, offset
                offset += lengths[item]
        return pa.table(
            {
                "id": group["id"],
                "sequence_id": bin_ids * n_groups + key[0].as_py(),
                "offset": offsets,
            }
        )

    assignments = (
        keyed_pieces.select("id", "row.doc_id", "row.piece", "row.length")
        .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)))
        .repartition(n_groups, "group")
        .groupBy("group")
        .applyInArrow(pack_group, "id long, sequence_id long, offset long")
    )
    return keyed_pieces.join(assignments, "id").select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per training sequence, with its token ``ids``, its ``doc_ids`` and their ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the sequence and offset of every document piece, with a checksum in place of its token IDs."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    pieces = tokenize_and_split(docs, tokenizer_file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def packed_documents(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the packing plan for the documents table."""
    return build_packing_plan(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_dir
    )
