"""Count byte-level BPE tokens using two deterministic finite-state transducers.

The *pre-tokenizer* splits text into pre-tokens (words, numbers, runs of punctuation or whitespace) that merges never
cross. It has nine states, so each chunk of text reduces to a small state map. Chunks are processed in parallel, and a
parallel prefix scan composes their maps to find the start state of each chunk.

The *BPE transducer* is compiled from the merge list. Each transition consumes one byte and emits the change in token
count, so a pre-token's count is the sum along its path. The tokens themselves are never materialized.
"""

from __future__ import annotations

import json
import os
import re
import sys
from enum import IntEnum
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from callsheet.llm.batches import iter_text_slices

CHUNK_CHARACTERS = 128
# Cache limits per Python worker. Exceeding them causes recomputation but does not change the results.
MAX_TRANSITIONS = 1_000_000
MAX_REMEMBERED_PIECES = 300_000

# Character classes. Letters in the contractions 's 't 'm 'd 're 've 'll have their own classes.
Kind = IntEnum(
    "Kind", "LETTER STMD RV E L DIGIT MARK APOSTROPHE SPACE BLANK END UNKNOWN", start=0
)
State = IntEnum(
    "State",
    "FRESH LETTERS DIGITS MARKS SPACE BLANK APOSTROPHE WANTS_E WANTS_L",
    start=0,
)
# Boundary flags emitted by the pre-tokenizer: a pre-token starts at the current character or at the previous one.
CUT_HERE, CUT_BEFORE = 1, 2


def _pretokenizer_step(state: State, kind: Kind) -> tuple[State, int]:
    """Return the pre-tokenizer's next state and boundary flags."""
    is_letter = kind <= Kind.L
    is_punct = kind in (Kind.MARK, Kind.APOSTROPHE)
    is_ws = kind in (Kind.SPACE, Kind.BLANK)
    default_state = {
        Kind.DIGIT: State.DIGITS,
        Kind.MARK: State.MARKS,
        Kind.APOSTROPHE: State.APOSTROPHE,
        Kind.SPACE: State.SPACE,
        Kind.BLANK: State.BLANK,
        Kind.END: State.FRESH,
    }.get(kind, State.LETTERS)
    if state in (State.WANTS_E, State.WANTS_L):
        if kind == (Kind.E if state == State.WANTS_E else Kind.L):
            return State.FRESH, 0
        return default_state, CUT_BEFORE if is_letter else CUT_BEFORE | CUT_HERE
    if state == State.APOSTROPHE and kind in (Kind.STMD, Kind.RV, Kind.L):
        return {Kind.STMD: State.FRESH, Kind.RV: State.WANTS_E, Kind.L: State.WANTS_L}[
            kind
        ], 0
    if state in (State.APOSTROPHE, State.MARKS) and is_punct:
        return State.MARKS, 0
    if state in (State.SPACE, State.BLANK) and kind != Kind.END:
        if is_ws:
            return default_state, 0
        # Split off the last character of a whitespace run. A space prefixes the next pre-token; any other whitespace
        # character becomes its own pre-token.
        if state == State.SPACE:
            return State.MARKS if is_punct else default_state, CUT_BEFORE
        return default_state, CUT_BEFORE | CUT_HERE
    return default_state, (
        0
        if state == default_state and state in (State.LETTERS, State.DIGITS)
        else CUT_HERE
    )


class PreTokenizerTransducer:
    """Table-driven transducer that splits text into pre-tokens."""

    def __init__(self) -> None:
        transitions = np.array(
            [[_pretokenizer_step(state, kind) for kind in Kind] for state in State],
            np.uint8,
        )
        self.next_state = transitions[..., 0].copy()
        self.cuts = transitions[..., 1].copy()
        # Enumerate every reachable state map and its successor for each character class.
        state_maps, map_transitions = [tuple(State)], []
        for state_map in state_maps:
            next_maps = [tuple(self.next_state[list(state_map), kind]) for kind in Kind]
            state_maps.extend(
                next_map
                for next_map in dict.fromkeys(next_maps)
                if next_map not in state_maps
            )
            map_transitions.append(
                [state_maps.index(next_map) for next_map in next_maps]
            )
        self.maps = np.array(state_maps, np.uint8)
        self.extended = np.array(map_transitions)
        self.kind_of = np.full(sys.maxunicode + 1, Kind.UNKNOWN, np.uint8)
        presets = {
            "stmd": Kind.STMD,
            "rv": Kind.RV,
            "e": Kind.E,
            "l": Kind.L,
            "'": Kind.APOSTROPHE,
            " ": Kind.SPACE,
        }
        for characters, kind in presets.items():
            self.kind_of[list(characters.encode())] = kind

    def kinds(self, codepoints: np.ndarray) -> np.ndarray:
        """Classify each code point using the tokenizer library, whose Unicode version may differ from Python's."""
        probe = ByteLevel(add_prefix_space=False)
        samples = (("a", Kind.LETTER), ("1", Kind.DIGIT), ("!", Kind.MARK))
        for codepoint in np.unique(
            codepoints[self.kind_of[codepoints] == Kind.UNKNOWN]
        ):
            matches = (
                kind
                for sample, kind in samples
                if len(probe.pre_tokenize_str(sample + chr(codepoint))) == 1
            )
            self.kind_of[codepoint] = next(matches, Kind.BLANK)
        return self.kind_of[codepoints]

    def piece_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Return the character offset at which each pre-token starts."""
        padded = np.pad(
            kinds, (0, -len(kinds) % CHUNK_CHARACTERS), constant_values=Kind.END
        )
        columns = padded.reshape(-1, CHUNK_CHARACTERS).T.copy()
        chunk_maps = np.zeros(columns.shape[1], np.int64)
        for column in columns:
            chunk_maps = self.extended.take(chunk_maps * len(Kind) + column)

        # Hillis-Steele prefix scan: row i ends up as the composed state map of chunks 0 through i.
        prefix_maps, stride = self.maps[chunk_maps], 1
        while (
            stride < len(prefix_maps)
            and (prefix_maps[stride:] != prefix_maps[stride:, :1]).any()
        ):
            prefix_maps[stride:] = np.take_along_axis(
                prefix_maps[stride:], prefix_maps[:-stride], axis=1
            )
            stride *= 2

        states = np.concatenate([[State.FRESH], prefix_maps[:-1, State.FRESH]]).astype(
            np.uint8
        )
        outputs = np.empty_like(columns)
        for offset, column in enumerate(columns):
            transition = states * np.uint8(len(Kind)) + column
            states, outputs[offset] = self.next_state.take(transition), self.cuts.take(
                transition
            )
        boundary_flags = outputs.T.ravel()[: len(kinds)]
        start_mask = boundary_flags & CUT_HERE
        start_mask[:-1] |= boundary_flags[1:] & CUT_BEFORE
        return np.flatnonzero(start_mask)


class BpeTransducer:
    """Transducer that counts the BPE tokens in a pre-token.

    A token sequence is a valid BPE encoding if and only if no merge applies across any adjacent pair. So at each byte,
    exactly one token ending there is compatible with the last token of the preceding text. A state lists the candidate
    tokens as flattened triples: bytes matched so far, previous token, and token count at the candidate's start minus
    the current count. Transitions are compiled lazily because a text uses only a small fraction of them.
    """

    def __init__(self, merges: list[list[str]]) -> None:
        # The vocabulary encodes printable bytes as themselves and all others as code points starting at 256.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        unprintable = [byte for byte in range(256) if byte not in printable]
        vocab = {chr(byte): byte for byte in printable} | {
            chr(256 + n): byte for n, byte in enumerate(unprintable)
        }
        # Token IDs follow creation order: the 256 bytes first, then one per merge.
        token_bytes = [bytes([byte]) for byte in range(256)]
        self.halves: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} does not make a new token from earlier ones"
                )
            pair, token = (vocab[left], vocab[right]), len(token_bytes)
            if not self._stay_apart(*pair):
                raise ValueError(
                    f"earlier merges keep that of {left!r} and {right!r} from ever applying"
                )
            vocab[left + right], self.merged[pair], self.halves[token] = (
                token,
                token,
                pair,
            )
            token_bytes.append(token_bytes[pair[0]] + token_bytes[pair[1]])
        self.token_of = {text: token for token, text in enumerate(token_bytes)}
        self.unfinished = {
            text[:size]: text[:size]
            for text in token_bytes
            for size in range(1, len(text))
        }
        self.counted: dict[bytes, int] = {}
        self._start_over()

    def _start_over(self) -> None:
        self.states: list[tuple] = [(b"", -1, 0)]
        self.number_of_state = {self.states[0]: 0}
        self.transitions: dict[int, tuple[int, int]] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge across two adjacent tokens takes priority, by undoing their merges in reverse order."""
        rank_limit = sys.maxsize
        while self.merged.get((left, right), sys.maxsize) >= rank_limit:
            if max(left, right) < 256:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # When ranks are tied, the leftmost merge is applied first.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        fields = self.states[state]
        input_byte = bytes([byte])
        candidates, last_token, delta = [], None, 0
        for text, prev, count_offset in zip(fields[::3], fields[1::3], fields[2::3]):
            text += input_byte
            if (
                last_token is None
                and (token := self.token_of.get(text)) is not None
                and self._stay_apart(prev, token)
            ):
                last_token, delta = token, count_offset + 1
            if text in self.unfinished:
                candidates += self.unfinished[text], prev, count_offset
        candidates[2::3] = [count_offset - delta for count_offset in candidates[2::3]]
        next_state = (*candidates, b"", last_token, 0)
        next_state_id = self.number_of_state.setdefault(next_state, len(self.states))
        if next_state_id == len(self.states):
            self.states.append(next_state)
        self.transitions[state << 8 | byte] = next_state_id, delta
        return next_state_id, delta

    def count(self, pretoken: bytes) -> int:
        """Count the tokens in a pre-token. The delta is zero or negative when a byte merges already counted tokens."""
        if len(self.transitions) > MAX_TRANSITIONS:
            self._start_over()
        state = 0
        total = 0
        get_transition = self.transitions.get
        for byte in pretoken:
            state, delta = get_transition(state << 8 | byte) or self._compile(
                state, byte
            )
            total += delta
        if len(self.counted) < MAX_REMEMBERED_PIECES and len(pretoken) <= 32:
            self.counted[pretoken] = total
        return total


class TokenCounter:
    """Token counter that compiles the pre-tokenizer and BPE transducers from a tokenizer's JSON definition."""

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        unsupported = (
            config.get("normalizer")
            or pre_tokenizer.get("add_prefix_space")
            or model.get("ignore_merges")
        )
        if model["type"] != "BPE" or not is_byte_level or unsupported:
            raise ValueError("only a plain byte-level BPE tokenizer can be compiled")
        self.splitter = PreTokenizerTransducer()
        self.merger = BpeTransducer(
            [
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            ]
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self.special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def count(self, texts: list[str]) -> np.ndarray:
        """Return the token count of each text. Each occurrence of a special token counts as one token."""
        split_texts = [self.special.split(text) for text in texts]
        n_segments = np.array([len(text_segments) for text_segments in split_texts])
        # Concatenate the segments between special tokens for a single pass, terminating each with an END sentinel.
        segments = [
            segment for text_segments in split_texts for segment in text_segments
        ]
        joined = "\n".join(segments) + "\n"
        ends = np.cumsum([len(segment) + 1 for segment in segments]) - 1
        kinds = self.splitter.kinds(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        kinds[ends] = Kind.END
        starts = self.splitter.piece_starts(kinds)

        data = joined.encode()
        byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        buffers = [
            None,
            pa.py_buffer(np.append(byte_offsets[starts], len(data))),
            pa.py_buffer(data),
        ]
        pretokens = pa.Array.from_buffers(
            pa.large_binary(), len(starts), buffers
        ).dictionary_encode()
        get_cached = self.merger.counted.get
        count = self.merger.count
        counts = np.array(
            [
                get_cached(value) or count(value)
                for value in pretokens.dictionary.to_numpy(False)
            ]
        )
        cumulative_counts = np.cumsum(counts[pretokens.indices.to_numpy()])
        # Each END sentinel counts as one token. That is correct for special tokens, but overcounts at a text's end.
        last_indices = np.searchsorted(starts, ends[np.cumsum(n_segments) - 1])
        return np.diff(cumulative_counts[last_indices], prepend=0) - 1


@cache
def compiled_counter(definition: str) -> TokenCounter:
    """Return a counter cached per process, so tasks on the same Python worker reuse its compiled transitions."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text`` without added BOS or EOS tokens.

    Null or empty text has 0 tokens. All rows are preserved, including duplicates, and no shuffle is needed. An existing
    ``n_tokens`` column is replaced. ``tokenizer_file`` only needs to be readable on the driver. Text is never
    truncated; time and memory are linear in its length. Empty input returns an empty DataFrame.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @F.arrow_udf("long")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        counter = compiled_counter(definition)
        return pa.array(
            np.concatenate(
                [counter.count(batch.to_pylist()) for batch in iter_text_slices(texts)]
            )
        )

    return docs.withColumn("n_tokens", count_tokens_udf("text"))


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None, limit: int = 512
) -> DataFrame:
    """Return each document's byte count, token count, and whether it exceeds ``limit`` tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    return count_tokens(docs, tokenizer_file).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
