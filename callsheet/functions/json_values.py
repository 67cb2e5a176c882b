"""Typed accessors for semi-structured JSON in variant columns. Values of the wrong JSON type are treated as missing."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType, VariantVal

from callsheet.functions.frames import with_pushdown_barrier, materialize

_END_SENTINEL = "callsheet:end-of-document"
# Spark's parser rejects 1,000-character numbers, 50,000-character keys, much longer strings and 1,000 nesting levels,
# and can overflow the stack at lower depths. Input below these thresholds avoids all of those failures.
_SAFE_DEPTH = 200
_SAFE_DIGITS = 300
_SAFE_BYTES = 50_000
_MAX_PRESERVED_DEPTH = 100
_TOKEN = re.compile(r'[ \t\n\r]*+("(?:[^"\\]++|\\.)*+"|[-+.\w]++|.|\Z)', re.DOTALL)
_CLOSING_BRACKETS = {list: "]", dict: "}"}


def _read_scalar(token: str) -> Any:
    if token.endswith(("NaN", "Infinity")):
        raise ValueError("not a JSON number")
    return json.loads(
        token,
        parse_int=lambda digits: int(digits) if len(digits) < 19 else float(digits),
    )


def _read_key(
    container: list | dict, token: str, tokens: Iterator[str]
) -> tuple[str | None, str]:
    """Return the key of the member starting at ``token`` (None in an array) and the first token of its value."""
    if isinstance(container, list):
        return None, token
    if not token.startswith('"') or next(tokens, "") != ":":
        raise ValueError("a key and a colon are expected")
    return json.loads(token), next(tokens, "")


def _read_any_depth(text: str) -> Any:
    """Parse JSON like ``json.loads``, using an explicit stack instead of recursion."""
    tokens = (token_match[1] for token_match in _TOKEN.finditer(text))
    stack, token = [], next(tokens)
    while True:
        if token in ("[", "{"):
            value = [] if token == "[" else {}
            token = next(tokens, "")
            if token != _CLOSING_BRACKETS[type(value)]:
                key, token = _read_key(value, token, tokens)
                stack.append((value, key))
                continue
        else:
            value = _read_scalar(token)
        # Add the parsed value to its parent, and keep unwinding the stack while each parent is also complete.
        while stack:
            (container, key), token = stack.pop(), next(tokens, "")
            if key is None:
                container.append(value)
            else:
                container[key] = value
            if token == ",":
                key, token = _read_key(container, next(tokens, ""), tokens)
                stack.append((container, key))
                break
            if token != _CLOSING_BRACKETS[type(container)]:
                raise ValueError("a comma or a closing bracket is expected")
            value = container
        else:
            if next(tokens, ""):
                raise ValueError("more follows the value")
            return value


def _flatten_below_depth(value: Any, depth: int = _MAX_PRESERVED_DEPTH) -> Any:
    """Preserve nesting down to ``depth`` and flatten the keys and scalars of each deeper subtree into one list."""
    if not isinstance(value, list | dict):
        return value
    if depth and isinstance(value, list):
        return [_flatten_below_depth(item, depth - 1) for item in value]
    if depth:
        return {
            key: _flatten_below_depth(item, depth - 1) for key, item in value.items()
        }
    flattened, stack = [], [value]
    while stack:
        match stack.pop():
            case dict() as members:
                flattened.append(dict.fromkeys(members))
                stack.extend(members.values())
            case list() as items:
                stack.extend(items)
            case scalar:
                flattened.append(scalar)
    return flattened


def _parse_without_limits(texts: pa.Array) -> pa.Array:
    def parse(text: str) -> dict | None:
        try:
            value = _flatten_below_depth(_read_any_depth(text))
        except ValueError:
            return None
        variant = VariantVal.parseJson(
            json.dumps(value, ensure_ascii=False).encode(errors="replace").decode()
        )
        return {"value": variant.value, "metadata": variant.metadata}

    parsed = list(map(parse, texts.to_pylist()))
    return pa.array(parsed, pa.struct({"value": pa.binary(), "metadata": pa.binary()}))


def _may_exceed_safe_depth(text: Column) -> Column:
    """Check whether too many brackets remain after removing string literals and the innermost bracket pairs."""
    brackets = F.translate(
        F.regexp_replace(text, r'(?s)"(?:[^"\\]++|\\.)*+"?|[^"\[\]{}]++', ""),
        "{}",
        "[]",
    )
    for _ in range(8):
        brackets = F.replace(brackets, F.lit("[]"))
    bracket_limit_pattern = rf"\A(?:[^\[{{]*+[\[{{]){{{_SAFE_DEPTH}}}"
    return text.rlike(bracket_limit_pattern) & brackets.rlike(bracket_limit_pattern)


def _needs_fallback_parser(text: Column) -> Column:
    """Check whether the input may be too deeply nested for Spark's parser, or may have been rejected for its length."""
    num_bytes = F.octet_length(text)
    may_be_too_long = (num_bytes > _SAFE_BYTES) | (
        (num_bytes > 3 * _SAFE_DIGITS) & text.rlike(f"[0-9]{{{_SAFE_DIGITS}}}")
    )
    return (
        F.when(_may_exceed_safe_depth(text), True)
        .when(may_be_too_long, parse_json_strict(text).isNull())
        .otherwise(False)
    )


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add ``text`` parsed as a variant, or null if it is not a single JSON value. Duplicate keys keep the last value.

    Typical input, including malformed JSON, is handled in the JVM. A first pass over ``df`` selects the rows that may
    exceed Spark's parser limits, and only those fall back to a Python parser without such limits. If a value exceeds
    the 128 MB variant limit, the job fails rather than dropping it.

    This leaves ``spark.sql.variant.allowDuplicateKeys`` enabled for the session, because parsing is evaluated lazily.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    needs_fallback = _needs_fallback_parser(text)
    fallback_df = materialize(df.where(needs_fallback))
    if not fallback_df.count():
        return with_pushdown_barrier(df, name, parse_json_strict(text))
    python_parsed_df = materialize(
        fallback_df.withColumn(
            name, F.arrow_udf(_parse_without_limits, VariantType())(text)
        )
    )
    return with_pushdown_barrier(
        df.where(~needs_fallback), name, parse_json_strict(text)
    ).unionByName(python_parsed_df)


def unquote_json_string(literal: Column) -> Column:
    """Decode a JSON string literal of any length, as written by ``to_json``."""

    def unescape(part: Column) -> Column:
        decoded = F.try_parse_json(F.concat(F.lit('"'), part, F.lit('"'))).cast(
            "string"
        )
        return F.when(part.startswith("\\"), decoded).otherwise(part)

    parts = F.regexp_extract_all(literal, F.lit(r'[^"\\]+|\\u....|\\.'), 0)
    return F.coalesce(
        F.try_parse_json(literal).cast("string"),
        F.array_join(F.transform(parts, unescape), ""),
    )


def parse_json_strict(text: Column) -> Column:
    """Parse the entire input as a single JSON value. Return null if it is invalid or exceeds Spark's parser limits.

    Spark's parser stops after the first value, so it would parse '3 files found' as the number 3. Wrapping the input
    in an array, followed by a sentinel, detects any trailing content.
    """
    items = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    ).try_cast("array<variant>")

    def extract_single_value(pair: Column) -> Column:
        return F.when(
            F.get(pair, 1).try_cast("string") == _END_SENTINEL, F.get(pair, 0)
        )

    return F.transform(F.array(items), extract_single_value)[0]


def member(value: Column, path: str) -> Column:
    """Return the value at a dot-separated path of object keys."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    return F.when(
        ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def as_boolean(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def is_true(value: Column) -> Column:
    return as_boolean(value).eqNullSafe(True)


def as_list(value: Column) -> Column:
    return value.try_cast("array<variant>")


def as_strings(value: Column) -> Column:
    """Return the string elements of a JSON array, in order."""
    return F.filter(F.transform(as_list(value), as_text), lambda item: item.isNotNull())


def as_object(value: Column) -> Column:
    return value.try_cast("map<string,variant>")


def is_object(value: Column) -> Column:
    return value.try_cast("struct<>").isNotNull()


def entry_count(value: Column) -> Column:
    """Return the number of array elements or object keys, or 0 for any other value."""
    return F.coalesce(
        F.array_size(as_list(value)),
        F.array_size(F.map_keys(as_object(value))),
        F.lit(0),
    )
