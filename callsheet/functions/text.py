"""Text matching with the same Unicode rules on every JVM.

Java's shorthand character classes are ASCII by default, and its word boundary changed between releases. Patterns in
this library are written with the usual shorthands and expanded here: a digit is 0-9, a word character is any letter,
any number or an underscore, and whitespace is whatever ``str.isspace`` accepts.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_WHITESPACE_CODE_POINT = 0x3000
WHITE_SPACE = "".join(
    char for char in map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1)) if char.isspace()
)
SPACE_SEPARATORS = "".join(
    char for char in WHITE_SPACE if unicodedata.category(char) == "Zs"
)

# Java lookbehind uses whole code points only if the pattern contains a non-BMP character, hence the redundant letter.
_WORD = "[\\p{L}\\p{N}_\N{MATHEMATICAL BOLD CAPITAL A}]"
_SHORTHANDS = {
    r"\d": "[0-9]",
    r"\w": _WORD,
    r"\s": r"[\p{IsWhite_Space}\x1c-\x1f]",
    r"\b": rf"(?:(?<={_WORD})(?!{_WORD})|(?<!{_WORD})(?={_WORD}))",
}
_WORD_START = re.compile(r"(?<!\\)\\b(\\d|[a-z])(?![?*]|\{0)")
_LINE_BREAK = r"\R|[\x1c-\x1e]"


def to_java_regex(pattern: str) -> str:
    """Expand the shorthands in a pattern. Only a line feed counts as a line terminator for ``^``."""
    # Word boundaries are slow to test, so check the next character first when it is known.
    pattern = _WORD_START.sub(
        lambda match: rf"(?={match[1]})(?<!\w){match[1]}", pattern
    )
    return "(?d)" + re.sub(
        r"\\.", lambda match: _SHORTHANDS.get(match[0], match[0]), pattern
    )


def guard_with_lookahead(prefix: str, pattern: str) -> str:
    """Prepend a cheap lookahead to make matching several times faster. Every match must start with ``prefix``."""
    return f"(?={prefix})(?:{pattern})"


def contains_pattern(text: Column, pattern: str) -> Column:
    """Return whether the pattern matches anywhere in the text, ignoring case."""
    return text.rlike("(?iu)" + to_java_regex(pattern))


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    return F.regexp_extract_all(text, F.lit(to_java_regex(pattern)), group)


def replace_all(text: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(text, to_java_regex(pattern), replacement)


def strip(text: Column, characters: str = WHITE_SPACE) -> Column:
    return F.btrim(text, F.lit(characters))


def split_lines(text: Column) -> Column:
    return F.split(text, _LINE_BREAK)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)
