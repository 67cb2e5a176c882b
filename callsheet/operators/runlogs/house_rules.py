"""Content rules for answers and briefs. All patterns are case-insensitive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from callsheet.functions.text import contains_pattern

# An opening question must not reveal that the buyer's behaviour was tracked or assume a need.
# "May" is excluded from the month names because it is also a verb.
OPENER_PATTERNS = (
    ("mentions pricing", r"pricing"),
    ("mentions page visits", r"\bpages?\b|\bvisit"),
    ("mentions what we watched", r"looked at|been on our"),
    ("mentions docs reading", r"\bdocs?\b|documentation"),
    ("mentions activity", r"pipeline|invite|parallel"),
    ("contains a number", r"\d"),
    (
        "contains a date",
        r"\b(january|february|march|april|june|july|august|september|october|november|december)\b"
        r"|\byesterday\b|\blast (week|month)\b",
    ),
    (
        "assumes a need",
        r"unclear|\bslow|struggl|\bpain|problem|frustrat|confus|stuck|bottleneck",
    ),
)

# The data contains no prices, so any monetary amount is hallucinated.
MONEY_PATTERN = r"[$€£]\s?\d|\b\d[\d,.]*\s?(?:usd|dollars|eur)\b"

# An answer that quotes scores must match both patterns: the score version and the "unvalidated" caveat.
SCORE_CAVEAT_PATTERNS = (
    r"\bv0\b",
    r"unvalidated|(?:not|n['’]t)\s+(?:yet\s+)?(?:been\s+)?validated",
)


@dataclass(frozen=True)
class GradingRules:
    score_tool_prefix: str = "mcp__scores__"
    banned_name: str = r"\bbrindle\s?wick\b"
    min_evidence_pct: float = 95.0
    opener_patterns: tuple[tuple[str, str], ...] = OPENER_PATTERNS

    def opener_faults(self, opener: Column) -> Column:
        """Return the labels of the patterns that an opening question matches."""
        return F.array_compact(
            F.array(
                *[
                    F.when(contains_pattern(opener, pattern), label)
                    for label, pattern in self.opener_patterns
                ]
            )
        )

    def is_score_tool(self, name: Column) -> Column:
        return name.startswith(self.score_tool_prefix)

    def short_tool_name(self, name: Column) -> Column:
        return F.when(
            self.is_score_tool(name),
            F.substr(name, F.lit(len(self.score_tool_prefix) + 1)),
        ).otherwise(name)


DEFAULT_RULES = GradingRules()
