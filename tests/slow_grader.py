"""Brute-force, in-memory reference implementation that computes the expected output of the log jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import cached_property

import pyarrow.parquet as pq

from callsheet.operators.runlogs import claims, house_rules, parsing

RULES = house_rules.DEFAULT_RULES
NOT_JSON = object()


def compile_regex(pattern: str, flags: int = 0) -> re.Pattern:
    """Compile a library pattern with \\d restricted to ASCII, since Python would otherwise match any Unicode digit."""
    with_ascii_classes = re.sub(
        r"\[[^]]*]", lambda char_class: char_class[0].replace(r"\d", "0-9"), pattern
    )
    return re.compile(with_ascii_classes.replace(r"\d", "[0-9]"), flags)


def matches_pattern(pattern: str, text: str) -> bool:
    return compile_regex(pattern, re.IGNORECASE).search(text) is not None


def load(text: str | None):
    try:
        return json.loads(text)
    except (TypeError, ValueError):
        return NOT_JSON


def get_typed_field(record, key: str, *types: type, default=None):
    value = record.get(key) if type(record) is dict else None
    return value if type(value) in types else default


def parse_timestamp_field(record, key: str) -> datetime | None:
    timestamp_match = re.fullmatch(
        r" *(.{10}[ T]\d\d:\d\d:\d\d(\.\d+)?)(Z|[+-]\d\d:\d\d)? *",
        get_typed_field(record, key, str, default=""),
    )
    try:
        return (
            datetime.fromisoformat(timestamp_match[1] + (timestamp_match[3] or "Z"))
            .astimezone(UTC)
            .replace(tzinfo=None)
        )
    except (TypeError, ValueError):
        return None


def elapsed_seconds(start: datetime | None, end: datetime | None) -> float | None:
    return (max(start, end) - start).total_seconds() if start and end else None


def extract_claims(text: str) -> dict[str, list[str]]:
    masked_texts = [text]
    for pattern in (
        claims.TIMESTAMP_PATTERN,
        claims.DATE_PATTERN,
        claims.SHORT_DATE_PATTERN,
        claims.IDENTIFIER_PATTERN,
        claims.LIST_MARKER_PATTERN,
    ):
        masked_texts.append(compile_regex(pattern).sub(" ", masked_texts[-1]))
    numbers = {
        token.replace(",", "")
        for token in compile_regex(claims.NUMBER_PATTERN).findall(masked_texts[-1])
    }
    return {
        "number": sorted(numbers, key=lambda number: (float(number), number)),
        "date": sorted(set(compile_regex(claims.DATE_PATTERN).findall(text))),
        "short_date": sorted(
            set(compile_regex(claims.SHORT_DATE_PATTERN).findall(masked_texts[2]))
        ),
    }


def find_unsupported_claims(
    text: str, numbers: list[float], dates: list[str]
) -> list[str]:
    def is_supported(claim_type: str, claim: str) -> bool:
        if claim_type != "number":
            return claim in dates + [day[5:] for day in dates]
        min_error = min((abs(float(claim) - number) for number in numbers), default=1)
        return min_error <= 10 ** -len(claim.partition(".")[2]) / 2 + 1e-9

    return [
        claim
        for claim_type, values in extract_claims(text).items()
        for claim in values
        if not is_supported(claim_type, claim)
    ]


def opener_faults(opener: str) -> list[str]:
    return [
        label
        for label, pattern in RULES.opener_patterns
        if matches_pattern(pattern, opener)
    ]


@dataclass
class LogLine:
    number: int
    document: dict

    def by(self, role: str) -> bool:
        return self.document.get("type") == role

    def field(self, key: str, *types: type):
        return get_typed_field(self.document.get("message"), key, *types)

    def blocks(self, *block_types: str) -> list[dict]:
        return filter_content_blocks(self.field("content", str, list), *block_types)

    @property
    def at(self) -> datetime | None:
        return parse_timestamp_field(self.document, "timestamp")

    @cached_property
    def prompt(self) -> str:
        is_metadata = any(
            get_typed_field(self.document, flag, bool)
            for flag in ("isMeta", "isCompactSummary")
        )
        if is_metadata or not self.by("user") or self.blocks("tool_result"):
            return ""
        parts = [
            compile_regex(parsing.TAGGED_SPAN_PATTERN).sub("", words_of(block)).strip()
            for block in self.blocks("text")
        ]
        return "\n".join(
            part
            for part in parts
            if part and not part.startswith(parsing.NOTICE_PREFIXES)
        )


def filter_content_blocks(content, *block_types: str) -> list[dict]:
    blocks = content if type(content) is list else [{"type": "text", "text": content}]
    return [
        block for block in blocks if get_typed_field(block, "type", str) in block_types
    ]


def words_of(block: dict) -> str:
    return get_typed_field(block, "text", str, default="")


@dataclass
class Step:
    name: str
    started_at: datetime | None
    ended_at: datetime | None = None
    result: str | None = None
    failed: bool = False
    note: str | None = None

    @property
    def tool(self) -> str:
        return self.name.removeprefix(RULES.score_tool_prefix)

    @property
    def seconds(self) -> float | None:
        return elapsed_seconds(self.started_at, self.ended_at)

    @property
    def summary(self) -> str:
        payload = load(self.result)
        result = self.result or ""
        if self.note or self.failed:
            return self.note or f"failed: {result:.90}"
        if payload is NOT_JSON and self.name != "ToolSearch":
            return f"{result:.60}" or "no result"
        if type(payload) is not dict:
            return "done"
        collection_fields = {
            "signals": get_typed_field(payload, "signals", list),
            "cubes": get_typed_field(payload, "cubes", list, dict),
        }
        fields = defaultdict(lambda: None, payload) | {
            key: len(items or ()) for key, items in collection_fields.items()
        }
        explain_template = "{organization_id}: box {box}, {signals} signals"
        templates = {
            "list_pqas": "{pqa_count} PQAs of {eligible_orgs} eligible, run {run_date}",
            "explain_account": (
                "not scored" if fields["scored"] is False else explain_template
            ),
            "query_metric": "{row_count} rows",
            "list_metrics": "{cubes} cubes on the menu",
        }
        return templates.get(self.tool, "done").format_map(fields)

    def leaves(self) -> Iterator[float | str]:
        payload = load(self.result)
        stack = [] if self.failed else [self.result if payload is NOT_JSON else payload]
        while stack:
            match stack.pop():
                case dict() as members:
                    stack += [
                        *members.values(),
                        *(
                            int(n)
                            for key in members
                            for n in compile_regex(claims.DAYS_SUFFIX_PATTERN).findall(
                                key
                            )
                        ),
                    ]
                case list() as items:
                    stack += items
                case str() as text:
                    yield from (
                        *map(float, extract_claims(text)["number"]),
                        *extract_claims(text)["date"],
                    )
                case number if type(number) in (int, float):
                    yield float(number)


def _parse_agent_step(line: LogLine, tool_call: dict, lines: list[LogLine]) -> Step:
    tool_results = [
        (
            result_line.at,
            "\n".join(
                map(words_of, filter_content_blocks(block.get("content"), "text"))
            ),
            block.get("is_error") is True,
        )
        for result_line in lines
        if result_line.by("user") and result_line.number > line.number
        for block in result_line.blocks("tool_result")
        if get_typed_field(block, "tool_use_id", str)
        == get_typed_field(tool_call, "id", str, default=NOT_JSON)
    ]
    return Step(
        get_typed_field(tool_call, "name", str, default="?"),
        line.at,
        *(tool_results[-1] if tool_results else ()),
    )
