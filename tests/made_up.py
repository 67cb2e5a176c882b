"""Builders for small input tables. All accounts, people and conversations in the tests are synthetic."""

from __future__ import annotations

import json
from dataclasses import asdict
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from callsheet.sources.tables import SCHEMAS
from callsheet.sources.weights import DEFAULT_WEIGHTS

IN_WINDOW_TIMESTAMP = "2026-08-10 12:00:00+00:00"
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
}
_id_counter = count(1)


def weight(
    behavior: str,
    family: str,
    points: int,
    in_org: bool,
    in_user: bool,
    source: str = "event",
) -> dict:
    return dict(
        behavior=behavior,
        source=source,
        family=family,
        weight=points,
        in_org_score=in_org,
        in_user_score=in_user,
    )


WEIGHTS = list(map(asdict, DEFAULT_WEIGHTS.rules))


def org(
    organization_id: str, plan: str | None = "free", active: str | None = "True"
) -> dict:
    return dict(
        organization_id=organization_id,
        plan_type=plan,
        is_active=active,
        created_at="2026-01-01 00:00:00",
    )


def make_user(user_id: str, organization_id: str | None) -> dict:
    return dict(
        user_id=user_id,
        organization_id=organization_id,
        created_at="2026-01-02 00:00:00",
    )


def make_event(
    user_id: str | None,
    organization_id: str | None,
    name: str | None,
    at: str | None = IN_WINDOW_TIMESTAMP,
    **overrides,
) -> dict:
    fields = dict(
        user_id=user_id,
        organization_id=organization_id,
        event_name=name,
        event_timestamp=at,
    )
    return {"event_id": f"evt_{next(_id_counter):06d}", **fields, **overrides}


def make_ci_run(
    organization_id: str | None, at: str | None = IN_WINDOW_TIMESTAMP, **overrides
) -> dict:
    fields = dict(
        project_id="project_1",
        organization_id=organization_id,
        created_at=at,
        status="success",
    )
    return {"pipeline_id": f"pipeline_{next(_id_counter):06d}", **fields, **overrides}


def outcome(
    organization_id: str | None,
    result: str | None,
    run_date: str | None = "2026-08-31",
    **overrides,
) -> dict:
    fields = dict(
        logged_at_utc="2026-09-01 09:00:00",
        organization_id=organization_id,
        run_date=run_date,
        outcome=result,
    )
    return {
        "outcome_id": f"{next(_id_counter):08x}",
        **fields,
        "is_test": "false",
        **overrides,
    }


def make_message(
    role: str,
    content,
    at: str | None = "2026-08-10T12:00:00Z",
    message: dict | None = None,
    **overrides,
) -> dict:
    return {
        "type": role,
        "timestamp": at,
        "message": {"content": content, **(message or {})},
        **overrides,
    }


def text(content) -> dict:
    return {"type": "text", "text": content}


def make_tool_call(call_id, name="mcp__scores__list_pqas") -> dict:
    return {"type": "tool_use", "id": call_id, "name": name, "input": {}}


def make_tool_result(call_id, content, **overrides) -> dict:
    return {
        "type": "tool_result",
        "tool_use_id": call_id,
        "content": content,
        **overrides,
    }


def make_log_rows(file_name: str, *lines: dict | str | None) -> list[dict]:
    """Build rows for the run log table. Dicts are serialized to JSON; other values are passed through unchanged."""
    contents = [json.dumps(line) if isinstance(line, dict) else line for line in lines]
    return [
        dict(file_name=file_name, line_no=line_no, content=line)
        for line_no, line in enumerate(contents, 1)
    ]


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all tables to ``data_dir`` and return its path. Omitted tables are empty, except for default weights."""
    for table, rows in {
        **dict.fromkeys(SCHEMAS, []),
        "signal_weights": WEIGHTS,
        **tables,
    }.items():
        write_table(data_dir / f"{table}.parquet", table, rows)
    return str(data_dir)


# Four eligible accounts, so that ranks land exactly on 2/3, and two high-activity accounts that must be excluded.
A, B, C, D, ENTERPRISE, INACTIVE = (f"org_000{number}" for number in range(1, 7))
EXAMPLE_TABLES = {
    "organizations": [
        org(A),
        org(B, "scale"),
        org(C),
        org(D),
        org(ENTERPRISE, "enterprise"),
        org(INACTIVE, active="False"),
    ],
    "org_users": [
        make_user("u1", A),
        make_user("u2", A),
        make_user("u3", B),
        make_user("u4", C),
        make_user("u5", ENTERPRISE),
        make_user("u6", INACTIVE),
    ],
    "product_events": [
        *(
            make_event("u1", A, name)
            for name in ("use_parallelism", "start_trial", "start_trial")
        ),
        *(make_event("u2", A, name) for name in ("view_docs", "visit_pricing")),
        *(make_event("u3", B, name) for name in ("invite_member", "run_test")),
        make_event("u4", C, "visit_pricing"),
        *(
            make_event("u5", ENTERPRISE, name)
            for name in 9 * ("use_parallelism", "visit_pricing")
        ),
        *(
            make_event("u6", INACTIVE, name)
            for name in 9 * ("use_parallelism", "visit_pricing")
        ),
    ],
    "ci_projects": [dict(project_id="project_1", organization_id=A)],
    "ci_pipelines": [
        make_ci_run(account) for account in (A, A, A, B, B, C, ENTERPRISE)
    ],
}
