"""Generate a small synthetic dataset with frequent data quality issues of nearly every kind.

Values are sampled from small pools, so ties, conflicting duplicates, orphaned records and window boundary cases are
common. The log lines and drafts are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from pathlib import Path
from random import Random

from callsheet.run_calendar import SCORED_RUNS
from callsheet.vocabulary import CALL_OUTCOMES, EVENT_NAMES
from tests import made_up
from tests.made_up import (
    make_log_rows,
    make_message,
    text,
    make_tool_call,
    make_tool_result,
)

ORGS = [f"org_{number:07d}" for number in range(1, 41)]
USERS = [f"user_{number:03d}" for number in range(1, 121)]
PROJECTS = [f"project_{number}" for number in range(12)]
RUNS = [f"pipeline_{number}" for number in range(300)]
WORKFLOWS = [f"workflow_{number}" for number in range(150)]

EDGE_CASE_TIMESTAMPS = (
    None,
    "",
    "n/a",
    "2026-02-30 10:00:00+00:00",
    "2026-08-01",
    "2026-08-01 24:00:00",
    "2026-06-03 00:00:00+00:00",
    "2026-06-03 01:59:59+02:00",
    "2026-08-31T23:59:59.999Z",
    "2026-08-31 19:00:00-05:00",
    " 2026-08-24 23:59:59 ",
    "2026-08-25T00:00:00.5Z",
    "2026-09-15 08:00:00.25+00:00",
    "1969-12-31 23:59:59.5",
)
EDGE_CASE_NUMBERS = (
    None,
    "",
    "n/a",
    "-5",
    "0",
    " 17 ",
    "+3",
    "1.5",
    "2147483648",
    "60",
    "600",
)
SENTENCES = (
    "From the run of 2026-08-31, 12 of 1,234.5 accounts qualify (3.14, 3.1 or 3%).",
    "1. org_0057 was seen on 08-31 at 2026-08-30T10:00:00.000Z, ticket #44, model x86_64.",
    "It grew -7 in 90 days; 5 and 5.0 agree, 4.5 and 0.05 are halves, 99999999999999999999 is long.",
    "Size 5² or ½ or ٣ or 1️⃣ or é7 or 7é or 𝐀8.\r2) not a marker",
    "These scores are v0 and unvalidated.",
    "The V0 score isn’t yet\u00a0validated.",
    "That is worth $ 5, or 1,200 USD, to BRINDLE wick.",
    'Openers:\n\n- “What are you building next?” or "How is it going?"\n* Is the build slow?\n\n- dropped',
    "One opener:\r\n 1) You looked at our pricing pages last week?\r\n2. May we help with the trial?\nThe end\n- x",
    "What is your team hoping for?",
    "Your trial began.",
    "No openers today.",
    " \u2003\n",
    "",
)
RESULTS = (
    json.dumps(
        {
            "run_date": "2026-08-31",
            "pqa_count": 12,
            "eligible_orgs": 1234.5,
            "events_90d": True,
            "7": None,
        }
    ),
    json.dumps(
        {
            "organization_id": "org_0057",
            "box": "pqa",
            "signals": [{"share": 3.14159, "note": 'a "4" \\ 6\n- 8'}],
        }
    ),
    json.dumps(
        {
            "scored": False,
            "pinned_run_date": "2026-08-24T00:00:00",
            "deep": [[[[{"x": [-7, 1e3, -0.0]}]]]],
        },
        indent=1,
    ),
    json.dumps({"row_count": 5, "cubes": {"a": 1, "b_7d": "é 4.45 on 2026-08-30"}}),
    '{"row_count": 3, "row_count": 3}',
    '{"row_count": 3} and then some',
    "3 files found on 2026-08-31",
    '"just 12 words"',
    '["notes", 0.1, true]',
    "1] 2",
    "1, 2",
    "null",
    '{"cut": "off',
    "🙂" * 100,
    "",
)
TOOLS = (
    *(
        f"mcp__scores__{name}"
        for name in ("list_pqas", "explain_account", "query_metric", "list_metrics")
    ),
    "ToolSearch",
)
WRONG_TYPES = (None, 7, True, "true", [], {})


class _RandomValueGenerator(Random):
    def mostly(
        self, typical_values, edge_cases=(None, "", "unknown"), odd_share: float = 0.1
    ):
        return self.choice(edge_cases if self.random() < odd_share else typical_values)

    def skewed(self, keys: list[str]) -> str | None:
        """Sample from a skewed distribution in which the first key accounts for about a third of the values."""
        return keys[0] if self.random() < 1 / 3 else self.mostly(keys)

    def time(self) -> str | None:
        day = date(2026, 8, 31) - timedelta(days=self.randrange(0, 150, 3))
        return self.mostly([f"{day} 12:00:00+00:00"], EDGE_CASE_TIMESTAMPS, 0.2)

    def loose(self, *typical_values):
        return self.mostly(typical_values, WRONG_TYPES)

    def prose(self) -> str:
        return "\n".join(self.choices(SENTENCES, k=self.randint(1, 3)))

    def usage(self):
        counters = (
            "input_tokens",
            "cache_creation_input_tokens",
            "cache_read_input_tokens",
            "output_tokens",
        )
        return self.loose(
            {
                name: self.loose(1, 20, 300)
                for name in self.sample(counters, self.randint(1, 4))
            }
        )


def _events(rng: _RandomValueGenerator) -> list[dict]:
    event_names = (*EVENT_NAMES, *3 * ("visit_pricing", "start_trial", "view_docs"))
    return [
        dict(
            event_id=f"evt_{rng.mostly(range(1500), [0], 0.05)}",
            user_id=rng.skewed(USERS),
            organization_id=rng.skewed(ORGS),
            event_name=rng.mostly(
                event_names, (None, "View_Docs", " signup", "pipelines_run")
            ),
            event_timestamp=rng.time(),
            project_id=rng.mostly(PROJECTS, odd_share=0.5),
            plan_type=rng.mostly(["free", "scale"]),
            country=rng.mostly(["DE", "US"]),
            device_type=rng.mostly(["laptop"]),
            source=rng.mostly(["docs", "google"]),
        )
        for _ in range(1800)
    ]


def _make_ci_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    def make_base_row() -> dict:
        status = rng.mostly(["success", "failed", "canceled", "running"])
        return dict(
            project_id=rng.skewed(PROJECTS),
            organization_id=rng.skewed(ORGS),
            status=status,
        )

    def make_timestamped_row(*columns: str) -> dict:
        return {
            **make_base_row(),
            **{column: rng.time() for column in columns},
            "duration_seconds": rng.choice(EDGE_CASE_NUMBERS),
        }

    job_names = ["unit-tests", "integration-tests", "lint"]
    return {
        "ci_projects": [
            {
                **make_timestamped_row("created_at"),
                "project_id": project_id,
                "repo_provider": rng.mostly(["github"]),
            }
            for project_id in PROJECTS
        ],
        "ci_pipelines": [
            {
                **make_timestamped_row("created_at", "updated_at"),
                "pipeline_id": rng.choice(RUNS),
            }
            for _ in range(450)
        ],
        "ci_workflows": [
            {
                **make_timestamped_row("created_at"),
                "workflow_id": workflow_id,
                "pipeline_id": rng.skewed(RUNS),
            }
            for workflow_id in WORKFLOWS
        ],
        "ci_jobs": [
            dict(
                make_timestamped_row("started_at", "stopped_at"),
                job_id=f"job_{n}",
                workflow_id=rng.skewed(WORKFLOWS),
                job_name=rng.mostly(job_names),
            )
            for n in range(300)
        ],
    }


def _make_sales_tables(rng: _RandomValueGenerator) -> dict[str, list[dict]]:
    notes = (
        None,
        "",
        " \u00a0",
        'said "no", then\r\nyes \\',
        "x" * 300,
        "é" * 301,
        "\ttabbed\u2003 note ",
    )
    calls = [
        made_up.outcome(
            rng.mostly(
                ORGS,
                (
                    None,
                    "",
                    " ",
                    f"\u00a0{ORGS[1]} ",
                    f"\t{ORGS[2]}",
                    "ORG_0000003",
                    "org_12",
                    "org_9999",
                ),
            ),
            rng.mostly(
                (*CALL_OUTCOMES, "meeting_booked"),
                (None, "", " ", " Meeting_Booked", "not_called", "maybe"),
            ),
            rng.mostly(
                list(map(str, SCORED_RUNS)),
                (None, "2026-08-25", "31.08.26", "2026-08-31\u00a0", "2026-02-30"),
            ),
            logged_at_utc=rng.mostly(["2026-09-01 09:00:00", "2026-09-02 09:00:00"]),
            note=rng.choice(notes),
            is_test=rng.mostly(["false"], (None, "", "yes", " TRUE ", "true"), 0.2),
        )
        for _ in range(260)
    ]
    crm_accounts = [
        dict(
            organization_id=org_id,
            account_name=f"Account {org_id}",
            account_owner=rng.choice([None, "owner_1"]),
            is_pqa=rng.choice([True, True, False, None]),
            contact_user_id=rng.choice([None, "user_001", "user_002"]),
            reason_1=rng.choice([None, "stale"]),
            reason_3="stale",
        )
        for org_id in (*rng.sample(ORGS, 25), "org_gone")
    ]
    drafts = [
        dict(
            draft_id=draft_id,
            run_date=rng.choice(SCORED_RUNS[-2:]),
            organization_id=rng.mostly(ORGS, [None]),
            field=rng.choice(["summary", "why", "opener"]),
            sentence=rng.mostly(
                [
                    *SENTENCES,
                    "Active for 90 days up to 08-31.",
                    "The list of 2026-08-31.",
                ],
                [None],
            ),
        )
        for draft_id in range(400)
    ]
    return {
        "call_outcomes": calls,
        "crm_accounts": crm_accounts,
        "brief_drafts": drafts,
    }


def _make_session_line(rng: _RandomValueGenerator) -> dict | str | None:
    def make_content_block():
        result = rng.choice(RESULTS)
        content = rng.loose(
            result, [text(result)], [text(result), {"type": "image"}, text(None), 5]
        )
        return rng.loose(
            text(rng.loose(rng.prose())),
            {"type": "thinking"},
            make_tool_call(rng.loose("a", "b", "c"), rng.loose(*TOOLS)),
            make_tool_result(
                rng.loose("a", "b", "c"),
                content,
                is_error=rng.mostly([False], (True, *WRONG_TYPES), 0.3),
            ),
        )

    prompts = (
        "Whom do I call?",
        "<note a='1'>x\n</note> And why? <b>y</b>",
        "<open",
        "Caveat: none",
        "[Request interrupted]",
    )
    flags = {
        name: rng.loose(False) for name in ("isSidechain", "isMeta", "isCompactSummary")
    }
    message = {
        "id": rng.loose("m1", "m2", ""),
        "model": rng.loose("lm-1", "lm-2", ""),
        "usage": rng.usage(),
    }
    blocks = [make_content_block() for _ in range(rng.randint(0, 4))]
    role = rng.loose("user", "assistant")
    if role == "user" and rng.random() < 0.8:
        blocks.append(make_tool_result(rng.choice("abc"), rng.choice(RESULTS)))
    content = rng.loose(
        blocks, blocks, blocks, rng.choice(prompts) if role == "user" else rng.prose()
    )
    line = make_message(
        role, content, rng.time(), message, uuid=rng.loose("x", "y"), **flags
    )
    return rng.mostly(
        [line],
        (
            None,
            "",
            "[1]",
            '{"type": "user", "message": "hi"}',
            json.dumps(line) + "}",
            json.dumps(line)[:-1],
        ),
    )


def _make_run_record(rng: _RandomValueGenerator) -> dict | str:
    def make_step():
        timestamps = {"start": rng.time(), "end": rng.time()}
        summary = rng.mostly([None], ("", "noted", 5), 0.3)
        return rng.loose(
            dict(
                timestamps,
                name=rng.loose(*TOOLS),
                result=rng.loose(*RESULTS),
                error=rng.loose(False),
                summary=summary,
            )
        )

    fields = {
        "name": rng.loose("monday-brief", ""),
        "question": rng.loose("Who is on the list? " * 15),
        "started_at": rng.time(),
        "ended_at": rng.time(),
        "steps": rng.loose([make_step() for _ in range(rng.randint(0, 4))]),
        "answer": rng.loose(rng.prose()),
        "openers": rng.loose(
            None, [], [rng.choice(SENTENCES), rng.loose("What is next?")]
        ),
        "models": rng.loose(["lm-2", "lm-1", "lm-2", 3]),
        "writer": rng.loose("template"),
        "usage": rng.usage(),
        "cost_usd": rng.loose(0.125, 2),
    }
    return rng.mostly([json.dumps(fields, indent=2)], ("{}", "[]", '{"name": "cut'))


def write_messy_tables(output_dir: Path, seed: int = 7) -> str:
    rng = _RandomValueGenerator(seed)
    plans = ["free", "free", "Free", "scale", "performance"]
    organizations = [
        dict(
            made_up.org(
                org_id,
                rng.mostly(plans, (None, "ENTERPRISE")),
                rng.mostly(["True", " true "], (None, "False", "yes")),
            ),
            organization_name=rng.choice(['A, "B"\nC\\', " 名前 ", "", "#1"]),
            country=rng.mostly(["DE", "US"]),
            created_at=rng.time(),
        )
        for org_id in ORGS
    ]
    users = [
        dict(
            made_up.make_user(user_id, rng.skewed(ORGS[:34])),
            country=rng.mostly(["DE"]),
            source="docs",
            created_at=rng.time(),
        )
        for user_id in USERS
    ]
    edge_case_weights = [
        made_up.weight("failed_pipeline", "usage", -1, True, True),
        made_up.weight("create_project", "setup", 2, True, True),
        made_up.weight("run_test", "usage", 0, True, False),
    ]
    excluded_behaviors = {"signup", *(rule["behavior"] for rule in edge_case_weights)}
    logs = [
        make_log_rows(
            f"session-é{n}.x.jsonl",
            *[_make_session_line(rng) for _ in range(120 if n else 700)],
        )
        for n in range(12)
    ]
    logs += [make_log_rows(f"brief-{n}.json", _make_run_record(rng)) for n in range(50)]
    renumbered_lines = [
        {**row, "line_no": row["line_no"] * 97} for rows in logs for row in rows
    ]
    tables = dict(
        organizations=organizations,
        org_users=users,
        product_events=_events(rng),
        signal_weights=[
            rule
            for rule in made_up.WEIGHTS
            if rule["behavior"] not in excluded_behaviors
        ]
        + edge_case_weights,
        run_logs=rng.sample(renumbered_lines, len(renumbered_lines)),
        **_make_ci_tables(rng),
        **_make_sales_tables(rng),
    )
    _add_newly_qualified_account(tables)
    return made_up.write_tables(output_dir, **tables)


def _add_newly_qualified_account(tables: dict[str, list[dict]]) -> None:
    """Add an account that qualifies only in the last week and has no user to assign as its contact."""
    new_org_id = "org_0000100"
    last_week = "2026-08-28 12:00:00"
    tables["organizations"].append(made_up.org(new_org_id))
    tables["product_events"] += [
        made_up.make_event(None, new_org_id, "visit_pricing", last_week)
        for _ in range(40)
    ]
    tables["ci_pipelines"] += [
        made_up.make_ci_run(new_org_id, last_week) for _ in range(60)
    ]
