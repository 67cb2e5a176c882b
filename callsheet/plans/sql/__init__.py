"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles and not optimized for scale.

``<module>/<job>.sql`` defines the job of that name, ``shared`` contains CTEs used by several jobs, and
``callsheet/streaming/sql`` defines the streaming-only tables. A file can query the input tables by name, as well as
the results of the dependencies listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parents[2].rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)\n", re.MULTILINE)

# Macros that cast a raw column, called as instant(column) and whole_number(column). Timestamps are timezone-naive UTC.
_MACROS = {
    "instant": r"""make_timestamp(epoch_us(try_cast(CASE
        WHEN regexp_full_match(@, ' *\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)? *')
        THEN trim(@) || if(regexp_matches(@, '(Z|[+-]\d\d:\d\d) *$'), '', 'Z') END AS TIMESTAMPTZ)))""",
    "whole_number": r"try_cast(CASE WHEN regexp_full_match(@, ' *[+-]?\d+ *') THEN @ END AS INT)",
}


def names() -> list[str]:
    return sorted(_SQL_FILES)


@cache
def _read_sql(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")


@cache
def _resolve_dependencies(text: str) -> dict[str, str]:
    """Return the SQL of a statement's transitive dependencies, keyed by name in topological order."""
    dependencies: dict[str, str] = {}
    for declared_names in _USES_PATTERN.findall(text):
        for name in declared_names.split(", "):
            dependencies |= _resolve_dependencies(_read_sql(name)) | {
                name: _read_sql(name)
            }
    return dependencies


def expand_sql(text: str) -> str:
    """Prepend dependencies as CTEs and expand macros, so the statement needs only the input tables."""
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_dependencies(text).items()
    )
    query = _USES_PATTERN.sub(
        "", f"WITH {ctes}\nSELECT * FROM (\n{text})" if ctes else text
    )
    return re.sub(
        rf"\b({'|'.join(_MACROS)})\((\w+)\)",
        lambda match: _MACROS[match[1]].replace("@", match[2]),
        query,
    )


def load_statement(name: str) -> str:
    return expand_sql(_read_sql(name))
