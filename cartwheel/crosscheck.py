"""Reference SQL implementations for cross-checking the queries on an independent engine.

Each ``.sql`` file is stored next to the code it verifies. It runs on DuckDB against the tables in a
data folder and favours readability over scalability.
"""

import re
from pathlib import Path

_ROOT = Path(__file__).parent

# Views that any statement may reference, in dependency order.
_SHARED_VIEWS = (
    "plans/checked_rows",
    "plans/valid_rows",
    "plans/enriched_rows",
    "plans/json_objects",
    "plans/checked_messages",
    "plans/valid_messages",
    "plans/enriched_messages",
    "operators/categorized_facts",
    "operators/session_steps",
)


def with_shared_views(sql: str) -> str:
    """Make a statement self-contained by prepending the shared views it uses as CTEs."""
    ctes: list[str] = []
    for view in reversed(_SHARED_VIEWS):
        name = Path(view).name
        if re.search(rf"\b{name}\b", "\n".join([sql, *ctes])):
            ctes.insert(0, f"{name} AS MATERIALIZED (\n{_read_sql_file(view)})")
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{sql})" if ctes else sql


def load_statement(name: str) -> str:
    """Load a SQL file such as ``reports/daily_kpis`` as a self-contained statement."""
    return with_shared_views(_read_sql_file(name))


def _read_sql_file(name: str) -> str:
    return (_ROOT / f"{name}.sql").read_text(encoding="utf-8")
