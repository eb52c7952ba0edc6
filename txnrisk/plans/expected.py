"""DuckDB reference queries that define each job's expected result for the tests.

A job's query is stored next to its code as ``<job name>.sql`` and reads the input tables by name.
A ``$name`` placeholder in a query expands to the subquery in ``subqueries/<name>.sql``.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_PLANS_DIR = Path(__file__).parent
_SUBQUERIES_DIR = _PLANS_DIR / "subqueries"


class _SubqueryLoader(dict):
    def __missing__(self, name: str) -> str:
        return _render_sql_template(_SUBQUERIES_DIR / f"{name}.sql")


def _render_sql_template(path: Path) -> str:
    return Template(path.read_text(encoding="utf-8").strip()).safe_substitute(
        _SubqueryLoader()
    )


def load_expected_sql() -> dict[str, str]:
    """Load the reference queries by job name. Jobs with fitted or approximate results have none."""
    paths = sorted(
        path for path in _PLANS_DIR.glob("*/*.sql") if path.parent != _SUBQUERIES_DIR
    )
    return {path.stem: _render_sql_template(path) for path in paths}
