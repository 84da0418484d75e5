"""Reference SQL for validating job output against another engine.

Each ``.sql`` file is stored next to its job and is written for DuckDB and the default study, using
views named after the source tables. The queries favour obvious correctness over performance and
share no code with the Spark implementation. A ``-- uses:`` directive lists the statements that a
file reads as tables. A ``-- then:`` directive names a downstream statement that reads the file's
output as the table ``cells`` and produces the final result.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all statements."""
    return sorted(_FILES)


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query."""
    return prepend_dependencies(_FILES[name].read_text())


def prepend_dependencies(sql: str) -> str:
    """Prepend a query's dependencies as CTEs and apply any ``-- then:`` directive."""
    ctes = _resolve_dependencies(sql)
    for name in re.findall(r"^-- then: (.*)$", sql, re.MULTILINE):
        ctes["cells"], sql = sql, _FILES[name].read_text()
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{query})" for name, query in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql


def _resolve_dependencies(sql: str) -> dict[str, str]:
    dependencies = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            query = _FILES[name].read_text()
            dependencies |= _resolve_dependencies(query) | {name: query}
    return dependencies
