"""DuckDB SQL equivalents of the jobs, for cross-checking results on input tables that fit on one machine.

Each statement is a file in an ``sql`` folder next to the jobs and assumes the job's default options. A statement
can select from another statement by name.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

STATEMENT_PATHS = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def load_statement(name: str) -> str:
    """Return the SQL for the named statement, with its dependencies included as CTEs in topological order."""
    sql_by_name = {}
    dependencies = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = STATEMENT_PATHS[current].read_text()
        dependencies[current] = [
            table
            for table in re.findall(r"(?:FROM|JOIN) (\w+)", sql_by_name[current])
            if table in STATEMENT_PATHS
        ]
        pending += dependencies[current]
    ctes = ",\n".join(
        f"{table} AS (\n{sql_by_name[table]})"
        for table in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
