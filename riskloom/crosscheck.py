"""DuckDB reference SQL for independently validating query results.

Each package keeps these statements in its ``sql`` directory, one relation per file. A
``-- uses: a, b`` line declares the relations that a file depends on.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path


def build_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement over the input tables for each relation, keyed by name."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in search_dirs
        for path in root.rglob("*.sql")
    }
    dependencies = {
        name: re.findall(r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.M)))
        for name, sql in sql_by_name.items()
    }

    def build_dependency_graph(name: str) -> dict[str, list[str]]:
        graph = {name: dependencies[name]}
        for dependency in dependencies[name]:
            graph |= build_dependency_graph(dependency)
        return graph

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in TopologicalSorter(build_dependency_graph(name)).static_order()
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
