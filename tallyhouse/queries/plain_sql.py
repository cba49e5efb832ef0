"""The queries as plain SQL statements, for DuckDB with the tables registered as views."""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"
VIEW_FOLDER = SQL_FOLDER / "views"


def load_sql_statements(
    folder: Path = SQL_FOLDER, view_folders: Sequence[Path] = (VIEW_FOLDER,)
) -> dict[str, str]:
    """Load each SQL file in a folder as one statement, prepending the views it uses as CTEs."""
    views = {
        name: sql
        for view_folder in view_folders
        for name, sql in _read_sql_files(view_folder).items()
    }
    statements = {}
    for name, query in _read_sql_files(folder).items():
        ctes = ",\n".join(
            f"{view} AS (\n{views[view]})"
            for view in _resolve_view_dependencies(query, views)
        )
        statements[name] = f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query
    return statements


def _read_sql_files(folder: Path) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(folder.glob("*.sql"))
    }


def _resolve_view_dependencies(sql: str, views: dict[str, str]) -> list[str]:
    """Return a query's direct and transitive view dependencies in topological order."""
    referenced_views = [view for view in views if re.search(rf"\b{view}\b", sql)]
    dependencies = [
        dep
        for view in referenced_views
        for dep in (*_resolve_view_dependencies(views[view], views), view)
    ]
    return list(dict.fromkeys(dependencies))
