"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour obvious correctness over performance. They document the queries and provide
the expected results in tests. No job runs them.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_plain_sql(query: Callable) -> str | None:
    """Load `sql/<name>.sql` next to the module defining `query`, or return None if it is missing.

    The statement reads from views named after the input tables.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    """Read a SQL file, replacing each `${name}` with the package's statement of that name."""

    def render_subquery(placeholder: re.Match) -> str:
        (included_path,) = _PACKAGE.glob(f"*/sql/{placeholder[1]}.sql")
        return f"(\n{_expand_sql_template(included_path)})"

    return re.sub(r"\$\{(\w+)\}", render_subquery, path.read_text(encoding="utf-8"))
