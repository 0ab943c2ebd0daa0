"""Load the DuckDB SQL statements that accompany the queries."""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)((?: [^{}]*)?)\}\}")


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` with that file's statement, in parentheses.

    ``{{name first; second}}`` also substitutes its arguments for ``$1`` and ``$2`` in that file.
    """

    def render_include(match: re.Match) -> str:
        arguments = [argument.strip() for argument in match[2].split(";")]
        text = re.sub(
            r"\$(\d)",
            lambda placeholder: arguments[int(placeholder[1]) - 1],
            load_statement(match[1]),
        )
        return f"({text.strip()})"

    return _INCLUDE_PATTERN.sub(render_include, sql)


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` with includes expanded. It expects views named after the landing tables."""
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    return expand_includes(path.read_text(encoding="utf-8"))
