"""Reference implementations of the plans in plain DuckDB SQL over the same tables.

The statements favour readability over performance, and the tests compare each plan's output with its statement's.
A ``{{name}}`` placeholder expands to the named statement as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", sql)


def load_statement(name: str) -> str:
    return expand_includes(
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
