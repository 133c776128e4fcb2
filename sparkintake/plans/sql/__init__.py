"""DuckDB SQL stating what some jobs return, over the landing tables registered as views by name.

Used as an independent check of the Spark jobs: the SQL shares no parsing
code with them.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder, with other statements in the place of their ``{name}``."""
    return with_statements((_HERE / f"{name}.sql").read_text())


def with_statements(text: str) -> str:
    """``text`` with each ``{name}`` replaced by that statement of this folder, in parentheses."""
    return re.sub(r"\{([a-z]\w*)\}", lambda m: f"({statement(m[1])})", text)
