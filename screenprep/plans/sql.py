"""SQL statements (DuckDB dialect) that state what a job returns, kept beside the plans.

They serve as independent checks of the Spark jobs over the same tables,
registered as views under the table names.  ``{{name}}`` inside a statement
stands for the statement ``name`` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent / "sql"
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement(name: str) -> str:
    """The SQL text of ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: f"({statement(m.group(1))})", text)


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
