"""Expected-result SQL (DuckDB dialect) stating what each exactly-defined query returns.

Each ``<name>.sql`` reads the feeds as tables named after them.  A file may
include another by writing ``{{ other_name }}`` where a subquery goes; the
included text is inlined in parentheses.  The test suite runs these
statements in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{\s*(\w+)\s*\}\}")


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The statement of ``name`` with its includes resolved."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    return _INCLUDE.sub(lambda m: f"({load(m.group(1))})", text)
