"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<job>.sql`` file beside the jobs reads the raw tables registered as
views under their own names; ``%(name)s`` includes another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return re.sub(r"%\((\w+)\)s", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "member_purchases")
