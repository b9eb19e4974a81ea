"""End-to-end jobs, one per published table, each reading raw feeds from a folder.

Some jobs ship an independent DuckDB statement of the same result
(``<table>.sql`` beside the job's module); ``reference_sql`` returns it. A
statement may name another table's result as ``{{table}}``.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str | None:
    """The DuckDB statement of table ``name``'s result, or None when there is none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({(reference_sql(m[1]) or '').strip().rstrip(';')})", text)


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
