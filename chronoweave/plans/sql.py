"""Reference SQL (DuckDB dialect) that states what some jobs return.

Each ``<name>.sql`` file beside this module is a query over the raw tables,
registered as views under their names, written independently of the Spark
plan, so tests can compare the two.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``.

    ``{{part}}`` placeholders are replaced by the shared ``_part.sql``
    sub-queries (for example the typed span events every trace query uses).
    """
    text = (_HERE / f"{name}.sql").read_text()
    for part in sorted(set(re.findall(r"\{\{(\w+)\}\}", text))):
        text = text.replace("{{" + part + "}}", reference_sql("_" + part).strip())
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
