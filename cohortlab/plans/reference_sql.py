"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``sql/NAME.sql`` file computes the result of the job NAME over the raw
sheet tables registered as views under their table names.  The files serve
as independent checks of the Spark jobs.  ``@@other@@`` inlines the query of
``sql/other.sql`` as a subquery, so shared steps are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"@@([a-z0-9_]+)@@")


def reference_sql(name: str) -> str:
    """The SQL text of `name` with every include expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def reference_names() -> list[str]:
    """Names of the jobs that have reference SQL (helper files start with an underscore)."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
