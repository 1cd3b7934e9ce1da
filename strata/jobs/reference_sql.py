"""Reference SQL that states what a job returns, for testing the Spark jobs.

Each ``sql/<job>.sql`` file is a plain SQL query over the raw tables
(registered as views under their table names). A token ``@other@`` stands
for the parenthesised text of ``sql/other.sql``, so that a query can build
on another (for example the star on the dimensions).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_TOKEN = re.compile(r"@([a-z_0-9]+)@")


@cache
def reference_sql(name: str) -> str:
    """The SQL for job ``name`` with every ``@other@`` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _TOKEN.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
