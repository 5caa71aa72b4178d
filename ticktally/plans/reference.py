"""Reference SQL of the jobs, for DuckDB over the same input tables.

Each ``sql/<job>.sql`` states what the job of that name returns, written the
plain way (no chunking, no pre-aggregation); the test suite runs it in DuckDB
with the input tables registered as views under their names and compares the
rows with the Spark job. A first line ``-- with a b`` prepends the shared
common-table-expression files ``a.sql`` and ``b.sql``.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(job: str) -> str:
    body = (SQL_DIR / f"{job}.sql").read_text()
    first = body.splitlines()[0] if body else ""
    parts = []
    if first.startswith("-- with "):
        for name in first[len("-- with "):].split():
            parts.append((SQL_DIR / f"{name}.sql").read_text())
        body = body.split("\n", 1)[1]
    return "\n".join(parts + [body])


def reference_jobs() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
