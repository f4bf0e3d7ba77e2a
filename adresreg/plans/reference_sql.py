"""Reference SQL kept beside the query code.

Some queries are also stated as plain SQL over the register tables
(``{query}.sql`` in this folder).  The tests run that SQL with DuckDB over
views named after the tables and compare it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text of every ``.sql`` file beside the plans."""
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
