"""Independent SQL statements of what jobs return, for testing.

Each ``casetrend/plans/sql/<job>.sql`` file states, in DuckDB SQL over the
source tables registered as views under their own names, the rows the job
of the same name returns. They exist to check the Spark plans against a
second engine, not to run in production.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text for every job with a reference statement."""
    folder = resources.files("casetrend.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
