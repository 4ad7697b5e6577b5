"""Reference SQL (DuckDB dialect) stating what some queries return.

Each file in the sql folder is named after the query it describes and reads
views named after the source tables: transaction_records, customer_records
and transaction_messages. The tests compare the Spark queries with them.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("paylens.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
