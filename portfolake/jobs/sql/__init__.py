"""Reference SQL for DuckDB, one file per query.

Each ``<query>.sql`` file is the final SELECT of a query; it is appended to
the shared CTEs in ``stored_tables.sql``, which state what the loads store.
The SQL reads the landed tables as views named ``instruments``, ``prices``,
``trades``, ``fx_payloads`` and ``prefixes``.  Tests compare each Spark job
with its SQL.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "stored_tables"


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PRELUDE
    )


def reference_sql(name: str) -> str:
    """The complete statement for one query: the shared CTEs, then its SELECT.

    A query file may start with ``WITH`` to add CTEs of its own.
    """
    body = _text(name).strip()
    prelude = _text(PRELUDE).rstrip()
    if body.upper().startswith("WITH"):
        return prelude + ",\n" + body[4:].lstrip()
    return prelude + "\n" + body
