"""DuckDB reference SQL for the tram reports, used to check the Spark jobs.

Each ``<name>.sql`` file beside this module states one result in plain SQL
over the raw source tables (registered as views under their table names).
``reference_sql`` prefixes the shared derivation of the facts and the
dimensions (``trip_operation_facts.sql``) and the month list of the service
period, so every file can read ``facts``, ``facts_by_month``,
``calendar_months``, ``tram_dim``, ``malfunction_dim`` and ``driver_dim``.
"""

from __future__ import annotations

from importlib import resources

CALENDAR_CTES = """
calendar_months AS (
    SELECT CAST(y AS INTEGER) AS year, CAST(m AS INTEGER) AS month, CAST((y - 2023) * 12 + m - 1 AS INTEGER) AS position
    FROM range(2023, 2026) AS ty(y) CROSS JOIN range(1, 13) AS tm(m)
),
facts_by_month AS (
    SELECT *, CAST(id_date // 10000 AS INTEGER) AS year, CAST((id_date // 100) % 100 AS INTEGER) AS month FROM facts
)
"""


def _body(name: str) -> str:
    text = resources.files("starmart.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def reference_sql(name: str) -> str:
    """The complete DuckDB statement of ``<name>.sql``."""
    shared = _body("trip_operation_facts") + ",\n" + CALENDAR_CTES.strip()
    body = _body(name)
    if body[:4].upper() == "WITH":
        return "WITH " + shared + ",\n" + body[4:].lstrip()
    return "WITH " + shared + "\n" + body
