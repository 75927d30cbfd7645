"""DuckDB statements that state what a query returns, used as independent checks.

Each ``<query>.sql`` file beside this module computes the result of the
query of the same name over the tables registered as views under their
names.  ``{common}`` inside a file expands to the shared definitions in
``common.sql`` (clean, enriched and scored rows under stored model 1 and
config 1).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def statement(name: str) -> str:
    """The SQL of one query, with the shared definitions expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    if "{common}" in text:
        text = text.replace("{common}", (_HERE / "common.sql").read_text().strip().rstrip(",").rstrip())
    return text


def oracle_queries() -> dict[str, str]:
    """All query statements, by query name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != "common"}
