"""Plain SQL statements of the queries whose result can be stated exactly.

Each file computes one query over views named after the marketplace tables,
in plain SQL (DuckDB dialect). Tests run it beside the Spark job and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
