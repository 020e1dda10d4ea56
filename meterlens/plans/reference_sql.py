"""DuckDB statements that state independently what some queries return.

Each ``sql/<query>.sql`` file is written against views named like the tables
(``meter_readings``, ``charger_meters``, ``dashboard_requests``) and uses the same
dashboard view as :mod:`meterlens.plans.queries`. Tests run them with DuckDB over
the same Parquet files and compare rows with the Spark results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("meterlens.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    return (resources.files("meterlens.plans") / "sql" / f"{name}.sql").read_text()


def all_statements() -> dict[str, str]:
    return {name: statement(name) for name in available()}
