"""Reference SQL for DuckDB that states what the batch jobs return.

Each file is named after the job it describes and reads the landed tables as
views named ``meter_readings``, ``meter_messages``, ``meters`` and
``zone_changes``. Timestamps come out as UTC wall-clock ``TIMESTAMP``.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
