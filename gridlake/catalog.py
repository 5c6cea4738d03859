"""Every job by name: ``JOBS[name](spark, root)`` returns the job's DataFrame.

``root`` is the folder holding the landed tables (``meter_readings.parquet``,
``meter_messages.parquet``, ``meters.parquet``, ``zone_changes.parquet``). A job is any
public function of a module of :mod:`gridlake.plans` that takes a session and that folder first.
"""

from __future__ import annotations

import inspect
from types import ModuleType

from gridlake.plans import dashboard, dimensions, learning, pipelines, readings, series, streams, topic


def _jobs(module: ModuleType) -> dict:
    own = {n: f for n, f in vars(module).items() if inspect.isfunction(f) and f.__module__ == module.__name__ and not n.startswith("_")}
    return {n: f for n, f in own.items() if list(inspect.signature(f).parameters)[:2] == ["spark", "root"]}


JOBS = {n: f for module in (readings, series, dimensions, dashboard, topic, pipelines, learning, streams) for n, f in _jobs(module).items()}
