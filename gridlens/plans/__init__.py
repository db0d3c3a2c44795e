"""Ready-made jobs.

Each job takes ``(spark, data_dir)``, where ``data_dir`` holds the tables as
``<name>.parquet``, and returns a DataFrame. Jobs that write files put them in
this application's checkpoint folder (see :mod:`gridlens.session`) and return
what they read back.

Where a job's result can be stated in SQL, the statement is kept beside it in
``plans/sql/<job>.sql``: the same result written for DuckDB over the tables
registered as views under their names. The tests compare the two.
"""

from __future__ import annotations

import inspect
from importlib import import_module, resources


def reference_sql() -> dict[str, str]:
    """SQL statements of job results, keyed by job name."""
    out = {}
    folder = resources.files("gridlens.plans") / "sql"
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out


def jobs() -> dict:
    """Every ready-made job, keyed by name (for tests and tools)."""
    modules = [import_module(f"gridlens.plans.{m}") for m in (
        "catalog_jobs", "distribution_jobs", "export_jobs", "geometry_jobs", "ranking_jobs", "router", "zonal_jobs")]
    return {name: fn for m in modules for name, fn in inspect.getmembers(m, inspect.isfunction)
            if fn.__module__ == m.__name__ and not name.startswith("_")}
