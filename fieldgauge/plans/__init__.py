"""Predefined analyses of an insurance warehouse that is exported as one Parquet dataset per table.

Each plan is a function of ``(spark, folder)`` that applies the library's generic operators and jobs
to the warehouse's tables and columns. Plans write any output to a new location in the cluster's
shared folder. Where a plan can be expressed in plain SQL, ``sql/<plan>.sql`` holds a DuckDB
reference query, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions of this package's plan modules, keyed by name."""
    module_names = [
        entry.name
        for entry in pkgutil.iter_modules(__path__)
        if entry.name != "warehouse"
    ]
    return {
        name: function
        for module in (
            import_module(f"{__name__}.{module_name}") for module_name in module_names
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql(package: str = __name__) -> dict[str, str]:
    """Load the DuckDB reference queries from a package's ``sql`` folder, keyed by plan name."""
    sql_files = sorted(
        files(package).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in sql_files
    }
