"""Predefined jobs over the application's tables.

Every job takes ``(spark, data_dir)`` and returns its main result. Jobs that also write tables, models
or logs take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
A ``.sql`` file next to a job holds the equivalent DuckDB query, and the tests compare their results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]


def get_all_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    return discover_jobs(
        *(
            importlib.import_module(module_info.name)
            for module_info in pkgutil.walk_packages(__path__, f"{__name__}.")
        )
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in the given job modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def statement(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query, if any. The query expects views named after the tables."""
    sql_file = resources.files(job.__module__) / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
