"""Job discovery and lookup of each job's equivalent SQL query."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from leadlight import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Discover public functions that require only `(spark, data_dir)` and return a DataFrame."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }


def load_job_sql(job: Job) -> str | None:
    """Load the DuckDB query from the `.sql` file next to a job, or None if it has no equivalent."""
    sql_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required = [
        param.name
        for param in signature.parameters.values()
        if param.default is param.empty
    ]
    return (
        required == ["spark", "data_dir"] and signature.return_annotation is DataFrame
    )
