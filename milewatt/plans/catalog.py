"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from milewatt.plans import (
    energy,
    households,
    loading,
    merging,
    modelling,
    quality,
    steps,
    streams,
    study,
    travel,
    vehicles,
)

JOB_MODULES = (
    study,
    travel,
    vehicles,
    households,
    energy,
    quality,
    modelling,
    loading,
    merging,
    streams,
    steps,
)

# Every public function defined in one of JOB_MODULES is registered as a job.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_job_sql(job_name: str) -> str | None:
    """Return a job's reference SQL query, or ``None`` if it has none."""
    return getattr(inspect.getmodule(JOBS[job_name]), f"{job_name.upper()}_SQL", None)
