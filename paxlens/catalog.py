"""Registry of built-in reports and jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from paxlens.plans import (
    assessment,
    decisions,
    experiments,
    explanation,
    exploration,
    features,
    ingest,
    inspection,
    quality,
    report,
    resampling,
    stages,
    streams,
    studies,
)

Job = Callable[..., DataFrame]

# Listed in project workflow order.
JOB_MODULES = (
    ingest,
    features,
    quality,
    exploration,
    report,
    resampling,
    stages,
    studies,
    experiments,
    inspection,
    assessment,
    explanation,
    decisions,
    streams,
)


def discover_jobs(module) -> dict[str, Job]:
    """Find a module's public functions with signature ``(spark, data_dir, ...) -> DataFrame``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}
