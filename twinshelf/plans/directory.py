"""Registry of all jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from twinshelf.plans import (
    builds,
    enrichment,
    evaluation,
    features,
    learning,
    loading,
    market,
    match_reports,
    matching,
    pricing,
    quality,
    questions,
    refreshes,
    search,
    streams,
    updates,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the job modules, keyed by name and in pipeline order."""
    build_modules = (builds, loading, enrichment, matching, features)
    report_modules = (
        match_reports,
        search,
        pricing,
        market,
        evaluation,
        quality,
        questions,
    )
    return {
        name: job
        for module in (
            *build_modules,
            *report_modules,
            updates,
            refreshes,
            streams,
            learning,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
