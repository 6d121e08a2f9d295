"""Discovery of built-in jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tickmart.plans import (
    audits,
    indicators,
    loads,
    market,
    marts,
    models,
    runs,
    streams,
    upkeep,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by function name, in pipeline order."""
    return {
        name: job
        for module in (
            runs,
            loads,
            marts,
            upkeep,
            audits,
            indicators,
            market,
            models,
            streams,
        )
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
