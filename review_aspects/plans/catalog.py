"""Registry of all predefined jobs, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from review_aspects.plans import (
    bands,
    counting_rules,
    deliveries,
    dictionaries,
    feed,
    films,
    models,
    opinions,
    report,
    streams,
)

_JOB_MODULES = (
    report,
    feed,
    counting_rules,
    bands,
    opinions,
    dictionaries,
    films,
    deliveries,
    streams,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
