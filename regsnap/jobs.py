"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from regsnap.plans.analytics import jobs as analytics
from regsnap.plans.ingestion import jobs as ingestion
from regsnap.plans.lineage import jobs as lineage
from regsnap.plans.models import jobs as models
from regsnap.plans.monitoring import jobs as monitoring
from regsnap.plans.privacy import jobs as privacy
from regsnap.plans.profiling import jobs as profiling
from regsnap.plans.quality import jobs as quality
from regsnap.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingestion,
    models,
    privacy,
    quality,
    profiling,
    monitoring,
    lineage,
    analytics,
    streaming,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions of the ``jobs`` modules, keyed by name and in module order."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }
