"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tunefold.plans import (
    diagnostics,
    evaluation,
    experiments,
    indexing,
    migration,
    preparation,
    profiling,
    serving,
    staged,
    tastes,
    training,
    updating,
)
from tunefold.streaming import ingest, learning, monitoring

Jobs = dict[str, Callable[..., DataFrame]]

_MODULES = (
    profiling,
    indexing,
    preparation,
    training,
    updating,
    evaluation,
    diagnostics,
    serving,
    tastes,
    experiments,
    staged,
    migration,
    ingest,
    monitoring,
    learning,
)

# Each module lists its jobs in ``__all__``.
JOBS: Jobs = {
    name: getattr(module, name) for module in _MODULES for name in module.__all__
}
