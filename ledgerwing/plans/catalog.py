"""Discover jobs by collecting the public functions of the job modules."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from ledgerwing.plans import (
    cleaning,
    clusters,
    dates,
    descriptions,
    features,
    flight_files,
    flights,
    invoice_files,
    layouts,
    lines,
    messages,
    packing,
    profiles,
    samples,
    spend,
)

MODULES = (
    invoice_files,
    flight_files,
    spend,
    features,
    clusters,
    cleaning,
    profiles,
    lines,
    descriptions,
    dates,
    packing,
    messages,
    flights,
    samples,
    layouts,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs keyed by name, in module order."""
    return {
        name: member
        for module in MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
