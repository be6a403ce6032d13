"""Discover the available plans and index them by name."""

from __future__ import annotations

import inspect

from motionsift.plans import (
    evaluation,
    ingest,
    preparation,
    profiling,
    scoring,
    signals,
    streams,
    training,
)
from motionsift.plans.inputs import Plan


def discover_plans() -> dict[str, Plan]:
    return {
        name: function
        for module in (
            ingest,
            preparation,
            training,
            scoring,
            evaluation,
            streams,
            signals,
            profiling,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
