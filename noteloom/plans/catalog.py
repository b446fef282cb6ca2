"""Discovers jobs by name. Every public function defined in a topic module is a job."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

TOPICS = (
    "sync",
    "linking",
    "embedding",
    "refresh",
    "upkeep",
    "serving",
    "browsing",
    "searching",
    "indexing",
    "graph",
    "learning",
    "streams",
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    modules = [import_module(f"noteloom.plans.{topic}") for topic in TOPICS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
