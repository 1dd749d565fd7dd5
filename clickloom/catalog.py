"""Job registry: every `(spark, data_dir)` function in the job packages, plus the streaming jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from clickloom.config import AccountKeys
from clickloom.schemas import EVENT_FACTS, RAW_EVENTS
from clickloom.streaming import events, marts, visitors

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "streaming", "models")

# Maps each target table to its streaming job and the schema of its input files.
STREAMING_JOBS = {
    "flat": (events.keep_flat_table, RAW_EVENTS),
    "events": (events.keep_distinct_events, RAW_EVENTS),
    "sessions": (visitors.keep_session_traffic, RAW_EVENTS),
    "identities": (visitors.keep_identity_map, RAW_EVENTS),
    "visits": (visitors.keep_visits, RAW_EVENTS),
    "page_windows": (marts.keep_page_windows, RAW_EVENTS),
    "main_mart": (marts.keep_main_mart, EVENT_FACTS),
    "content_mart": (marts.keep_content_mart, EVENT_FACTS),
    "company_dimension": (marts.keep_company_dimension, EVENT_FACTS),
}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package in (import_module(f"clickloom.{name}") for name in JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            jobs.update(
                {
                    name: value
                    for name, value in vars(import_module(module.name)).items()
                    if _is_job(value)
                }
            )
    return jobs


def accepts_output_dir(job: Job) -> bool:
    """Return whether the job accepts an `output_dir` for the tables it writes."""
    return "output_dir" in inspect.signature(job).parameters


def bind_account_keys(job: Callable, keys: AccountKeys) -> Callable:
    """Bind `keys` to a batch or streaming job that accepts it; otherwise return the job unchanged."""
    return (
        partial(job, keys=keys) if "keys" in inspect.signature(job).parameters else job
    )


def _is_job(value: object) -> bool:
    return inspect.isfunction(value) and _required_parameters(value) == [
        "spark",
        "data_dir",
    ]


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
