"""Discover runnable reports and jobs by inspecting the positional parameters of public functions.

Keyword-only parameters are configuration; the CLI exposes each as an option.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame

JobFunction = Callable[..., DataFrame]


def discover_reports() -> dict[str, JobFunction]:
    """Return the reports and models, which have the signature ``f(spark, data_dir)``."""
    functions = (
        *_iter_public_functions("eventlens.plans"),
        *_iter_public_functions("eventlens.models"),
    )
    return {
        function.__name__: function
        for function in functions
        if _get_positional_params(function) == ["spark", "data_dir"]
    }


def discover_streaming_jobs() -> dict[str, JobFunction]:
    """Return the streaming jobs, which have the signature ``f(job)``."""
    return _discover_jobs(lambda params: params == ["job"])


def discover_batch_jobs() -> dict[str, JobFunction]:
    """Return the batch jobs, which update their outputs from an input table: ``f(df, output)``."""
    return _discover_jobs(lambda params: params[1:] == ["output"])


def discover_replay_jobs() -> dict[str, JobFunction]:
    """Return the jobs that replay the stored tables into scratch space with default options: ``f(spark, data_dir)``."""
    return _discover_jobs(lambda params: params == ["spark", "data_dir"])


def _discover_jobs(
    matches_signature: Callable[[list[str]], bool],
) -> dict[str, JobFunction]:
    functions = _iter_public_functions("eventlens.jobs")
    return {
        function.__name__: function
        for function in functions
        if matches_signature(_get_positional_params(function))
    }


def _iter_public_functions(package: str) -> Iterator[JobFunction]:
    for module_info in pkgutil.iter_modules(importlib.import_module(package).__path__):
        module = importlib.import_module(f"{package}.{module_info.name}")
        for name, value in vars(module).items():
            if (
                inspect.isfunction(value)
                and value.__module__ == module.__name__
                and not name.startswith("_")
            ):
                yield value


def _get_positional_params(function: JobFunction) -> list[str]:
    return inspect.getfullargspec(function).args
