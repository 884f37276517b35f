"""The ready-made queries: every public function that takes a session and a data folder and returns rows."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Mapping
from datetime import date
from functools import partial
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "edumart.jobs",
    "edumart.quality",
    "edumart.reports",
    "edumart.streaming",
    "edumart.models",
)


def discover_queries() -> dict[str, Query]:
    """All ready-made queries by name, grouped by the module that defines them."""
    return {
        name: function
        for module in _iter_modules()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }


def parameters(query: Query) -> dict[str, object]:
    """A query's further parameters, such as a report date, with their defaults."""
    return {
        name: each.default
        for name, each in list(inspect.signature(query).parameters.items())[2:]
    }


def bind_parameters(query: Query, texts: Mapping[str, str]) -> Query:
    """`query` with some of its `parameters` set from text, each read as the type of its default."""
    defaults = parameters(query)
    if unknown := [name for name in texts if name not in defaults]:
        raise ValueError(f"{query.__name__} has no parameter {', '.join(unknown)}")

    def value(name: str) -> object:
        parse = (
            date.fromisoformat
            if isinstance(defaults[name], date)
            else type(defaults[name])
        )
        return parse(texts[name])

    return partial(query, **{name: value(name) for name in texts})


def summary(documented: Callable | ModuleType) -> str:
    """The first line of a function's or module's docstring."""
    return inspect.getdoc(documented).partition("\n")[0]


def _iter_modules() -> Iterator[ModuleType]:
    for package in map(importlib.import_module, PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    takes_folder = list(signature.parameters)[:2] == ["spark", "data_dir"]
    return takes_folder and signature.return_annotation is DataFrame
