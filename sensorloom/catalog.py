"""Look up the library's queries and keyed tables by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession

from sensorloom.schemas import TableSpec

Query = Callable[[SparkSession, str], DataFrame]


def queries() -> dict[str, Query]:
    """Return all public functions whose only required parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in _iter_module_members()
        if inspect.isfunction(member)
        and _required_parameters(member) == ["spark", "data_dir"]
    }


def get_keyed_table_specs() -> dict[str, TableSpec]:
    """Return the specs of all keyed tables by table name."""
    specs = (
        member for _, member in _iter_module_members() if isinstance(member, TableSpec)
    )
    return {spec.name: spec for spec in specs if spec.key}


def _iter_module_members() -> Iterator[tuple[str, object]]:
    for subpackage in ("jobs", "streaming", "plans", "models"):
        package = importlib.import_module(f"sensorloom.{subpackage}")
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_imported = (
                    inspect.isfunction(member) and member.__module__ != module_info.name
                )
                if not name.startswith("_") and not is_imported:
                    yield name, member


def _required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
