"""Fail-fast argument validation helpers."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame


def require_column(df: DataFrame, name: str, expected_type: str) -> None:
    """Raise an error unless ``df`` has a column with the given name and type, such as ``"string"``."""
    actual_type = {column.lower(): dtype for column, dtype in df.dtypes}.get(
        name.lower()
    )
    if actual_type is None:
        raise ValueError(f"Column {name!r} is missing; the input has {df.columns}")
    if actual_type != expected_type:
        raise TypeError(f"Column {name!r} must be {expected_type}, not {actual_type}")


def require_choice(name: str, value: object, choices: Collection) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {sorted(choices)}, not {value!r}")


def require_positive(**values: float) -> None:
    for name, value in values.items():
        if value <= 0:
            raise ValueError(f"{name} must be above 0, not {value!r}")
