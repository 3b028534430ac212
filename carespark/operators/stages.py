"""Adapter for using operators as ``pyspark.ml`` pipeline stages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Transformer
from pyspark.sql import DataFrame


class OperatorTransformer(Transformer):
    """Wraps an operator and its arguments as a transformer, e.g. ``OperatorTransformer(with_headers, statistics=True)``."""

    def __init__(self, operator: Callable[..., DataFrame], *args, **options):
        super().__init__()
        self._operator = operator
        self._arguments = args
        self._options = options

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._operator(dataset, *self._arguments, **self._options)
