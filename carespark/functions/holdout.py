"""Deterministic holdout split for model evaluation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_held_out(key: Column | str) -> Column:
    """Return true for a deterministic 25% of keys: those whose MD5 hex digest starts with 0, 1, 2 or 3."""
    return F.md5(key) < "4"
