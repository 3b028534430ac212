"""Deduplicate resources that were received more than once, keeping the current version."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.operators.ordering import latest_per_key
from carespark.sources.tables import LOAD_ID

RESOURCE_KEY = ("resource_type", "resource_id")
# Version precedence: latest modification time, then greatest path, then highest entry index.
VERSION_COLUMNS = ("modification_time", "bundle_path", "entry_index")


def get_current_versions(
    entries: DataFrame, **fields_by_type: Mapping[str, Column]
) -> DataFrame:
    """Return the current version of each resource of the given types, projected to the given fields.

    ``get_current_versions(entries, Claim={"status": ...}, Patient={"gender": ...})`` returns the columns
    ``resource_type``, ``resource_id``, ``status`` and ``gender``. All types are read in a single scan of the
    bundles, and other fields are pruned before the shuffle. Resources without an id are dropped.
    """
    columns: dict[str, Column] = {}
    for resource_type, fields in fields_by_type.items():
        matches_type = F.col("resource_type") == resource_type
        for name, value in fields.items():
            columns[name] = (
                columns[name].when(matches_type, value)
                if name in columns
                else F.when(matches_type, value)
            )
    projected = entries.filter(
        F.col("resource_type").isin(*fields_by_type) & F.col("resource_id").isNotNull()
    ).select(
        *RESOURCE_KEY,
        *VERSION_COLUMNS,
        *[value.alias(name) for name, value in columns.items()],
    )
    return latest_per_key(projected, RESOURCE_KEY, VERSION_COLUMNS).drop(
        *VERSION_COLUMNS
    )


def merge_versions(loads: DataFrame) -> DataFrame:
    """Return the latest version of each resource across numbered loads.

    ``change`` is set to ``updated`` if that version superseded one from an earlier load. Ties go to the
    earliest load, so the merge is idempotent.
    """
    ranked = loads.withColumn(
        "_earlier", -F.substring_index(LOAD_ID, "-", 1).cast("long")
    ).drop(LOAD_ID)
    merged = latest_per_key(
        ranked,
        RESOURCE_KEY,
        [*VERSION_COLUMNS, "_earlier"],
        F.max("_earlier").alias("_earliest"),
    )
    change = F.expr("if(_earlier = _earliest, change, 'updated')")
    return merged.withColumn("change", change).drop("_earlier", "_earliest")
