"""Read and write CSV exports of pharmacy stores and stock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.sources.datasets import SCHEMAS

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Unquoted empty fields are always null. Using a Unicode noncharacter as nullValue preserves quoted ones as ''.
_UNUSED_VALUE_SENTINEL = "\uffff"


def _read(spark: SparkSession, location: str, schema: str) -> DataFrame:
    options = {
        "multiLine": True,
        "nullValue": _UNUSED_VALUE_SENTINEL,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return (
        spark.read.schema(schema).options(**_CSV_OPTIONS, **options).csv(str(location))
    )


def read_stores(spark: SparkSession, location: str) -> DataFrame:
    """Read the store list. Postcodes and closing times stay strings to preserve leading zeros and ``24:00:00``."""
    return _read(spark, location, SCHEMAS["drugstores"])


def read_stock(spark: SparkSession, location: str) -> DataFrame:
    """Read the stock reports. Multiline CSV isn't splittable, so deliver large exports as multiple files."""
    return _read(spark, location, SCHEMAS["drug_stock"])


def write_export(df: DataFrame, folder: str) -> None:
    """Write stores or stock to a new folder as CSV files that round-trip through this module's readers."""
    df.write.options(**_CSV_OPTIONS).csv(str(folder))
