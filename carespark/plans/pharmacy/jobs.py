"""Batch jobs on the pharmacy exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.operators.pharmacy.stock import stock_grid
from carespark.sources import pharmacy_csv, tables


def publish_stock_table(
    spark: SparkSession, stores_csv: str, stock_csv: str, table: str
) -> DataFrame:
    """Overwrite the branch-by-medicine stock table from the store and stock CSV exports, and return the saved table."""
    stores = pharmacy_csv.read_stores(spark, stores_csv)
    stock = pharmacy_csv.read_stock(spark, stock_csv)
    return tables.publish_table(stock_grid(stores, stock), table)
