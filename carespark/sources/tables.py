"""Parquet table utilities: create, publish, append with schema evolution, and append idempotently.

Every table has an explicit location, by default under its namespace's directory. A session without a
persistent metastore can therefore recover data from earlier runs when a job creates or loads the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carespark.session import (
    run_concurrently,
    new_scratch_folder,
    workspace,
    write_through,
)
from carespark.sources import folders
from carespark.validation import require_choice

LOAD_ID = "load_id"
WRITE_MODES = ("append", "overwrite")
WRITE_DEFAULTS = {
    "compression": "zstd",
    "maxRecordsPerFile": 1_000_000,
    "partitionOverwriteMode": "static",
}
# Matches the top-level entries that Spark or this library writes to a table directory.
_TABLE_FILE_PATTERN = re.compile(
    r"part-.*\.parquet|\w+=.*|_(SUCCESS|temporary|drafts)|\..*\.crc|\.spark-staging-.*"
)


def quote_identifier(name: str) -> str:
    """Validate a table or namespace name and quote it for use in SQL."""
    if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
        raise ValueError(f"Not a table or namespace name: {name!r}")
    return ".".join(f"`{part}`" for part in name.split("."))


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _format_options(values: Mapping[str, object]) -> str:
    return (
        "("
        + ", ".join(
            f"{_sql_literal(key)} = {_sql_literal(value)}"
            for key, value in values.items()
        )
        + ")"
    )


def create_namespace(
    spark: SparkSession, namespace: str, location: str | None = None
) -> None:
    location_clause = (
        f" LOCATION {_sql_literal(folders.qualify_path(spark, location))}"
        if location
        else ""
    )
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}{location_clause}"
    )


def create_scratch_namespace(spark: SparkSession, label: str) -> str:
    """Create a uniquely named namespace in the shared checkpoint directory for one run's intermediate tables."""
    namespace = f"{label}_{uuid.uuid4().hex[:12]}"
    create_namespace(spark, namespace, new_scratch_folder(spark, label))
    return namespace


def _prepare_table_location(
    spark: SparkSession, table: str, location: str | None = None
) -> str:
    """Create the table's namespace if it doesn't exist, and return the validated table location."""
    quote_identifier(table)
    namespace, _, name = table.rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    create_namespace(spark, namespace)
    default_location = (
        f"{unquote(spark.catalog.getDatabase(namespace).locationUri)}/{name.lower()}"
    )
    location = folders.qualify_path(spark, location or default_location)
    # Overwriting a table clears its directory, so reject a location that contains unrelated files.
    if not (
        spark.catalog.tableExists(table) and table_location(spark, table) == location
    ):
        if not all(
            _TABLE_FILE_PATTERN.fullmatch(entry)
            for entry in folders.names(spark, location)
        ):
            raise ValueError(
                f"{location} holds files that don't belong to a Parquet table"
            )
    return location


def table_location(spark: SparkSession, table: str) -> str:
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(table)}").collect()
    return [row.data_type for row in details if row.col_name == "Location"][-1]


def _read_existing_data(spark: SparkSession, location: str) -> DataFrame | None:
    """Read the existing Parquet files at a table location with schema merging, or return None if there are none."""
    if all(name.startswith(("_", ".")) for name in folders.names(spark, location)):
        return None
    return spark.read.option("mergeSchema", True).parquet(location)


def create_table(
    spark: SparkSession,
    table: str,
    columns: str,
    location: str | None = None,
    partition_by: str | None = None,
) -> None:
    """Create the table and its namespace if they don't exist. An existing table is left unchanged."""
    if spark.catalog.tableExists(table):
        return
    location = _prepare_table_location(spark, table, location)
    existing_df = _read_existing_data(spark, location)
    folders.create(spark, location)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(table)} ({columns}) USING parquet LOCATION {_sql_literal(location)}"
        + (
            f" PARTITIONED BY ({quote_identifier(partition_by)})"
            if partition_by
            else ""
        )
    )
    if existing_df is not None:
        evolve_table_schema(spark, table, existing_df.schema)
        if partition_by:
            spark.catalog.recoverPartitions(table)


def load_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and return the table, including data written by streams and other sessions."""
    if not spark.catalog.tableExists(table):
        location = _prepare_table_location(spark, table)
        if (existing_df := _read_existing_data(spark, location)) is not None:
            partition_cols = [
                name.partition("=")[0]
                for name in folders.names(spark, location)
                if "=" in name
            ]
            create_table(
                spark,
                table,
                existing_df.schema.toDDL(),
                partition_by=next(iter(partition_cols), None),
            )
    spark.catalog.refreshTable(table)
    return spark.table(table)


def publish_table(
    df: DataFrame, table: str, buckets: tuple[int, str] | None = None
) -> DataFrame:
    """Overwrite the table's data and schema with ``df``, and return the reloaded table.

    ``buckets`` is ``(num_buckets, column)``. Tables with the same bucketing join on that column without a shuffle.
    """
    spark = df.sparkSession
    writer = (
        df.write.format("parquet")
        .mode("overwrite")
        .options(path=_prepare_table_location(spark, table), **WRITE_DEFAULTS)
    )
    (writer.bucketBy(*buckets) if buckets else writer).saveAsTable(table)
    return load_table(spark, table)


def publish_tables(
    spark: SparkSession, namespace: str, outputs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite several tables in a namespace concurrently, and return the reloaded tables keyed by name."""
    create_namespace(spark, namespace)
    write_tasks = [
        partial(publish_table, df, f"{namespace}.{name}")
        for name, df in outputs.items()
    ]
    return dict(zip(outputs, run_concurrently(spark, write_tasks)))


def insert_rows(
    df: DataFrame, table: str, mode: str, options: Mapping[str, object] | None = None
) -> None:
    """Insert rows, matching columns by name. Uses SQL because ``insertInto`` ignores write options."""
    write_options = {
        key.lower(): value
        for key, value in [*WRITE_DEFAULTS.items(), *(options or {}).items()]
    }
    insert_mode = "OVERWRITE" if mode == "overwrite" else "INTO"
    insert_clause = f"INSERT {insert_mode} TABLE {quote_identifier(table)} WITH {_format_options(write_options)}".replace(
        "{", "{{"
    ).replace(
        "}", "}}"
    )
    df.sparkSession.sql(insert_clause + " BY NAME SELECT * FROM {rows}", rows=df)


def _missing_fields(schema: StructType, other: StructType) -> StructType:
    other_names = {name.lower() for name in other.names}
    return StructType(
        [field for field in schema if field.name.lower() not in other_names]
    ).toNullable()


def evolve_table_schema(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add any columns of ``schema`` that are missing from the table. They are null in existing rows."""
    new_columns = _missing_fields(schema, spark.table(table).schema)
    if new_columns.fields:
        spark.sql(
            f"ALTER TABLE {quote_identifier(table)} ADD COLUMNS ({new_columns.toDDL()})"
        )


def _align_schemas(df: DataFrame, table: str, widen: bool = True) -> DataFrame:
    """Add new columns from ``df`` to the table, and return ``df`` with its missing table columns set to null."""
    table_schema = df.sparkSession.table(table).schema
    new_columns = _missing_fields(df.schema, table_schema)
    if new_columns.fields and not widen:
        raise ValueError(f"Table {table} has no columns {new_columns.names}")
    if new_columns.fields:
        evolve_table_schema(df.sparkSession, table, new_columns)
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in _missing_fields(table_schema, df.schema)
    ]
    return df.select("*", *null_columns)


def _enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Add checks that fail the task on a null in a required column, since Parquet tables enforce no constraints."""
    missing_columns = [name for name in required if name not in df.columns]
    if missing_columns:
        raise ValueError(f"Required columns are missing: {missing_columns}")
    return df.withColumns(
        {
            name: F.coalesce(name, F.raise_error(f"Column {name} must not be null"))
            for name in required
        }
    )


def save_table(
    df: DataFrame,
    table: str,
    mode: str = "append",
    location: str | None = None,
    options: Mapping[str, object] | None = None,
    required: Sequence[str] = (),
    widen: bool = True,
) -> None:
    """Append ``df`` to a table or overwrite its rows, creating the table at ``location`` if it doesn't exist.

    Columns are matched by name, and missing ones are set to null. New columns are added to the table schema,
    or rejected if ``widen`` is False. ``options`` are Parquet write options that override the defaults.
    A null in a ``required`` column raises ValueError and leaves the existing rows unchanged.
    """
    require_choice("mode", mode, WRITE_MODES)
    validated_df = _enforce_not_null(df, required)
    create_table(df.sparkSession, table, df.schema.toNullable().toDDL(), location)
    try:
        # An overwrite clears the table first, so the new rows must be materialized and validated beforehand.
        with workspace(df.sparkSession):
            output_df = (
                write_through(validated_df) if mode == "overwrite" else validated_df
            )
            insert_rows(_align_schemas(output_df, table, widen), table, mode, options)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        raise ValueError(error.getMessageParameters()["errorMessage"]) from error


def create_load_table(
    spark: SparkSession, table: str, columns: str, location: str | None = None
) -> None:
    """Create a table partitioned by load ID for use with :func:`append_load`, if it doesn't exist."""
    create_table(
        spark, table, f"{columns}, {LOAD_ID} string", location, partition_by=LOAD_ID
    )


def new_load_id() -> str:
    return f"batch-{uuid.uuid4().hex}"


def append_load(
    df: DataFrame, table: str, load_id: str, options: Mapping[str, object] | None = None
) -> None:
    """Idempotently append ``df`` as the ``load_id`` partition, skipping a load that already exists.

    Rows are written to a hidden staging directory and then renamed into place. As a result, a replayed
    micro-batch adds no duplicates, streaming readers see each file once, and multiple writers can share
    the table, which Spark's built-in Parquet streaming sink doesn't support.
    """
    if not re.fullmatch(r"[\w-]+", load_id, re.ASCII):
        raise ValueError(f"Not a load id: {load_id!r}")
    spark = df.sparkSession
    location = table_location(spark, table)
    staging_root = f"{location}/_drafts/{load_id}"
    partition_path = f"{location}/{LOAD_ID}={load_id}"
    completed_attempts = [
        name.removesuffix(".done")
        for name in folders.names(spark, staging_root)
        if name.endswith(".done")
    ]
    staging_path = f"{staging_root}/{completed_attempts[0] if completed_attempts else uuid.uuid4().hex}"
    if not completed_attempts:
        aligned_df = _align_schemas(df, table).to(
            spark.table(table).drop(LOAD_ID).schema
        )
        aligned_df.write.options(**{**WRITE_DEFAULTS, **(options or {})}).parquet(
            staging_path
        )
        folders.write_file(spark, f"{staging_path}.done")
    if not folders.exists(spark, partition_path):
        folders.rename(spark, staging_path, partition_path)
    # Directory renames aren't atomic on object stores, so an interrupted run may have left files in staging.
    for name in folders.names(spark, staging_path):
        if not folders.exists(spark, f"{partition_path}/{name}"):
            folders.rename(spark, f"{staging_path}/{name}", f"{partition_path}/{name}")
    spark.sql(
        f"ALTER TABLE {quote_identifier(table)} ADD IF NOT EXISTS PARTITION ({LOAD_ID} = {_sql_literal(load_id)})"
    )
