"""Batch jobs that load FHIR bundle files into tables."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions.exact_json import with_parsed_json
from carespark.functions.fhir import get_resource_text
from carespark.operators.clinical import bulk, flatten
from carespark.operators.clinical.versions import (
    RESOURCE_KEY,
    VERSION_COLUMNS,
    merge_versions,
)
from carespark.session import run_concurrently, workspace, write_through
from carespark.sources import bulk_files, tables
from carespark.sources.bundles import (
    RESOURCE_TYPES,
    TABLE_SCHEMAS,
    Schemas,
    explode_entries,
    prune_schemas,
    rejected_files,
    parse_bundles,
)
from carespark.sources.listing import read_text_files, small_file_settings
from carespark.sources.merge import KeyedTable
from carespark.validation import require_choice

# Table name -> (row count column in the per-file summary, transform that builds the table).
FLAT_TABLES = {
    "patient_conditions": ("conditions", flatten.patient_conditions),
    "patient_claims": ("claims", flatten.patient_claims),
    "medication_requests": ("medications", flatten.medication_requests),
    "providers_practitioners": ("practitioners", flatten.practitioners),
}
_FLAT_SCHEMAS = prune_schemas(
    Patient=flatten.PATIENT_FIELDS,
    Condition=flatten.CONDITION_FIELDS,
    Claim=flatten.CLAIM_FIELDS,
    MedicationRequest=flatten.MEDICATION_FIELDS,
    Practitioner=flatten.PRACTITIONER_FIELDS,
)
_STORE_SCHEMA = (
    "resource_type string, resource_id string, bundle_path string, modification_time timestamp, "
    "entry_index int, status string, change string, content string"
)


def publish_flat_tables(
    spark: SparkSession, files: str, namespace: str, walk: bool = True
) -> DataFrame:
    """Publish condition, claim, medication and practitioner tables from a folder or glob of bundles.

    Overwrites the tables in ``namespace`` and records files that aren't valid bundles in ``rejected_files``.
    Returns a per-file summary with a validity flag and the row count in each published table.
    Files are listed and read on the executors, or by Spark's file source if ``walk`` is false.
    """
    with workspace(spark) as ws, small_file_settings(spark, files):
        bundles_df = write_through(
            parse_bundles(
                read_text_files(spark, files, walk=walk), schemas=_FLAT_SCHEMAS
            )
        )
        outputs = {
            name: transform(bundles_df) for name, (_, transform) in FLAT_TABLES.items()
        }
        outputs["rejected_files"] = rejected_files(bundles_df)
        publish = partial(tables.publish_tables, spark, namespace, outputs)
        published, file_status_df = run_concurrently(
            spark,
            [publish, partial(ws.keep, bundles_df.select("bundle_path", "valid"))],
        )

    tagged_df = file_status_df.withColumn("table", F.lit(""))
    for name in FLAT_TABLES:
        tagged_df = tagged_df.union(
            published[name].select("bundle_path", F.lit(True), F.lit(name))
        )
    count_exprs = [
        F.count_if(F.col("table") == name).alias(count_col)
        for name, (count_col, _) in FLAT_TABLES.items()
    ]
    return tagged_df.groupBy("bundle_path", "valid").agg(*count_exprs)


def store_resources(
    files: DataFrame,
    namespace: str,
    types: Collection[str] = RESOURCE_TYPES,
    mode: str = "overwrite",
    schemas: Schemas = TABLE_SCHEMAS,
    prefix: str = "",
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Write bundles to one table per resource type and return the reloaded tables, keyed by type.

    Each table has one row per valid bundle with a typed array of its resources. ``overwrite`` replaces
    the tables. ``append`` inserts only bundles not already in the table, so ``bundle_id`` stays unique.
    With ``buckets``, overwritten tables are bucketed by ``bundle_id``: shuffling on write avoids a shuffle in later joins.
    """
    require_choice("mode", mode, tables.WRITE_MODES)
    spark = files.sparkSession
    bundles_df = parse_bundles(files, types, schemas).filter("valid")

    def write_table(parsed_df: DataFrame, resource_type: str) -> DataFrame:
        table = f"{namespace}.{prefix}{resource_type}"
        resources_df = parsed_df.select(
            "bundle_id", "bundle_path", "modification_time", resource_type
        )
        if mode == "overwrite" and buckets:
            return tables.publish_table(
                resources_df.repartition(buckets, "bundle_id"),
                table,
                (buckets, "bundle_id"),
            )
        if mode == "overwrite":
            return tables.publish_table(resources_df, table)
        tables.create_table(spark, table, resources_df.schema.toNullable().toDDL())
        existing_ids_df = tables.load_table(spark, table).select("bundle_id")
        tables.save_table(
            resources_df.join(existing_ids_df, "bundle_id", "left_anti"), table
        )
        return tables.load_table(spark, table)

    tables.create_namespace(spark, namespace)
    with workspace(spark):
        parsed_df = write_through(bundles_df) if len(types) > 1 else bundles_df
        return dict(
            zip(
                types,
                run_concurrently(
                    spark,
                    [
                        partial(write_table, parsed_df, resource_type)
                        for resource_type in types
                    ],
                ),
            )
        )


def publish_resource_tables(
    spark: SparkSession,
    files: str,
    namespace: str,
    types: Collection[str] = RESOURCE_TYPES,
    mode: str = "overwrite",
    buckets: int | None = None,
    walk: bool = True,
) -> DataFrame:
    """Load a folder or glob of bundles into one table per resource type for downstream SQL queries.

    Returns a summary of the tables with the resource count and resource ids per bundle and type.
    Files are listed and read on the executors, or by Spark's file source if ``walk`` is false.
    """
    with workspace(spark), small_file_settings(spark, files):
        tables_by_type = store_resources(
            read_text_files(spark, files, walk=walk),
            namespace,
            types,
            mode,
            buckets=buckets,
        )
    summary_dfs = [
        df.selectExpr(
            "bundle_path",
            f"'{resource_type}' AS resource_type",
            f"size({resource_type}) AS resources",
            f"{resource_type}.id AS resource_ids",
        )
        for resource_type, df in tables_by_type.items()
    ]
    return reduce(DataFrame.union, summary_dfs)


def flag_duplicates(
    incoming: DataFrame, namespace: str, resource_type: str
) -> DataFrame:
    """Stage incoming bundle files and flag each resource whose id already exists in the namespace's table.

    Only the staging table is overwritten; the existing table is never modified.
    """
    staged_df = store_resources(
        incoming, namespace, [resource_type], prefix="staging_"
    )[resource_type]
    existing_df = tables.load_table(
        incoming.sparkSession, f"{namespace}.{resource_type}"
    )
    return flatten.flag_existing(
        staged_df, existing_df, resource_type, f"{resource_type.lower()}_id"
    )


def resource_store(spark: SparkSession, table: str) -> KeyedTable:
    """Return a handle for loading or compacting the target table of :func:`merge_resources`."""
    return KeyedTable(spark, table, merge_versions)


def merge_resources(
    files: DataFrame,
    table: str,
    types: Collection[str] = RESOURCE_TYPES,
    baseline: bool = False,
) -> DataFrame:
    """Upsert bundle files into a table holding the latest version of each resource, and return the table.

    The merge is idempotent, and an older version never overwrites a newer one.
    ``change`` indicates whether a row was ``inserted``, ``updated``, or ``kept`` from a ``baseline`` load.
    The batch is staged in ``<table>_staging``; entries without an id are quarantined in ``<table>_unidentified``.
    """
    spark = files.sparkSession
    target_table = resource_store(spark, table).create(_STORE_SCHEMA)
    entries_df = explode_entries(files, types, with_content=True).select(
        *RESOURCE_KEY,
        *VERSION_COLUMNS,
        get_resource_text("status").alias("status"),
        "content",
    )
    staged_df = tables.publish_table(entries_df, f"{table}_staging")

    def quarantine_missing_ids() -> None:
        missing_id_df = staged_df.filter("resource_id IS NULL").drop("resource_id")
        tables.create_table(
            spark, f"{table}_unidentified", missing_id_df.schema.toDDL()
        )
        existing_df = tables.load_table(spark, f"{table}_unidentified").select(
            *VERSION_COLUMNS
        )
        tables.save_table(
            missing_id_df.join(existing_df, list(VERSION_COLUMNS), "left_anti"),
            f"{table}_unidentified",
        )

    changes_df = staged_df.filter("resource_id IS NOT NULL").withColumn(
        "change", F.lit("kept" if baseline else "inserted")
    )
    run_concurrently(
        spark, [quarantine_missing_ids, partial(target_table.merge, changes_df)]
    )
    return target_table.load()


def read_stored_entries(spark: SparkSession, table: str) -> DataFrame:
    """Read the target table of :func:`merge_resources` as bundle entries for the patient and billing operators."""
    latest_df = (
        resource_store(spark, table)
        .load()
        .select(*VERSION_COLUMNS, *RESOURCE_KEY, "content")
    )
    return with_parsed_json(latest_df, "content", "resource").drop("content")


def export_bulk(
    spark: SparkSession,
    files: str,
    target_folder: str,
    file_bytes: int = bulk_files.TARGET_FILE_BYTES,
    walk: bool = True,
) -> DataFrame:
    """Export the latest version of each resource in a folder or glob of bundles as newline-delimited JSON.

    All resource fields are preserved, and ``urn:uuid:`` references are rewritten to ``Type/ID`` so they resolve outside
    their bundle. Each file holds one resource type. Invalid files, skipped entries and unresolved references are
    reported in ``issues.*.jsonl``. Returns the files listed in ``manifest.json`` with their line counts.
    """
    with workspace(spark), small_file_settings(spark, files):
        bulk_files.write_export(
            *bulk.build_bulk_export(read_text_files(spark, files, walk=walk)),
            target_folder,
            file_bytes,
        )
    return bulk_files.read_manifest(spark, target_folder)
