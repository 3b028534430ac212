"""Streaming job that upserts claims from incoming FHIR bundle files into a table of current claims."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from carespark.functions.fhir import get_first_coding, parse_reference_id
from carespark.operators.ordering import latest_per_key
from carespark.sources import tables
from carespark.sources.bundles import prune_schemas, rejected_files, parse_bundles
from carespark.sources.listing import read_text_files, small_file_settings
from carespark.sources.merge import KeyedTable
from carespark.streaming.runner import AVAILABLE_NOW, Schedule, upsert_stream

_CLAIM_SCHEMA = (
    "claim_id string, bundle_path string, patient_id string, status string, claim_type_cd string, "
    "claim_billed_amount decimal(18,2), deliveries bigint, modification_time timestamp"
)


def _extract_claims(bundles_df: DataFrame) -> DataFrame:
    """Return one row per file and claim ID, keeping the last entry when an ID repeats within a file."""
    entries_df = bundles_df.selectExpr(
        "bundle_path", "modification_time", "posexplode(Claim) AS (position, r)"
    ).select(
        F.col("r.id").alias("claim_id"),
        "bundle_path",
        parse_reference_id("r.patient.reference").alias("patient_id"),
        "r.status",
        get_first_coding("r.type").alias("claim_type_cd"),
        F.col("r.total.value").alias("claim_billed_amount"),
        F.lit(1).cast("bigint").alias("deliveries"),
        "modification_time",
        "position",
    )
    valid_df = entries_df.filter("claim_id IS NOT NULL")
    return latest_per_key(valid_df, ["claim_id", "bundle_path"], ["position"]).drop(
        "position"
    )


def _get_latest_claims(delivered: DataFrame) -> DataFrame:
    """Return the latest version of each claim, with ``deliveries`` summed across all versions."""
    total_deliveries = F.sum("deliveries").alias("total")
    latest_df = latest_per_key(
        delivered.drop(tables.LOAD_ID),
        ["claim_id"],
        ["modification_time", "bundle_path"],
        total_deliveries,
    )
    return latest_df.withColumn("deliveries", F.col("total")).drop("total")


def current_claims(spark: SparkSession, table: str) -> KeyedTable:
    """Return the table maintained by :func:`ingest_claims`, for loading or compaction."""
    return KeyedTable(spark, table, _get_latest_claims)


def ingest_claims(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint_folder: str,
    schedule: Schedule = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the latest version of each claim from incoming bundles, and count the files that delivered it.

    The most recently modified file takes precedence regardless of arrival order. Files that aren't valid
    bundles go to ``<table>_quarantine``. Delivery counts accumulate across micro-batches, so the table and
    its checkpoint must be kept or reset together.
    """
    claims_table = current_claims(spark, table).create(_CLAIM_SCHEMA)
    quarantine_table = f"{table}_quarantine"
    tables.create_load_table(
        spark,
        quarantine_table,
        "bundle_path string, modification_time timestamp, content string",
    )

    def quarantine_and_extract_claims(bundles_df: DataFrame, load_id: str) -> DataFrame:
        tables.append_load(rejected_files(bundles_df), quarantine_table, load_id)
        return _extract_claims(bundles_df)

    with small_file_settings(spark, folder):
        files_df = read_text_files(
            spark, folder, files_per_trigger=schedule.batch_files
        )
        parsed_df = parse_bundles(
            files_df, schemas=prune_schemas(Claim="id status type patient total")
        )
        return upsert_stream(
            parsed_df,
            claims_table,
            checkpoint_folder,
            schedule,
            quarantine_and_extract_claims,
            reads_twice=True,
        )
