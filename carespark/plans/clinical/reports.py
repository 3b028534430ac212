"""Named clinical reports. Each takes a SparkSession and a dataset directory, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from carespark.operators.clinical import audit, billing, flatten, patients
from carespark.plans.clinical import jobs
from carespark.session import cut_lineage, get_parallelism
from carespark.sources import bundles, datasets, tables

INCOMING_FOLDER = "incoming/"
RECORD_NUMBER_SYSTEM = "urn:example:mrn"


def _load_bundle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return datasets.load_repartitioned(spark, data_dir, "bundle_files")


def _load_typed_bundles(
    spark: SparkSession, data_dir: str, **fields_by_type: str
) -> DataFrame:
    return bundles.parse_bundles(
        _load_bundle_files(spark, data_dir),
        schemas=bundles.prune_schemas(**fields_by_type),
    )


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return bundles.explode_entries(_load_bundle_files(spark, data_dir))


def _store_and_rejoin_with_patients(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    namespace = tables.create_scratch_namespace(spark, "resources")
    tables_by_type = jobs.store_resources(
        _load_bundle_files(spark, data_dir),
        namespace,
        ["Patient", resource_type],
        buckets=get_parallelism(spark),
    )
    return flatten.rejoin_bundles(*tables_by_type.values())


def _split_stored_and_incoming(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    files_df = _load_bundle_files(spark, data_dir)
    is_incoming = F.col("path").startswith(INCOMING_FOLDER)
    return files_df.filter(~is_incoming), files_df.filter(is_incoming)


def _flag_incoming_duplicates(
    spark: SparkSession, data_dir: str, resource_type: str
) -> DataFrame:
    namespace = tables.create_scratch_namespace(spark, "resources")
    stored_df, incoming_df = _split_stored_and_incoming(spark, data_dir)
    jobs.store_resources(stored_df, namespace, [resource_type])
    return jobs.flag_duplicates(incoming_df, namespace, resource_type)


def fhir_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle file with its deterministic id, validity flag and resource counts by type."""
    return _load_typed_bundles(
        spark, data_dir, **dict.fromkeys(bundles.RESOURCE_TYPES, "id")
    ).selectExpr(
        "bundle_path",
        "bundle_id",
        "valid",
        "size(Patient) AS patients",
        "size(Condition) AS conditions",
        "size(Claim) AS claims",
        "size(MedicationRequest) AS medication_requests",
        "size(Practitioner) AS practitioners",
    )


def fhir_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient and condition in each bundle."""
    bundles_df = _load_typed_bundles(
        spark,
        data_dir,
        Patient=flatten.PATIENT_FIELDS,
        Condition=flatten.CONDITION_FIELDS,
    )
    return flatten.patient_conditions(bundles_df).drop("bundle_id")


def fhir_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient and claim in each bundle, with insurer, amount and procedures."""
    bundles_df = _load_typed_bundles(
        spark, data_dir, Patient=flatten.PATIENT_FIELDS, Claim=flatten.CLAIM_FIELDS
    )
    return flatten.patient_claims(bundles_df).drop("bundle_id")


def fhir_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient and medication request in each bundle."""
    bundles_df = _load_typed_bundles(
        spark, data_dir, Patient="id", MedicationRequest=flatten.MEDICATION_FIELDS
    )
    return flatten.medication_requests(bundles_df).drop("bundle_id")


def fhir_practitioners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the practitioners in each bundle with their primary contact details."""
    bundles_df = _load_typed_bundles(
        spark, data_dir, Practitioner=flatten.PRACTITIONER_FIELDS
    )
    return flatten.practitioners(bundles_df).drop("bundle_id")


def fhir_custom_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract prescribed medications and observation values by extending the standard resource schemas."""
    extensions = {
        "MedicationRequest": bundles.build_struct(
            medicationCodeableConcept=bundles.CODEABLE_CONCEPT_SCHEMA
        ),
        "Observation": bundles.build_struct(
            "id",
            code=bundles.CODEABLE_CONCEPT_SCHEMA,
            valueQuantity=bundles.build_struct("unit", value=DoubleType()),
        ),
    }
    entries_df = bundles.explode_typed_entries(
        _load_bundle_files(spark, data_dir),
        extensions,
        bundles.extend_schemas(extensions),
    )
    concept_expr = (
        "coalesce(MedicationRequest.medicationCodeableConcept, Observation.code)"
    )
    return entries_df.selectExpr(
        "bundle_path",
        "entry_index",
        "resource_type",
        "resource_id",
        f"{concept_expr}.text AS concept_text",
        f"{concept_expr}.coding.code AS codes",
        "Observation.valueQuantity.value AS quantity",
        "Observation.valueQuantity.unit AS unit",
    )


def patient_prefix_filter(
    spark: SparkSession, data_dir: str, prefixes: Sequence[str] = ("ef", "1a")
) -> DataFrame:
    """Return the conditions, claims and medication requests of patients whose id starts with one of ``prefixes``."""
    bundles_df = _load_typed_bundles(
        spark,
        data_dir,
        Patient="id",
        Condition="id code recordedDate",
        Claim="id type created",
        MedicationRequest="id medicationCodeableConcept authoredOn",
    )
    return flatten.filter_patient_records(bundles_df, prefixes).drop("bundle_id")


def patient_condition_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient conditions by joining separately stored Patient and Condition tables."""
    return flatten.patient_conditions(
        _store_and_rejoin_with_patients(spark, data_dir, "Condition")
    ).drop("bundle_id")


def patient_claim_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient claims by joining separately stored Patient and Claim tables."""
    return flatten.patient_claims(
        _store_and_rejoin_with_patients(spark, data_dir, "Claim")
    ).selectExpr(
        "bundle_path",
        "patient_id",
        "birth_date",
        "claim_patient_id",
        "claim_id",
        "claim_type_cd",
        "insurer",
        "claim_billed_amount",
        "prcdr_description AS procedure_description",
        "prcdr_cd AS procedure_code",
        "prcdr_coding_system AS procedure_coding_system",
    )


def patient_medication_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medication orders and requesters by joining separately stored Patient and MedicationRequest tables."""
    return flatten.medication_orders(
        _store_and_rejoin_with_patients(spark, data_dir, "MedicationRequest")
    ).drop("bundle_id")


def practitioner_claim_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join claims to their provider's practitioner details, across bundles."""
    fields_by_type = {
        "Practitioner": flatten.PRACTITIONER_FIELDS,
        "Claim": "id provider type insurance total",
    }
    bundles_df = cut_lineage(
        _load_typed_bundles(spark, data_dir, **fields_by_type).filter("valid")
    )
    return flatten.practitioner_claims(bundles_df, bundles_df).drop("bundle_id")


def patient_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming patients that are already stored, to detect duplicate messages."""
    return _flag_incoming_duplicates(spark, data_dir, "Patient")


def claim_exists_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming claims that are already stored, to detect duplicate messages."""
    return _flag_incoming_duplicates(spark, data_dir, "Claim")


def fhir_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming bundles into the stored baseline and return the latest version of each resource."""
    table = f"{tables.create_scratch_namespace(spark, 'merge')}.current_resources"
    stored_df, incoming_df = _split_stored_and_incoming(spark, data_dir)
    jobs.merge_resources(stored_df, table, baseline=True)
    return jobs.merge_resources(incoming_df, table).drop("content")


def claims_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim count and total billed amount per claim type."""
    return billing.claims_by_type(_entries(spark, data_dir))


def claim_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and upper percentiles of billed amounts per claim type."""
    return billing.amount_quantiles(_entries(spark, data_dir))


def provider_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank practitioners by total billed amount over deduplicated claims."""
    return billing.provider_billing(_entries(spark, data_dir))


def patient_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each patient's demographics, conditions, claims, spending and medications after deduplication."""
    return patients.patient_overview(_entries(spark, data_dir))


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prevalence of each condition by gender and birth decade."""
    return patients.condition_prevalence(_entries(spark, data_dir))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient records that belong to the same person, matching transitively on shared identifiers."""
    return patients.resolve_patient_identities(_entries(spark, data_dir))


def patient_imaging_link(
    spark: SparkSession, data_dir: str, system: str = RECORD_NUMBER_SYSTEM
) -> DataFrame:
    """Join patients to their imaging studies on the medical record numbers in the identifier ``system``."""
    catalog_df = datasets.load_repartitioned(spark, data_dir, "catalog_entries")
    return patients.link_patient_imaging(_entries(spark, data_dir), catalog_df, system)


def fhir_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the referential integrity of the references used as clinical join keys, per source folder."""
    return audit.audit_references(_entries(spark, data_dir))
