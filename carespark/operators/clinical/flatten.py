"""Flatten typed bundles into clinical tables.

A bundle is one patient's record, so every patient in it is paired with every resource in it, regardless of
the resource's subject reference. The pairing happens within the bundle's row and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.fhir import (
    get_first_coding,
    parse_reference_id,
    get_reference_label,
)
from carespark.operators.joins import lookup_join, many_to_many_join

BUNDLE_COLUMNS = ("bundle_id", "bundle_path")
# The resource fields required by the four flat tables. A narrower schema makes reading bundles faster.
PATIENT_FIELDS = "id birthDate"
CONDITION_FIELDS = "clinicalStatus code recordedDate"
CLAIM_FIELDS = "id patient type insurance total item"
MEDICATION_FIELDS = "status intent authoredOn medicationCodeableConcept"
PRACTITIONER_FIELDS = "id active gender telecom"


def _explode_with_patients(bundles: DataFrame, resources_expr: str) -> DataFrame:
    """Explode each bundle into one row per patient ``p`` and resource ``r``."""
    with_patient = bundles.selectExpr(
        *BUNDLE_COLUMNS, f"{resources_expr} AS resources", "explode(Patient) AS p"
    )
    return with_patient.selectExpr(*BUNDLE_COLUMNS, "p", "explode(resources) AS r")


def patient_conditions(bundles: DataFrame) -> DataFrame:
    """Return one row per patient and condition."""
    return _explode_with_patients(bundles, "Condition").select(
        *BUNDLE_COLUMNS,
        F.col("p.id").alias("patient_id"),
        F.col("p.birthDate").alias("birth_date"),
        get_first_coding("r.clinicalStatus").alias("clinical_status"),
        get_first_coding("r.code").alias("condition_code"),
        get_first_coding("r.code", "system").alias("condition_type_code"),
        F.col("r.code.text").alias("condition_description"),
        F.col("r.recordedDate").alias("condition_date"),
    )


def _procedure_codings(field: str) -> Column:
    return F.expr(f"transform(r.item, item -> item.productOrService.coding.{field})")


def patient_claims(bundles: DataFrame) -> DataFrame:
    """Return one row per patient and claim. The procedure columns contain one array of codings per claim item."""
    return _explode_with_patients(bundles, "Claim").select(
        *BUNDLE_COLUMNS,
        F.col("p.id").alias("patient_id"),
        get_reference_label("r.patient").alias("claim_patient_id"),
        F.col("r.id").alias("claim_id"),
        F.col("p.birthDate").alias("birth_date"),
        get_first_coding("r.type").alias("claim_type_cd"),
        get_reference_label("get(r.insurance, 0).coverage").alias("insurer"),
        F.col("r.total.value").alias("claim_billed_amount"),
        _procedure_codings("display").alias("prcdr_description"),
        _procedure_codings("code").alias("prcdr_cd"),
        _procedure_codings("system").alias("prcdr_coding_system"),
    )


def medication_requests(bundles: DataFrame) -> DataFrame:
    """Return one row per patient and medication request, with the medication's text and first code."""
    return _explode_with_patients(bundles, "MedicationRequest").select(
        *BUNDLE_COLUMNS,
        F.col("p.id").alias("patient_id"),
        "r.status",
        "r.intent",
        F.col("r.authoredOn").alias("authored_on"),
        F.col("r.medicationCodeableConcept.text").alias("rx_text"),
        get_first_coding("r.medicationCodeableConcept").alias("rx_code"),
        get_first_coding("r.medicationCodeableConcept", "system").alias("code_type"),
    )


def medication_orders(bundles: DataFrame) -> DataFrame:
    """Return one row per patient and medication request, with the requester."""
    return _explode_with_patients(bundles, "MedicationRequest").select(
        *BUNDLE_COLUMNS,
        F.col("p.id").alias("patient_id"),
        F.col("p.birthDate").alias("birth_date"),
        "r.intent",
        "r.status",
        F.col("r.authoredOn").alias("date_requested"),
        get_reference_label("r.requester").alias("rx_requester"),
        get_first_coding("r.medicationCodeableConcept").alias("rx_code"),
        get_first_coding("r.medicationCodeableConcept", "system").alias("rx_code_type"),
        get_first_coding("r.medicationCodeableConcept", "display").alias(
            "rx_description"
        ),
    )


def practitioners(bundles: DataFrame) -> DataFrame:
    """Return one row per practitioner entry, with the first contact point."""
    return bundles.selectExpr(*BUNDLE_COLUMNS, "explode(Practitioner) AS r").selectExpr(
        *BUNDLE_COLUMNS,
        "r.id AS provider_id",
        "r.active",
        "r.gender",
        "get(r.telecom, 0).system AS primary_contact_method",
        "get(r.telecom, 0).value AS primary_contact_value",
        "get(r.telecom, 0).use AS primary_use",
    )


def filter_patient_records(bundles: DataFrame, prefixes: Sequence[str]) -> DataFrame:
    """Return the conditions, claims and medication requests of patients whose id starts with any of ``prefixes``."""
    code_and_date_fields = {
        "Condition": ("code", "recordedDate"),
        "Claim": ("type", "created"),
        "MedicationRequest": ("medicationCodeableConcept", "authoredOn"),
    }
    record_exprs = ", ".join(
        f"transform({resource_type}, r -> struct('{resource_type}' AS resource_type, r.id AS resource_id,"
        f" get(r.{code_field}.coding, 0).code AS code, r.{date_field} AS recorded))"
        for resource_type, (code_field, date_field) in code_and_date_fields.items()
    )
    prefix_array = F.lit(list(prefixes)).cast("array<string>")
    return (
        _explode_with_patients(bundles, f"concat({record_exprs})")
        .filter(F.exists(prefix_array, F.col("p.id").startswith))
        .selectExpr(*BUNDLE_COLUMNS, "p.id AS patient_id", "r.*")
    )


def rejoin_bundles(*resource_tables: DataFrame) -> DataFrame:
    """Join separately stored resource tables back into typed bundles.

    Each table has one row per bundle, so joining before exploding any array avoids key skew.
    """
    bundles, *other_tables = resource_tables
    for table in other_tables:
        bundles = bundles.join(
            table.drop("bundle_path", "modification_time"), "bundle_id"
        )
    return bundles


def practitioner_claims(
    practitioner_bundles: DataFrame, claim_bundles: DataFrame
) -> DataFrame:
    """Join each practitioner entry to the claim entries that reference it as their provider, across bundles."""
    providers = practitioners(practitioner_bundles)
    claims = claim_bundles.selectExpr("explode(Claim) AS r").select(
        parse_reference_id("r.provider.reference").alias("provider_id"),
        F.col("r.id").alias("claim_id"),
        get_first_coding("r.type").alias("claim_type_cd"),
        get_reference_label("get(r.insurance, 0).coverage").alias("insurance"),
        F.col("r.total.value").alias("claim_billed_amount"),
    )
    return many_to_many_join(claims, providers, ["provider_id"]).select(
        *providers.columns, *claims.columns[1:]
    )


def flag_existing(
    staged: DataFrame, stored: DataFrame, resource_type: str, id_col: str
) -> DataFrame:
    """Flag each staged resource with one ``Y`` row per stored entry with its id, or one ``N`` row if none match."""

    def explode_ids(df: DataFrame, bundle_col: str) -> DataFrame:
        return df.selectExpr(
            f"bundle_path AS {bundle_col}", f"explode({resource_type}.id) AS {id_col}"
        )

    staged_ids = explode_ids(staged, "staging_bundle")
    stored_ids = explode_ids(stored, "stored_bundle")
    matched = many_to_many_join(staged_ids, stored_ids, [id_col])
    unmatched = lookup_join(
        staged_ids, stored_ids.select(id_col).distinct(), [id_col], "left_anti"
    )
    return matched.selectExpr(
        "staging_bundle", "stored_bundle", id_col, "'Y' AS record_exists_flag"
    ).union(unmatched.selectExpr("staging_bundle", "NULL", id_col, "'N'"))
