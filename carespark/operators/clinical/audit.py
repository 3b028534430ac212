"""Referential integrity checks for clinical resources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions.fhir import get_referenced_id
from carespark.functions.paths import parent_folder
from carespark.operators.joins import lookup_join
from carespark.session import cut_lineage

# Maps each audited reference field to its expected target resource type.
REFERENCE_TARGET_TYPES = {
    "Condition.subject": "Patient",
    "Claim.patient": "Patient",
    "MedicationRequest.subject": "Patient",
    "Claim.provider": "Practitioner",
    "MedicationRequest.requester": "Practitioner",
}
REFERENCE_OUTCOMES = ("missing", "same_bundle", "other_bundle", "dangling")


def _extract_id_occurrences(entries: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``target`` id of type ``wanted``. ``field`` is null for a resource's own id."""

    def build_occurrence(
        source_type: str, field: str | None, target_type: str, target_id: Column
    ) -> Column:
        values = [
            F.lit(field).cast("string").alias("field"),
            F.lit(target_type).alias("wanted"),
            target_id.alias("target"),
        ]
        return F.when(F.col("resource_type") == source_type, F.struct(*values))

    occurrences = [
        build_occurrence(target_type, None, target_type, F.col("resource_id"))
        for target_type in dict.fromkeys(REFERENCE_TARGET_TYPES.values())
    ]
    for field, target_type in REFERENCE_TARGET_TYPES.items():
        source_type, field_name = field.split(".")
        occurrences.append(
            build_occurrence(
                source_type, field, target_type, get_referenced_id(field_name)
            )
        )
    return entries.select("bundle_path", F.inline(F.array(*occurrences))).filter(
        "wanted IS NOT NULL"
    )


def audit_references(entries: DataFrame) -> DataFrame:
    """Count missing, same-bundle, cross-bundle and dangling references per source folder and field.

    References are pre-aggregated by bundle and target, which also resolves those within the same bundle.
    """
    field_counts = [
        F.struct(
            F.lit(field).alias("field"), F.count_if(F.col("field") == field).alias("n")
        )
        for field in REFERENCE_TARGET_TYPES
    ]
    per_bundle = cut_lineage(
        _extract_id_occurrences(entries)
        .groupBy("bundle_path", "wanted", "target")
        .agg(
            F.bool_or(F.isnull("field")).alias("here"),
            F.array(*field_counts).alias("uses"),
        )
    )
    existing_targets = (
        per_bundle.filter("here")
        .select("wanted", "target", F.lit(True).alias("anywhere"))
        .distinct()
    )
    outcome = (
        F.when(F.isnull("target"), "missing")
        .when(F.col("here"), "same_bundle")
        .when(F.col("anywhere"), "other_bundle")
        .otherwise("dangling")
    )
    outcome_counts = [
        F.sum(F.when(F.col("outcome") == name, F.col("n")).otherwise(0)).alias(name)
        for name in REFERENCE_OUTCOMES
    ]
    return (
        lookup_join(per_bundle, existing_targets, ["wanted", "target"], "left")
        .select(
            parent_folder("bundle_path").alias("folder"),
            outcome.alias("outcome"),
            F.inline("uses"),
        )
        .filter("n > 0")
        .groupBy("folder", "field")
        .agg(F.sum("n").alias("checked"), *outcome_counts)
    )
