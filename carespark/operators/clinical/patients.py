"""Patient- and population-level views, computed from bundle entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.functions import headers
from carespark.functions.fhir import (
    MONEY_TYPE,
    get_referenced_id,
    get_resource_text,
    get_resource_value,
)
from carespark.operators.clinical.versions import get_current_versions
from carespark.operators.components import connected_components
from carespark.operators.joins import lookup_join, many_to_many_join
from carespark.session import cut_lineage, run_concurrently, write_through
from carespark.sources.bundles import IDENTIFIERS_SCHEMA

_COUNTED_KINDS = ("files", "studies", "series")


def patient_overview(entries: DataFrame) -> DataFrame:
    """Return each patient's demographics with counts of their current conditions, claims and medications.

    All resources are keyed by patient and combined in one aggregation, which avoids a join.
    """
    current = get_current_versions(
        entries,
        Patient={
            "patient_id": F.col("resource_id"),
            "gender": get_resource_text("gender"),
            "birth_date": get_resource_text("birthDate"),
        },
        Condition={
            "patient_id": get_referenced_id("subject"),
            "status": get_resource_text("clinicalStatus.coding[0].code"),
        },
        Claim={
            "patient_id": get_referenced_id("patient"),
            "amount": get_resource_value("total.value", MONEY_TYPE),
        },
        MedicationRequest={
            "patient_id": get_referenced_id("subject"),
            "status": get_resource_text("status"),
            "medicine": get_resource_text("medicationCodeableConcept.coding[0].code"),
        },
    )
    overview = current.groupBy("patient_id").agg(
        F.expr("bool_or(resource_type = 'Patient') AS known"),
        F.expr("max(gender) AS gender"),
        F.expr("max(birth_date) AS birth_date"),
        F.expr("count_if(resource_type = 'Condition') AS conditions"),
        F.expr(
            "count_if(resource_type = 'Condition' AND status = 'active') AS active_conditions"
        ),
        F.expr("count_if(resource_type = 'Claim') AS claims"),
        F.expr("coalesce(sum(amount), 0) AS billed"),
        F.expr("count_if(resource_type = 'MedicationRequest') AS medication_requests"),
        F.expr(
            "count(DISTINCT if(status = 'active', medicine, NULL)) AS active_medicines"
        ),
    )
    return overview.filter("known").drop("known")


def condition_prevalence(entries: DataFrame) -> DataFrame:
    """Return the fraction of patients with each condition code, by gender and decade of birth."""
    decade = (
        F.regexp_extract(get_resource_text("birthDate"), r"^(\d{3})\d", 1).try_cast(
            "int"
        )
        * 10
    )
    current = cut_lineage(
        get_current_versions(
            entries,
            Patient={
                "patient_id": F.col("resource_id"),
                "cohort": F.struct(
                    get_resource_text("gender").alias("gender"),
                    decade.alias("birth_decade"),
                ),
            },
            Condition={
                "patient_id": get_referenced_id("subject"),
                "condition_code": get_resource_text("code.coding[0].code"),
            },
        )
    )
    patients = current.filter("resource_type = 'Patient'").select(
        "patient_id", "cohort"
    )
    diagnoses = current.select("patient_id", "condition_code").dropna().distinct()
    cases = (
        lookup_join(diagnoses, patients, ["patient_id"])
        .groupBy("cohort", "condition_code")
        .agg(F.count("*").alias("patients"))
    )
    populations = patients.groupBy("cohort").agg(F.count("*").alias("population"))
    return lookup_join(cases, populations, ["cohort"]).selectExpr(
        "condition_code",
        "cohort.*",
        "patients",
        "population",
        "patients / population AS prevalence",
    )


def active_prescriptions(entries: DataFrame) -> DataFrame:
    """Return each current, active medication request with its medication and the patient's city."""
    current = cut_lineage(
        get_current_versions(
            entries,
            Patient={
                "patient_id": F.col("resource_id"),
                "city": get_resource_text("address[0].city"),
            },
            MedicationRequest={
                "patient_id": get_referenced_id("subject"),
                "status": get_resource_text("status"),
                "medicine": get_resource_text("medicationCodeableConcept.text"),
            },
        )
    )
    patient_cities = current.filter("resource_type = 'Patient'").select(
        "patient_id", "city"
    )
    active_requests = current.filter("status = 'active'").selectExpr(
        "resource_id AS prescription_id", "patient_id", "medicine"
    )
    return lookup_join(active_requests, patient_cities, ["patient_id"], "left").select(
        "prescription_id", "patient_id", "city", "medicine"
    )


def resolve_patient_identities(entries: DataFrame) -> DataFrame:
    """Group patient ids that share an identifier, directly or transitively, into persons.

    Each patient is linked only to the minimum patient id with the same identifier, so a placeholder value on a million
    records produces a million edges, not a trillion. Most ids share no identifier and are excluded from the graph.
    """
    valid_identifiers = F.filter(
        get_resource_value("identifier", IDENTIFIERS_SCHEMA),
        lambda item: (item["system"] != "") & (item["value"] != ""),
    )
    patient_identifiers = cut_lineage(
        entries.filter("resource_type = 'Patient' AND resource_id IS NOT NULL")
        .select(
            F.col("resource_id").alias("patient_id"), F.inline_outer(valid_identifiers)
        )
        .drop("use")
        .distinct()
    )
    non_null_identifiers = patient_identifiers.dropna()
    identifier_groups = non_null_identifiers.groupBy("system", "value").agg(
        F.min("patient_id").alias("dst"), F.count("*").alias("holders")
    )
    edges = lookup_join(
        non_null_identifiers,
        identifier_groups.filter("holders > 1"),
        ["system", "value"],
    ).selectExpr("patient_id AS src", "dst")

    components = connected_components(edges.filter("src != dst")).withColumnRenamed(
        "node", "patient_id"
    )
    persons = components.groupBy("component").agg(
        F.min("patient_id").alias("person_id"), F.count("*").alias("records")
    )
    all_patients = patient_identifiers.select("patient_id").distinct()
    return all_patients.join(
        lookup_join(components, persons, ["component"]), "patient_id", "left"
    ).selectExpr(
        "patient_id",
        "coalesce(person_id, patient_id) AS person_id",
        "coalesce(records, 1) AS records",
    )


def _patient_record_numbers(entries: DataFrame, system: str) -> DataFrame:
    """Return one row per current patient and distinct record ``number``, which is null for a patient without one."""
    identifiers = F.filter(
        get_resource_value("identifier", IDENTIFIERS_SCHEMA),
        lambda item: (item["system"] == system) & (item["value"] != ""),
    )
    patients = get_current_versions(
        entries, Patient={"numbers": F.array_distinct(identifiers["value"])}
    )
    return patients.selectExpr(
        "resource_id AS patient_id",
        "size(numbers) > 1 AS has_several",
        "explode_outer(numbers) AS number",
    )


def _imaging_items_by_record_number(catalog: DataFrame) -> DataFrame:
    """Unpivot the imaging catalog into one row per distinct record ``number``, ``kind`` and ``item``."""
    fields = {
        "studies": headers.STUDY_UID,
        "series": headers.SERIES_UID,
        "modality": headers.MODALITY,
        "study_date": headers.STUDY_DATE,
    }
    images = headers.with_header_fields(
        catalog, number=headers.PATIENT_ID, **fields
    ).withColumnRenamed("path", "files")
    return (
        images.unpivot("number", ["files", *fields], "kind", "item").dropna().distinct()
    )


def _double_count_corrections(patients: DataFrame, items: DataFrame) -> DataFrame:
    """Return negative count adjustments for files, studies and series that match several of a patient's record numbers."""
    counted_items = items.filter(F.col("kind").isin(*_COUNTED_KINDS))
    duplicate_keys = counted_items.groupBy("kind", "item").count().filter("count > 1")
    shared_items = lookup_join(
        counted_items, write_through(duplicate_keys), ["kind", "item"], "left_semi"
    )
    return (
        many_to_many_join(
            patients.filter("has_several"), write_through(shared_items), ["number"]
        )
        .groupBy("patient_id", "kind", "item")
        .count()
        .selectExpr(
            "patient_id",
            *[
                f"if(kind = '{kind}', 1 - count, 0) AS {kind}"
                for kind in _COUNTED_KINDS
            ],
        )
    )


def link_patient_imaging(
    entries: DataFrame, catalog: DataFrame, record_number_system: str
) -> DataFrame:
    """Count each patient's imaging files, studies and series, joining on medical record number.

    Counts are pre-aggregated per record number and then summed, so a number shared by many patients doesn't fan
    out its images to each of them. Only files, studies and series that appear under multiple numbers are
    joined to patients with multiple numbers, to correct for double counting.
    """
    inputs = (
        _patient_record_numbers(entries, record_number_system),
        _imaging_items_by_record_number(catalog),
    )
    patients, items = run_concurrently(
        entries.sparkSession, [partial(cut_lineage, df) for df in inputs]
    )
    per_number = items.groupBy("number").agg(
        *[F.count_if(F.col("kind") == kind).alias(kind) for kind in _COUNTED_KINDS],
        F.expr("collect_set(item) FILTER (WHERE kind = 'modality') AS modalities"),
        F.expr("max(item) FILTER (WHERE kind = 'study_date') AS last_study_date"),
    )
    return (
        lookup_join(patients, per_number, ["number"], "left")
        .unionByName(
            _double_count_corrections(patients, items), allowMissingColumns=True
        )
        .groupBy("patient_id")
        .agg(
            *[F.zeroifnull(F.sum(kind)).alias(kind) for kind in _COUNTED_KINDS],
            F.sort_array(
                F.array_distinct(F.flatten(F.collect_set("modalities")))
            ).alias("modalities"),
            F.max("last_study_date").alias("last_study_date"),
        )
    )
