"""Test the query plan properties that determine whether a report scales to large inputs."""

import re

import pytest

from carespark.cli import REPORTS
from tests import odd_datasets
from tests.support import (
    NO_BROADCAST_SETTINGS,
    compute_concurrently,
    physical_plan,
    settings,
)

REPORTS_READING_FILE_BYTES = {
    "archive_audit",
    "dicom_metadata",
    "image_patches",
    "image_struct",
    "picture_audit",
    "pixel_stats",
    "segmentation_backlog",
    "segmentation_model_apply",
    "segmentation_overlays",
    "segmentation_volumes",
    "thumbnails",
    "thumbnails_fixed",
}


@pytest.fixture(scope="module")
def on_empty_datasets(spark, tmp_path_factory):
    input_dir = odd_datasets.write(spark, tmp_path_factory.mktemp("empty"), {})

    def get_plan_and_rows(name):
        report_df = REPORTS[name](spark, input_dir)
        return physical_plan(report_df), report_df.collect()

    return compute_concurrently(get_plan_and_rows, REPORTS)


def get_large_input_plan(spark, name, input_dir) -> str:
    with settings(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.debug.maxToStringFields": "1000",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        return physical_plan(REPORTS[name](spark, input_dir))


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_yields_empty_report_without_cross_joins_or_unneeded_udfs(
    on_empty_datasets, name
):
    plan, rows = on_empty_datasets[name].result()
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
    assert name in REPORTS_READING_FILE_BYTES or not re.search(
        "MapInArrow|ArrowEvalPython", plan
    )
    assert len(rows) == (1 if name.startswith("catalog_summary") else 0)


@pytest.mark.parametrize(
    ("name", "parser"),
    [
        ("fhir_claims", "parseJson(concat"),
        ("patient_prefix_filter", "parseJson(concat"),
        ("patient_overview", "parseJson(concat"),
        ("axial_series", "from_json"),
        ("catalog_pixel_filter", "from_json"),
        ("backbone_edges", "split(replace("),
    ],
)
def test_plan_parses_input_once(spark, data_dir, name, parser):
    assert get_large_input_plan(spark, name, data_dir).count(parser) == 1


@pytest.mark.parametrize(
    "name",
    [
        "fhir_conditions",
        "fhir_claims",
        "patient_claim_join",
        "dicom_attributes",
        "pdb_atoms",
        "pdb_headers",
        "sequence_segments",
        "backbone_fragments",
    ],
)
def test_plan_requires_no_shuffle(spark, data_dir, name):
    assert "ENSURE_REQUIREMENTS" not in get_large_input_plan(spark, name, data_dir)
