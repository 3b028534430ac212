"""Test that oversized, skewed and unusual inputs cause no data loss. All records are synthetic."""

import io
import json
import random
from decimal import Decimal
from string import ascii_lowercase

import numpy as np
import pytest

from carespark.formats import dicom
from carespark.operators import similarity
from carespark.operators.genomics import structures
from carespark.operators.imaging import inventory
from carespark.plans.clinical.jobs import merge_resources, read_stored_entries
from carespark.plans.genomics import jobs
from carespark.sources import bundles
from tests.dicom_files import encode_element, make_dicom
from tests.support import assert_rows, make_bundle, make_timestamp, make_resource


def make_alpha_carbon_record(b_factor: str) -> str:
    return f"ATOM      1  CA  ALA A   1       1.000   2.000   3.000  1.00{b_factor:>6}           C"


def test_bundle_with_large_attachment_or_duplicate_key_is_valid(spark):
    bundle_json = make_bundle(
        make_resource("Claim", "c", total={"value": 12.5}, attachment="DATA"),
        make_resource("Patient", "p"),
    )
    contents = {
        "huge": bundle_json,
        "twice": bundle_json.replace('"DATA"', '1, "attachment": 2'),
    }
    contents |= {"cut": contents["twice"][:-2], "trailing": contents["twice"] + " x"}
    rows = [(path, make_timestamp(0), content) for path, content in contents.items()]
    files_df = spark.createDataFrame(
        rows, "path string, modification_time timestamp, content string"
    )
    files_df = files_df.selectExpr(
        "path",
        "modification_time",
        "replace(content, 'DATA', repeat(path, 6500000)) AS content",
    )
    assert_rows(
        bundles.parse_bundles(files_df, ["Claim"]).select(
            "bundle_path", "valid", "Claim.total.value"
        ),
        [
            ("huge", True, [Decimal(12.5)]),
            ("twice", True, [Decimal(12.5)]),
            ("cut", False, []),
            ("trailing", False, []),
        ],
    )
    assert_rows(
        bundles.explode_entries(files_df).select("resource_id"), [("c",), ("p",)] * 2
    )


def test_bundle_with_large_attachment_is_stored_without_truncation(spark, namespace):
    dosage = [{"text": 'one "daily" \\'}]
    bundle_json = make_bundle(
        make_resource("MedicationRequest", "m", dosageInstruction=dosage),
        make_resource("Claim", "c", attachment='"DATA\n', use="claim"),
        make_resource("Patient", "p", photo="DATA!"),
    )
    files_df = spark.createDataFrame(
        [("huge", make_timestamp(0), bundle_json)],
        "path string, modification_time timestamp, content string",
    )
    files_df = files_df.selectExpr(
        "path",
        "modification_time",
        "replace(content, 'DATA', repeat(path, 5000001)) AS content",
    )
    stored_df = merge_resources(files_df, f"{namespace}.current")
    contents = dict(
        stored_df.selectExpr(
            "resource_id", "replace(content, repeat(bundle_path, 5000001), 'DATA')"
        ).collect()
    )
    assert [json.loads(contents[resource_id]) for resource_id in "mcp"] == [
        entry["resource"] for entry in json.loads(bundle_json)["entry"]
    ]
    uses_df = read_stored_entries(spark, f"{namespace}.current").selectExpr(
        "variant_get(resource, '$.use', 'string')"
    )
    assert_rows(uses_df, [(None,), ("claim",), (None,)])


def test_profile_tags_handles_large_header(spark):
    meta = json.dumps(
        {
            "00080060": {"vr": "CS", "Value": ["CT"]},
            "00091001": {"vr": "UT", "Value": ["DATA"]},
        }
    )
    catalog_df = spark.createDataFrame([(meta, "x")], "meta string, filler string")
    profile_df = inventory.profile_tags(
        catalog_df.selectExpr("replace(meta, 'DATA', repeat(filler, 25000000)) AS meta")
    )
    assert_rows(
        profile_df,
        [
            ("CT", "00080060", "CS", False, 1, 1, 1.0),
            ("CT", "00091001", "UT", True, 1, 1, 1.0),
        ],
    )


@pytest.mark.parametrize(
    "read", [dicom.parse, lambda data: dicom.parse_header(io.BytesIO(data), 200)]
)
def test_header_includes_tags_after_pixel_data(read):
    dicom_file = read(
        make_dicom({}, np.zeros((90, 90), np.uint8))
        + encode_element("7FE10010", "LO", "vendor")
    )
    assert (
        dicom_file.header()["7FE10010"] == {"vr": "LO", "Value": ["vendor"]}
        and "7FE10010" not in dicom_file.elements
    )


def test_large_b_factor_is_included_in_average(spark):
    rows = [
        (1, "a", make_alpha_carbon_record("50.00")),
        (1, "b", make_alpha_carbon_record("1e7")),
        (2, "c", make_alpha_carbon_record("70.25")),
    ]
    structures_df = spark.createDataFrame(
        rows, "sequence_id long, structure_id string, text string"
    )
    assert_rows(
        structures.select_best_structures(structures_df),
        [(1, 2, "b", 1e7), (2, 1, "c", 70.25)],
    )


def test_build_graphs_ignores_files_from_previous_run(spark, tmp_path, namespace):
    for pdb_texts, expected in (
        ([make_alpha_carbon_record("1.00")], ("ok", 1)),
        ([], ("no_text", 0)),
    ):
        responses_df = spark.createDataFrame(
            [("s", pdb_texts)], "structure_id string, pdbs array<string>"
        )
        assert_rows(
            jobs.build_graphs(responses_df, str(tmp_path), namespace).select(
                "status", "atoms"
            ),
            [expected],
        )


def test_long_common_suffix_does_not_cause_candidate_pair_explosion(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices(ascii_lowercase, k=8)) + " 500mg comprimidos revestidos"
        for _ in range(400)
    ]
    typos = [f"{name[:2]}#{name[3:5]}{name[6:]}" for name in names]
    queries_df = spark.createDataFrame(zip(typos), "asked string")
    vocabulary_df = spark.createDataFrame(zip(names), "known string")
    assert similarity.generate_candidate_pairs(
        queries_df, vocabulary_df
    ).count() < 50 * len(names)
    assert_rows(
        similarity.find_closest_matches(queries_df, vocabulary_df),
        [(typo, name, 2) for typo, name in zip(typos, names)],
    )
