"""Tests for FHIR bundle parsing and clinical jobs. All patients, identifiers and malformed files are synthetic."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest
from pyspark.sql.types import ArrayType, IntegerType

from carespark.operators.clinical import billing, patients
from carespark.plans.clinical import jobs, reports
from carespark.plans.clinical.sql import AMOUNT_EXPR, ENTRIES_CTE
from carespark.sources import bundles, datasets, tables
from carespark.sources.listing import read_text_files
from tests.support import (
    assert_rows,
    make_bundle,
    make_timestamp,
    write_files,
    make_resource,
    collect_rows,
    run_sql,
)


def make_bundle_files_df(spark, *files):
    return spark.createDataFrame(
        [(path, make_timestamp(t), text) for path, t, text in files],
        datasets.SCHEMAS["bundle_files"],
    )


def test_valid_file_requires_single_well_formed_bundle(spark):
    bundle_json = make_bundle(make_resource("Patient", "p"))
    valid = [
        bundle_json,
        f"\n {bundle_json}\n",
        '{"resourceType": "Bundle"}',
        '{"resourceType": "Bundle", "entry": "none"}',
    ]
    invalid = [
        bundle_json[:-3],
        f"{bundle_json} x",
        f"{bundle_json}{bundle_json}",
        f"{bundle_json},{bundle_json}",
        f"{bundle_json}]",
        f"[{bundle_json}]",
        bundle_json.replace('"', "'"),
    ]
    invalid += [
        "",
        " ",
        "null",
        "7",
        '{"resourceType": "bundle"}',
        '{"resourceType": "Bundle", "x": NaN}',
    ]
    parsed_df = bundles.parse_bundles(
        make_bundle_files_df(
            spark, *[(str(i), 0, text) for i, text in enumerate(valid + invalid)]
        )
    )
    assert_rows(
        parsed_df.select("valid", "rejected_content"),
        [(True, None)] * len(valid) + [(False, text) for text in invalid],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    text = """{"resourceType": "Bundle", "entry": [7, null, {"resource": []},
        {"resource": {"resourceType": "Claim", "id": "a", "type": [1], "total": {"value": "12.5", "currency": "BRL"}}},
        {"resource": {"resourceType": "Claim", "id": "b", "item": [3, {}], "total": {"value": true}}},
        {"resource": {"resourceType": "Claim", "id": "c", "total": {"value": 9999999999999999.99}}},
        {"resource": {"resourceType": "Claim", "id": "d", "total": {"value": 1e3}}}]}"""
    files_df = make_bundle_files_df(spark, ("f", 0, text))
    assert_rows(
        bundles.parse_bundles(files_df)
        .selectExpr("inline(Claim)")
        .select("id", "total.value", "total.currency"),
        [
            ("a", None, "BRL"),
            ("b", None, None),
            ("c", Decimal("9999999999999999.99"), None),
            ("d", Decimal(1000), None),
        ],
    )
    assert_rows(
        bundles.explode_entries(files_df).select("entry_index"),
        [(3,), (4,), (5,), (6,)],
    )


def test_extend_schemas_does_not_mutate_defaults(spark):
    schemas = bundles.extend_schemas(
        {"Patient": bundles.build_struct(scores=ArrayType(ArrayType(IntegerType())))}
    )
    files_df = make_bundle_files_df(
        spark,
        ("f", 0, make_bundle(make_resource("Patient", "p", scores=[[1, "2"], None]))),
    )
    assert_rows(
        bundles.explode_typed_entries(files_df, ["Patient"], schemas).select(
            "Patient.id", "Patient.scores"
        ),
        [("p", [[1, None], None])],
    )
    assert "scores" not in bundles.STANDARD_SCHEMAS["Patient"].names


def test_bundle_ids_are_deterministic_and_unique(spark, data_dir):
    first, second = (
        collect_rows(reports.fhir_bundles(spark, data_dir).orderBy("bundle_path"))
        for _ in range(2)
    )
    assert first == second and len({row["bundle_id"] for row in first}) == len(first)


SAMPLE_BUNDLE = make_bundle(
    make_resource("Patient", "p"),
    make_resource("Patient", "q"),
    make_resource("Claim", "c"),
    make_resource("Practitioner", None),
)


def test_flat_tables_cover_every_file_matching_glob(spark, tmp_path, namespace):
    write_files(
        tmp_path,
        {
            "a/1 x%20é.json": SAMPLE_BUNDLE,
            "b/2.json": SAMPLE_BUNDLE[:50],
            "b/3.json": make_bundle(),
            "b/notes.txt": "skipped",
        },
    )
    for _ in range(2):
        assert_rows(
            jobs.publish_flat_tables(spark, f"{tmp_path}/*/*.json", namespace),
            [
                ("a/1 x%20é.json", True, 0, 2, 0, 1),
                ("b/2.json", False, 0, 0, 0, 0),
                ("b/3.json", True, 0, 0, 0, 0),
            ],
        )
    assert_rows(
        spark.table(f"{namespace}.rejected_files").select("bundle_path", "content"),
        [("b/2.json", SAMPLE_BUNDLE[:50])],
    )
    claims_df, providers_df = (
        spark.table(f"{namespace}.{name}")
        for name in ("patient_claims", "providers_practitioners")
    )
    assert claims_df.join(providers_df, "bundle_id").count() == 2


def test_reads_file_names_containing_colons(spark, tmp_path):
    files_df = read_text_files(
        spark, write_files(tmp_path, {"2025-01-01T10:00:00.json": SAMPLE_BUNDLE})
    )
    assert_rows(
        files_df.select("path", "content"),
        [("2025-01-01T10:00:00.json", SAMPLE_BUNDLE)],
    )


def test_resource_tables_append_only_new_bundles(spark, tmp_path, namespace):
    jobs.publish_resource_tables(
        spark,
        write_files(tmp_path, {"1.json": SAMPLE_BUNDLE}),
        namespace,
        ["Practitioner", "Condition"],
    )
    summary_df = jobs.publish_resource_tables(
        spark,
        write_files(tmp_path, {"2.json": SAMPLE_BUNDLE}),
        namespace,
        ["Practitioner"],
        "append",
    )
    assert_rows(
        summary_df,
        [("1.json", "Practitioner", 1, [None]), ("2.json", "Practitioner", 1, [None])],
    )
    assert_rows(
        spark.table(f"{namespace}.Condition").select("bundle_path", "Condition"),
        [("1.json", [])],
    )


def test_merge_keeps_latest_version_and_is_idempotent(spark, namespace):
    def make_claims_bundle(status, *ids):
        return make_bundle(
            *[
                make_resource("Claim", claim_id, status=status, total={"value": 1.25})
                for claim_id in ids
            ]
        )

    table = f"{namespace}.current"
    jobs.merge_resources(
        make_bundle_files_df(
            spark, ("h", 10, make_claims_bundle("first", "a", "b", "c"))
        ),
        table,
        baseline=True,
    )
    incoming_df = make_bundle_files_df(
        spark,
        ("late", 5, make_claims_bundle("stale", "a")),
        ("new", 20, make_claims_bundle("revised", "b", "d", None)),
    )
    for _ in range(2):
        assert_rows(
            jobs.merge_resources(incoming_df, table).select(
                "resource_id", "status", "change"
            ),
            [
                ("a", "first", "kept"),
                ("b", "revised", "updated"),
                ("c", "first", "kept"),
                ("d", "revised", "inserted"),
            ],
        )
    assert_rows(
        tables.load_table(spark, f"{table}_unidentified").select(
            "bundle_path", "entry_index"
        ),
        [("new", 2)],
    )
    assert_rows(
        billing.claims_by_type(jobs.read_stored_entries(spark, table)),
        [(None, 4, Decimal(5))],
    )


def assert_quantiles(row, amounts):
    amounts = sorted(amounts)
    assert (row["claims"], row["smallest"], row["largest"]) == (
        len(amounts),
        amounts[0],
        amounts[-1],
    )
    assert row["p50"] <= row["p90"] <= row["p99"]
    for name, quantile in billing.QUANTILES.items():
        ranks = range(
            bisect_left(amounts, row[name]) + 1, bisect_right(amounts, row[name]) + 1
        )
        assert any(
            abs(rank - quantile * len(amounts)) <= 0.005 * len(amounts) + 1
            for rank in ranks
        )


def test_dataset_quantiles_are_within_rank_tolerance(spark, odd_dir):
    sql = f"""WITH {ENTRIES_CTE}
        SELECT r->>'$.type.coding[0].code' AS type, list({AMOUNT_EXPR}) AS amounts
        FROM entries WHERE {AMOUNT_EXPR} IS NOT NULL GROUP BY 1"""
    amounts_by_type = {
        row["type"]: row["amounts"] for row in run_sql(sql, odd_dir).to_pylist()
    }
    actual_rows = collect_rows(reports.claim_amount_quantiles(spark, odd_dir))
    assert {row["claim_type_cd"] for row in actual_rows} == set(amounts_by_type)
    for row in actual_rows:
        assert_quantiles(row, amounts_by_type[row["claim_type_cd"]])


def test_quantiles_of_large_amounts_are_exact_input_values(spark):
    entries_df = spark.range(100_000).selectExpr(
        "'Claim' AS resource_type",
        """parse_json(concat('{"total": {"value": ', 9000000000000000 + id * id, '.37}}')) AS resource""",
    )
    (row,) = collect_rows(billing.amount_quantiles(entries_df))
    assert_quantiles(
        row, [Decimal(f"{9000000000000000 + i * i}.37") for i in range(100_000)]
    )


def test_identities_link_transitively_but_not_on_blanks_or_across_systems(spark):
    def make_patient(patient_id, *identifiers):
        return make_resource(
            "Patient",
            patient_id,
            identifier=[{"system": s, "value": v} for s, v in identifiers],
        )

    resources = [
        make_patient("c", ("s", "1")),
        make_patient("b", ("s", "1")),
        make_patient("b", ("s", "2")),
        make_patient("a", ("s", "2")),
    ]
    resources += [
        make_patient("d", ("t", "1"), ("s", "")),
        make_patient("e", ("s", ""), (None, "1")),
        make_patient("", ("", "1")),
        make_patient(None, ("t", "1"), ("s", "1")),
    ]
    identities_df = patients.resolve_patient_identities(
        bundles.explode_entries(
            make_bundle_files_df(spark, ("f", 0, make_bundle(*resources)))
        )
    )
    assert_rows(
        identities_df,
        [
            ("a", "a", 3),
            ("b", "a", 3),
            ("c", "a", 3),
            ("d", "d", 1),
            ("e", "e", 1),
            ("", "", 1),
        ],
    )


def test_rejects_unknown_write_mode(spark, namespace):
    with pytest.raises(ValueError, match="mode"):
        jobs.store_resources(make_bundle_files_df(spark), namespace, mode="merge")
