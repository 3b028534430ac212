"""Tests that bundle parsing preserves long strings, duplicate keys and numeric precision. All records are synthetic."""

import json

import pytest
from pyspark.sql import functions as F

from carespark.functions import exact_json
from carespark.operators.clinical import flatten
from carespark.plans.clinical import jobs
from carespark.sources import bundles, datasets
from tests.support import assert_rows, make_bundle, make_timestamp, make_resource

# Decoded and JSON-encoded forms of one string, covering escapes, a surrogate pair and a character of two UTF-16 code units.
PLAIN_TEXT = 'ab"c\\d\N{GRINNING FACE}\né\N{GRINNING FACE}0123456789'
ESCAPED_TEXT = json.dumps(PLAIN_TEXT[:8])[1:-1] + PLAIN_TEXT[8:]


def make_expanded_file_df(spark, template: str, **replacements: tuple[str, int]):
    """Build a single-file DataFrame, replacing each placeholder in the template with repeated text.

    Each keyword argument maps a placeholder to a (text, repeat count) pair.
    """
    files_df = spark.createDataFrame(
        [("f", make_timestamp(0), template)], datasets.SCHEMAS["bundle_files"]
    ).coalesce(1)
    for placeholder, (text, times) in replacements.items():
        expanded_content = F.call_function(
            "array_join",
            F.split("content", placeholder),
            repeated_text_column(text, times, "path"),
        )
        files_df = files_df.withColumn("content", expanded_content)
    return files_df


def repeated_text_column(text: str, times: int, path_col: str = "bundle_path"):
    """Return a column that repeats `text` `times` times per character of the path.

    Referencing a column stops the optimizer from constant-folding the string into the query plan.
    """
    return F.repeat(F.lit(text), F.length(path_col) * times)


@pytest.mark.parametrize(
    ("written", "value", "times"),
    [
        (ESCAPED_TEXT, PLAIN_TEXT, 1_050_000),
        ("\N{GRINNING FACE}", "\N{GRINNING FACE}", 10_000_001),
    ],
    ids=["with escapes", "too long only in UTF-16"],
)
def test_preserves_long_strings_in_typed_fields_and_variants(
    spark, written, value, times
):
    code = {"text": "DATA", "coding": [{"code": "x"}]}
    condition = make_resource("Condition", "c", code=code, onset=[1, None, {"a": True}])
    files_df = make_expanded_file_df(
        spark,
        make_bundle(make_resource("Patient", "p", unknown="kept"), condition),
        DATA=(written, times),
    )
    conditions_df = flatten.patient_conditions(bundles.parse_bundles(files_df))
    assert_rows(
        conditions_df.select(
            "condition_code",
            F.col("condition_description") == repeated_text_column(value, times),
        ),
        [("x", True)],
    )
    assert_rows(
        bundles.explode_entries(files_df).select(
            F.variant_get("resource", "$.code.text", "string")
            == repeated_text_column(value, times),
            *[
                F.expr(f"to_json(variant_get(resource, '$.{path}'))")
                for path in ("code.coding", "onset", "unknown")
            ],
        ),
        [
            (None, None, None, '"kept"'),
            (True, '[{"code":"x"}]', '[1,null,{"a":true}]', None),
        ],
    )


def test_restores_long_strings_at_any_nesting_depth(spark, monkeypatch):
    monkeypatch.setattr(exact_json, "LARGE_TEXT_BYTES", 0)
    nested = {
        "a": [[{"b": "ONE"}, "short", "TWO"], {}, []],
        "c": {"d": "ONE", "e": None},
    }
    template = make_bundle(
        make_resource(
            "Claim",
            "c",
            deep=nested,
            total={"currency": "TWO", "value": 1},
            status={"odd": "ONE"},
        )
    )
    long_text = "x" * 1_000_001
    long_quotes = '"' * 1_000_002
    files_df = make_expanded_file_df(
        spark, template, ONE=("x", len(long_text)), TWO=('\\"', len(long_quotes))
    )
    (entry,) = json.loads(
        template.replace('"ONE"', json.dumps(long_text)).replace(
            '"TWO"', json.dumps(long_quotes)
        )
    )["entry"]
    expected = entry["resource"]

    (resource_json,) = (
        bundles.explode_entries(files_df).select(F.to_json("resource")).first()
    )
    assert json.loads(resource_json) == expected
    (claim,) = bundles.parse_bundles(files_df).first().Claim
    assert (claim.total.currency, json.loads(claim.status)) == (
        long_quotes,
        {"odd": long_text},
    )

    monkeypatch.setattr(exact_json, "VARIANT_BYTES", 3_500_000)
    partial_json, content = (
        bundles.explode_entries(files_df, with_content=True)
        .select(F.to_json("resource"), "content")
        .first()
    )
    assert json.loads(content) == expected
    assert (json.loads(partial_json)["total"], json.loads(partial_json)["status"]) == (
        {"currency": None, "value": 1},
        {"odd": long_text},
    )


def test_duplicate_keys_use_last_value_and_preserve_other_fields(spark, namespace):
    request = '{"resourceType": "MedicationRequest", "id": "m", "status": "draft", "status": "active", "dose": 1.50,'
    request += (
        ' "dosageInstruction": [{"text": "a", "text": "b"}], "exact": 0.'
        + "1234567890" * 5
        + "}"
    )
    files_df = make_expanded_file_df(
        spark,
        '{"resourceType": "x", "resourceType": "Bundle", "entry": [{"resource": '
        + request
        + "}]}",
    )
    assert_rows(
        bundles.parse_bundles(files_df).select("valid", "MedicationRequest.status"),
        [(True, ["active"])],
    )
    merged_row = jobs.merge_resources(files_df, f"{namespace}.current").first()
    assert merged_row.status == "active"
    assert json.loads(merged_row.content, parse_float=str) == json.loads(
        request, parse_float=str
    )


def test_bundle_exceeding_variant_size_limit_is_parsed_per_entry(spark):
    entry = (
        json.dumps(
            {
                "resource": make_resource(
                    "Claim", "c", total={"value": 1.25}, note="n" * 900_000
                )
            }
        )
        + ","
    )
    files_df = make_expanded_file_df(
        spark, '{"resourceType": "Bundle", "entry": [MANY 7, null]}', MANY=(entry, 155)
    )
    claims_df = bundles.parse_bundles(files_df, ["Claim"])
    assert_rows(
        claims_df.selectExpr("valid", "size(Claim)", "double(Claim[154].total.value)"),
        [(True, 155, 1.25)],
    )
