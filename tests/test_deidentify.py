"""Tests for pseudonymisation and DICOM de-identification. All keys, people and identifiers are synthetic."""

import json
import string
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st

from carespark.functions.pseudonyms import ALPHABET, PseudonymKey, cipher_value
from carespark.operators.imaging import deidentify
from carespark.plans.imaging import jobs
from carespark.sources import datasets
from carespark.sources.catalog import list_image_files
from tests.dicom_files import ParsedDicom, make_slice
from tests.support import (
    assert_rows,
    read_dataset_rows,
    physical_plan,
    write_files,
    collect_rows,
)

KEY = PseudonymKey("ab" * 16, "cd" * 8)
OTHER_KEY = PseudonymKey("ab" * 16, "ce" * 8)
IDENTIFYING_TAGS = {
    "00100010",
    "00100020",
    "00100030",
    "00080050",
    "00080080",
    "00080090",
    "00104000",
    "00091001",
}
IDENTIFYING_TAGS |= set(deidentify.UID_TAGS)


@pytest.mark.parametrize(
    ("secret", "tweak"),
    [
        ("ab" * 15, "cd" * 8),
        ("ab" * 20, "cd" * 8),
        ("zz" * 16, "cd" * 8),
        ("ab" * 32, "cd" * 7),
    ],
)
def test_rejects_malformed_keys(secret, tweak):
    with pytest.raises(ValueError):
        PseudonymKey(secret, tweak)


@given(st.text(ALPHABET, min_size=6, max_size=70))
def test_identifier_pseudonym_preserves_length_and_round_trips(value):
    pseudonym = cipher_value(KEY, value, is_uid=False)
    assert len(pseudonym) == len(value) and set(pseudonym) <= set(ALPHABET)
    assert value != pseudonym != cipher_value(OTHER_KEY, value, is_uid=False)
    assert cipher_value(KEY, pseudonym, is_uid=False, backwards=True) == value


@given(st.lists(st.text(string.digits, max_size=40), min_size=1, max_size=6))
def test_uid_pseudonym_preserves_dots_and_short_components(components):
    pseudonym = cipher_value(KEY, ".".join(components), is_uid=True)
    assert all(
        len(a) == len(b) and (a == b or len(a) > 5)
        for a, b in zip(components, pseudonym.split("."), strict=True)
    )
    assert cipher_value(KEY, pseudonym, is_uid=True, backwards=True) == ".".join(
        components
    )


def test_sequential_values_get_unique_well_distributed_pseudonyms():
    pseudonyms = [cipher_value(KEY, f"{n:06d}", is_uid=True) for n in range(20_000)]
    assert len(set(pseudonyms)) == len(pseudonyms)
    assert all(
        1700 < sum(p[position] == "0" for p in pseudonyms) < 2300
        for position in range(6)
    )


@pytest.mark.parametrize(
    ("value", "is_uid"),
    [
        ("12345", False),
        ("AB 123456", False),
        ("Joãozinho", False),
        ("1.x.1234567", True),
    ],
)
def test_unencryptable_values_are_blanked(value, is_uid):
    assert cipher_value(KEY, value, is_uid) == ""


def load_catalog_headers(data_dir):
    return [
        json.loads(row["meta"])
        for row in read_dataset_rows(data_dir, "catalog_entries")
        if (row["meta"] or "").startswith('{"')
    ]


def test_crosswalk(spark, odd_dir):
    crosswalk_df = deidentify.build_crosswalk(
        datasets.load(spark, odd_dir, "catalog_entries"), KEY
    )
    tag_values = {
        (tag, h[tag]["Value"][0])
        for h in load_catalog_headers(odd_dir)
        for tag in deidentify.PSEUDONYMISED_TAGS
        if tag in h
    }
    pseudonyms = {
        (tag, value): cipher_value(KEY, value, tag in deidentify.UID_TAGS)
        for tag, value in tag_values
    }
    assert_rows(
        crosswalk_df,
        [
            (tag, value, pseudonym, len(pseudonym), value if pseudonym else None)
            for (tag, value), pseudonym in pseudonyms.items()
        ],
    )
    assert KEY.secret not in physical_plan(crosswalk_df) + repr(KEY)


def test_shareable_headers(spark, odd_dir):
    policy = deidentify.TagPolicy(kept=("00080020", "00101002"))
    expected = []
    for header in load_catalog_headers(odd_dir):
        expected_header = {
            tag: element
            for tag, element in header.items()
            if tag in deidentify.IMAGE_TAGS or tag == "00080020"
        }
        for tag in set(header) & set(deidentify.PSEUDONYMISED_TAGS):
            pseudonym = cipher_value(
                KEY, header[tag]["Value"][0], tag in deidentify.UID_TAGS
            )
            expected_header[tag] = {
                "vr": header[tag]["vr"],
                **({"Value": [pseudonym]} if pseudonym else {}),
            }
        expected.append(expected_header)
    actual_df = deidentify.shareable_headers(
        datasets.load(spark, odd_dir, "catalog_entries"), KEY, policy
    )

    def normalise_json(text):
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)

    assert sorted(normalise_json(row.meta) for row in actual_df.collect()) == sorted(
        normalise_json(json.dumps(h)) for h in expected
    )


def test_deidentified_files_preserve_pixels_and_remove_phi(
    spark, data_dir, tmp_path, namespace
):
    sources_by_output_path, phi_values = {}, set()
    for row in sorted(
        read_dataset_rows(data_dir, "image_files"), key=lambda row: row["path"]
    ):
        scan = ParsedDicom(row["content"])
        uids = [scan.text(tag) for tag in deidentify.UID_TAGS]
        if scan.readable and all(uids):
            sources_by_output_path.setdefault(
                "/".join(cipher_value(KEY, uid, True) for uid in uids) + ".dcm", scan
            )
            phi_values |= {
                value.rstrip(b"\0 ")
                for tag_path, value in scan.raw.items()
                if tag_path[-1] in IDENTIFYING_TAGS
            }
            phi_values.add(row["path"].encode())
    phi_values = {value for value in phi_values if len(value) > 5}

    files_df = datasets.load(spark, data_dir, "image_files")
    catalog_rows = collect_rows(
        jobs.deidentify_files(files_df, str(tmp_path), f"{namespace}.shared", KEY)
    )
    output_files = {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }
    assert (
        sorted(row["relative_path"] for row in catalog_rows)
        == sorted(output_files)
        == sorted(sources_by_output_path)
    )
    for name, data in output_files.items():
        output, source = ParsedDicom(data), sources_by_output_path[name]
        assert (
            output.readable
            and "/".join(output.text(tag) for tag in deidentify.UID_TAGS) + ".dcm"
            == name
        )
        assert all(
            output.raw.get((tag,)) == source.raw.get((tag,))
            for tag in deidentify.DEFAULT_POLICY.unchanged
        )
        assert (output.samples is None and source.samples is None) or (
            output.samples == source.samples
        ).all()
    skipped_rows = collect_rows(spark.table(f"{namespace}.shared_skipped"))
    assert len(skipped_rows) == files_df.count() - len(sources_by_output_path)
    all_output_bytes = (
        b"".join(output_files.values()) + str(catalog_rows + skipped_rows).encode()
    )
    assert not [value for value in phi_values if value in all_output_bytes]

    jobs.deidentify_files(files_df, str(tmp_path), f"{namespace}.shared", KEY)
    assert output_files == {
        str(path.relative_to(tmp_path)): path.read_bytes()
        for path in tmp_path.rglob("*")
        if path.is_file()
    }


def test_policy_applies_to_nested_tags_and_uids_cannot_escape_output_dir(
    spark, tmp_path, namespace
):
    nested = (
        "SQ",
        [{"00100020": ("LO", "OTHER-ID-1"), "00100010": ("PN", "Example^Erin")}],
    )
    sources = {
        "a": make_slice("1.2.3456789", t00101002=nested),
        "b": make_slice(".."),
        "c": make_slice("../x"),
    }
    files_df = list_image_files(spark, write_files(tmp_path / "in", sources))
    policy = deidentify.TagPolicy(
        kept=("00101002", "0020000E"), pseudonymised=("00100020",)
    )
    (row,) = collect_rows(
        jobs.deidentify_files(
            files_df, str(tmp_path / "out"), f"{namespace}.shared", KEY, policy
        )
    )
    data = Path(row["local_path"]).read_bytes()
    assert ParsedDicom(data).text("00101002", "00100020") == cipher_value(
        KEY, "OTHER-ID-1", is_uid=False
    )
    assert b"Erin" not in data and b"3456789" not in data


def test_skips_file_whose_uid_equals_its_pseudonym(spark, tmp_path, namespace):
    files_df = list_image_files(
        spark, write_files(tmp_path / "in", {"short": make_slice("1.2.345")})
    )
    assert jobs.deidentify_files(
        files_df, str(tmp_path / "out"), f"{namespace}.shared", KEY
    ).isEmpty()
    reason = "study, series or instance UID would be its own pseudonym"
    assert_rows(
        spark.table(f"{namespace}.shared_skipped"),
        [(deidentify.source_token(KEY, "short"), reason)],
    )


def test_complete_mode_also_redacts_flagged_bounding_boxes(spark, tmp_path, namespace):
    sources = {
        "flagged": make_slice("1.2.3456789"),
        "cut": make_slice("1.2.3456789", 2)[:-2],
    }
    files_df = list_image_files(spark, write_files(tmp_path / "in", sources))
    boxes = [
        ("flagged", "PERSON", 0.9, True, 2, 1, 9, 1),
        ("flagged", "OTHER", 0.1, False, 0, 2, 4, 1),
    ]
    findings_df = spark.createDataFrame(boxes, datasets.SCHEMAS["pii_findings"])
    output_dir = str(tmp_path / "out")
    table = f"{namespace}.shared"
    (row,) = collect_rows(
        jobs.deidentify_files(
            files_df, output_dir, table, KEY, mode="COMPLETE", findings=findings_df
        )
    )
    data = Path(row["local_path"]).read_bytes()
    assert (
        ParsedDicom(data).samples.ravel().tolist()
        == [0, 1, 2, 3, 4, 5, 0, 0, 8, 9, 10, 11]
        and b"Erin" not in data
    )
    assert_rows(
        spark.table(f"{table}_skipped").select("source_token"),
        [(deidentify.source_token(KEY, "cut"),)],
    )


@pytest.mark.parametrize("mode", ["IMAGE", "COMPLETE"])
def test_rejects_unsupported_mode_or_missing_findings(spark, mode):
    with pytest.raises(ValueError, match="mode"):
        jobs.deidentify_files(spark.range(1), "unused", "unused", KEY, mode=mode)
