"""Check that bulk exports match their source when parsed as JSON. All records and malformed files are synthetic."""

import json
from collections import Counter
from pathlib import Path

from carespark.operators.clinical import bulk
from carespark.plans.clinical.jobs import export_bulk
from carespark.sources import bulk_files
from tests.support import (
    assert_rows,
    make_bundle,
    read_dataset_rows,
    write_files,
    make_resource,
    collect_rows,
    list_scratch_files,
)


def parse_json_lossless(text: str):
    return json.loads(text, parse_float=lambda n: (n,), parse_int=lambda n: (n,))


def iter_leaves(value, key=None):
    if isinstance(value, (dict, list)):
        for name, item in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_leaves(item, name)
    else:
        yield key, value


def expected_resources(files: list[dict]) -> dict:
    latest_resources = {}
    for file in sorted(
        files, key=lambda file: (file["modification_time"], file["path"])
    ):
        try:
            parsed = parse_json_lossless(file["content"])
        except ValueError:
            continue
        is_bundle = isinstance(parsed, dict) and parsed.get("resourceType") == "Bundle"
        for resource in (
            entry.get("resource") or {}
            for entry in (parsed.get("entry") or [] if is_bundle else [])
        ):
            key = resource.get("resourceType"), resource.get("id")
            if all(part and isinstance(part, str) for part in key):
                latest_resources[key] = resource
    id_counts = Counter(resource_id for _, resource_id in latest_resources)
    reference_map = {
        f"urn:uuid:{resource_id}": f"{resource_type}/{resource_id}"
        for resource_type, resource_id in latest_resources
        if id_counts[resource_id] == 1
    }

    def resolve_references(value, key=None):
        if isinstance(value, dict):
            return {
                name: resolve_references(item, name) for name, item in value.items()
            }
        if isinstance(value, list):
            return list(map(resolve_references, value))
        return reference_map.get(value, value) if key == "reference" else value

    return {
        key: resolve_references(resource) for key, resource in latest_resources.items()
    }


def assert_exported(spark, output_dir, files: list[dict]) -> None:
    expected = expected_resources(files)
    rows = collect_rows(
        bulk.profile_export_lines(bulk_files.read_lines(spark, output_dir))
    )
    assert sorted((row["resource_type"], row["resource_id"]) for row in rows) == sorted(
        expected
    )
    for row in rows:
        source = expected[row["resource_type"], row["resource_id"]]
        string_leaves = [
            (key, value) for key, value in iter_leaves(source) if isinstance(value, str)
        ]
        assert parse_json_lossless(row["content"]) == source
        assert row["reference_values"] == sorted(
            value for key, value in string_leaves if key == "reference"
        )
        assert row["leaves"] == len(list(iter_leaves(source)))
        assert row["text_bytes"] == sum(
            len(value.encode()) for _, value in string_leaves
        )


def write_bundle_files(directory: Path, files: list[dict]) -> str:
    for file in files:
        write_files(
            directory, {file["path"]: file["content"]}, file["modification_time"]
        )
    return str(directory)


def test_exports_full_dataset(spark, odd_dir, tmp_path):
    files = [
        f | {"modification_time": f["modification_time"].timestamp()}
        for f in read_dataset_rows(odd_dir, "bundle_files")
    ]
    manifest = export_bulk(
        spark,
        write_bundle_files(tmp_path / "in", files),
        str(tmp_path / "out"),
        file_bytes=50_000,
    ).collect()
    assert_exported(spark, tmp_path / "out", files)
    assert max(Counter(file.type for file in manifest).values()) > 1
    for resource_type, file_name, count in manifest:
        lines = (tmp_path / "out" / file_name).read_bytes().splitlines()
        assert [json.loads(line)["resourceType"] for line in lines] == [
            resource_type
        ] * count


def test_edge_cases_are_exported_or_reported_and_rerun_supersedes_output(
    spark, tmp_path
):
    references = [
        {"reference": f"urn:uuid:{target_id}"}
        for target_id in ('p"\n', "twice", "absent", "escape", 'p"\n')
    ]
    lookalike_fields = {
        "note": ',"reference":"urn:uuid:escape"',
        'x"reference': "urn:uuid:escape",
        "reference": references[3],
    }
    lookalike_fields["empty"] = [{}, [], "", ":"]
    bundle = make_bundle(
        make_resource(
            "Claim",
            "c",
            items=[{"deep": references}],
            values="NUMBERS",
            data="DATA",
            **lookalike_fields,
        ),
        make_resource("../outside", "escape"),
        *[
            make_resource(resource_type, "twice")
            for resource_type in ("Claim", "Patient")
        ],
        *[make_resource("Claim", resource_id) for resource_id in (None, "", 7)],
        {"id": "untyped"},
        None,
    )
    bundle = bundle.replace(
        '"NUMBERS"', f'0, "values": [1.10, -0, 1e400, {7**60}, true, null]'
    )
    contents = {
        "a/odd.json": bundle.replace("DATA", "é\\n" * 5_000_001),
        "b/cut.json": bundle[:-1],
        "b/empty.json": make_bundle(),
    }
    contents |= {
        "b/old.json": make_bundle(make_resource("Patient", 'p"\n', v=1)),
        "c/new.json": make_bundle(make_resource("Patient", 'p"\n')),
    }
    files = [
        {"path": path, "modification_time": 9, "content": text}
        for path, text in contents.items()
    ]
    scratch_before = list_scratch_files(spark)
    output_dir = tmp_path / "out"

    export_bulk(
        spark, write_bundle_files(tmp_path / "in", files) + "/*/*.json", str(output_dir)
    )
    assert list_scratch_files(spark) == scratch_before and sorted(
        path.name for path in tmp_path.iterdir()
    ) == ["in", "out"]
    assert_exported(spark, output_dir, files)
    assert_rows(
        bulk_files.read_issues(spark, output_dir),
        [
            ("b/cut.json", None, "file is not a valid bundle", None),
            ("a/odd.json", 0, "several resources have that id", "urn:uuid:twice"),
            ("a/odd.json", 0, "no resource has that id", "urn:uuid:absent"),
            *[("a/odd.json", entry, "resource has no id", None) for entry in (4, 5, 6)],
            ("a/odd.json", 7, "resource has no type", None),
            ("a/odd.json", 8, "entry has no resource", None),
        ],
    )

    assert_rows(
        export_bulk(spark, str(tmp_path / "in" / "c"), str(output_dir)),
        [("Patient", "Patient.0.ndjson", 1)],
    )
    assert_exported(spark, output_dir, files[-1:])
    assert (
        "Claim.0.ndjson"
        in json.loads((output_dir / bulk_files.MANIFEST_FILE_NAME).read_text())[
            "superseded"
        ]
    )


def test_empty_input_directory_produces_empty_export(spark, tmp_path):
    assert (
        export_bulk(
            spark, write_files(tmp_path / "in", {}), str(tmp_path / "out")
        ).collect()
        == []
    )
    assert_exported(spark, tmp_path / "out", [])
