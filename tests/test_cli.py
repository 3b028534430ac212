"""Tests for the command-line interface. The key and patient data are synthetic."""

from pathlib import Path

import pytest

from carespark import cli
from tests.dicom_files import make_slice
from tests.support import assert_rows, make_bundle, write_files, make_resource


@pytest.mark.parametrize("command", [[], ["report"], *[[name] for name in cli.JOBS]])
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage" in capsys.readouterr().out


def test_every_command_is_documented():
    repo_root = Path(__file__).parents[1]
    assert not [
        name
        for name in cli.JOBS
        if f"`{name}`" not in (repo_root / "README.md").read_text()
    ]
    assert not [
        name
        for name in cli.REPORTS
        if f"`{name}`" not in (repo_root / "docs" / "reports.md").read_text()
    ]


def test_parameterised_report_writes_output(spark, data_dir, tmp_path):
    cli.main(
        [
            "report",
            "patient_prefix_filter",
            data_dir,
            "--prefixes",
            "a",
            "b",
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "out"))
        .selectExpr("left(patient_id, 1)")
        .distinct(),
        [("a",), ("b",)],
    )


def test_jobs_read_input_directories(spark, tmp_path, namespace, monkeypatch, capsys):
    cli.main(
        [
            "fhir-merge",
            write_files(
                tmp_path / "fhir",
                {"1.json": make_bundle(make_resource("Patient", "p-1"))},
            ),
            f"{namespace}.current",
        ]
    )
    assert "p-1" in capsys.readouterr().out

    image_dir = write_files(tmp_path / "images", {"a.dcm": make_slice("1.2.3456789")})
    cli.main(
        [
            "images-stream-list",
            image_dir,
            f"{namespace}.files",
            str(tmp_path / "checkpoints"),
        ]
    )
    assert spark.table(f"{namespace}.files").count() == 1

    deidentify_args = [
        "images-deidentify",
        image_dir,
        str(tmp_path / "shared"),
        f"{namespace}.shared",
    ]
    with pytest.raises(SystemExit, match="2"):
        cli.main(deidentify_args)
    monkeypatch.setenv("CARESPARK_KEY", "ab" * 16)
    monkeypatch.setenv("CARESPARK_TWEAK", "cd" * 8)
    cli.main(deidentify_args)
    (output_path,) = (tmp_path / "shared").rglob("*.dcm")
    assert b"Example^Erin" not in output_path.read_bytes()
    cli.main([*deidentify_args, "--policy", '{"kept": ["00100010"]}'])
    assert b"Example^Erin" in output_path.read_bytes()
