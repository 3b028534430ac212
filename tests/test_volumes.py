"""Tests for volume export, voxel model segmentation, backlog retries and intake auditing.

All images, identifiers and corrupt files are synthetic.
"""

import hashlib
import threading
import time
import zipfile
from pathlib import Path

import numpy as np
import pytest

from carespark.operators.imaging import accounts, describe, masks, segmentation
from carespark.operators.imaging.reading import UNDECODABLE_ERROR
from carespark.operators.models import RetryPolicy
from carespark.plans.imaging import jobs, reports, volume_jobs
from carespark.sources import datasets, tables
from carespark.sources.archives import DAMAGED_MEMBER_ERROR
from carespark.sources.catalog import RESULT_SCHEMA, list_image_files
from carespark.streaming import imaging
from tests.dicom_files import make_dicom, make_slice, make_zip
from tests.support import (
    assert_rows,
    make_files_df,
    make_timestamp,
    write_files,
    collect_rows,
)

VOXEL_SIZE_TAGS = {"00280030": ("DS", "0.5\\2"), "00180050": ("DS", "4")}


def make_axial_slice(series_uid, instance_number, instance_uid, pixels):
    tags = {"00080008": ("CS", "ORIGINAL\\AXIAL"), "0020000E": ("UI", series_uid)}
    tags |= {"00200013": ("IS", instance_number), "00080018": ("UI", instance_uid)}
    return make_dicom(
        {tag: element for tag, element in tags.items() if element[1]} | VOXEL_SIZE_TAGS,
        pixels,
    )


def make_constant_pixels(value, dtype="<u2"):
    return np.full((2, 3), value, dtype)


def read_folder_contents(folder: Path) -> dict:
    return {path: path.read_bytes() for path in folder.rglob("*") if path.is_file()}


def test_export_volumes_deduplicates_sorts_and_validates_slices(
    spark, namespace, tmp_path
):
    archive = make_zip(
        [
            ("two", make_axial_slice("1", "2", "b", make_constant_pixels(2))),
            ("bad", b"payload"),
        ],
        zipfile.ZIP_STORED,
    )
    files = {
        "a_cut_copy": make_axial_slice("1", "10", "a", make_constant_pixels(9))[:-4],
        "b_ten": make_axial_slice("1", "10", "a", make_constant_pixels(10)),
        "c_later_copy": make_axial_slice("1", "10", "a", make_constant_pixels(11)),
        "a_malformed": make_axial_slice("1", "x", None, make_constant_pixels(20)),
        "b_unnumbered": make_axial_slice("1", None, None, make_constant_pixels(21)),
        "huge": make_axial_slice("1", "99999999999", "c", make_constant_pixels(12)),
        "z.zip": archive.replace(b"payload", b"damaged"),
        "cut": make_axial_slice("2", "1", "a", make_constant_pixels(1))[:-4],
        "signed": make_axial_slice("3", "1", "a", make_constant_pixels(1, "<i2")),
        "unsigned": make_axial_slice("3", "2", "b", make_constant_pixels(1)),
        "scout": make_slice("4", image_type="LOCALIZER"),
        "notes": b"no image",
    }
    table = f"{namespace}.series"
    expected_volume = np.stack(
        [make_constant_pixels(value) for value in (2, 10, 12, 20, 21)]
    )[..., None]
    volumes_df = volume_jobs.export_volumes(
        make_files_df(spark, files), str(tmp_path), table
    )
    assert_rows(
        volumes_df.select(
            "series_uid",
            "slices",
            "state",
            "frames",
            "image_rows",
            "image_columns",
            "stack_hash",
        ),
        [
            (
                "1",
                5,
                "ok",
                5,
                2,
                3,
                hashlib.sha1(expected_volume.tobytes()).hexdigest(),
            ),
            ("2", 1, "undecodable", None, None, None, None),
            ("3", 2, "mixed", None, None, None, None),
        ],
    )
    corrupt_member_row = (None, "z.zip/bad", "archive member is damaged or encrypted")
    expected_rejects = [
        ("1", "a_cut_copy", UNDECODABLE_ERROR),
        ("2", "cut", UNDECODABLE_ERROR),
        corrupt_member_row,
    ]
    assert_rows(tables.load_table(spark, f"{table}_left_out"), expected_rejects)
    (output_path,) = read_folder_contents(tmp_path)
    assert np.load(output_path).dtype == expected_volume.dtype and np.array_equal(
        np.load(output_path), expected_volume
    )


def test_custom_decoder_exports_otherwise_undecodable_series(
    spark, namespace, tmp_path
):
    files_df = make_files_df(
        spark, {"cut": make_axial_slice("2", "1", "a", make_constant_pixels(1))[:-4]}
    )
    volume_jobs.export_volumes(
        files_df,
        str(tmp_path),
        f"{namespace}.series",
        lambda _: np.ones((1, 2, 3, 1), "u1"),
    )
    assert [np.load(path).sum() for path in read_folder_contents(tmp_path)] == [6]


def test_predicted_masks_are_readable_and_deterministic(spark, namespace, tmp_path):
    organ_mask = np.hypot(*np.ogrid[-7:8, -7:8]) < 4
    uids = [f"1.{number}" for number in range(12)]
    holdout_uids = {uid for uid in uids if hashlib.md5(uid.encode()).hexdigest() < "4"}
    files = {
        f"scans/{uid}": make_axial_slice(uid, "1", "a", organ_mask * np.uint16(900))
        for uid in [*uids, "8.1", "8.2"]
    }
    files |= {f"masks/{uid}": make_dicom({}, organ_mask * np.uint8(3)) for uid in uids}
    files |= {
        "masks/8.2": make_dicom({}, make_constant_pixels(1, "u1")),
        "cut": make_axial_slice("8.3", "1", "a", make_constant_pixels(1))[:-4],
    }
    log_rows = [(uid, f"masks/{uid}", "") for uid in [*uids, "8.2"]]
    log_df = spark.createDataFrame(log_rows, datasets.SCHEMAS["segmentation_log"])
    job_args = (
        make_files_df(spark, files),
        log_df,
        f"{namespace}.model",
        str(tmp_path),
        f"{namespace}.masks",
    )

    predictions = collect_rows(
        masks.with_mask_bytes(volume_jobs.segment_with_model(*job_args))
    )
    rows_by_uid = {row["series_uid"]: row for row in predictions}
    assert holdout_uids and set(rows_by_uid) == holdout_uids | {"8.1", "8.2", "8.3"}
    assert (
        rows_by_uid["8.3"]["state"],
        rows_by_uid["8.3"]["mask"],
        rows_by_uid.pop("8.3")["voxels"],
    ) == ("undecodable", None, None)
    for uid, row in rows_by_uid.items():
        mask = np.frombuffer(row["mask"], np.uint8).reshape(organ_mask.shape)
        dice = 2 * (mask & organ_mask).sum() / (mask.sum() + organ_mask.sum())
        assert dice > 0.9 and row["voxels"] == mask.sum()
        assert row["dice"] == (pytest.approx(dice) if uid in holdout_uids else None)
    volumes_df = describe.segment_volumes(
        list_image_files(spark, str(tmp_path))
    ).select("source_series_uid", "volume_cm3")
    assert_rows(
        volumes_df,
        [(uid, row["voxels"] * 4 / 1000) for uid, row in rows_by_uid.items()],
    )
    assert_rows(
        tables.load_table(spark, f"{namespace}.masks_left_out").filter(
            "series_uid LIKE '8.%'"
        ),
        [
            ("8.1", None, "series has no mask"),
            ("8.2", "masks/8.2", "mask and volume differ in shape"),
            ("8.3", None, "slices are undecodable"),
            ("8.3", "cut", UNDECODABLE_ERROR),
        ],
    )

    model_rows = collect_rows(tables.load_table(spark, f"{namespace}.model"))
    output_files = read_folder_contents(tmp_path)
    volume_jobs.segment_with_model(*job_args)
    assert_rows(tables.load_table(spark, f"{namespace}.model"), model_rows)
    assert read_folder_contents(tmp_path) == output_files


def test_masks_are_empty_without_training_series(spark, namespace, tmp_path):
    files_df = make_files_df(
        spark, {"a": make_axial_slice("1", "1", "a", make_constant_pixels(5))}
    )
    log_df = spark.createDataFrame([], datasets.SCHEMAS["segmentation_log"])
    predictions_df = volume_jobs.segment_with_model(
        files_df, log_df, f"{namespace}.model", str(tmp_path), f"{namespace}.masks"
    )
    assert_rows(
        masks.with_mask_bytes(predictions_df).select("mask", "voxels", "dice"),
        [(bytes(6), 0, None)],
    )


def test_holdout_predictions_meet_dice_threshold(spark, data_root):
    scores_df = reports.segmentation_model_apply(spark, f"{data_root}/sf0.1")
    series_count, mean_dice = scores_df.selectExpr("count(dice)", "avg(dice)").first()
    assert series_count >= 10 and mean_dice >= 0.5


def test_retry_policy_requires_positive_time_limit():
    with pytest.raises(ValueError):
        RetryPolicy(time_limit=0)


def test_retry_backlog_does_not_block_on_hung_calls(spark, namespace, tmp_path):
    def load_client():
        def client(uid, params):
            if uid == "hung":
                threading.Event().wait()
            if uid == "large":
                raise RuntimeError("CUDA out of memory")
            if uid == "slow" and not (tmp_path / "stalled").exists():
                (tmp_path / "stalled").touch()
                time.sleep(1)
                return "late"
            return f"masks/{uid}"

        return client

    table = f"{namespace}.results"
    log_rows = [
        ("done", "mask", "", 1),
        ("slow", "gone", "", 1),
        ("large", "", "failed", 4),
    ]
    tables.create_load_table(spark, table, RESULT_SCHEMA)
    tables.append_load(spark.createDataFrame(log_rows, RESULT_SCHEMA), table, "first")
    files = {uid: make_slice(uid) for uid in ("done", "slow", "large", "hung")}
    files |= {
        "mask": b"x",
        "more.zip": make_zip([("a", make_slice("new")), ("b", make_slice("new", 2))]),
    }
    files["z.zip"] = make_zip([("bad", b"payload")], zipfile.ZIP_STORED).replace(
        b"payload", b"damaged"
    )
    assert_rows(
        jobs.retry_backlog(
            make_files_df(spark, files),
            table,
            load_client,
            time_limit=0.5,
            concurrency=2,
        ),
        [
            ("hung", "pending", "", "timed out", 4),
            ("large", "failed", "", "CUDA out of memory", 1),
            ("new", "pending", "masks/new", "", 1),
            ("slow", "mask_lost", "masks/slow", "", 2),
        ],
    )
    assert tables.load_table(spark, table).count() == 7
    assert_rows(
        tables.load_table(spark, f"{table}_left_out").select("path"), [("z.zip/bad",)]
    )


def test_non_axial_files_are_filtered_before_python_parsing(spark, monkeypatch):
    mapped_paths = []
    original_map_files = segmentation.map_files

    def spy_map_files(files_df, *args, **kwargs):
        mapped_paths.extend(row.path for row in files_df.select("path").collect())
        return original_map_files(files_df, *args, **kwargs)

    monkeypatch.setattr(segmentation, "map_files", spy_map_files)
    files = {
        "axial": make_slice("1"),
        "scout": make_slice("2", image_type="LOCALIZER"),
        "text": b"hello",
    }
    files["packed"] = make_zip([("a", make_slice("3"))])
    assert_rows(
        segmentation.axial_series_in_files(make_files_df(spark, files)),
        [("1",), ("3",)],
    )
    assert sorted(mapped_paths) == ["axial", "packed"]


def test_axial_scan_handles_edge_cases_consistently_for_bytes_and_paths(
    spark, tmp_path
):
    files = {
        "late": make_slice(
            "late", t00080005=("CS", "GB18030"), t00080006=("OB", bytes(100_000))
        ),
        "part": make_slice("part", image_type="DERIVED\\BIAXIAL"),
        "lower": make_slice("lower", image_type="axial"),
        "elsewhere": make_slice(
            "elsewhere", image_type="LOCALIZER", t0008103E=("LO", "AXIAL")
        ),
        "cut": make_slice("cut").partition(b"Example")[0],
        "empty": b"",
        "z.zip": make_zip([("bad", b"payload")], zipfile.ZIP_STORED).replace(
            b"payload", b"damaged"
        ),
    }
    folder = write_files(tmp_path, files)
    bytes_df = make_files_df(
        spark, {**files, "absent": None, None: make_slice("unnamed")}
    )
    paths_df = spark.createDataFrame(
        [(name, f"{folder}/{name}") for name in [*files, "absent"]],
        ["path", "local_path"],
    )
    expected = [
        ("late", None, None),
        ("part", None, None),
        (None, "z.zip/bad", DAMAGED_MEMBER_ERROR),
    ]
    assert_rows(
        segmentation.scan_for_axial_series(bytes_df.union(bytes_df)),
        [*expected, ("unnamed", None, None)],
    )
    assert_rows(segmentation.scan_for_axial_series(paths_df), expected)


def test_summarizes_intake_by_sender_without_extracting_zips(
    spark, namespace, tmp_path
):
    image = make_slice("1")
    archive = make_zip([("inner.dcm", make_slice("2"))])
    batches = [
        {"a/b/c/x.DCM": image, "a/b/y.zip": image[:150], "a/z.dcm": archive},
        {"a/b/w": image, "top.txt": b"hi"},
    ]
    ingest_args = (
        spark,
        str(tmp_path / "in"),
        f"{namespace}.catalog",
        str(tmp_path / "work"),
    )
    for batch, seconds in zip(batches, (90, 30)):
        write_files(tmp_path / "in", batch, int(make_timestamp(seconds).timestamp()))
        imaging.ingest_arrivals(*ingest_args, detect_type=True, extract_zips=False)
    assert_rows(
        accounts.summarize_intake_by_sender(
            tables.load_table(spark, f"{namespace}.catalog")
        ),
        [
            ("", "data", 1, 2, 0, 0, make_timestamp(30)),
            ("a", "Zip archive data", 1, len(archive), 1, 0, make_timestamp(90)),
            (
                "a/b",
                "DICOM medical imaging data",
                3,
                2 * len(image) + 150,
                2,
                1,
                make_timestamp(90),
            ),
        ],
    )
