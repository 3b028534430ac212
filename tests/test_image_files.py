"""Tests for image file reports, checked against a per-file reference parse of the same datasets."""

import hashlib
import json
from collections import defaultdict

import numpy as np
import pytest

from carespark.operators.imaging import describe, patches, render
from carespark.plans.imaging import jobs, reports
from carespark.plans.imaging.sql import HEADER_CTES, tag
from carespark.sources.catalog import list_image_files
from tests.dicom_files import JPEG, ParsedDicom, make_dicom, extract_objects
from tests.png_files import read_png
from tests.support import (
    assert_rows,
    read_dataset_rows,
    make_files_df,
    write_files,
    collect_rows,
    run_sql,
)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def scans(large_dir):
    return {
        row["path"]: ParsedDicom(row["content"])
        for row in read_dataset_rows(large_dir, "image_files")
    }


@pytest.fixture(scope="module")
def images(scans):
    return {
        path: scan.samples for path, scan in scans.items() if scan.samples is not None
    }


def test_metadata(spark, large_dir, scans):
    contents = {
        row["path"]: row["content"]
        for row in read_dataset_rows(large_dir, "image_files")
    }
    actual = collect_rows(reports.dicom_metadata(spark, large_dir))
    assert sorted(row["path"] for row in actual) == sorted(scans)
    for row in actual:
        scan, content = scans[row["path"]], contents[row.pop("path")]
        assert row.pop("readable") == scan.readable == (row.pop("error") is None)
        if not scan.readable:
            assert set(row.values()) == {None}
            continue
        tags = sorted(
            key[0]
            for key in scan.raw
            if len(key) == 1 and key[0][:4] not in ("0002", "6000")
        )
        assert sorted(json.loads(row.pop("meta"))) == [*tags, "file_size", "hash"]
        assert row == {
            "tags": tags,
            "patient_name": scan.text("00100010"),
            "image_type": scan.texts("00080008"),
            "instance_number": scan.text("00200013") and int(scan.text("00200013")),
            "anatomic_region": scan.text("00082218", "00080104"),
            "hash": hashlib.sha1(content).hexdigest(),
            "file_size": len(content),
        }


def test_pixel_stats(spark, large_dir, scans, images):
    expected = [
        (path, False, *[None] * 8)
        for path, scan in scans.items()
        if scan.readable and path not in images
    ]
    for path, samples in images.items():
        expected.append(
            (
                path,
                True,
                samples.min(),
                samples.max(),
                float(samples.mean()),
                *(samples.shape[:2] if len(samples) > 1 else samples.shape[1:3]),
                *samples.shape[:3],
            )
        )
    assert_rows(reports.pixel_stats(spark, large_dir), expected)


def test_thumbnails(spark, large_dir, scans, images):
    actual = collect_rows(reports.thumbnails(spark, large_dir))
    assert len(actual) == len(scans)
    for row in actual:
        shape = (row["height"], row["width"], row["n_channels"])
        if row["path"] not in images:
            assert (*shape, row["mode"], row["data"]) == (-1, -1, -1, -1, b"") and row[
                "origin"
            ]
            continue
        frame = images[row["path"]][0].astype(float)
        thumbnail = np.frombuffer(row["data"], np.uint8).reshape(shape)
        assert (
            row["mode"] == 24
            and (thumbnail[..., 3] == 255).all()
            and hashlib.md5(row["data"]).hexdigest() in row["origin"]
        )
        assert (
            shape[0] <= 480
            and shape[1] <= 640
            and abs(shape[1] - shape[0] * frame.shape[1] / frame.shape[0]) <= 1
        )
        if shape[:2] == frame.shape[:2]:
            expected = (
                frame[..., ::-1]
                if frame.shape[2] == 3
                else (frame - frame.min()) * 255 / (np.ptp(frame) or 1)
            )
            assert np.abs(thumbnail[..., :3] - expected).max() <= 0.501


def test_fixed_size_thumbnails(spark, data_root):
    folder = f"{data_root}/sf0.001"
    frames = {
        row["path"]: scan.samples[0]
        for row in read_dataset_rows(folder, "image_files")
        if (scan := ParsedDicom(row["content"])).samples is not None
    }
    actual = collect_rows(reports.thumbnails_fixed(spark, folder))
    assert {
        row["path"]: (row["source_rows"], row["source_columns"]) for row in actual
    } == {path: frame.shape[:2] for path, frame in frames.items()}
    assert all(
        np.shape(read_png(row["png"]))
        == (row["height"], row["width"], 4)
        == (256, 256, 4)
        for row in actual
    )


def test_resize_preserves_corner_pixels(spark):
    files_df = make_files_df(
        spark,
        {
            "a": make_dicom({}, np.array([[-100, 2], [53, 155]], "<i2")),
            "b": b"no image",
        },
    )
    (row,) = collect_rows(render.render_fixed_size_pngs(files_df, width=4, height=2))
    assert np.array(read_png(row["png"]))[..., 0].tolist() == [
        [0, 0, 102, 102],
        [153, 153, 255, 255],
    ]


def test_patches(spark, large_dir, images):
    expected = []
    for path, samples in images.items():
        for size, stride in ((512, 512), (32, 24)):
            offsets = [
                (x, y)
                for x in range(0, samples.shape[2], stride)
                for y in range(0, samples.shape[1], stride)
            ]
            for index, (x, y) in enumerate(offsets):
                tile = samples[0, y : y + size, x : x + size]
                expected.append(
                    (
                        path,
                        size,
                        index,
                        x,
                        y,
                        tile.shape[1],
                        tile.shape[0],
                        tile.tobytes(),
                    )
                )
    assert_rows(reports.image_patches(spark, large_dir), expected)


def test_patches_with_per_axis_tiling_and_custom_extractor(spark):
    files_df = make_files_df(
        spark, {"a": make_dicom({}, np.arange(6, dtype=np.uint8).reshape(2, 3))}
    )
    tilings = [patches.Tiling(size_x=2, size_y=1, stride_x=2, stride_y=1)]
    assert_rows(
        patches.image_patches(files_df, tilings).select("i", "patch"),
        [(0, b"\0\1"), (1, b"\3\4"), (2, b"\2"), (3, b"\5")],
    )
    totals_df = patches.image_patches(
        files_df,
        tilings,
        lambda samples, tiling: [(int(samples.sum()) * tiling.size_x,)],
        "total int",
    )
    assert_rows(totals_df, [("a", 30)])
    with pytest.raises(ValueError):
        patches.Tiling(stride_x=0)


def test_custom_decoder_is_used_only_as_fallback(spark):
    pixels = np.ones((2, 2), np.uint8)
    files_df = make_files_df(
        spark,
        {
            "plain": make_dicom({}, pixels),
            "packed": make_dicom({}, pixels, JPEG),
            "hopeless": make_dicom(),
        },
    )

    def decoder(data):
        return (
            np.frombuffer(data[data.index(b"\1\1\1\1") :], np.uint8).reshape(1, 2, 2, 1)
            * 9
        )

    assert_rows(
        describe.pixel_statistics(files_df, decoder).select("path", "img_max"),
        [("plain", 1), ("packed", 9), ("hopeless", None)],
    )
    assert_rows(
        render.with_thumbnails(files_df, decoder=decoder).select("thumbnail.width"),
        [(2,), (2,), (-1,)],
    )


def test_png_images(spark, large_dir):
    expected = []
    for image_id, data in {
        row["image_id"]: row["image"]
        for row in read_dataset_rows(large_dir, "report_requests")
    }.items():
        if pixels := read_png(data):
            bgra = bytes(
                value for row in pixels for r, g, b, a in row for value in (b, g, r, a)
            )
            expected.append(
                (
                    image_id,
                    f"file-{hashlib.md5(data).hexdigest()}.png",
                    len(pixels),
                    len(pixels[0]),
                    4,
                    24,
                    bgra,
                )
            )
    assert_rows(reports.image_struct(spark, large_dir), expected)


def test_gallery_listing(spark, large_dir, images):
    low_intensity_hashes = {
        path: hashlib.sha1(samples.tobytes()).hexdigest()
        for path, samples in images.items()
        if path.lower().endswith(".dcm") and samples.max() < 1000
    }
    assert_rows(
        reports.image_gallery(spark, large_dir).drop("path_tags"),
        [(p, h, f"{h}.png") for p, h in low_intensity_hashes.items()],
    )


def test_gallery_renders_each_image_once(spark, tmp_path):
    dark_pixels = np.arange(4, dtype="<u2").reshape(2, 2)
    bright_pixels = np.full((2, 2), 1000, "<u2")
    source_files = {
        "a_b.dcm": make_dicom({}, dark_pixels),
        "c.DCM": make_dicom({"00080060": ("CS", "CT")}, dark_pixels),
        "d.dcm": make_dicom({}, bright_pixels),
    }
    files_df = list_image_files(spark, write_files(tmp_path / "in", source_files))
    gallery_df = jobs.build_gallery(files_df, str(tmp_path / "gallery"))
    assert_rows(
        gallery_df.select("path", "path_tags"),
        [("a_b.dcm", ["a", "b", "dcm"]), ("c.DCM", ["c", "DCM"])],
    )
    (png_path,) = (tmp_path / "gallery").iterdir()
    original_mtime = png_path.stat().st_mtime_ns
    jobs.build_gallery(files_df, str(tmp_path / "gallery"))
    assert png_path.name == gallery_df.first().plot
    assert png_path.stat().st_mtime_ns == original_mtime and read_png(
        png_path.read_bytes()
    )


def test_segment_volumes(spark, large_dir, scans, images):
    expected = []
    for path, samples in images.items():
        scan = scans[path]
        voxel_spacing = [
            float(value)
            for value in (scan.texts("00280030") or []) + (scan.texts("00180050") or [])
        ]
        for label in (
            set(samples.ravel().tolist()) - {0}
            if scan.text("00080060") == "SEG"
            else ()
        ):
            voxel_count = int((samples == label).sum())
            frame_count = sum(label in frame for frame in samples)
            volume = (
                voxel_count * float(np.prod(voxel_spacing)) / 1000
                if len(voxel_spacing) == 3
                else None
            )
            expected.append(
                (
                    path,
                    label,
                    scan.text("00081115", "0020000E"),
                    voxel_count,
                    frame_count,
                    volume,
                )
            )
    assert_rows(reports.segmentation_volumes(spark, large_dir), expected)


def test_segmentation_backlog(spark, large_dir):
    files = {
        row["path"]: row["content"]
        for row in read_dataset_rows(large_dir, "image_files")
    }
    logs_by_series = defaultdict(list)
    for row in read_dataset_rows(large_dir, "segmentation_log"):
        logs_by_series[row["series_uid"]].append(row)
    expected = []
    for series_uid in {
        ParsedDicom(data).axial_series
        for file in files.items()
        for _, data in extract_objects(*file)
    } - {None}:
        results = [row["result"] for row in logs_by_series[series_uid] if row["result"]]
        failure_count = sum(bool(row["error"]) for row in logs_by_series[series_uid])
        mask_path = min(set(results) & set(files), default=None)
        state = (
            "done"
            if mask_path
            else "mask_lost" if results else "failed" if failure_count else "pending"
        )
        expected.append(
            (
                series_uid,
                len(logs_by_series[series_uid]),
                failure_count,
                mask_path,
                state,
            )
        )
    assert_rows(reports.segmentation_backlog(spark, large_dir), expected)


def test_approximate_counts_are_close_to_exact_counts(spark, large_dir):
    sql = f"""WITH {HEADER_CTES}
        SELECT coalesce(m, 'all'), coalesce(t, 'all'), count(*), sum(length)::BIGINT, count(DISTINCT {tag("00100020")}),
               count(DISTINCT {tag("0020000D")}), count(DISTINCT {tag("0020000E")})
        FROM (SELECT *, coalesce({tag("00080060")}, 'unknown') AS m,
                     strftime(make_timestamp(epoch_us(modification_time)), '%Y-%m') AS t FROM headers)
        GROUP BY ROLLUP (m, t)"""
    exact_rows = sorted(
        tuple(row.values()) for row in run_sql(sql, large_dir).to_pylist()
    )
    for actual, expected in zip(
        sorted(reports.catalog_summary_approx(spark, large_dir).collect()),
        exact_rows,
        strict=True,
    ):
        assert actual[:4] == expected[:4] and actual[4:] == pytest.approx(
            expected[4:], rel=0.05, abs=2
        )


def test_invalid_input_schema_is_rejected_before_reading(spark):
    with pytest.raises(TypeError, match="local_path"):
        describe.with_headers(spark.range(1).toDF("local_path"))
    with pytest.raises(ValueError, match="missing"):
        render.with_thumbnails(spark.range(1))
