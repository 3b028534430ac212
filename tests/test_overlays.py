"""Tests for overlaying segmentation masks on their source slices. The small images and masks are synthetic."""

from collections import defaultdict

import numpy as np

from carespark.operators.imaging.overlays import draw_overlays
from carespark.plans.imaging import reports
from carespark.sources import datasets
from carespark.sources.catalog import list_image_files
from tests.dicom_files import ParsedDicom, make_dicom, make_slice, extract_objects
from tests.png_files import read_png
from tests.support import assert_rows, read_dataset_rows, write_files, collect_rows


def make_segmentation_dicom(*frames):
    return make_dicom(
        {"00080060": ("CS", "SEG")},
        np.array(frames, np.uint8).reshape(len(frames), 1, 2, 1),
    )


def test_overlays_most_segmented_slice_and_returns_one_row_per_masked_series(
    spark, tmp_path
):
    black_and_white = np.array([[0, 9]], "<u2")
    source_files = {
        "a/1": make_slice("1.1", 1, pixels=black_and_white[:, ::-1]),
        "a/2": make_slice("1.1", 2, pixels=black_and_white),
        "a/2 again": make_slice("1.1", 2, pixels=black_and_white),
        "b/of another size": make_slice("1.2", 2),
        "c/cut": make_slice("1.3", 2, pixels=black_and_white)[:-2],
        "masks/cut": make_segmentation_dicom([1, 1])[:-2],
        "masks/whole": make_segmentation_dicom([0, 0], [1, 0], [0, 1]),
    }
    log_rows = [
        (uid, name, "")
        for uid in ("1.1", "1.1", "1.2", "1.3")
        for name in ("masks/cut", "masks/whole", None)
    ]
    log_df = spark.createDataFrame(
        [*log_rows, ("1.4", "masks/lost", "")], datasets.SCHEMAS["segmentation_log"]
    )
    overlays_df = draw_overlays(
        list_image_files(spark, write_files(tmp_path, source_files)), log_df
    )
    assert {
        row["series_uid"]: (row["slice_path"], read_png(row["png"]))
        for row in collect_rows(overlays_df)
    } == {
        "1.1": ("a/2", [[(102, 0, 0, 255), (255, 255, 255, 255)]]),
        "1.2": (None, None),
        "1.3": ("c/cut", None),
    }
    assert_rows(
        overlays_df.select("mask_path", "number", "segmented"),
        [("masks/whole", 2, 1)] * 3,
    )


def test_dataset_overlays_match_per_file_reference(spark, odd_dir):
    files = read_dataset_rows(odd_dir, "image_files")
    scans = {
        path: ParsedDicom(data)
        for file in files
        for path, data in extract_objects(file["path"], file["content"])
    }
    masks_by_series = defaultdict(list)
    for row in read_dataset_rows(odd_dir, "segmentation_log"):
        scan = scans.get(row["result"])
        if scan and scan.samples is not None and scan.text("00080060") == "SEG":
            masks_by_series[row["series_uid"]].append(row["result"])

    actual = collect_rows(reports.segmentation_overlays(spark, odd_dir))
    assert sorted((row["series_uid"], row["mask_path"]) for row in actual) == sorted(
        (uid, min(masks_by_series[uid])) for uid in masks_by_series
    )
    assert any(row["png"] for row in actual)
    for row in actual:
        is_segmented = scans[row["mask_path"]].samples[..., 0] > 0
        assert (
            row["segmented"]
            == is_segmented[row["number"] - 1].sum()
            == is_segmented.sum(axis=(1, 2)).max()
        )
        if row["png"]:
            source_slice = scans[row["slice_path"]]
            overlay = np.array(read_png(row["png"]))
            assert (
                source_slice.text("0020000E"),
                int(source_slice.text("00200013")),
            ) == (row["series_uid"], row["number"])
            is_coloured = np.ptp(overlay[..., :3], axis=2) > 0
            assert (is_coloured == is_segmented[row["number"] - 1]).all()
