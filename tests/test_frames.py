"""Tests for frame-by-frame image statistics and histogram-based segment statistics. All images are synthetic."""

import hashlib
import tracemalloc
import zipfile
from collections import defaultdict

import numpy as np

from carespark.operators.imaging import describe
from carespark.operators.imaging.reading import open_image
from carespark.plans.imaging import reports, volume_jobs
from carespark.sources import archives, datasets, tables
from tests.dicom_files import JPEG, ParsedDicom, make_dicom, make_zip, extract_objects
from tests.support import assert_rows, read_dataset_rows, make_files_df
from tests.test_volumes import make_axial_slice


def compute_label_stats(volume: np.ndarray, labels: np.ndarray):
    for label in set(labels.ravel().tolist()) - {0}:
        values = volume[labels[..., 0] == label].astype(float)
        yield label, (
            len(values),
            int(values.min()),
            int(values.max()),
            values.mean(),
            values.std(),
            np.median(values),
        )


def test_long_cine_statistics_use_bounded_memory(tmp_path):
    cine = np.random.default_rng(0).integers(-999, 3000, (300, 256, 256, 1), "<i2")
    (tmp_path / "cine").write_bytes(make_dicom({}, cine))
    tracemalloc.start()
    with open_image(str(tmp_path / "cine")) as image:
        stats = describe.image_statistics(image)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 * cine[0].nbytes
    assert [stats[name] for name in ("img_min", "img_max", "img_avg")] == [
        cine.min(),
        cine.max(),
        cine.mean(),
    ]
    assert stats["pixel_hash"] == hashlib.sha1(cine).hexdigest()


def test_reads_planar_colour_frames_by_offset():
    colour_frames = np.arange(3 * 2 * 2 * 3, dtype="u1").reshape(3, 2, 2, 3)
    planar_tags = {
        "00280006": ("US", 1),
        "7FE00010": ("OB", colour_frames.transpose(0, 3, 1, 2).tobytes()),
    }
    with open_image(make_dicom(planar_tags, colour_frames)) as image:
        assert np.array_equal(list(image.frames(1, 9)), colour_frames[1:])


def test_compressed_mask_volumes_require_a_decoder(spark):
    files_df = make_files_df(
        spark,
        {"m": make_dicom({"00080060": ("CS", "SEG")}, np.zeros((2, 2), "u1"), JPEG)},
    )
    assert describe.segment_volumes(files_df).collect() == []
    volumes_df = describe.segment_volumes(
        files_df, lambda data: np.full((3, 2, 2, 1), 5, "u1")
    )
    assert_rows(volumes_df.select("label", "voxels", "frames"), [(5, 12, 3)])


def test_segment_stats_for_long_colour_and_compressed_series(spark, namespace):
    rng = np.random.default_rng(1)
    long_volume = rng.integers(-500, 500, (151, 2, 3, 1), "<i2")
    colour_volume = rng.integers(0, 255, (1, 2, 3, 3), "u1")
    long_mask = rng.integers(0, 3, long_volume.shape, "u1")
    single_label_mask = np.array([0, 7, 7, 0, 0, 0], "u1").reshape(1, 2, 3, 1)
    uniform_volume = np.full(single_label_mask.shape, 65535, "<u2")
    series = {
        "long": (long_volume, long_mask),
        "colour": (colour_volume, single_label_mask),
        "even": (uniform_volume, single_label_mask),
    }
    files = {
        uid: make_axial_slice(uid, "1", "a", uniform_volume)
        for uid in ("even", "blank", "lost", "misfit")
    }
    files |= {
        "colour": make_axial_slice("colour", "1", "a", colour_volume),
        "a": make_axial_slice("long", "10", "a", long_volume[1:]),
    }
    archive = make_zip(
        [
            ("b", make_axial_slice("long", "9", "b", long_volume[:1])),
            ("bad", b"payload"),
        ],
        zipfile.ZIP_STORED,
    )
    files |= {
        "z.zip": archive.replace(b"payload", b"damaged"),
        "masks/even": make_dicom({}, uniform_volume, JPEG),
    }
    masks = {
        "long": long_mask,
        "colour": single_label_mask,
        "blank": 0 * single_label_mask,
        "misfit": long_mask,
    }
    files |= {f"masks/{uid}": make_dicom({}, labels) for uid, labels in masks.items()}
    log_rows = [(uid, f"masks/{uid}", "") for uid in [*masks, "even", "even", "lost"]]

    table = f"{namespace}.segments"
    log_df = spark.createDataFrame(log_rows, datasets.SCHEMAS["segmentation_log"])
    assert_rows(
        volume_jobs.measure_segments(
            make_files_df(spark, files), log_df, table, lambda data: single_label_mask
        ),
        [
            (uid, label, f"masks/{uid}", *stats)
            for uid in series
            for label, stats in compute_label_stats(*series[uid])
        ],
    )
    assert_rows(
        tables.load_table(spark, f"{table}_left_out"),
        [
            ("blank", "masks/blank", "mask has only background"),
            ("lost", None, "series has no mask"),
            ("misfit", "masks/misfit", "mask and volume differ in shape"),
            (None, "z.zip/bad", archives.DAMAGED_MEMBER_ERROR),
        ],
    )


def test_dataset_segment_stats_match_stacked_volume_reference(spark, data_root):
    dataset_dir = f"{data_root}/sf0.1"
    files = {
        file["path"]: file["content"]
        for file in read_dataset_rows(dataset_dir, "image_files")
    }
    scans = [
        (path, ParsedDicom(data))
        for name, content in files.items()
        for path, data in extract_objects(name, content)
    ]
    slices_by_series = defaultdict(dict)
    mask_paths_by_series = defaultdict(list)
    expected = []
    for path, scan in sorted(
        scans, key=lambda item: (item[1].samples is None, item[0])
    ):
        instance_number = scan.text("00200013") or ""
        sort_key = (
            int(instance_number)
            if instance_number.strip().lstrip("+-").isdigit()
            else np.inf
        )
        slices_by_series[scan.axial_series].setdefault(
            scan.text("00080018") or path, (sort_key, path, scan.samples)
        )
    for row in read_dataset_rows(dataset_dir, "segmentation_log"):
        if row["result"] in files and row["series_uid"] in slices_by_series:
            mask_paths_by_series[row["series_uid"]].append(row["result"])
    for uid, paths in mask_paths_by_series.items():
        slices, labels = [
            samples for *_, samples in sorted(slices_by_series[uid].values())
        ], ParsedDicom(files[min(paths)]).samples
        if (
            all(array is not None for array in [labels, *slices])
            and len({(s.shape[1:], s.dtype) for s in slices}) == 1
        ):
            if labels.shape == (*(volume := np.concatenate(slices)).shape[:3], 1):
                expected += [
                    (uid, label, min(paths), *stats)
                    for label, stats in compute_label_stats(volume, labels)
                ]
    assert len(expected) > 50
    assert_rows(reports.segment_intensities(spark, dataset_dir), expected)


def test_reports_every_skipped_archive_member(spark):
    members = [
        (name, b"x") for name in ("ok", "a/.hidden", "../up", "/root", "twice", "twice")
    ]
    archive = make_zip(
        [*members, ("a/", b""), ("bad", b"payload")], zipfile.ZIP_STORED
    ).replace(b"payload", b"damaged")
    assert_rows(
        archives.list_skipped_members(
            make_files_df(spark, {"z": archive, "plain": b"x"})
        ).select("member", "reason"),
        [
            ("a/.hidden", "name is hidden"),
            ("../up", "name leads outside the archive"),
            ("/root", "name leads outside the archive"),
            ("twice", "a later member has the same name"),
            ("a/", "entry is a folder"),
            ("bad", archives.DAMAGED_MEMBER_ERROR),
        ],
    )
