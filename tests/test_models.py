"""Tests for inference with user-supplied models and for voxel model training. Supplied models and responses are stubs."""

import json
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from carespark.operators.imaging import segmentation, voxel_model
from carespark.operators.imaging.written_reports import write_reports
from carespark.plans.imaging import reports, volume_jobs
from carespark.sources import datasets, tables
from tests.dicom_files import make_dicom, make_slice
from tests.png_files import make_png
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    make_files_df,
    collect_rows,
    settings,
)


def make_series_df(spark, *uids):
    return spark.createDataFrame([(uid,) for uid in uids], "series_uid string")


def test_retries_stop_on_success_max_attempts_or_fatal_error(spark):
    def load_model():
        calls = []

        def client(uid, params):
            calls.append(uid)
            if uid == "memory":
                raise RuntimeError("device 0: CUDA out of memory")
            if uid.isdigit() and calls.count(uid) <= int(uid):
                raise TimeoutError(f"try {calls.count(uid)}")
            return json.dumps(
                {"file_path": None if uid == "blank" else params["dest_dir"] + uid}
            )

        return client

    params = segmentation.SegmentationParams(dest_dir="m/")
    result_df = segmentation.segment_with_service(
        make_series_df(spark, "0", "3", "4", "memory", "blank"),
        load_model,
        params,
        "file_path",
    )
    assert_rows(
        result_df,
        [
            ("0", "m/0", "", 1),
            ("3", "m/3", "", 4),
            ("4", "", "try 4", 4),
            ("memory", "", "device 0: CUDA out of memory", 1),
            ("blank", "", "the model answered with NoneType instead of text", 4),
        ],
    )


def test_model_is_loaded_once_per_task_and_task_count_is_configurable(spark):
    def load_model(*device):
        instance_id = f"{device}-{uuid.uuid4()}"
        return lambda uid, params: instance_id

    series_df = spark.range(60, numPartitions=1).selectExpr("string(id) AS series_uid")
    assert (
        segmentation.segment_with_service(series_df, load_model, concurrency=3)
        .select("result")
        .distinct()
        .count()
        == 3
    )
    result_df = segmentation.segment_on_workers(
        series_df, load_model, devices=2, workers=1, tasks_per_device=2
    )
    per_device_df = result_df.groupBy("device", F.expr("left(result, 4)")).agg(
        F.count_distinct("result"), F.count("*")
    )
    assert_rows(per_device_df, [(0, "(0,)", 2, 30), (1, "(1,)", 2, 30)])
    with pytest.raises(ValueError):
        segmentation.segment_on_workers(series_df, load_model, devices=0)


def test_axial_series_accepts_custom_header_column(spark):
    header = json.dumps(
        {"0020000E": {"Value": ["1.2"]}, "00080008": {"Value": [None, "TRANSAXIAL"]}}
    )
    assert_rows(
        segmentation.axial_series(
            spark.createDataFrame([(header,), (None,)], "`my header` string"),
            "my header",
        ),
        [("1.2",)],
    )


def test_reports_isolate_invalid_images_and_apply_default_prompts(spark):
    def model(messages, max_new_tokens):
        transcript = [
            (m["role"], [part.get("text", part["type"]) for part in m["content"]])
            for m in messages
        ]
        return [*messages, {"content": f"{transcript} {max_new_tokens}"}]

    image = make_png([b"abc"])
    requests = [
        (1, image, None, None),
        (1, image, None, None),
        (2, image, "", " hi\n"),
        (3, image[:-1], "s", "p"),
        (4, None, "s", "p"),
    ]
    assert_rows(
        write_reports(
            spark.createDataFrame(requests, datasets.SCHEMAS["report_requests"]),
            lambda: model,
        ),
        [
            (
                1,
                True,
                "[('system', ['You are an expert radiologist.']), ('user', ['Describe this X-ray', 'image'])] 450",
                None,
            ),
            (2, True, "[('system', ['']), ('user', [' hi\\n', 'image'])] 450", None),
            (3, False, None, "PNG image is cut short"),
            (4, False, None, "not a PNG image"),
        ],
    )


def test_voxel_model_learns_bright_organ_and_can_be_refined(spark, namespace):
    rng, files, log = np.random.default_rng(1), {}, []
    y, x = np.ogrid[:24, :24]
    for uid in (f"1.2.{n}" for n in range(24)):
        organ_mask = np.hypot(y - rng.uniform(9, 15), x - rng.uniform(9, 15)) < 6
        for instance_number in (1, 2):
            files[f"{uid}/{instance_number}"] = make_slice(
                uid,
                instance_number,
                pixels=(
                    organ_mask * 900 + rng.integers(0, 90, organ_mask.shape)
                ).astype("<u2"),
            )
        files[f"masks/{uid}"] = make_dicom(
            {"00080060": ("CS", "SEG")},
            np.stack([organ_mask[..., None] * np.uint8(7)] * 2),
        )
        log += [
            (uid, f"masks/{uid}", ""),
            (uid, "masks/lost", ""),
            (uid, None, "failed"),
        ]
    files = make_files_df(spark, files)
    log = spark.createDataFrame(log, datasets.SCHEMAS["segmentation_log"])
    table = f"{namespace}.model"
    with settings(spark, NO_BROADCAST_SETTINGS):
        held_out = collect_rows(
            volume_jobs.train_segmentation_model(files, log, table).filter("held_out")
        )
    assert held_out and all(
        row["dice"] > 0.9 and row["accuracy"] > 0.95 and row["voxels"] == 1152
        for row in held_out
    )
    training_voxel_count = (
        tables.load_table(spark, table).agg(F.sum("voxels")).first()[0]
    )
    assert training_voxel_count == (24 - len(held_out)) * 1152
    volume_jobs.train_segmentation_model(files, log, table, refine=True)
    assert (
        tables.load_table(spark, table).agg(F.sum("voxels")).first()[0]
        == training_voxel_count
    )


def test_voxel_model_beats_baseline_on_held_out_series(spark, data_root):
    scores_df = reports.segmentation_model_training(spark, f"{data_root}/sf0.1").filter(
        "held_out"
    )
    dice, baseline_dice = scores_df.selectExpr(
        "2 * sum(overlap) / sum(true_foreground + predicted_foreground)",
        "2 * sum(true_foreground) / sum(true_foreground + voxels)",
    ).first()
    assert dice > 2 * baseline_dice


def test_series_with_unseen_features_is_ranked_first_for_annotation(spark):
    counts_df = spark.createDataFrame(
        [
            ("known", "CT", 0, 1, 0, 500),
            ("known", "CT", 0, 1, 3, 500),
            ("same", "CT", 0, 1, None, 100),
            ("new", "MR", 0, 1, None, 100),
        ],
        "series_uid string, modality string, depth int, cell int, label int, voxels bigint",
    )
    ranked_df = voxel_model.rank_for_annotation(voxel_model.train(counts_df), counts_df)
    assert_rows(
        ranked_df.select("position", "series_uid", "uncertainty"),
        [(1, "new", 1.0), (2, "same", 1.0)],
    )


def test_only_series_without_masks_are_ranked(spark, data_dir):
    ranked_rows = collect_rows(
        reports.segmentation_next_sample(spark, data_dir).orderBy("position")
    )
    unlabeled_uids = {
        row.series_uid
        for row in reports.segmentation_backlog(spark, data_dir)
        .filter("state != 'done'")
        .collect()
    }
    assert ranked_rows and {row["series_uid"] for row in ranked_rows} <= unlabeled_uids
    assert [row["expected_gain"] for row in ranked_rows] == sorted(
        (row["expected_gain"] for row in ranked_rows), reverse=True
    )
