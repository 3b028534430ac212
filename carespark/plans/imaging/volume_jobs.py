"""Series-level batch jobs: exporting volumes, measuring segments, and training and applying the voxel model.

Each job accepts image files and zip archives. Alongside its output table it publishes ``<table>_left_out``,
with the ``series_uid``, ``path`` and ``reason`` of every excluded input. Intermediate files are written to a
per-job workspace that is cleaned up whether the job succeeds or fails.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.functions.holdout import is_held_out
from carespark.operators.imaging import intensities, masks, stacks, voxel_model
from carespark.operators.imaging.reading import Decoder
from carespark.session import (
    run_concurrently,
    new_scratch_folder,
    workspace,
    write_through,
)
from carespark.sources import tables
from carespark.sources.archives import unpack


class _PreparedSeries(NamedTuple):
    series: DataFrame
    left_out: DataFrame


def _publish_results(output: DataFrame, excluded: DataFrame, table: str) -> DataFrame:
    publish_tasks = [
        partial(tables.publish_table, output, table),
        partial(tables.publish_table, excluded, f"{table}_left_out"),
    ]
    return run_concurrently(output.sparkSession, publish_tasks)[0]


def export_volumes(
    files: DataFrame, output_folder: str, table: str, decoder: Decoder | None = None
) -> DataFrame:
    """Stack each axial series into a ``.npy`` volume, and publish and return one row per series with its state."""
    with workspace(files.sparkSession):
        objects = unpack(files)
        images = stacks.describe_images(objects, decoder)
        volumes = stacks.write_volumes(images, output_folder, decoder)
        return _publish_results(
            volumes, stacks.find_unusable_objects(objects, images), table
        )


def measure_segments(
    files: DataFrame, results: DataFrame, table: str, decoder: Decoder | None = None
) -> DataFrame:
    """Publish and return source image intensity statistics for every segment of each axial series' mask.

    The statistics help distinguish tissue types and detect masks that miss the target organ. A series is
    measured if it can be stacked and the lexicographically smallest of its ``results`` paths present in
    ``files`` is a single-channel mask of the same shape.
    """
    with workspace(files.sparkSession):
        objects = unpack(files)
        images = stacks.describe_images(objects, decoder)
        slices, series = stacks.plan_stacks(images)
        series = write_through(
            masks.with_ground_truth_masks(
                series.select("*", "layout.*"), results, files, images
            )
        )
        segment_stats = tables.publish_table(
            intensities.segment_intensities(slices, series, decoder), table
        )
        excluded_series = series.join(
            segment_stats, "series_uid", "left_anti"
        ).selectExpr(
            "series_uid",
            "mask_path AS path",
            "coalesce(unlabelled, 'mask has only background') AS reason",
        )
        tables.publish_table(
            excluded_series.unionByName(stacks.find_unusable_objects(objects, images)),
            f"{table}_left_out",
        )
    return segment_stats


def _prepare_series(
    files: DataFrame, results: DataFrame, decoder: Decoder | None
) -> _PreparedSeries:
    """Return each axial series with its volume, mask and ``trains`` flag, plus the inputs excluded from training."""
    objects = unpack(files)
    images = stacks.describe_images(objects, decoder)
    volumes = stacks.write_volumes(
        images, new_scratch_folder(files.sparkSession, "volumes"), decoder, hashed=False
    )
    is_training = F.isnull("unlabelled") & ~is_held_out("series_uid")
    series = write_through(
        masks.with_ground_truth_masks(volumes, results, files, images).withColumn(
            "trains", is_training
        )
    )
    excluded_series = series.filter("NOT trains").selectExpr(
        "series_uid",
        "mask_path AS path",
        "coalesce(unlabelled, 'series is held out for scoring') AS reason",
    )
    return _PreparedSeries(
        series,
        excluded_series.unionByName(stacks.find_unusable_objects(objects, images)),
    )


def _train_and_save_model(
    voxel_counts: DataFrame, model_table: str, refine: bool
) -> DataFrame:
    """Train the model on the voxel counts, save it, and return it reloaded from the table."""
    spark = voxel_counts.sparkSession
    tables.create_table(spark, model_table, voxel_model.MODEL_SCHEMA)
    previous_model = tables.load_table(spark, model_table) if refine else None
    tables.save_table(
        voxel_model.train(voxel_counts, previous_model), model_table, "overwrite"
    )
    return tables.load_table(spark, model_table)


def train_segmentation_model(
    files: DataFrame,
    results: DataFrame,
    model_table: str,
    refine: bool = False,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Train the voxel model on the labelled series, save it, and return per-series evaluation metrics.

    A quarter of the series, selected by UID hash, is excluded from training and flagged ``held_out``. With
    ``refine``, the saved model is updated incrementally and retains what it learned from other series.
    Refining on the same series is idempotent.
    """
    with workspace(files.sparkSession) as ws:
        series, excluded = _prepare_series(files, results, decoder)
        voxel_counts = write_through(
            voxel_model.count_voxels(series.filter("unlabelled IS NULL"), decoder)
        )
        held_out = is_held_out("series_uid")
        model = _train_and_save_model(
            voxel_counts.filter(~held_out), model_table, refine
        )
        tables.publish_table(excluded, f"{model_table}_left_out")
        return ws.keep(
            voxel_model.evaluate(model, voxel_counts).withColumn("held_out", held_out)
        )


def segment_with_model(
    files: DataFrame,
    results: DataFrame,
    model_table: str,
    mask_folder: str,
    table: str,
    decoder: Decoder | None = None,
) -> DataFrame:
    """Update the saved voxel model on the training series, and write a predicted DICOM mask for each of the others.

    Publishes and returns one row per non-training series, with its ``predicted_path`` and foreground
    ``voxels`` count if it could be stacked. Labelled held-out series also get a ``dice`` score.
    """
    with workspace(files.sparkSession):
        series, excluded = _prepare_series(files, results, decoder)
        voxel_counts = write_through(
            voxel_model.count_voxels(series.filter("trains"), decoder)
        )
        model = _train_and_save_model(voxel_counts, model_table, refine=True)
        predictions = masks.with_dice_score(
            voxel_model.write_masks(model, series.filter("NOT trains"), mask_folder),
            decoder,
        )
        return _publish_results(
            predictions.select(
                "series_uid", "state", "predicted_path", "voxels", "dice"
            ),
            excluded,
            table,
        )


def rank_unlabelled_series(
    files: DataFrame, results: DataFrame, table: str, decoder: Decoder | None = None
) -> DataFrame:
    """Publish and return the series without a mask, ranked by how much annotating them would improve the model."""
    with workspace(files.sparkSession):
        series, excluded = _prepare_series(files, results, decoder)
        usable_series = series.filter(
            "state = 'ok' AND (unlabelled IS NULL OR mask_path IS NULL)"
        )
        voxel_counts = write_through(voxel_model.count_voxels(usable_series, decoder))
        ranked_series = voxel_model.rank_for_annotation(
            voxel_model.train(voxel_counts), voxel_counts
        )
        return _publish_results(
            ranked_series,
            excluded.join(usable_series, "series_uid", "left_anti"),
            table,
        )
