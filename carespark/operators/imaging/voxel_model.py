"""A baseline segmentation model with distributed training and active learning support.

Each voxel is binned into a cell by its smoothed intensity, its distance from the slice centre and the slice's
depth in the series. The model is a table of label counts per series, modality and cell. Training is a single
aggregation, and incremental training replaces the counts of the input series.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.operators.imaging.masks import write_mask
from carespark.operators.imaging.reading import Decoder, read_and_decode
from carespark.operators.imaging.stacks import read_frames
from carespark.operators.joins import lookup_join
from carespark.operators.ordering import with_row_number
from carespark.operators.rowwise import flat_map_rows
from carespark.session import get_parallelism, write_through
from carespark.sources import folders
from carespark.sources.files import hashed_file_name

CELL_KEY = ("modality", "depth", "cell")
_SHADES, _RINGS, _DEPTHS = 8, 6, 5
_NUM_CELLS = _SHADES * _RINGS
# Dice is maximized when the foreground probability threshold is about half the best achievable Dice score.
FOREGROUND_THRESHOLD = 0.3
MODEL_SCHEMA = (
    "series_uid string, modality string, depth int, cell int, label int, voxels bigint"
)


def _assign_cells(frame: np.ndarray) -> np.ndarray:
    """Return each voxel's cell index, computed from its smoothed intensity bin and its radial distance bin."""
    height, width = frame.shape[:2]
    padded = np.pad(frame.mean(axis=2), 1, mode="edge")
    smoothed = sum(
        padded[y : y + height, x : x + width] for y in range(3) for x in range(3)
    )
    intensity_bin = np.minimum(
        (smoothed - smoothed.min()) * _SHADES // max(np.ptp(smoothed), 1), _SHADES - 1
    )
    y, x = np.ogrid[-1 : 1 : height * 1j, -1 : 1 : width * 1j]
    radial_bin = np.minimum(np.hypot(y, x) * _RINGS // 1, _RINGS - 1)
    return (intensity_bin * _RINGS + radial_bin).astype(np.uint8)


def _iter_frame_cells(
    volume_path: str, num_frames: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the depth bin and cell indices for each frame of a volume."""
    for index, frame in enumerate(read_frames(volume_path)):
        yield int((index + 0.5) * _DEPTHS / num_frames), _assign_cells(frame)


def _fill_missing_modality(series: DataFrame) -> DataFrame:
    return series.fillna("", ["modality"])


def _repartition_by_series(series: DataFrame) -> DataFrame:
    return series.repartition(get_parallelism(series.sparkSession), "series_uid")


def count_voxels(series: DataFrame, decoder: Decoder | None = None) -> DataFrame:
    """Count ``voxels`` per stacked series, cell and label. ``label`` is null if the series has no ``labels_path``.

    ``series`` is the output of :func:`masks.with_ground_truth_masks`. Each task reads its volumes and masks by path.
    """

    def count_volume(volume_path, num_frames, labels_path):
        (_, labels), counts = read_and_decode(labels_path, decoder), Counter()
        for index, (depth, cells) in enumerate(
            _iter_frame_cells(volume_path, num_frames)
        ):
            frame_labels = (
                0 if labels is None else np.abs(labels[index, ..., 0].astype(np.int64))
            )
            keys, key_counts = np.unique(
                frame_labels * _NUM_CELLS + cells, return_counts=True
            )
            counts.update(
                {
                    (depth, key): count
                    for key, count in zip(keys.tolist(), key_counts.tolist())
                }
            )
        for (depth, key), voxel_count in counts.items():
            yield depth, key % _NUM_CELLS, (
                None if labels is None else key // _NUM_CELLS
            ), voxel_count

    volumes = _repartition_by_series(
        _fill_missing_modality(series).filter("volume_path IS NOT NULL")
    )
    inputs = ["volume_path", "frames", "labels_path"]
    schema = "depth int, cell int, label int, voxels bigint"
    return flat_map_rows(
        volumes, count_volume, inputs, schema, ["series_uid", "modality"]
    )


def train(counts: DataFrame, previous_model: DataFrame | None = None) -> DataFrame:
    """Build a model from the labelled voxel counts, or upsert them by series into ``previous_model`` if given.

    A series that is already in the previous model has its counts replaced, so it is never double-counted.
    """
    model = counts.filter("label IS NOT NULL").select(
        "series_uid", *CELL_KEY, "label", "voxels"
    )
    if previous_model is None:
        return model
    return model.unionByName(
        previous_model.join(
            model.select("series_uid").distinct(), "series_uid", "left_anti"
        )
    )


def _cell_statistics(model: DataFrame) -> DataFrame:
    """Return each cell's total (``seen``) and ``foreground`` voxel counts and its most frequent foreground label."""
    label_counts = model.groupBy(*CELL_KEY, "label").agg(
        F.sum("voxels").alias("voxels")
    )
    return label_counts.groupBy(*CELL_KEY).agg(
        F.expr("sum(voxels) AS seen"),
        F.expr("sum(if(label > 0, voxels, 0)) AS foreground"),
        F.expr("max_by(label, struct(label > 0, voxels, -label)) AS likeliest"),
    )


def predict(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Add a ``predicted`` label column to the voxel counts. Cells not seen in training default to background."""
    return lookup_join(counts, _cell_statistics(model), CELL_KEY, "left").selectExpr(
        *counts.columns,
        f"if(foreground >= {FOREGROUND_THRESHOLD} * seen, likeliest, 0) AS predicted",
    )


def _foreground_cells(model: DataFrame) -> DataFrame:
    """Collect each modality's foreground ``cells`` (a few hundred at most) as flat indices across all depth bins."""
    foreground_index_expr = f"if(foreground >= {FOREGROUND_THRESHOLD} * seen, depth * {_NUM_CELLS} + cell, NULL)"
    return (
        _cell_statistics(model)
        .groupBy("modality")
        .agg(F.expr(f"collect_list({foreground_index_expr}) AS cells"))
    )


def write_masks(model: DataFrame, series: DataFrame, output_dir: str) -> DataFrame:
    """Write a DICOM mask of the predicted foreground for each stacked series, and add its ``predicted_path``.

    Unseen modalities fall back to counts pooled across all modalities. An empty model predicts no foreground.
    """
    output_dir = folders.qualify_path(series.sparkSession, output_dir)

    def segment(
        series_uid,
        volume_path,
        num_frames,
        rows,
        columns,
        spacing,
        thickness,
        foreground_cells,
    ):
        if volume_path is None:
            yield (None,)
            return
        is_foreground = np.isin(
            np.arange(_DEPTHS * _NUM_CELLS), foreground_cells or []
        ).reshape(_DEPTHS, _NUM_CELLS)
        mask_frames = (
            is_foreground[depth][cells]
            for depth, cells in _iter_frame_cells(volume_path, num_frames)
        )
        path = f"{output_dir}/{hashed_file_name(series_uid)}.dcm"
        write_mask(
            path,
            series_uid,
            (num_frames, rows, columns),
            spacing,
            thickness,
            mask_frames,
        )
        yield (path,)

    pooled_cells = (
        _foreground_cells(model.withColumn("modality", F.lit("")))
        .select("cells")
        .scalar()
    )
    series_with_cells = lookup_join(
        _fill_missing_modality(series),
        write_through(_foreground_cells(model)),
        ["modality"],
        "left",
    )
    inputs = [
        "series_uid",
        "volume_path",
        "frames",
        "image_rows",
        "image_columns",
        "spacing",
        "thickness",
    ]
    inputs.append(F.coalesce("cells", pooled_cells))
    return flat_map_rows(
        _repartition_by_series(series_with_cells),
        segment,
        inputs,
        "predicted_path string",
        series.columns,
    )


def evaluate(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the foreground Dice score and voxel-level label accuracy for each labelled series."""
    return (
        predict(model, counts.filter("label IS NOT NULL"))
        .groupBy("series_uid")
        .agg(
            F.expr("min(modality) AS modality"),
            F.expr("sum(voxels) AS voxels"),
            F.expr("sum(if(label > 0, voxels, 0)) AS true_foreground"),
            F.expr("sum(if(predicted > 0, voxels, 0)) AS predicted_foreground"),
            F.expr("sum(if(label > 0 AND predicted > 0, voxels, 0)) AS overlap"),
            F.expr("sum(if(label = predicted, voxels, 0)) / sum(voxels) AS accuracy"),
        )
        .withColumn(
            "dice",
            F.expr(
                "coalesce(try_divide(2 * overlap, true_foreground + predicted_foreground), 1D)"
            ),
        )
    )


def rank_for_annotation(model: DataFrame, counts: DataFrame) -> DataFrame:
    """Rank the unlabelled series for annotation, most informative first.

    Each cell's foreground probability has a Beta posterior. ``expected_gain`` is the expected reduction in
    posterior variance from labelling the series, with each cell weighted by its share of all voxels. This
    favours series that are both novel and representative. ``uncertainty`` is the mean entropy in bits.
    """
    cell_totals = counts.groupBy(*CELL_KEY).agg(F.sum("voxels").alias("demand"))
    cell_posteriors = cell_totals.join(
        _cell_statistics(model), list(CELL_KEY), "left"
    ).select(
        *CELL_KEY,
        (F.col("demand") / counts.agg(F.sum("voxels")).scalar()).alias("share"),
        F.expr("coalesce(seen, 0) + 2 AS strength"),
        F.expr("(coalesce(foreground, 0) + 1) / (coalesce(seen, 0) + 2) AS p"),
    )
    scored_df = (
        lookup_join(counts, write_through(cell_posteriors), CELL_KEY)
        .groupBy("series_uid")
        .agg(
            F.expr("count(label) = 0 AS unlabelled"),
            F.expr("min(modality) AS modality"),
            F.expr("sum(voxels) AS voxels"),
            F.expr(
                "round(sum(-voxels * (p * log2(p) + (1 - p) * log2(1 - p))) / sum(voxels), 9) AS uncertainty"
            ),
            # Sum as decimals so the ranking is deterministic regardless of task completion order.
            F.expr(
                "double(sum(cast(share * p * (1 - p) / (strength + 1) * voxels / (strength + voxels)"
                " AS decimal(28, 27)))) AS expected_gain"
            ),
        )
    )
    return with_row_number(
        scored_df.filter("unlabelled").drop("unlabelled"),
        [F.desc("expected_gain"), "series_uid"],
    )
