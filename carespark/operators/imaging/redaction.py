"""Redact the bounding boxes in which an analyzer detected burned-in PII."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.formats import BadFileError
from carespark.formats.dicom import DicomFile
from carespark.operators.imaging import reading
from carespark.operators.imaging.burned_in import BOX_COLUMNS, BOX_KEY
from carespark.operators.imaging.describe import pixel_statistics
from carespark.operators.joins import lookup_join
from carespark.operators.sizing import repartition_files
from carespark.session import write_through
from carespark.sources import folders, storage
from carespark.sources.files import is_safe_relative_path, map_files

MAX_BOXES_PER_IMAGE = 10_000


def _collect_boxes(boxes: DataFrame) -> DataFrame:
    return boxes.groupBy("path").agg(
        F.count("*").alias("boxes"),
        F.collect_list(F.array(*BOX_COLUMNS)).alias("cover"),
    )


def _compact_to_strips(boxes: DataFrame, image_sizes: DataFrame) -> DataFrame:
    """Compact boxes into a ``cover`` of single-row strips, keeping only the longest strip that starts at each pixel."""
    return (
        lookup_join(boxes, image_sizes, ["path"])
        .selectExpr(
            "path",
            "greatest(box_left, 0) AS x",
            "least(bigint(box_left) + box_width, image_columns) AS x_end",
            "greatest(box_top, 0) AS top",
            "least(bigint(box_top) + box_height, image_rows) AS bottom",
        )
        .filter("x < x_end AND top < bottom")
        .withColumn("y", F.expr("explode(sequence(top, int(bottom) - 1))"))
        .groupBy("path", "x", "y")
        .agg(F.expr("array(x, y, int(max(x_end)) - x, 1) AS strip"))
        .groupBy("path")
        .agg(F.collect_list("strip").alias("cover"))
    )


def group_boxes_by_image(
    files: DataFrame, findings: DataFrame, max_boxes: int = MAX_BOXES_PER_IMAGE
) -> DataFrame:
    """Return, per path, the count of distinct PII ``boxes`` and a ``cover`` array of boxes over the same pixels.

    No box is dropped. If an image has more than ``max_boxes``, its boxes are first merged in a distributed
    aggregation, so the array size is bounded by the image size.
    """
    boxes = findings.filter("is_pii").select(*BOX_KEY).distinct()
    over_limit_df = (
        boxes.groupBy("path")
        .agg(F.count("*").alias("boxes"))
        .filter(F.col("boxes") > max_boxes)
    )
    if over_limit_df.isEmpty():
        return _collect_boxes(boxes)
    over_limit_df = write_through(over_limit_df)
    image_sizes = write_through(
        pixel_statistics(files.join(over_limit_df, "path", "left_semi")).filter(
            "has_pixel"
        )
    )
    within_limit_df = _collect_boxes(
        lookup_join(boxes, over_limit_df, ["path"], "left_anti")
    )
    return within_limit_df.unionByName(
        over_limit_df.join(_compact_to_strips(boxes, image_sizes), "path", "left")
    )


def redact_boxes(
    file: DicomFile, boxes: Sequence[Sequence[int]] | None
) -> tuple[DicomFile, int]:
    """Return a redacted copy of the file and the number of pixel positions covered. Runs on executors.

    The boxes are filled with the image's minimum value in every frame.
    Raises BadFileError if the image can't be decoded, because it might still contain PII.
    """
    redacted = replace(file, data=bytearray(file.data))
    samples = redacted.samples()
    if samples is None:
        raise BadFileError(reading.UNDECODABLE_ERROR)
    mask = np.zeros(samples.shape[1:3], bool)
    for left, top, width, height in boxes or ():
        mask[
            max(top, 0) : max(top + height, 0), max(left, 0) : max(left + width, 0)
        ] = True
    samples[:, mask] = samples.min()
    return redacted, int(mask.sum())


def redact_files(
    files: DataFrame,
    findings: DataFrame,
    output_dir: str,
    max_boxes: int = MAX_BOXES_PER_IMAGE,
) -> DataFrame:
    """Copy each file to ``output_dir/path`` with its PII boxes redacted and everything else unchanged.

    Files that can't be redacted are not copied; the reason is reported in ``withheld``.
    """
    output_dir = folders.qualify_path(files.sparkSession, output_dir)

    def redact(source, path, box_count, boxes):
        target = f"{output_dir}/{path}"
        if source == target.removeprefix("file:"):
            raise ValueError("The output folder must not be the source folder")
        try:
            if not is_safe_relative_path(path):
                raise BadFileError("path leads outside the output folder")
            redacted, pixel_count = redact_boxes(reading.read_file(source), boxes)
        except BadFileError as exc:
            yield None, None, None, str(exc)
        else:
            storage.write_bytes(target, redacted.data)
            yield box_count or 0, pixel_count, reading.pixel_hash(
                redacted.samples()
            ), None

    schema = "boxes bigint, covered bigint, pixel_hash string, withheld string"
    files_with_boxes = repartition_files(
        files.join(group_boxes_by_image(files, findings, max_boxes), "path", "left")
    )
    return map_files(
        files_with_boxes, redact, schema, ["path", "boxes", "cover"], keep=["path"]
    )
