"""Search and list the image catalog."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.functions import headers, paths
from carespark.operators.ordering import top_n_rows, with_group_row_number
from carespark.operators.sizing import spread
from carespark.session import cut_lineage
from carespark.validation import require_column


def with_tags(
    df: DataFrame, path_col: str = "path", tags_col: str = "tags", base: str = ""
) -> DataFrame:
    """Add ``relative_path``, ``extension``, all tags (as ``tags_col``) and ``path_tags``, derived from ``path_col``."""
    require_column(df, path_col, "string")
    relative_path = paths.relative_path(path_col, base)
    return df.withColumns(
        {
            "relative_path": relative_path,
            "extension": paths.extension(path_col),
            tags_col: paths.split_path_tags(relative_path),
            "path_tags": paths.catalog_tags(relative_path),
        }
    )


def with_attributes(catalog: DataFrame, header: str = "meta") -> DataFrame:
    """Add the patient name and the radiology attributes used for browsing."""
    return headers.with_header_fields(
        catalog,
        header,
        patient_name=headers.PATIENT_NAME,
        anatomic_region=headers.ANATOMIC_REGION,
        series_description=headers.SERIES_DESCRIPTION,
        study_description=headers.STUDY_DESCRIPTION,
        projection=headers.PROJECTION,
    )


def with_content_time(catalog: DataFrame, header: str = "meta") -> DataFrame:
    """Add ``content_time`` from the header, falling back to the file's modification time.

    ``from_header`` indicates whether the header value was used.
    """
    return (
        headers.with_header_fields(
            catalog, header, _date=headers.CONTENT_DATE, _time=headers.CONTENT_TIME
        )
        .withColumn("_stated", headers.dicom_timestamp("_date", "_time"))
        .selectExpr(
            "*",
            "coalesce(_stated, modification_time) AS content_time",
            "_stated IS NOT NULL AS from_header",
        )
        .drop("_date", "_time", "_stated")
    )


def has_tag(tag: str) -> Column:
    return F.array_contains(paths.catalog_tags("path"), tag)


def has_tag_containing(substring: str) -> Column:
    return F.exists(paths.catalog_tags("path"), lambda tag: tag.contains(substring))


def search(catalog: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the rows matching each named condition, numbered by patient name and path, in a single scan."""
    matched_names = F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )
    matches = headers.with_header_fields(
        spread(
            catalog.select(
                F.explode(matched_names).alias("search_mode"), "path", "meta"
            )
        ),
        patient_name=headers.PATIENT_NAME,
        hash=headers.HASH,
        img_min=headers.IMG_MIN,
        img_max=headers.IMG_MAX,
    )
    # Materialize the matches: a sort reads its input twice (once to sample), and they are small next to the catalog.
    numbered = with_group_row_number(
        cut_lineage(matches),
        ["search_mode"],
        ["patient_name", "path", "meta"],
        most_groups=len(conditions),
    )
    return numbered.select(
        "search_mode",
        "position",
        "patient_name",
        "hash",
        "img_min",
        "img_max",
        "path",
        "meta",
    )


def find_dark_images(
    catalog: DataFrame, threshold: float = 1000, page_size: int = 1000
) -> DataFrame:
    """Return the first page, ordered by path, of ``.dcm`` files whose maximum pixel value is below ``threshold``."""
    dicom_files = catalog.filter("path ILIKE '%.dcm'")
    sort_columns = ["path", "modification_time", "img_max"]
    dark_images = headers.with_header_fields(
        dicom_files, img_max=headers.IMG_MAX
    ).filter(F.col("img_max") < threshold)
    return top_n_rows(
        dark_images.select(*sort_columns), sort_columns, page_size
    ).select("position", *sort_columns)


def tag_facets(catalog: DataFrame, limit: int = 14) -> DataFrame:
    """Return the most frequent path tags, with their occurrences as a percentage of the file count."""
    tag_counts = (
        catalog.select(F.explode(paths.catalog_tags("path")).alias("tag"))
        .groupBy("tag")
        .agg(F.count("*").alias("occurrences"))
    )
    file_count = catalog.agg(F.count("*")).scalar()
    return top_n_rows(tag_counts, [F.desc("occurrences"), "tag"], limit).select(
        "tag",
        "position",
        "occurrences",
        (100.0 * F.col("occurrences") / file_count).alias("percent"),
    )
