"""The image catalog and its auxiliary tables. The catalog has one metadata row per file; contents stay in storage."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.functions import paths
from carespark.operators.sizing import repartition_files
from carespark.sources import folders, tables
from carespark.sources.archives import LINEAGE_SCHEMA
from carespark.sources.files import with_file_type
from carespark.sources.listing import get_base_folder, walk_folder
from carespark.validation import require_column

IMAGE_TYPE = (
    "struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
)
CATALOG_SCHEMA = (
    "path string, modification_time timestamp, length bigint, original_path string, relative_path string, "
    "local_path string, extension string, file_type string, path_tags array<string>, hash string, meta string, "
    f"error string, thumbnail {IMAGE_TYPE}, derived boolean"
)
RESULT_SCHEMA = "series_uid string, result string, error string, attempts int"
REQUIRED_COLUMNS = ("path", "modification_time", "length")


def with_path_columns(files: DataFrame, base: str = "") -> DataFrame:
    """Add catalog columns derived from ``path``, keeping any existing ``original_path``, ``local_path`` or ``file_type``."""
    require_column(files, "path", "string")
    relative_path = paths.relative_path("path", base)
    columns = {
        "original_path": F.col("path"),
        "relative_path": relative_path,
        "local_path": paths.local_path("path"),
        "extension": paths.extension("path"),
        "file_type": F.lit(""),
        "path_tags": paths.catalog_tags(relative_path),
    }
    preserved_columns = {"original_path", "local_path", "file_type"} & set(
        files.columns
    )
    return files.withColumns(
        {
            name: value
            for name, value in columns.items()
            if name not in preserved_columns
        }
    )


def list_files(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    recurse: bool = True,
    detect_type: bool = False,
    hidden: bool = False,
    empty: bool = False,
    may_match_nothing: bool = False,
) -> DataFrame:
    """Return a catalog row for every file in a folder or glob whose name matches ``pattern``.

    Files are opened only if ``detect_type`` is true, and then only their first bytes are read. The result is
    repartitioned so that downstream operators read the files in parallel. ``hidden`` includes names that start with
    ``.`` or ``_``, and ``empty`` includes zero-byte files. A glob that matches no files raises FileNotFoundError
    unless ``may_match_nothing`` is true.
    """
    listing = walk_folder(
        spark,
        folder,
        pattern,
        recurse,
        hidden=hidden,
        empty=empty,
        may_match_nothing=may_match_nothing,
    )
    files = with_path_columns(
        repartition_files(listing), get_base_folder(spark, folder)
    )
    return with_file_type(files) if detect_type else files


def list_image_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List a folder's files with the columns that image operators expect: a relative ``path`` and a ``local_path``."""
    return list_files(spark, folder, pattern).selectExpr(
        "relative_path AS path", "local_path"
    )


class ImageCatalog:
    """A catalog table, its auxiliary tables and the storage folder for their working files.

    ``<table>_unzip`` maps each object to its source archive, ``<table>_autoseg_result`` stores the
    segmentation model's responses, ``<table>_quarantine`` lists unreadable masks, and
    ``<table>_reports`` stores the X-ray reports.
    """

    def __init__(self, spark: SparkSession, table: str, storage: str):
        self.spark, self.table = spark, table
        self.lineage_table = f"{table}_unzip"
        self.result_table = f"{table}_autoseg_result"
        self.quarantine_table = f"{table}_quarantine"
        self.report_table = f"{table}_reports"
        self.storage = folders.qualify_path(spark, storage)
        self.unzipped_folder = f"{self.storage}/unzipped"
        self.checkpoint_folder = f"{self.storage}/checkpoints"

    def create(self) -> ImageCatalog:
        """Create the namespace and the catalog, lineage and result tables if they do not exist."""
        tables.create_load_table(self.spark, self.table, CATALOG_SCHEMA)
        tables.create_load_table(self.spark, self.lineage_table, LINEAGE_SCHEMA)
        tables.create_load_table(self.spark, self.result_table, RESULT_SCHEMA)
        return self

    def save(
        self,
        rows: DataFrame,
        mode: str = "append",
        options: Mapping[str, object] | None = None,
    ) -> None:
        """Append to or overwrite the catalog. Rows missing a path, modification time or length are rejected."""
        rows_with_load_id = rows.withColumn(tables.LOAD_ID, F.lit(tables.new_load_id()))
        tables.save_table(
            rows_with_load_id,
            self.create().table,
            mode,
            options=options,
            required=REQUIRED_COLUMNS,
        )

    def load(self) -> DataFrame:
        return tables.load_table(self.spark, self.table)
