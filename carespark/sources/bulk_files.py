"""Read and write FHIR bulk exports: newline-delimited JSON files and the manifest that lists them.

``manifest.json`` records each file's ``type``, ``url`` and line ``count``, with resource files under ``output`` and
issue files under ``error``. File names are deterministic, so a rerun overwrites the files one by one and writes
the manifest last. Nothing is deleted: stale files from an earlier export are listed under ``superseded``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.operators.joins import lookup_join
from carespark.operators.rowwise import map_sorted_groups
from carespark.session import run_for_side_effects, write_through
from carespark.sources import folders, storage
from carespark.validation import require_positive

TARGET_FILE_BYTES = 256 << 20
MANIFEST_FILE_NAME = "manifest.json"
ISSUE_SCHEMA = "bundle_path string, entry_index int, issue string, reference string"
_MANIFEST_SECTION_TYPE = "array<struct<type:string,url:string,count:bigint>>"
_EXPORT_FILE_PATTERN = re.compile(r"[\w-]+\.\d+\.(ndjson|jsonl)")


def _write_file(folder: str, name: str, rows: Iterator[dict]) -> tuple[str | None, int]:
    with storage.create_file(f"{folder}/{name}", buffered=True) as file:
        for count, row in enumerate(rows, 1):
            file.write(row["line"] + b"\n")
    return row["resource_type"], count


def _write_manifest(folder: str, name: str, rows: Iterator[dict]) -> tuple[int]:
    files = [
        {key: row[key] for key in ("type", "url", "count")}
        for row in rows
        if row["url"]
    ]
    existing_names = {
        entry.base_name
        for entry in storage.list_folder(folder)
        if _EXPORT_FILE_PATTERN.fullmatch(entry.base_name)
    }
    manifest = {
        "output": [file for file in files if file["type"]],
        "error": [file for file in files if not file["type"]],
        "superseded": sorted(existing_names - {file["url"] for file in files}),
    }
    storage.write_bytes(f"{folder}/{name}", json.dumps(manifest, indent=1).encode())
    return (len(files),)


def write_export(
    lines: DataFrame,
    issues: DataFrame,
    folder: str,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Write ``content`` partitioned by ``resource_type``, targeting ``file_bytes`` per file.

    Resource types that aren't plain alphabetic names are hashed in file names to prevent path traversal.
    """
    require_positive(file_bytes=file_bytes)
    spark = lines.sparkSession
    folder = folders.qualify_path(spark, folder)
    folders.create(spark, folder)
    issue_lines = issues.selectExpr("to_json(struct(*)) AS line").selectExpr(
        "NULL", "line AS id", "binary(line)"
    )
    resource_lines = lines.selectExpr(
        "resource_type", "resource_id AS id", "binary(content) AS line"
    )
    rows = write_through(resource_lines.union(issue_lines)).selectExpr(
        "*",
        r"CASE WHEN resource_type IS NULL THEN 'issues.%d.jsonl' WHEN resource_type RLIKE r'\A[A-Z][A-Za-z]{0,63}\z'"
        " THEN resource_type || '.%d.ndjson' ELSE 'type-' || sha1(resource_type) || '.%d.ndjson' END AS naming",
    )
    file_counts = rows.groupBy("naming").agg(
        F.ceil(F.sum(F.length("line")) / file_bytes).alias("parts")
    )
    rows_with_url = lookup_join(
        rows, write_through(file_counts), ["naming"]
    ).selectExpr(
        "format_string(naming, pmod(xxhash64(id), parts)) AS url",
        "resource_type",
        "id",
        "line",
    )
    written_files = write_through(
        map_sorted_groups(
            rows_with_url,
            "url",
            ["id"],
            partial(_write_file, folder),
            "type string, count bigint",
        )
    )
    # Add a placeholder row so that the manifest is written even for an empty export.
    manifest_rows = written_files.unionByName(
        spark.range(1), allowMissingColumns=True
    ).withColumn("name", F.lit(MANIFEST_FILE_NAME))
    run_for_side_effects(
        map_sorted_groups(
            manifest_rows,
            "name",
            ["url"],
            partial(_write_manifest, folder),
            "files bigint",
        )
    )


def read_manifest(
    spark: SparkSession, folder: str, section: str = "output"
) -> DataFrame:
    """Read the ``type``, ``url`` and ``count`` of each file in one section of an export's manifest."""
    reader = spark.read.schema(
        f"output {_MANIFEST_SECTION_TYPE}, error {_MANIFEST_SECTION_TYPE}"
    ).options(multiLine=True, mode="FAILFAST")
    return reader.json(f"{folder}/{MANIFEST_FILE_NAME}").select(F.inline(section))


def _read_section_lines(
    spark: SparkSession, folder: str, section: str, pattern: str
) -> DataFrame:
    lines = spark.read.text(str(folder), lineSep="\n", pathGlobFilter=pattern)
    lines_with_url = lines.selectExpr("value AS content", "_metadata.file_name AS url")
    return lookup_join(
        lines_with_url, read_manifest(spark, folder, section), ["url"], "left_semi"
    ).select("content")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the JSON ``content`` of every resource in an export."""
    return _read_section_lines(spark, folder, "output", "*.ndjson")


def read_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export's issues: skipped files and entries, and local references that were not rewritten."""
    lines = _read_section_lines(spark, folder, "error", "*.jsonl")
    return lines.select(F.from_json("content", ISSUE_SCHEMA).alias("row")).select(
        "row.*"
    )
