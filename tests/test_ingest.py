"""Tests for listing, unzipping and cataloguing folders on disk. The archives and corrupt files are synthetic."""

import hashlib
import json
import os
import zipfile
from pathlib import Path

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from carespark.functions import paths
from carespark.operators.imaging import browse, describe
from carespark.operators.stages import OperatorTransformer
from carespark.plans.imaging import jobs
from carespark.sources import files, listing, tables
from carespark.sources.archives import extract_archives
from carespark.sources.catalog import ImageCatalog, list_files
from tests.dicom_files import make_slice, make_zip
from tests.support import assert_rows, physical_plan, write_files, collect_rows

DICOM_SLICE = make_slice("1.2.3")


def test_listing_does_not_read_file_content(spark, tmp_path):
    folder = write_files(
        tmp_path,
        {
            "top.dcm": DICOM_SLICE,
            "a b/c%20@d,e.DCM": DICOM_SLICE,
            "a b/x:1_é.txt": b"%PDF-",
        },
        seconds=1_700_000_000,
    )
    listing_df = list_files(spark, folder)
    glob_df = list_files(spark, f"{folder}/*.dcm")
    scan_df = listing.scan_folder(spark, f"{folder}/*.dcm").drop("content")
    assert (
        "ReadSchema: struct<path:string,modificationTime:timestamp,length:bigint>"
        in physical_plan(scan_df)
    )
    assert "MapInArrow" not in physical_plan(
        glob_df
    ) and "binaryFile" not in physical_plan(glob_df)
    assert_rows(
        listing_df.selectExpr(
            "relative_path", "extension", "path_tags", "unix_seconds(modification_time)"
        ),
        [
            ("top.dcm", "dcm", ["top", "dcm"], 1_700_000_000),
            (
                "a b/c%20@d,e.DCM",
                "DCM",
                ["a b", "c%20", "d", "e", "DCM"],
                1_700_000_000,
            ),
            ("a b/x:1_é.txt", "txt", ["a b", "x", "1", "é.txt"], 1_700_000_000),
        ],
    )
    assert_rows(
        list_files(spark, folder, recurse=False).select(
            "path", "original_path", "local_path"
        ),
        [(*[f"file:{folder}/top.dcm"] * 2, f"{folder}/top.dcm")],
    )
    assert_rows(
        list_files(spark, folder, "*.txt", detect_type=True).select("file_type"),
        [("PDF document",)],
    )


def test_file_reads_use_default_parallelism(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    listing_df = list_files(
        spark,
        write_files(
            tmp_path, {f"{n}.dcm": DICOM_SLICE for n in range(30 * parallelism)}
        ),
    )
    assert (
        describe.with_headers(listing_df)
        .select(F.spark_partition_id())
        .distinct()
        .count()
        == parallelism
    )


def test_fingerprints_of_existing_and_missing_files(spark, tmp_path):
    content = b"\x1f\x8b" + bytes(3 << 20)
    write_files(tmp_path, {"large": content})
    paths_df = spark.createDataFrame(
        [(f"{tmp_path}/{n}",) for n in ("large", "lost", "", "large/x", "x" * 300)]
        + [(None,)],
        "local_path string",
    )
    fingerprint = (
        "gzip compressed data",
        len(content),
        hashlib.sha1(content).hexdigest(),
        hashlib.md5(content).hexdigest(),
    )
    assert_rows(
        files.with_fingerprints(paths_df).drop("local_path"),
        [fingerprint, *[(None,) * 4] * 5],
    )


def test_with_tags_accepts_custom_columns_and_base_path(spark):
    tagged_df = browse.with_tags(
        spark.sql("SELECT 'r.t/a__b@c.d' AS file"), "file", "words", base="r.t/"
    )
    assert_rows(
        tagged_df.select("words", "path_tags"),
        [(["a", "_b@c", "d"], ["a", "_b", "c", "d"])],
    )
    with pytest.raises(TypeError):
        browse.with_tags(spark.range(1), "id")


def test_expand_archives_handles_edge_cases(spark, tmp_path, namespace):
    nested_zip = make_zip([("deep", b"x")])
    valid_members = [
        ("a", b"file"),
        ("a/b", b"under a file"),
        (".cache/seen", b""),
        ("inner.zip", nested_zip),
        ("x" * 300, b"long"),
        ("twice", b"2"),
    ]
    skipped_members = [
        ("twice", b"1"),
        ("folder/", b""),
        ("a/.hidden", b"x"),
        ("../up", b"x"),
        ("a/../../up", b"x"),
        (f"{tmp_path}/absolute", b"x"),
    ]
    source_files = {
        "one/disc.bin": make_zip(skipped_members + valid_members),
        "two/disc.bin": make_zip([("a", b"other")]),
        "empty.zip": make_zip([(".only", b"x")]),
        "cut.zip": nested_zip[:-9],
        "fake.zip": DICOM_SLICE,
    }
    folder = write_files(tmp_path / "in", source_files)
    expected = {f"one/disc.bin/{name}": data for name, data in valid_members} | {
        "two/disc.bin/a": b"other",
        "cut.zip": nested_zip[:-9],
        "fake.zip": DICOM_SLICE,
    }
    for _ in range(2):
        rows = collect_rows(
            jobs.expand_archives(
                listing.scan_folder(spark, folder),
                f"{namespace}.lineage",
                str(tmp_path / "out"),
            )
        )
        actual = {
            row["path"]
            .removeprefix(f"file:{folder}/"): Path(row["local_path"])
            .read_bytes()
            for row in rows
        }
        assert actual == expected
        assert sorted((row["length"], row["hash"]) for row in rows) == sorted(
            (len(data), hashlib.sha1(data).hexdigest()) for data in expected.values()
        )
        assert tables.load_table(spark, f"{namespace}.lineage").count() == len(expected)
    assert {path.name for path in tmp_path.iterdir()} == {"in", "out"}


def test_large_archive_is_split_across_tasks_and_corrupt_members_get_error_rows(
    spark, tmp_path
):
    members = [(f"m{i}", b"%03d" % i) for i in range(200)] + [
        ("broken", b"MARK"),
        ("huge", bytes(99)),
    ]
    folder = write_files(
        tmp_path / "in",
        {"a.zip": make_zip(members, zipfile.ZIP_STORED).replace(b"MARK", b"MURK")},
    )
    extracted_df = extract_archives(
        listing.scan_folder(spark, folder), str(tmp_path / "out"), members_per_task=7
    )
    rows = collect_rows(extracted_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["member"] for row in rows) == sorted(name for name, _ in members)
    assert {row["member"] for row in rows if row["error"]} == {"broken"}
    assert (
        len([path for path in (tmp_path / "out").rglob("*") if path.is_file()]) == 201
    )
    assert len({row["task"] for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_ingest_appends_or_overwrites(spark, tmp_path, namespace):
    folder = write_files(
        tmp_path / "in",
        {
            "p1/a.zip": make_zip([("s/1.dcm", DICOM_SLICE)]),
            "p1/2.dcm": DICOM_SLICE[:-2],
            "notes": b"text",
        },
    )
    table = f"{namespace}.catalog"
    assert [
        jobs.ingest_folder(spark, folder, table, str(tmp_path / "store")).count()
        for _ in range(2)
    ] == [3, 6]
    catalog_df = jobs.ingest_folder(
        spark, folder, table, str(tmp_path / "store"), "overwrite", detect_type=True
    )
    assert_rows(
        catalog_df.selectExpr(
            "relative_path",
            "path_tags",
            "length",
            "left(file_type, 5)",
            "thumbnail.width",
            "error IS NULL",
        ),
        [
            (
                "p1/a.zip/s/1.dcm",
                ["a", "zip", "s", "1", "dcm"],
                len(DICOM_SLICE),
                "DICOM",
                4,
                True,
            ),
            ("p1/2.dcm", ["p1", "2", "dcm"], len(DICOM_SLICE) - 2, "DICOM", -1, True),
            ("notes", ["notes"], 4, "data", -1, False),
        ],
    )
    header = json.loads(catalog_df.filter("thumbnail.width > 0").first().meta)
    assert [
        header[key] for key in ("has_pixel", "img_max", "img_avg", "file_size")
    ] == [True, 11, 5.5, len(DICOM_SLICE)]
    assert {t.name for t in spark.catalog.listTables(namespace)} >= {
        "catalog",
        "catalog_unzip",
        "catalog_autoseg_result",
    }
    unextracted_df = jobs.ingest_folder(
        spark,
        folder,
        table,
        str(tmp_path / "store"),
        "overwrite",
        "*.zip",
        extract_zips=False,
    )
    assert_rows(unextracted_df.select("relative_path"), [("p1/a.zip",)])


def test_catalog_rejects_null_length(spark, tmp_path, namespace):
    catalog = ImageCatalog(spark, f"{namespace}.catalog", str(tmp_path))
    with pytest.raises(ValueError, match="length"):
        catalog.save(
            spark.range(1).selectExpr(
                "'p' AS path", "now() AS modification_time", "nullif(id, 0) AS length"
            )
        )
    assert catalog.load().isEmpty()


def test_keys_round_trip_through_encoded_file_names(spark, tmp_path):
    keys = ["plain-1.5", "../up", "a/b c+d%", ".dot", "_low", "", "~", "*", "é:"]
    keys_df = spark.createDataFrame([(key,) for key in keys], "key string")
    files.export_files(
        keys_df,
        str(tmp_path / "out"),
        F.concat(paths.encode_file_stem("key"), F.lit(".txt")),
        F.lit("x"),
        [],
    ).collect()
    exported_df = listing.read_text_files(spark, str(tmp_path / "out"))
    assert_rows(
        exported_df.select(paths.decode_file_key("path")), [(key,) for key in keys]
    )


def test_operators_chain_in_spark_ml_pipeline(spark, tmp_path):
    listing_df = list_files(spark, write_files(tmp_path, {"a.dcm": DICOM_SLICE}))
    stages = [
        OperatorTransformer(describe.with_headers, "header"),
        OperatorTransformer(browse.with_attributes, header="header"),
    ]
    assert_rows(
        Pipeline(stages=stages)
        .fit(listing_df)
        .transform(listing_df)
        .select("patient_name"),
        [("Example^Erin",)],
    )


def test_oversized_file_is_listed_and_header_is_read_without_pixel_data(
    spark, tmp_path
):
    folder = write_files(tmp_path, {"slide.dcm": DICOM_SLICE})
    # The file is sparse, so it uses almost no disk space, but it exceeds Spark's size limit for a single value.
    os.truncate(tmp_path / "slide.dcm", 3 << 30)
    headers_df = describe.with_headers(list_files(spark, folder), hashed=False)
    result_df = jobs.query_catalog(
        headers_df,
        "SELECT length, meta:['00100010'].Value[0].Alphabetic::string FROM catalog",
    )
    assert_rows(result_df, [(3 << 30, "Example^Erin")])
