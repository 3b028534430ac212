"""Tests that a job's reads and state scale with new input rather than history. All files and models are synthetic."""

import hashlib
import json
import time
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from carespark.plans.imaging.jobs import expand_archives
from carespark.sources import scopes, tables
from carespark.sources.catalog import ImageCatalog
from carespark.sources.listing import walk_folder
from carespark.streaming import arrivals, imaging
from carespark.streaming.runner import Schedule
from tests.dicom_files import JPEG, make_dicom, make_slice, make_zip
from tests.odd_datasets import header
from tests.png_files import read_png
from tests.support import assert_rows, write_files
from tests.test_streaming import (
    LONG_AGO,
    SINGLE_FILE_SCHEDULE,
    add_catalog_entries,
    delete_last_commit,
)


def test_result_table_is_read_once_to_initialize_state(spark, namespace, tmp_path):
    catalog = ImageCatalog(
        spark, f"{namespace}.catalog", str(tmp_path / "first")
    ).create()

    def client(uid, params):
        with open(tmp_path / "calls", "a") as log:
            print(uid, file=log)
        return json.dumps({"file_path": uid})

    def append_and_run_stream(storage, *batches) -> int:
        for uids in batches:
            add_catalog_entries(
                catalog,
                *[(uid, 0, header(t0020000E=uid, t00080008="AXIAL")) for uid in uids],
            )
        folder = str(tmp_path / storage)
        query = imaging.segment_new_series(
            spark, catalog.table, folder, lambda: client, schedule=SINGLE_FILE_SCHEDULE
        )
        return sum(progress.numInputRows for progress in query.recentProgress)

    tables.append_load(
        spark.range(50_000).selectExpr("string(id) AS series_uid"),
        catalog.result_table,
        "history",
    )
    assert append_and_run_stream("first", ["7", "a", "a"], ["8", "a", "b"]) > 50_000
    tables.append_load(
        spark.sql("SELECT 'by hand' AS series_uid"), catalog.result_table, "other-job"
    )
    delete_last_commit(catalog.checkpoint_folder)
    assert append_and_run_stream("first", ["9", "b", "c", "by hand"]) < 20
    append_and_run_stream("after the loss of the checkpoint", ["a", "d"])
    assert sorted((tmp_path / "calls").read_text().split()) == list("abcd")
    assert tables.load_table(spark, catalog.result_table).count() == 50_005


def test_xrays_are_reported_once_with_retries_and_timeout(spark, namespace, tmp_path):
    def make_xray(study_uid, modality="CR", **kwargs):
        tags = {"00080060": ("CS", modality), "0020000D": ("UI", study_uid)}
        return make_dicom(
            tags, np.array([[0, 500], [500, 0]], "<u2").reshape(2, 1, 2, 1), **kwargs
        )

    initial_files = {
        "a/plain.txt": make_xray("1"),
        "hung": make_xray("2", "DX"),
        "busy": make_xray("3"),
        "packed": make_xray("4", syntax=JPEG),
    }
    initial_files |= {
        "ct.dcm": make_slice("1.1"),
        "closed.zip": make_zip([("x", make_xray("5"))]),
        "cut": make_xray("6")[:150],
    }
    names_by_sha1 = {
        hashlib.sha1(data).hexdigest(): name for name, data in initial_files.items()
    }

    def model(messages, max_new_tokens):
        prompt, image_part = messages[1]["content"]
        with open(tmp_path / "calls", "a") as log:
            print(name := names_by_sha1[image_part["sha1"]], file=log)
        time.sleep(60 * (name == "hung"))
        if name == "busy":
            raise RuntimeError("busy")
        (tmp_path / "picture").write_bytes(image_part["image"])
        return [{"content": f"{prompt['text']} {max_new_tokens}"}]

    table = f"{namespace}.catalog"
    options = {"retries": 1, "time_limit": 0.5, "detect_type": True}
    for files, storage in (
        (initial_files, "first"),
        ({"copy": make_xray("1")}, "first"),
        ({}, "after the loss of the checkpoint"),
    ):
        folder = write_files(tmp_path / "in", files, LONG_AGO)
        imaging.report_on_xrays(
            spark, folder, table, str(tmp_path / storage), lambda: model, **options
        )
    assert_rows(
        tables.load_table(spark, f"{table}_reports").drop("path", tables.LOAD_ID),
        [
            *[
                (name, "1", "Describe this X-ray 450", None, 1)
                for name in ("a/plain.txt", "copy")
            ],
            ("hung", "2", None, "timed out", 2),
            ("busy", "3", None, "busy", 2),
            ("packed", "4", None, "undecodable", 0),
        ],
    )
    assert Counter((tmp_path / "calls").read_text().split()) == {
        "a/plain.txt": 2,
        "hung": 2,
        "busy": 2,
    }
    assert read_png((tmp_path / "picture").read_bytes()) == [
        [(0, 0, 0, 255), (255, 255, 255, 255)]
    ]


def test_new_folder_does_not_read_lineage_of_other_folders(spark, namespace, tmp_path):
    archive = make_zip([("m", b"x")])
    root = write_files(
        tmp_path / "in",
        {f"{site}/{n}.zip": archive for site in ("a", "ab") for n in "12"},
    )
    table = f"{namespace}.lineage"

    def expand_and_count(folder):
        return expand_archives(
            walk_folder(spark, folder), table, str(tmp_path / "members")
        ).count()

    assert expand_and_count(f"{root}/a") == 2
    # Corrupt the existing lineage files so that the next job fails if it opens them.
    lineage_files = [
        Path(name.removeprefix("file:"))
        for name in tables.load_table(spark, table).inputFiles()
    ]
    original_contents = {path: path.read_bytes() for path in lineage_files}
    for path in original_contents:
        path.write_bytes(b"deliberately not Parquet")
    assert expand_and_count(f"{root}/ab") == 2
    for path, content in original_contents.items():
        path.write_bytes(content)

    write_files(tmp_path / "in", {"c/d/3.zip": archive})
    assert (expand_and_count(root), expand_and_count(f"{root}/c/d")) == (5, 1)
    assert tables.load_table(spark, table).count() == 5


def test_unscoped_loads_are_never_pruned(spark):
    loads = [
        ("/a/b/1", "plain"),
        ("/a/b/2", scopes.scoped_load_id("/a/", "x")),
        ("/a/b/3", scopes.scoped_load_id("/c/", "x")),
    ]
    df = spark.createDataFrame(
        [*loads, ("/a/c/4", "plain")], f"path string, {tables.LOAD_ID} string"
    )
    assert_rows(
        scopes.read_rows_under_folder(df, "/a/b/").select("path"),
        [("/a/b/1",), ("/a/b/2",)],
    )


def test_manifest_stream_checkpoints_no_image_paths_and_is_idempotent_on_replay(
    spark, namespace, tmp_path
):
    catalog = ImageCatalog(spark, f"{namespace}.catalog", str(tmp_path / "work"))
    manifest = f"{namespace}.arrivals"
    batches = [{"a/1.dcm": make_slice("1"), ".hidden.dcm": b"x", "_b/empty.dcm": b""}]
    batches += [{"z.zip": make_zip([("m", b"x")])}, {}]
    for files in batches:
        folder = write_files(tmp_path / "in", files, LONG_AGO)
        assert arrivals.record_arrivals(
            spark, folder, manifest, hidden=True, empty=True
        ) == len(files)
        imaging.ingest_arrivals(
            spark, folder, catalog.table, catalog.storage, manifest=manifest
        )
        delete_last_commit(catalog.checkpoint_folder)
    assert_rows(
        catalog.load().select("relative_path"),
        [(name,) for name in [*batches[0], "z.zip/m"]],
    )
    source_log = "".join(
        path.read_text()
        for path in (tmp_path / "work" / "checkpoints").glob("*/sources/0/[0-9]*")
    )
    assert ".parquet" in source_log and folder not in source_log
    with pytest.raises(ValueError, match="manifest"):
        imaging.catalog_arrivals(
            spark,
            folder,
            f"{namespace}.files",
            catalog.storage,
            "*.dcm",
            manifest=manifest,
        )


def test_scheduled_watch_records_files_added_after_start(spark, namespace, tmp_path):
    manifest = f"{namespace}.arrivals"
    folder = write_files(tmp_path / "in", {"notes.txt": b"x"})
    query = arrivals.watch_folder(
        spark, f"{folder}/*/*.dcm", manifest, schedule=Schedule("500 milliseconds")
    )
    try:
        write_files(tmp_path / "in", {"a/1.dcm": b"x"})
        deadline = time.monotonic() + 60
        while len(query.recentProgress) < 3 and time.monotonic() < deadline:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert_rows(
        tables.load_table(spark, manifest).select("path"), [(f"file:{folder}/a/1.dcm",)]
    )


def test_listing_stream_supports_non_recursive_mode_and_type_detection(
    spark, namespace, tmp_path
):
    folder = write_files(tmp_path / "in", {"top": make_slice("1"), "a/deep": b"x"})
    table = f"{namespace}.files"
    run_stream = partial(
        imaging.catalog_arrivals, spark, folder, table, str(tmp_path / "checkpoints")
    )
    run_stream(recurse=False, detect_type=True)
    listing_df = tables.load_table(spark, table).select("relative_path", "file_type")
    assert_rows(listing_df, [("top", "DICOM medical imaging data")])
