"""Test streams under restarts, late data and replayed batches. All patients, stores and models are synthetic."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from carespark.operators.imaging.accounts import series_outcomes
from carespark.plans import maintenance
from carespark.sources import datasets, tables
from carespark.sources.catalog import ImageCatalog
from carespark.streaming import catalog_views, clinical, imaging
from carespark.streaming.runner import Schedule
from tests.dicom_files import make_slice, make_zip
from tests.odd_datasets import header
from tests.support import (
    assert_rows,
    make_bundle,
    make_timestamp,
    write_files,
    make_resource,
)

SINGLE_FILE_SCHEDULE = Schedule(files_per_trigger=1, state_partitions=2)
NOW, LONG_AGO = 1_750_000_000, 1_000_000_000


def delete_last_commit(checkpoint_dir) -> None:
    """Delete the latest commit of every checkpoint in the directory to simulate a crash just before the commit."""
    for commits_dir in Path(str(checkpoint_dir).removeprefix("file:")).glob(
        "*/commits"
    ):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def catalog(spark, namespace, tmp_path):
    return ImageCatalog(
        spark, f"{namespace}.catalog", str(tmp_path / "storage")
    ).create()


def add_catalog_entries(catalog, *rows):
    entries = [
        (path, make_timestamp(seconds), 1, None, meta) for path, seconds, meta in rows
    ]
    catalog.save(
        catalog.spark.createDataFrame(
            entries, datasets.SCHEMAS["catalog_entries"]
        ).coalesce(1)
    )


def test_schedule_requires_exactly_one_trigger():
    for invalid_options in (
        {"processing_time": "1 second", "available_now": True},
        {"available_now": False},
    ):
        with pytest.raises(ValueError, match="trigger"):
            Schedule(**invalid_options)


def test_processing_time_stream_ingests_new_files_regardless_of_age(
    spark, tmp_path, namespace
):
    input_dir = write_files(tmp_path / "in", {"a/1.dcm": b"x", "a/2.DCM": b"x"}, NOW)
    table = f"{namespace}.files"
    query = imaging.catalog_arrivals(
        spark,
        input_dir,
        table,
        str(tmp_path / "c"),
        "*.dcm",
        Schedule("100 milliseconds"),
    )
    try:
        query.processAllAvailable()
        write_files(tmp_path / "later", {"old.dcm": b"xy"}, LONG_AGO)
        (tmp_path / "later").rename(tmp_path / "in" / "b")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    imaging.catalog_arrivals(spark, input_dir, table, str(tmp_path / "c"), "*.dcm")
    assert_rows(
        tables.load_table(spark, table).select("relative_path", "length"),
        [("a/1.dcm", 1), ("b/old.dcm", 2)],
    )
    assert (tmp_path / "c" / table / "offsets").is_dir()


def test_segmentation_loop_is_idempotent_across_restarts_and_replays(
    spark, tmp_path, catalog
):
    mask = make_slice("9.1", t00080023=("DA", "20250101"), t00080033=("TM", "000007.5"))
    masks_dir = write_files(
        tmp_path / "masks",
        {"1.1": mask, "1.3": b"not an image", "1.5": make_slice("9.5")},
        LONG_AGO,
    )
    call_log_dir = write_files(tmp_path / "calls", {"../outside": mask})

    def client(uid, params):
        with open(f"{call_log_dir}/{uid}", "a") as log:
            log.write("x")
        if uid == "1.2":
            raise RuntimeError("no mask")
        return json.dumps({"file_path": "../outside" if uid == "1.4" else uid})

    run_loop = partial(
        imaging.segmentation_loop,
        spark,
        str(tmp_path / "in"),
        catalog.table,
        catalog.storage,
        lambda: client,
        masks_dir,
    )
    archive = make_zip(
        [
            ("1", make_slice("1.1")),
            ("2", make_slice("1.2")),
            ("3", make_slice("1.3", 1, "SCOUT")),
        ]
    )
    write_files(tmp_path / "in", {"a.zip": archive, "junk": b"x"}, NOW)
    run_loop()
    delete_last_commit(catalog.checkpoint_folder)
    write_files(
        tmp_path / "in",
        {f"late{n}": make_slice(f"1.{n}", 2) for n in range(1, 6)},
        LONG_AGO,
    )
    run_loop()
    run_loop()

    assert {path.name: path.read_text() for path in Path(call_log_dir).iterdir()} == {
        "1.1": "x",
        "1.2": "xxxx",
        "1.3": "x",
        "1.4": "x",
        "1.5": "x",
    }
    assert_rows(
        series_outcomes(catalog.load(), tables.load_table(spark, catalog.result_table)),
        [
            ("1.1", 2, "", "9.1.1"),
            ("1.2", 2, "no mask", None),
            ("1.3", 2, "", None),
            ("1.4", 1, "", None),
            ("1.5", 1, "", "9.5.1"),
        ],
    )
    assert catalog.load().count() == 11
    assert_rows(
        catalog.load()
        .filter("derived")
        .selectExpr("relative_path", "unix_millis(modification_time) / 1000"),
        [("1.1", make_timestamp(7.5).timestamp()), ("1.5", float(LONG_AGO))],
    )
    assert_rows(
        tables.load_table(spark, catalog.quarantine_table).select("relative_path"),
        [("1.3",), ("../outside",)],
    )


def test_processing_time_loop_started_on_empty_tables_processes_new_files(
    spark, tmp_path, catalog
):
    input_dir = write_files(tmp_path / "in", {})
    masks_dir = write_files(tmp_path / "masks", {"m": make_slice("9.1")})

    def client(uid, params):
        return json.dumps({"file_path": "m"})

    schedule = Schedule("200 milliseconds")
    queries = imaging.segmentation_loop(
        spark,
        input_dir,
        catalog.table,
        catalog.storage,
        lambda: client,
        masks_dir,
        schedule,
    )
    try:
        Path(write_files(tmp_path / "later", {"1.dcm": make_slice("1.1")})).rename(
            tmp_path / "in" / "study"
        )
        for query in queries:
            # Wait twice: a trigger that started before the data arrived can make the first call return early.
            query.processAllAvailable()
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    results_df = tables.load_table(spark, catalog.result_table)
    assert_rows(series_outcomes(catalog.load(), results_df), [("1.1", 1, "", "9.1.1")])


def test_series_is_not_resubmitted_with_new_checkpoint(spark, tmp_path, catalog):
    add_catalog_entries(catalog, ("a", 0, header(t0020000E="s", t00080008="AXIAL")))
    for storage_dir in ("first", "second"):
        imaging.segment_new_series(
            spark,
            catalog.table,
            str(tmp_path / storage_dir),
            lambda: lambda uid, params: '{"file_path": "m"}',
        )
    assert_rows(
        tables.load_table(spark, catalog.result_table).drop(tables.LOAD_ID),
        [("s", "m", "", 1)],
    )


def test_stale_row_does_not_overwrite_newer_row(spark, catalog):
    run_stream = partial(
        catalog_views.keep_current_catalog,
        spark,
        catalog.table,
        f"{catalog.table}_now",
        catalog.checkpoint_folder,
        SINGLE_FILE_SCHEDULE,
    )
    add_catalog_entries(catalog, ("x/a", 5, None), ("y/b", 5, "first"), ("c", 5, "b"))
    run_stream()
    delete_last_commit(catalog.checkpoint_folder)
    add_catalog_entries(
        catalog,
        ("x/a", 1, "stale"),
        ("y/b", 6, "second"),
        ("c", 5, "a"),
        ("d", 0, "new"),
        ("d", 0, "new"),
    )
    run_stream()
    assert_rows(
        catalog_views.current_catalog(spark, f"{catalog.table}_now")
        .load()
        .select("path", "meta"),
        [("x/a", None), ("y/b", "second"), ("c", "b"), ("d", "new")],
    )


def test_late_slice_merges_adjacent_bursts(spark, catalog):
    table = f"{catalog.table}_bursts"
    checkpoint_dir = catalog.checkpoint_folder

    def ingest_slices(*arrival_times):
        add_catalog_entries(
            catalog,
            *[("slice", seconds, header(t0020000E="s")) for seconds in arrival_times],
            ("other", 0, None),
        )
        catalog_views.track_bursts(
            spark, catalog.table, table, checkpoint_dir, schedule=SINGLE_FILE_SCHEDULE
        )
        delete_last_commit(checkpoint_dir)
        maintenance.compact_table(spark, "bursts", table)
        return maintenance.current_rows(spark, "bursts", table).select(
            "first_arrival", "last_arrival", "arrivals"
        )

    last_burst = (make_timestamp(2400.000001), make_timestamp(2400.000001), 1)
    assert_rows(
        ingest_slices(0, 0, 600, 1800, 2400.000001),
        [
            (make_timestamp(0), make_timestamp(600), 2),
            (make_timestamp(1800), make_timestamp(1800), 1),
            last_burst,
        ],
    )
    assert_rows(
        ingest_slices(600, 1200),
        [(make_timestamp(0), make_timestamp(1800), 4), last_burst],
    )


def test_committed_batches_persist_when_available_now_run_fails(
    spark, catalog, monkeypatch
):
    current_table = f"{catalog.table}_now"
    original_append_load = tables.append_load
    run_stream = partial(
        catalog_views.keep_current_catalog,
        spark,
        catalog.table,
        current_table,
        catalog.checkpoint_folder,
    )
    catalog.save(
        spark.range(50_000).selectExpr(
            "md5(string(id)) AS path", "now() AS modification_time", "1 AS length"
        )
    )
    run_stream()
    for version in range(3):
        add_catalog_entries(catalog, ("revised", version, f"version {version}"))

    def fail_on_last_batch(rows, table, load_id):
        if load_id.endswith("-3"):
            raise OSError("killed")
        original_append_load(rows, table, load_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(tables, "append_load", fail_on_last_batch)
        run_stream(SINGLE_FILE_SCHEDULE)
    current_catalog = catalog_views.current_catalog(spark, current_table)
    assert_rows(
        current_catalog.load().groupBy("meta").count(),
        [(None, 50_000), ("version 1", 1)],
    )
    run_stream(SINGLE_FILE_SCHEDULE)
    assert_rows(
        current_catalog.load().groupBy("meta").count(),
        [(None, 50_000), ("version 2", 1)],
    )


def test_claim_deliveries_are_counted_exactly_once(spark, tmp_path, namespace):
    table = f"{namespace}.claims"
    run_stream = partial(
        clinical.ingest_claims,
        spark,
        str(tmp_path / "in"),
        table,
        str(tmp_path / "c"),
        SINGLE_FILE_SCHEDULE,
    )
    write_files(tmp_path / "in", {"bad.json": "{"}, NOW - 1)
    write_files(
        tmp_path / "in",
        {
            "new.json": make_bundle(
                make_resource("Claim", "k", status="draft"), make_resource("Claim", "k")
            )
        },
        NOW,
    )
    run_stream()
    delete_last_commit(tmp_path / "c")
    write_files(
        tmp_path / "in",
        {
            "old.json": make_bundle(
                make_resource("Claim", "k", status="stale"),
                make_resource("Claim", "j", status="active"),
            )
        },
        LONG_AGO,
    )
    run_stream()
    assert_rows(
        clinical.current_claims(spark, table)
        .load()
        .select("claim_id", "bundle_path", "status", "deliveries"),
        [("k", "new.json", None, 2), ("j", "old.json", "active", 1)],
    )
    assert_rows(
        tables.load_table(spark, f"{table}_quarantine").select(
            "bundle_path", "content"
        ),
        [("bad.json", "{")],
    )


def append_searches(spark, output_dir, searches):
    searches_df = spark.createDataFrame(searches, datasets.SCHEMAS["medicine_requests"])
    searches_df.coalesce(1).write.mode("append").parquet(output_dir)
