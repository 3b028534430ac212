"""Test the file listing and per-micro-batch overhead of streams. All files are synthetic and all models are stubs."""

import fcntl
import os
import time
from pathlib import Path

import numpy as np
import pytest

from carespark import session
from carespark.operators.imaging.written_reports import generate_reports
from carespark.operators.models import RetryPolicy
from carespark.sources import tables
from carespark.sources.catalog import ImageCatalog
from carespark.sources.listing import small_file_settings, scan_folder
from carespark.streaming import arrivals, imaging
from carespark.streaming.runner import Schedule, run_batches
from tests.dicom_files import make_dicom, make_slice, make_zip
from tests.support import assert_rows, write_files, settings

SMALL_STATE_SCHEDULE = Schedule(state_partitions=2)
XRAY_DICOM = make_dicom({"00080060": ("CS", "CR")}, np.eye(2, dtype="<u2"))


@pytest.fixture
def catalog(spark, namespace, tmp_path, monkeypatch):
    """Yield a catalog in a session that simulates a cluster with far more shuffle partitions than cores."""
    monkeypatch.setattr(session, "_is_local", lambda spark: False)
    with settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                5 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        yield ImageCatalog(spark, f"{namespace}.catalog", str(tmp_path / "storage"))


@pytest.fixture
def folder(tmp_path) -> str:
    return write_files(
        tmp_path / "in",
        {"1.dcm": make_slice("1.1", 1, "SCOUT"), "a.zip": make_zip([("m", b"x")])},
    )


def get_stage_task_counts(spark, job_group) -> list[int]:
    tracker = spark.sparkContext.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in tracker.getJobIdsForGroup(str(job_group))
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    return [stage.numTasks for stage in stages if stage]


def assert_one_task_per_core(spark, *queries) -> None:
    for query in queries:
        assert max(get_stage_task_counts(spark, query.runId)) == max(
            spark.sparkContext.defaultParallelism, 4
        )


def get_batch_sizes(query) -> list[int]:
    return [
        progress.numInputRows
        for progress in query.recentProgress
        if progress.numInputRows
    ]


def test_listing_many_mounted_subdirectories_runs_no_spark_tasks(spark, tmp_path):
    input_dir = write_files(tmp_path, {f"{n}/1.dcm": b"x" for n in range(1100)})
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", input_dir)
    try:
        assert len(scan_folder(spark, input_dir).inputFiles()) == 1100
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_stage_task_counts(spark, input_dir) == []


def test_header_parsing_uses_one_task_per_core(spark, folder, catalog):
    options = {"detect_type": True, "extract_zips": False}
    assert_one_task_per_core(
        spark,
        *imaging.ingest_arrivals(
            spark, folder, catalog.table, catalog.storage, **options
        ),
    )
    assert_rows(catalog.load().select("relative_path"), [("1.dcm",), ("a.zip",)])


def test_archive_extraction_uses_one_task_per_core(spark, folder, catalog):
    assert_one_task_per_core(
        spark, imaging.expand_arrivals(spark, folder, catalog.table, catalog.storage)
    )
    assert_rows(
        tables.load_table(spark, catalog.lineage_table).select("member"),
        [(None,), ("m",)],
    )


def test_ten_batches_skip_source_log_compaction_and_restart_reprocesses_nothing(
    spark, tmp_path
):
    input_dir = write_files(tmp_path / "in", {str(n): b"x" for n in range(10)})
    load_ids = []
    for _ in range(2):
        with small_file_settings(spark, input_dir):
            files_df = scan_folder(spark, input_dir, files_per_trigger=1)
            run_batches(
                files_df,
                "files",
                str(tmp_path),
                lambda batch_df, load_id: load_ids.append(load_id),
            )
    source_log_files = {
        path.name for path in (tmp_path / "files" / "sources" / "0").glob("[0-9]*")
    }
    assert len(load_ids) == 10 and source_log_files == set("0123456789")


def test_manifest_batch_write_uses_one_partition_per_core(spark, folder, catalog):
    manifest_table = f"{catalog.table}_arrivals"
    arrivals.watch_folder(spark, folder, manifest_table)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        query = imaging.catalog_arrivals(
            spark,
            folder,
            catalog.table,
            catalog.checkpoint_folder,
            manifest=manifest_table,
        )
    assert_one_task_per_core(spark, query)
    assert_rows(catalog.load().select("relative_path"), [("1.dcm",), ("a.zip",)])


def test_xray_ingestion_uses_one_task_per_core(spark, folder, catalog):
    ingestion_query, _ = imaging.report_on_xrays(
        spark,
        folder,
        catalog.table,
        catalog.storage,
        dict,
        schedule=SMALL_STATE_SCHEDULE,
    )
    assert_one_task_per_core(spark, ingestion_query)
    assert catalog.load().count() == 2


def test_segmentation_loop_extracts_and_catalogs_with_one_task_per_core(
    spark, folder, catalog
):
    queries = imaging.segmentation_loop(
        spark,
        folder,
        catalog.table,
        catalog.storage,
        dict,
        schedule=SMALL_STATE_SCHEDULE,
    )
    assert_one_task_per_core(spark, *queries[:2])
    assert_rows(catalog.load().select("relative_path"), [("1.dcm",), ("a.zip/m",)])


def test_xray_backlog_is_ingested_in_one_batch_unless_files_per_trigger_is_set(
    spark, tmp_path, catalog
):
    def ingest_and_get_batch_sizes(subdir, schedule):
        input_dir = write_files(
            tmp_path / "in",
            {f"{subdir}/{n}": b"x" for n in range(1100)}
            | {f"{subdir}/xray": XRAY_DICOM},
        )
        queries = imaging.report_on_xrays(
            spark,
            input_dir,
            catalog.table,
            catalog.storage,
            load_model,
            schedule=schedule,
        )
        return get_batch_sizes(queries[0])

    def load_model():
        return lambda messages, max_new_tokens: [{"content": "clear"}]

    assert ingest_and_get_batch_sizes(
        "a", Schedule(files_per_trigger=1000, state_partitions=2)
    ) == [1000, 101]
    assert ingest_and_get_batch_sizes("b", SMALL_STATE_SCHEDULE) == [1101]
    assert catalog.load().count() == 2202
    reports_df = tables.load_table(spark, catalog.report_table)
    assert_rows(
        reports_df.select("relative_path", "report"),
        [("a/xray", "clear"), ("b/xray", "clear")],
    )


def test_standalone_stream_defaults_to_1000_files_per_batch(spark, tmp_path, catalog):
    input_dir = write_files(tmp_path / "in", {str(n): b"x" for n in range(1001)})
    (query,) = imaging.ingest_arrivals(
        spark, input_dir, catalog.table, catalog.storage, extract_zips=False
    )
    assert get_batch_sizes(query) == [1000, 1]


def make_xray_df(spark, tmp_path, names):
    write_files(tmp_path, {"xray": XRAY_DICOM})
    rows = [(str(tmp_path / "xray"), name) for name in names]
    return spark.createDataFrame(rows, "local_path string, hash string").coalesce(1)


def test_hung_model_calls_run_in_parallel_up_to_concurrency_limit(spark, tmp_path):
    concurrency = 2 * spark.sparkContext.defaultParallelism

    def model(messages, max_new_tokens):
        if (name := messages[1]["content"][1]["sha1"]).startswith("fine"):
            return [{"content": name}]
        # Each call locks the first free slot until it is killed. The extra slot detects calls beyond the limit.
        for slot in range(concurrency + 1):
            with open(tmp_path / f"seat-{slot}", "a") as lock_file:
                try:
                    fcntl.flock(lock_file, fcntl.LOCK_EX | fcntl.LOCK_NB)
                except BlockingIOError:
                    continue
                print(os.getpid(), file=lock_file, flush=True)
                time.sleep(60)

    hung_names, ok_names = (
        [f"{kind} {n}" for n in range(concurrency * 3 // 2)]
        for kind in ("hung", "fine")
    )
    reports_df = generate_reports(
        make_xray_df(spark, tmp_path, hung_names + ok_names),
        lambda: model,
        RetryPolicy(2, time_limit=2),
        concurrency,
    )
    assert_rows(
        reports_df.drop("local_path"),
        [(n, None, "timed out", 2) for n in hung_names]
        + [(n, n, None, 1) for n in ok_names],
    )
    pids_per_slot = [
        lock_path.read_text().split() for lock_path in tmp_path.glob("seat-*")
    ]
    assert concurrency // 2 < len(pids_per_slot) <= concurrency
    pids = [pid for slot_pids in pids_per_slot for pid in slot_pids]
    assert len(pids) == 2 * len(hung_names) and not any(
        Path(f"/proc/{pid}").exists() for pid in pids
    )


def test_responsive_model_is_loaded_once_per_core(spark, tmp_path):
    def load_model():
        return lambda messages, max_new_tokens: [{"content": str(os.getpid())}]

    num_cores = spark.sparkContext.defaultParallelism
    files_df = make_xray_df(spark, tmp_path, map(str, range(8 * num_cores)))
    report_rows = generate_reports(
        files_df, load_model, RetryPolicy(time_limit=300), 4 * num_cores
    ).collect()
    assert (
        len(report_rows) == 8 * num_cores
        and len({row.report for row in report_rows}) == num_cores
    )


def test_segmentation_loop_ingests_backlog_in_one_batch_unless_files_per_trigger_is_set(
    spark, tmp_path, catalog
):
    def ingest_and_get_batch_sizes(series_uid, schedule):
        files = {f"{series_uid}/{n}": b"x" for n in range(1100)} | {
            f"{series_uid}/z": make_zip([("m", make_slice(series_uid))])
        }
        input_dir = write_files(tmp_path / "in", files)
        queries = imaging.segmentation_loop(
            spark,
            input_dir,
            catalog.table,
            catalog.storage,
            load_model,
            masks_dir,
            schedule,
        )
        return get_batch_sizes(queries[0])

    def load_model():
        return lambda series_uid, params: f'{{"file_path": "{series_uid}"}}'

    masks_dir = write_files(
        tmp_path / "masks", {"1.1": make_slice("9.1"), "1.2": make_slice("9.2")}
    )
    assert ingest_and_get_batch_sizes(
        "1.1", Schedule(files_per_trigger=1000, state_partitions=2)
    ) == [1000, 101]
    assert ingest_and_get_batch_sizes("1.2", SMALL_STATE_SCHEDULE) == [1101]
    assert catalog.load().filter("NOT derived").count() == 2202
    assert_rows(
        catalog.load().filter("derived").select("relative_path"), [("1.1",), ("1.2",)]
    )
