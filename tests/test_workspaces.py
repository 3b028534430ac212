"""Tests that jobs clean up temporary files in the shared scratch folder. All patients, images and keys are synthetic."""

from functools import partial

import pytest
from pyspark.errors import PythonException

from carespark.functions.pseudonyms import PseudonymKey
from carespark.plans.imaging import jobs, volume_jobs
from carespark.session import (
    cut_lineage,
    run_concurrently,
    new_scratch_folder,
    workspace,
    write_through,
)
from carespark.sources import datasets, storage, tables
from carespark.streaming.runner import Schedule, run_batches
from tests.dicom_files import make_slice, make_zip
from tests.support import make_files_df, write_files, list_scratch_files

PSEUDONYM_KEY = PseudonymKey("ab" * 16, "cd" * 8)


@pytest.fixture
def files(spark):
    slices = {f"{n}.dcm": make_slice("1.2.3456789", n) for n in range(1, 9)}
    return make_files_df(
        spark, slices | {"more.zip": make_zip([("inner", make_slice("1.2.9876543"))])}
    )


def find_scratch_files_with_phi(spark, existing_files) -> list:
    return [
        path
        for path in list_scratch_files(spark) - existing_files
        if b"Example^Erin" in path.read_bytes()
    ]


def test_workspace_cleans_up_scratch_data_from_all_threads_except_kept_results(spark):
    existing_files = list_scratch_files(spark)
    with workspace(spark) as outer:
        with workspace(spark) as inner:
            materialized_dfs = run_concurrently(
                spark,
                [
                    partial(materialize, spark.range(3))
                    for materialize in (cut_lineage, write_through)
                ],
            )
            storage.write_bytes(f"{new_scratch_folder(spark, 'copies')}/a", b"x")
            inner_result_df = inner.keep(materialized_dfs[0].union(materialized_dfs[1]))
        result_df = outer.keep(inner_result_df)
    assert result_df.count() == 6
    assert (
        len({path.parent for path in list_scratch_files(spark) - existing_files}) == 1
    )


def test_writes_after_workspace_release_fail_and_leave_no_files(spark):
    existing_files = list_scratch_files(spark)
    with workspace(spark) as job_workspace:
        folder = new_scratch_folder(spark, "copies")
        with pytest.raises(OSError), storage.create_file(f"{folder}/begun") as file:
            job_workspace.release()
            file.write(b"x")
    with pytest.raises(OSError, match="released"):
        storage.write_bytes(f"{folder}/late", b"x")
    assert list_scratch_files(spark) == existing_files


def test_deidentification_leaves_no_phi_in_scratch(spark, files, namespace, tmp_path):
    existing_files = list_scratch_files(spark)
    assert (
        jobs.deidentify_files(
            files, str(tmp_path / "out"), f"{namespace}.shared", PSEUDONYM_KEY
        ).count()
        == 8
    )
    write_files(tmp_path, {"taken": b"a file where the output folder should be"})
    with pytest.raises(PythonException):
        jobs.deidentify_files(
            files, str(tmp_path / "taken"), f"{namespace}.failed", PSEUDONYM_KEY
        )
    assert find_scratch_files_with_phi(spark, existing_files) == []


def test_redaction_gallery_and_volume_jobs_leave_no_phi_in_scratch(
    spark, files, namespace, tmp_path
):
    existing_files = list_scratch_files(spark)
    findings_df = spark.createDataFrame([], datasets.SCHEMAS["pii_findings"])
    assert (
        jobs.redact_images(
            files, findings_df, str(tmp_path / "redacted"), f"{namespace}.redacted"
        ).count()
        == 9
    )
    assert jobs.build_gallery(files, str(tmp_path / "gallery")).count() == 8
    assert (
        volume_jobs.export_volumes(
            files, str(tmp_path / "volumes"), f"{namespace}.volumes"
        ).count()
        == 2
    )
    assert find_scratch_files_with_phi(spark, existing_files) == []


def test_micro_batches_leave_no_scratch_data(spark, namespace, tmp_path):
    table = f"{namespace}.lines"
    input_dir = write_files(tmp_path / "in", {str(n): "x" for n in range(10)})
    tables.create_load_table(spark, table, "value string", str(tmp_path / "table"))
    existing_files = list_scratch_files(spark)
    stream_df = spark.readStream.option("maxFilesPerTrigger", 1).text(input_dir)

    def append_batch(batch_df, load_id):
        tables.append_load(cut_lineage(batch_df), table, load_id)

    run_batches(
        stream_df, table, str(tmp_path / "checkpoints"), append_batch, Schedule()
    )
    assert (
        tables.load_table(spark, table).select(tables.LOAD_ID).distinct().count() == 10
    )
    assert list_scratch_files(spark) == existing_files
