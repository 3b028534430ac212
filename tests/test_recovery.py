"""Test recovery from worker crashes and the location of checkpoint and scratch files. All models are stubs."""

import json
import os
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError

from carespark import session
from carespark.plans.genomics import jobs as genomics
from carespark.plans.imaging import jobs as imaging
from carespark.sources import tables
from tests.dicom_files import JPEG, make_dicom, make_slice, make_zip
from tests.support import assert_rows, write_files


def test_worker_crash_leaves_no_partial_catalog(spark, tmp_path, namespace):
    compressed_dicom = make_dicom({}, np.zeros((2, 2), np.uint8), JPEG)
    slices = {f"{n}.dcm": make_slice("1.2", n) for n in range(1, 9)}
    input_dir = write_files(
        tmp_path / "in", slices | {"disc.zip": make_zip([("packed", compressed_dicom)])}
    )
    table = f"{namespace}.catalog"
    storage_dir = str(tmp_path / "storage")

    with pytest.raises(Py4JJavaError, match="exited unexpectedly"):
        imaging.ingest_folder(
            spark, input_dir, table, storage_dir, decoder=lambda data: os._exit(1)
        )
    assert tables.load_table(spark, table).isEmpty()

    catalog_df = imaging.ingest_folder(spark, input_dir, table, storage_dir)
    assert_rows(
        catalog_df.select("relative_path"),
        [(name,) for name in [*slices, "disc.zip/packed"]],
    )
    assert tables.load_table(spark, f"{table}_unzip").count() == 9


def test_resume_reuses_responses_saved_before_worker_crash(spark, tmp_path):
    prompts_df = spark.range(5).selectExpr("id AS sequence_id", "'A' AS prompt")

    def load_crashing_model():
        calls = []

        def model(request):
            calls.append(request)
            if len(calls) > 3:
                os._exit(1)
            return json.dumps({"sequence": "C"})

        return model

    with pytest.raises(Py4JJavaError, match="exited unexpectedly"):
        genomics.generate_sequences(
            prompts_df, load_crashing_model, str(tmp_path), concurrency=1
        )
    response = json.dumps({"sequence": "G"})
    resumed_df = genomics.generate_sequences(
        prompts_df, lambda: lambda request: response, str(tmp_path), resume=True
    )
    assert_rows(resumed_df.groupBy("full_sequence").count(), [("AC", 3), ("AG", 2)])


def test_intermediate_files_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(session.CHECKPOINT_DIR_KEY)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    session.cut_lineage(spark.range(3))
    assert len(set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints) == 1
    assert all(
        checkpoint_dir in path
        for path in session.write_through(spark.range(3)).inputFiles()
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR_KEY):
        session.new_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "work"
        )
