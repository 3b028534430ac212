"""Tests for process isolation of model calls that hang or crash. All models are stubs."""

import fcntl
import os
import re
import time
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from carespark.operators.imaging.segmentation import segment_with_service
from carespark.operators.models import RetryPolicy
from tests.support import assert_rows


def make_series_df(spark, *uids):
    return spark.createDataFrame(zip(uids), "series_uid string").coalesce(1)


def test_in_flight_calls_never_exceed_concurrency_limit(spark, tmp_path):
    def hanging_client(uid, params):
        # Each call holds one of two file locks until its process is killed.
        for lock_name in ("left", "right"):
            with open(tmp_path / lock_name, "a") as file:
                try:
                    fcntl.flock(file, fcntl.LOCK_EX | fcntl.LOCK_NB)
                except BlockingIOError:
                    continue
                print(os.getpid(), file=file, flush=True)
                # Catastrophic backtracking hangs the call while holding the GIL, so no other thread can run.
                re.match("(a+)+$", "a" * 80 + "!")
        return "no seat was free"

    uids = list(map(str, range(4)))
    options = {"concurrency": 2, "retries": RetryPolicy(attempts=4, time_limit=0.3)}
    result_df = segment_with_service(
        make_series_df(spark, *uids), lambda: hanging_client, **options
    )
    assert_rows(result_df, [(uid, "", "timed out", 4) for uid in uids])
    pids = [
        pid for lock_file in tmp_path.iterdir() for pid in lock_file.read_text().split()
    ]
    assert len(pids) == 16 and not any(Path(f"/proc/{pid}").exists() for pid in pids)


def test_crash_fails_only_its_row_and_timeout_excludes_model_loading(spark):
    def load_model():
        time.sleep(0.8)
        return lambda uid, params: os._exit(1) if uid == "crash" else uid

    result_df = segment_with_service(
        make_series_df(spark, "a", "crash", "z"),
        load_model,
        concurrency=1,
        retries=RetryPolicy(time_limit=0.5),
    )
    assert_rows(
        result_df,
        [
            ("a", "a", "", 1),
            ("crash", "", "the model's process ended", 1),
            ("z", "z", "", 1),
        ],
    )


def test_model_load_error_fails_job(spark):
    with pytest.raises(PythonException, match="could not be loaded: ZeroDivisionError"):
        segment_with_service(make_series_df(spark, "a"), lambda: 1 / 0).collect()
