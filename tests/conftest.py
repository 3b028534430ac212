from __future__ import annotations

import os

import pytest

from carespark.session import build_session
from carespark.sources import tables
from tests import odd_datasets

_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:MetaspaceSize=512m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short queries, for which the optimizing JIT compiler costs more than it saves.
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a non-UTC zone to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "Asia/Kolkata",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Return the directory of datasets with extra nulls and duplicates, falling back to the smallest scale factor."""
    return (
        f"{data_root}/odd"
        if os.path.isdir(f"{data_root}/odd")
        else f"{data_root}/sf0.001"
    )


@pytest.fixture
def namespace(spark) -> str:
    return tables.create_scratch_namespace(spark, "test")


@pytest.fixture(scope="session")
def edge_dir(spark, tmp_path_factory) -> str:
    return odd_datasets.write(
        spark, tmp_path_factory.mktemp("edge"), odd_datasets.ROWS_BY_DATASET
    )
