"""Test that every report with a reference SQL statement returns the same rows as that statement."""

import pytest

from carespark.cli import REPORTS
from carespark.plans.clinical import sql as clinical
from carespark.plans.genomics import sql as genomics
from carespark.plans.imaging import sql as imaging
from carespark.plans.pharmacy import sql as pharmacy
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    compute_concurrently,
    settings,
)

SQL_STATEMENTS = {
    name.lower(): statement
    for module in (clinical, imaging, pharmacy, genomics)
    for name, statement in vars(module).items()
    if name.isupper() and name.lower() in REPORTS
}
SCENARIOS = {
    "given": ("data_dir", {}),
    "odd-without-broadcasts": ("odd_dir", NO_BROADCAST_SETTINGS),
    "edge-cases": ("edge_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def computed(request, spark):
    fixture_name, spark_conf = SCENARIOS[request.param]
    input_dir = request.getfixturevalue(fixture_name)
    with settings(spark, spark_conf):
        return input_dir, compute_concurrently(
            lambda name: REPORTS[name](spark, input_dir).toArrow(), SQL_STATEMENTS
        )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_sql(computed, name):
    input_dir, futures = computed
    assert_matches_sql(futures[name].result(), SQL_STATEMENTS[name], input_dir)
