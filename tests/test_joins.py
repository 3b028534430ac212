"""Tests that skew joins and distributed row numbering match Spark's built-ins, and that hot keys span partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from carespark.operators.joins import lookup_join, many_to_many_join
from carespark.operators.ordering import (
    top_n_rows,
    latest_per_key,
    with_row_number,
    with_group_row_number,
    with_descending_rank,
)
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    largest_partition_fraction,
    physical_plan,
    collect_rows,
    settings,
)

NO_COALESCE_CONF = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    return spark.range(6000, numPartitions=6).selectExpr(
        "CASE WHEN id < 4000 THEN 0 WHEN id < 5000 THEN id % 50 END AS k", "id"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(60).selectExpr("nullif(id div 2, 29) AS k", "id AS v")
    with settings(spark, NO_BROADCAST_SETTINGS):
        assert_rows(
            lookup_join(skewed, lookup_df, ["k"], how),
            collect_rows(skewed.join(lookup_df, "k", how)),
        )


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS k")
    with settings(spark, NO_COALESCE_CONF):
        assert largest_partition_fraction(skewed.join(lookup_df, "k")) > 0.75
        assert (
            largest_partition_fraction(
                lookup_join(
                    skewed.withColumn("m", F.expr("map(1, 2)")), lookup_df, ["k"]
                )
            )
            < 0.3
        )


def test_small_lookup_is_broadcast_without_salting(spark, skewed):
    plan = physical_plan(
        lookup_join(skewed, spark.range(50).selectExpr("id AS k"), ["k"])
    )
    assert "BroadcastHashJoin" in plan and "_piece" not in plan


@pytest.mark.parametrize("hot_rows", [1, 40])
@pytest.mark.parametrize("swapped", [False, True])
def test_many_to_many_join_is_correct_and_balanced_with_skew_on_either_side(
    spark, skewed, hot_rows, swapped
):
    other_df = spark.range(hot_rows + 30).selectExpr(
        f"nullif(greatest(id - {hot_rows} + 1, 0), 7) AS k", "id AS v"
    )
    left_df, right_df = (other_df, skewed) if swapped else (skewed, other_df)
    with settings(spark, NO_COALESCE_CONF):
        actual_df = many_to_many_join(left_df, right_df, ["k"])
        expected_df = left_df.join(right_df, "k")
        assert (
            actual_df.exceptAll(expected_df).isEmpty()
            and expected_df.exceptAll(actual_df).isEmpty()
        )
        assert largest_partition_fraction(actual_df) < 0.35


def test_row_number_and_rank_match_window_functions_across_range_partitions(
    spark, skewed
):
    df = skewed.selectExpr("k", "id % 7 AS v")
    with settings(spark, NO_COALESCE_CONF):
        global_row_number = F.row_number().over(Window.orderBy(F.desc("v"), "k"))
        assert_rows(
            with_row_number(df, [F.desc("v"), "k"]),
            collect_rows(df.withColumn("position", global_row_number)),
        )
        group_row_number = F.row_number().over(Window.partitionBy("k").orderBy("v"))
        assert_rows(
            with_group_row_number(df, ["k"], ["v"]),
            collect_rows(df.withColumn("position", group_row_number)),
        )
        assert_rows(
            with_descending_rank(df, "v", "rank"),
            collect_rows(
                df.withColumn("rank", F.rank().over(Window.orderBy(F.desc("v"))))
            ),
        )


def test_group_row_number_handles_empty_input(spark):
    assert with_group_row_number(spark.range(0), ["id"], ["id"]).collect() == []


def test_top_n_rows(spark):
    assert_rows(top_n_rows(spark.range(100), [F.desc("id")], 2), [(99, 1), (98, 2)])


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    df = spark.createDataFrame(
        [("a", 1, "old"), ("a", 2, None), ("a", None, "undated"), (None, 1, "x")],
        "k string, t int, v string",
    )
    assert_rows(
        latest_per_key(df, ["k"], ["t"], F.count("*").alias("n")),
        [("a", 2, None, 3), (None, 1, "x", 1)],
    )
