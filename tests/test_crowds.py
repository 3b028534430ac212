"""Tests that skewed join groups, where all rows match each other, give complete results spread across partitions."""

import math
from itertools import combinations

import pytest

from carespark.operators import similarity
from carespark.operators.genomics import structures
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_rows,
    largest_partition_fraction,
    settings,
)

NODE_SCHEMA = (
    "structure_id string, node_id string, node_index int, chain_id string, residue_number int, "
    "x_coord double, y_coord double, z_coord double"
)


@pytest.mark.parametrize(
    "options", [{}, NO_BROADCAST_SETTINGS], ids=["broadcast", "tiled"]
)
def test_dense_structure_contacts_are_complete_and_not_skewed(spark, options):
    coords = [(n / 100, 1.0, 1.0) for n in range(150)] + [
        (5.0 * n, -3.0, 2.0) for n in range(-20, 20)
    ]
    rows = [("s", f"n{n}", n, "A", n, *coord) for n, coord in enumerate(coords)]
    pairs = [
        (i, j, math.dist(coords[i], coords[j]))
        for i, j in combinations(range(len(coords)), 2)
    ]
    with settings(spark, options):
        contacts_df = structures.residue_contacts(
            spark.createDataFrame(rows, NODE_SCHEMA).coalesce(1)
        )
        assert_rows(
            contacts_df,
            [
                ("s", f"n{i}", f"n{j}", distance, j - i)
                for i, j, distance in pairs
                if distance < 8
            ],
        )
        assert largest_partition_fraction(contacts_df) < 0.35


def test_candidate_pairs_with_colliding_signatures_are_complete_and_not_skewed(spark):
    query_texts, reference_texts = (
        [f"lot {chr(start + n)}" for n in range(220)]
        for start in (0x4E00, 0x4E00 + 200)
    )
    query_df = spark.createDataFrame(list(zip(query_texts)), "asked string")
    reference_df = spark.createDataFrame(list(zip(reference_texts)), "known string")
    pairs_df = similarity.generate_candidate_pairs(query_df, reference_df)
    assert pairs_df.select("asked", "known").distinct().count() == len(
        query_texts
    ) * len(reference_texts)
    assert pairs_df.count() < 20 * len(query_texts) * len(reference_texts)
    assert largest_partition_fraction(pairs_df) < 0.35
