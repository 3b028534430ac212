"""Tests that compare sketches, fingerprints and similarity estimates with a reference built on Python sets."""

import base64

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carespark.llm import fingerprints, succession
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_rows, physical_plan

SPARK_SEED = 42
ROWS = [(n, " ".join(random_words(n // 3, 2 * n))) for n in range(40)] + EDGE_CASE_ROWS


def reference_sketch(
    text: str | None, fraction: float = fingerprints.SAMPLE_FRACTION
) -> set[int]:
    word_hashes = [
        xxh64_intdigest(word.encode(), SPARK_SEED)
        for word in (text or "").lower().split()
    ]
    shingle_hashes = set()
    for start in range(max(len(word_hashes) - 4, 1) if word_hashes else 0):
        value = SPARK_SEED
        for word_hash in word_hashes[start : start + 5]:
            value = xxh64_intdigest(word_hash.to_bytes(8, "little"), value)
        shingle_hashes.add(value >> 16)
    return {value for value in shingle_hashes if value < fraction * 2**48}


def reference_similarity(text: str, other_text: str) -> float:
    sketch = reference_sketch(text)
    other_sketch = reference_sketch(other_text)
    return (
        1.0
        if text == other_text
        else len(sketch & other_sketch) / max(len(sketch | other_sketch), 1)
    )


@pytest.mark.parametrize("fraction", [0.125, 0.5, 1])
def test_sketch_keeps_hashes_below_threshold_and_round_trips(spark, fraction):
    fingerprinted_df = fingerprints.with_fingerprints(
        make_documents_df(spark, ROWS), fraction=fraction
    )
    for row in fingerprinted_df.withColumn(
        "restored", fingerprints.fingerprint_to_sketch(F.col("fingerprint"))
    ).collect():
        hashes = sorted(reference_sketch(row.text, fraction))
        assert row.sketch == row.restored == hashes and row.sketch_size == len(hashes)
        if hashes:
            assert (
                row.fingerprint
                == base64.b64encode(
                    b"".join(value.to_bytes(6) for value in hashes)
                ).decode()
            )


def test_compare_versions_matches_reference(spark):
    sorted_rows = sorted(
        [(n, text or "") for n, text in ROWS], key=lambda row: (row[0] is not None, row)
    )
    expected = []
    for (doc_id, text), (_, next_text) in zip(
        sorted_rows, sorted_rows[1:] + sorted_rows[:1]
    ):
        sketch = reference_sketch(text)
        edited_text = text[:100]
        containment = (
            len(sketch & reference_sketch(edited_text)) / len(sketch)
            if sketch
            else None
        )
        expected.append(
            (
                doc_id,
                text,
                reference_similarity(text, edited_text),
                reference_similarity(text, next_text),
                containment,
            )
        )
    partitioned_df = succession.partition_by_id_range(
        make_documents_df(spark, ROWS)
    ).withColumn("edited", F.expr("left(text, 100)"))
    result_df = fingerprints.compare_versions(partitioned_df)
    assert_rows(
        result_df.select(
            "doc_id", "text", "near_edited", "near_next", "contained_in_edited"
        ),
        expected,
    )
    assert "SinglePartition" not in physical_plan(result_df)
