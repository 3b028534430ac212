"""Tests that compare fingerprints, the similarity join and line deduplication with brute-force references."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from carespark.llm import fingerprints, line_dedup, near_duplicates
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings

SMALL_BATCH_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def make_near_duplicate_rows():
    rng, rows = random.Random(0), []
    for group in range(12):
        words = random_words(group, 60 + 20 * group)
        for _ in range(1 + 2 * group):
            rows.append((len(rows), " ".join(words)))
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return rows + EDGE_CASE_ROWS


def brute_force_clusters(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b))
        ]
        for a in shingle_sets
    ]
    cluster_ids = [doc_id for doc_id, _ in rows]
    for _ in rows:
        cluster_ids = [
            min(cluster_ids[j] for j in neighbours) for neighbours in adjacency
        ]
    return [
        (row[0], cluster_id, len(neighbours) - 1)
        for row, cluster_id, neighbours in zip(rows, cluster_ids, adjacency)
    ]


def test_tiled_join_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "EDGES_PER_TASK", 150)
    rows = make_near_duplicate_rows()
    with settings(spark, SMALL_BATCH_SETTINGS):
        assert_rows(
            near_duplicates.find_duplicate_clusters(
                make_documents_df(spark, rows), block_rows=5
            ),
            brute_force_clusters(rows),
        )


def test_clusters_near_duplicates_of_one_text_without_tiling(spark, monkeypatch):
    words = random_words(0, 300)
    tiled_inputs = []
    original_tiled = near_duplicates._tiled
    rows = [
        (n, " ".join([*words[: n % 300], f"edit{n}", *words[n % 300 + 1 :]]))
        for n in range(600)
    ]
    monkeypatch.setattr(
        near_duplicates,
        "_tiled",
        lambda df: tiled_inputs.append(df) or original_tiled(df),
    )
    clusters_df = near_duplicates.find_duplicate_clusters(
        make_documents_df(spark, rows), block_rows=20
    )
    assert_rows(clusters_df, [(n, 0, 599) for n in range(600)])
    signature_count, text_count, difference_count = (df.count() for df in tiled_inputs)
    assert signature_count < 4 * len(rows) and text_count == difference_count == 0


def test_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs_df = make_documents_df(spark, rows)
    deduplicated_df = near_duplicates.keep_one_per_class(docs_df)
    expected = {
        row
        for row, (doc_id, cluster_id, _) in zip(rows, brute_force_clusters(rows))
        if doc_id == cluster_id
    }
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), list(expected))


@pytest.mark.parametrize("options", [{}, SMALL_BATCH_SETTINGS])
def test_line_dedup_matches_brute_force(spark, options):
    rng = random.Random(0)
    lines = [" ".join(random_words(n, 9)) for n in range(90)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
    ]
    formatters = [str, lambda line: f"\t{line} \r", lambda line: line.replace("w", "W")]
    rows = EDGE_CASE_ROWS + [
        (
            n // 2,
            "\n".join(
                rng.choice(formatters)(line)
                for line in [*rng.choices(lines, k=5), lines[0]]
            ),
        )
        for n in range(100)
    ]
    rows += [(None, lines[0]), rows[-9]]
    doc_ids_by_line, expected = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(line.strip()) >= 40:
                doc_ids_by_line[line.encode().strip().lower()].add(
                    -1 if doc_id is None else doc_id
                )
    owner_by_line = {
        key: max(ids) for key, ids in doc_ids_by_line.items() if len(ids) >= 5
    }
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in doc_lines
            if owner_by_line.get(line.encode().strip().lower(), doc_id) == doc_id
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    docs_df = make_documents_df(spark, rows)
    with settings(spark, options):
        result_df = line_dedup.apply_bitmaps(
            docs_df, line_dedup.build_keep_bitmaps(docs_df)
        )
        assert_rows(
            result_df.select("doc_id", "text", "n_lines", "n_dropped"), expected
        )


def test_estimates_containment_and_resemblance_for_excerpt_of_long_text(spark):
    words = random_words(0, 20_000)
    texts = [
        " ".join(part)
        for part in (words, words[500:1500], words[:1000] + random_words(1, 1000))
    ]
    full_sketch, excerpt_sketch, half_overlap_sketch = (
        fingerprints.sketch(F.col(name)) for name in "abc"
    )
    estimates_df = spark.createDataFrame(
        [texts], "a string, b string, c string"
    ).select(
        fingerprints.containment(excerpt_sketch, full_sketch),
        fingerprints.containment(
            half_overlap_sketch, fingerprints.merge(excerpt_sketch, half_overlap_sketch)
        ),
        fingerprints.containment(half_overlap_sketch, full_sketch),
        fingerprints.resemblance(excerpt_sketch, full_sketch),
    )
    assert tuple(estimates_df.first()) == (
        1,
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.05, abs=0.02),
    )


def test_containment_detects_short_excerpts(spark):
    rows = [
        (
            size,
            " ".join(random_words(n, 60)[20 : 20 + size]),
            " ".join(random_words(n, 60)),
        )
        for size in (10, 20)
        for n in range(300)
    ]
    containment = fingerprints.containment(
        fingerprints.sketch(F.col("part")), fingerprints.sketch(F.col("whole"))
    )
    pairs_df = spark.createDataFrame(rows, "size int, part string, whole string")
    mean_by_size = dict(
        pairs_df.groupBy("size").agg(F.avg(F.coalesce(containment, F.lit(0)))).collect()
    )
    assert mean_by_size[10] >= 0.96 and mean_by_size[20] == 1


def test_fingerprints_handle_edge_case_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    pairs = {
        (row.text or "", row.fingerprint)
        for row in fingerprints.with_fingerprints(docs_df).collect()
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    for row in fingerprints.with_fingerprints(docs_df, fraction=1).collect():
        assert len(row.sketch) == len(shingles(row.text) - {()})


def test_handles_empty_tables(no_documents):
    assert fingerprints.with_fingerprints(no_documents).collect() == []
    assert near_duplicates.find_duplicate_clusters(no_documents).collect() == []
    assert (
        line_dedup.apply_bitmaps(
            no_documents, line_dedup.build_keep_bitmaps(no_documents)
        ).collect()
        == []
    )
