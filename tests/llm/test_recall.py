"""Check that the Jaccard similarity join finds the same pairs as an exact search over the full corpus."""

from collections import Counter, defaultdict

from carespark.llm import reports
from tests.llm.test_duplicates import shingles
from tests.support import assert_rows, read_dataset_rows


def exact_clusters(rows: list[dict]) -> list[tuple]:
    """Return each document's ID, its cluster's minimum ID and its neighbor count, using exact Jaccard similarity."""
    shingle_sets = {row["doc_id"]: shingles(row["text"]) for row in rows}
    inverted_index = defaultdict(list)
    neighbors = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, overlap in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 5 * overlap >= 4 * (
                len(doc_shingles) + len(shingle_sets[other_id]) - overlap
            ):
                neighbors[doc_id].append(other_id)
                neighbors[other_id].append(doc_id)
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    cluster_ids = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in cluster_ids:
                cluster_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbors[doc_id])) for doc_id in shingle_sets
    ]


def test_finds_all_near_duplicate_pairs(spark, data_dir):
    expected = exact_clusters(read_dataset_rows(data_dir, "documents"))
    assert any(n_links for _, _, n_links in expected)
    assert_rows(reports.near_duplicate_classes(spark, data_dir), expected)
