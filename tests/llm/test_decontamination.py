"""Tests that compare suffix array search with a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carespark.llm import decontamination
from carespark.llm.arrays import TokenizedTexts
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import assert_rows, physical_plan

BENCHMARK_ITEMS = [
    (n, " ".join(random_words(n, length)))
    for n, length in enumerate([1, 3, 12, 13, 14, 40, 25, 30, 18, 19, 22, 9])
]
BENCHMARK_ITEMS += [
    (20, None),
    (21, "?!"),
    (22, "la " * 20),
    (23, BENCHMARK_ITEMS[5][1]),
    BENCHMARK_ITEMS[6],
    (None, "TOLD otherwise"),
]


def words_of(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_overlap(text):
    words = words_of(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in (
        (n, words_of(item)) for n, item in BENCHMARK_ITEMS if words_of(item)
    ):
        size = min(len(item), 13)
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(map(str, matched_ids - {None})),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


def find_maximal_matches(text, items, window=13):
    """Return ``(start, length)`` of each maximal word span that matches ``window`` or more item words, or a whole item."""
    words, spans = words_of(text), set()
    for item in map(words_of, items):
        lengths = {}
        for end, word in enumerate(words, 1):
            lengths = {
                i: lengths.get(i - 1, 0) + 1
                for i, item_word in enumerate(item)
                if item_word == word
            }
            spans.update(
                (end - length, end)
                for length in lengths.values()
                if length >= min(len(item), window)
            )
    maximal_spans = [
        (a, b)
        for a, b in sorted(spans)
        if not any(c <= a and b <= d for c, d in spans - {(a, b)})
    ]
    return [(start, end - start) for start, end in maximal_spans]


def search(texts, items, window):
    block = decontamination._BenchmarkBlock(
        list(range(len(items))), TokenizedTexts.of(pa.array(items))
    )
    return decontamination._DocumentShard(pa.array(texts)).search(block, window)


def make_contaminated_rows():
    rng = random.Random(0)
    rows = [*EDGE_CASE_ROWS, (500, "La, " * 500)]
    for n in range(80):
        copied_passages = [
            (item or "").upper().split()[rng.randrange(3) :]
            for _, item in rng.choices(BENCHMARK_ITEMS, k=n % 4)
        ]
        rows.append(
            (
                n,
                " ".join(
                    [
                        *random_words(100 + n, 6 * n, "x"),
                        *map(", ".join, copied_passages),
                    ]
                ),
            )
        )
    return rows


@given(st.lists(st.sampled_from([0, 1, 1, 1, 2**22]), min_size=1, max_size=80))
def test_suffix_array_is_sorted(token_ids):
    expected = sorted(range(len(token_ids)), key=lambda i: token_ids[i:])
    assert decontamination.build_suffix_array(np.array(token_ids)).tolist() == expected


TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from("aabc"), max_size=30).map(" ".join), min_size=1, max_size=4
)


@settings(deadline=None, max_examples=300)
@given(TEXTS_STRATEGY, TEXTS_STRATEGY, st.integers(1, 5))
def test_search_returns_maximal_matches_and_item_ids_for_repetitive_texts(
    texts, items, window
):
    matched_ids, matches = search(texts, items, window)
    assert matches == [find_maximal_matches(text, items, window) for text in texts]
    assert matched_ids == [
        {
            n
            for n, item in enumerate(items)
            if find_maximal_matches(text, [item], window)
        }
        for text in texts
    ]


def test_search_cost_is_linear_in_match_length(monkeypatch):
    search_counts = []
    original_lower_bounds = decontamination._DocumentShard._lower_bounds

    def spy_lower_bounds(shard, low, *args):
        search_counts.append(len(low))
        return original_lower_bounds(shard, low, *args)

    monkeypatch.setattr(
        decontamination._DocumentShard, "_lower_bounds", spy_lower_bounds
    )
    words = random_words(0, 3000)
    _, matches = search(
        [" ".join(words), " ".join(["x", *words[1000:2000]])], [" ".join(words)], 13
    )
    assert matches == [[(0, 3000)], [(1, 1000)]] and sum(search_counts) < 40 * len(
        words
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 3000, "block_bytes": 600}])
def test_overlap_matches_brute_force(spark, sizes):
    rows = make_contaminated_rows()
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    overlap_df = decontamination.with_overlap(
        make_documents_df(spark, rows), benchmark_df, **sizes
    )
    assert_rows(
        overlap_df.select("doc_id", "overlap.*").drop("matches"),
        [(n, *brute_force_overlap(text)) for n, text in rows],
    )
    for text, matches in overlap_df.select("text", "overlap.matches").collect():
        assert matches == find_maximal_matches(
            text, [item for _, item in BENCHMARK_ITEMS]
        )


def test_scans_corpus_once_for_benchmark_with_many_files_and_blocks(spark):
    rows = make_contaminated_rows()
    benchmark_df = spark.createDataFrame(
        BENCHMARK_ITEMS * 2, "item_id long, text string"
    ).repartition(9)
    overlap_df = decontamination.with_overlap(
        make_documents_df(spark, rows).selectExpr("*", "1 AS overlap"),
        benchmark_df,
        block_bytes=1,
    )
    assert (
        physical_plan(overlap_df).count("MapInArrow") == 1
        and overlap_df.inputFiles() == []
    )
    assert_rows(
        overlap_df.select("doc_id", "overlap.*").drop("matches"),
        [(n, *brute_force_overlap(text)) for n, text in rows],
    )


def test_removes_contaminated_documents_and_handles_empty_tables(spark, no_documents):
    rows = make_contaminated_rows()
    benchmark_df = spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")
    docs_df = make_documents_df(spark, rows)
    clean_df = decontamination.remove_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert_rows(
        clean_df.select("doc_id", "text"),
        [row for row in rows if not brute_force_overlap(row[1])[-1]],
    )
    assert decontamination.remove_contaminated(
        docs_df, benchmark_df.limit(0)
    ).count() == len(rows)
    assert (
        decontamination.remove_contaminated(no_documents, benchmark_df).collect() == []
    )
