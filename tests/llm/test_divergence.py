"""Tests that compare source divergences with an integer-arithmetic reference. All texts here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from carespark.llm import divergence, reports, sql
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_rows,
    settings,
)

_rng = random.Random(3)
_WORDS = [
    "a",
    "B",
    "b",
    "é",
    "É",
    "\N{GRINNING FACE}",
    "～",
    "x1y",
    "don't",
    "told",
    "rare_one",
    "zz",
]
ROWS = [
    (
        " ".join(_rng.choices(_WORDS[: 4 + n % 9], k=n % 12)),
        "en" if n % 3 else "de",
        f"s{min(n % 7, 3)}",
    )
    for n in range(90)
]
ROWS += [(text, "en", None) for _, text in EDGE_CASE_ROWS]
ROWS += [
    (None, "en", "silent"),
    ("alone", None, "p"),
    ("12", "", "q"),
    *[("single source", "fr", "s0")] * 3,
]


def make_corpus_df(spark, rows):
    colliding_columns = [
        f"'x' AS {name}"
        for name in ("term", "count", "documents", "value", "rank", "shard")
    ]
    return spark.createDataFrame(
        rows, "text string, lang string, source string"
    ).selectExpr("*", *colliding_columns)


def reference_divergence(rows, min_documents, top_terms):
    term_pattern = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    rows = [
        (term_pattern.findall((text or "").encode().lower()), lang or "", source or "")
        for text, lang, source in rows
    ]
    for lang in {row[1] for row in rows}:
        lang_docs = [
            (terms, source) for terms, doc_lang, source in rows if doc_lang == lang
        ]
        vocab = [
            t
            for t, n in Counter(t for terms, _ in lang_docs for t in set(terms)).items()
            if n >= min_documents
        ]
        sources = {source for _, source in lang_docs}
        counts = {
            s: Counter(
                t
                for terms, doc_source in lang_docs
                for t in terms
                if s in (doc_source, None)
            )
            for s in [*sources, None]
        }
        p = {
            s: {
                t: 1 + 10**9 * (c[t] + 5) // sum(c[k] + 5 for k in vocab) for t in vocab
            }
            for s, c in counts.items()
        }
        for s in sources:
            pairs = [
                (-sum(abs(p[s][t] - p[other][t]) for t in vocab), other.encode())
                for other in sources - {s}
            ]
            terms = [
                (p[None][t] - p[s][t], t)
                for t in vocab
                if counts[s][t] and p[s][t] > p[None][t]
            ]
            for part, ranked in (
                ("pair", sorted(pairs)),
                ("term", sorted(terms)[:top_terms]),
            ):
                yield from (
                    (lang, s, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(ranked, 1)
                )


@pytest.mark.parametrize("bounds", [{}, {"spill_bytes": 1, "shard_cells": 9}])
def test_divergences_match_reference(spark, bounds):
    small_batch_settings = {
        **NO_BROADCAST_SETTINGS,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with settings(spark, small_batch_settings if bounds else {}):
        result_df = divergence.compute_source_divergences(
            make_corpus_df(spark, ROWS), min_documents=3, top_terms=2, **bounds
        )
        assert_rows(result_df, list(reference_divergence(ROWS, 3, 2)))


def test_term_stripes_count_each_document_once(spark):
    docs_df = make_corpus_df(
        spark,
        [("a a b", "en", "p"), ("A", "en", "q"), ("a", "en", "p"), ("a b", "de", "p")],
    )
    stripes_df = divergence.build_term_stripes(docs_df, min_documents=2)
    (row,) = stripes_df.selectExpr(
        "lang", "term", "documents", "map_from_arrays(sources, counts)"
    ).collect()
    assert tuple(row) == ("en", "a", 3, {"p": 3, "q": 1})


def test_probabilities_are_exact_for_trillions_of_occurrences():
    count = 3_141_592_653_589
    total = 27_182_818_284_590
    expected = 1 + 10**9 * (count + 5) // (total + 5 * 77)
    assert divergence.smoothed_probabilities(
        np.array([count]), np.array([total]), 77
    ) == [expected]


def test_empty_table_has_no_divergences(spark):
    assert (
        divergence.compute_source_divergences(make_corpus_df(spark, [])).collect() == []
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_report_matches_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    assert_matches_sql(
        reports.source_divergences(spark, folder).toArrow(),
        sql.SOURCE_DIVERGENCES,
        folder,
    )
