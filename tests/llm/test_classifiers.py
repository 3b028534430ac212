"""Tests for the held-out accuracy of the classifiers. The toxic terms in these tests are synthetic."""

import base64
import random
import tracemalloc
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from carespark.llm import corpus, quality, reports, toxicity, training
from carespark.llm.arrays import splitmix64, hash_strings
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_labels_df,
    random_words,
)
from tests.support import assert_rows, read_dataset_rows


@pytest.mark.parametrize(
    ("report", "label", "rare"),
    [(reports.quality_scores, "quality", 0), (reports.toxicity_scores, "toxic", 1)],
)
def test_held_out_f1_of_minority_class(spark, data_root, report, label, rare):
    dataset_dir = f"{data_root}/sf0.1"
    held_out_pdf = (
        report(spark, dataset_dir)
        .where("held_out")
        .join(corpus.load(spark, dataset_dir, "labels"), "doc_id")
        .toPandas()
    )
    actual = held_out_pdf[label] == rare
    predicted = held_out_pdf["predicted"] == rare
    assert 2 * (actual & predicted).sum() / (actual.sum() + predicted.sum()) >= 0.9


@pytest.fixture(scope="module")
def any_quality_model():
    rng = np.random.default_rng(0)
    return quality.QualityModel(
        *(rng.normal(size=shape) for shape in ((quality.NUM_BUCKETS + 1, 4), (4, 2), 2))
    )


def test_quality_matches_mean_embedding_reference_for_any_chunk_size(
    any_quality_model, monkeypatch
):
    def iter_features(text):
        for word in text.split():
            yield int(hash_strings(pa.array([word]))[0]) % quality.NUM_BUCKETS
            for ngram in (
                f"<{word}>"[i : i + n]
                for n in quality.NGRAM_SIZES
                for i in range(len(word) + 3 - n)
            ):
                ngram_hash = np.zeros(1, np.uint64)
                for character in ngram:
                    ngram_hash = splitmix64(ngram_hash + np.uint64(ord(character)))
                yield int(ngram_hash[0]) % quality.NUM_BUCKETS
        yield from (
            quality.NUM_BUCKETS
            for first, second in pairwise(text.split())
            if first == second
        )

    model = any_quality_model
    texts = ["a", "so so so good", "Ünï " + "longword" * 9 + " x x Ünï"]
    logits = (
        np.array([model.embeddings[list(iter_features(t))].mean(axis=0) for t in texts])
        @ model.output
        + model.bias
    )
    for ngram_chunk_bytes, bag_chunk_bytes in ((1000, 1000), (5, 20)):
        monkeypatch.setattr(quality, "_SPELLING_BYTES", ngram_chunk_bytes)
        monkeypatch.setattr(quality, "_BAGGING_BYTES", bag_chunk_bytes)
        assert model.predict(pa.array(texts)) == pytest.approx(
            np.exp(logits[:, 1]) / np.exp(logits).sum(axis=1)
        )
        assert [
            dict(zip(*bag)) for bag in quality._iter_feature_bags(pa.array(texts))
        ] == [Counter(iter_features(t)) for t in texts]


def test_peak_memory_is_bounded_for_ten_megabyte_word(any_quality_model):
    blob = pa.array([base64.b64encode(random.Random(0).randbytes(7_500_000)).decode()])
    tracemalloc.start()
    ((_, counts),) = quality._iter_feature_bags(blob)
    any_quality_model.predict(blob)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert counts.sum() == 30_000_001 and peak < 60e6


def test_factors_learn_pairwise_interactions(spark):
    word_pairs = [
        ("zorp", "blips"),
        ("zorp", "rocks"),
        ("kind", "blips"),
        ("kind", "rocks"),
    ]
    rows = [
        (n, " ".join([*word_pairs[n % 4], *random_words(n, 4)])) for n in range(2400)
    ]
    labels = [(n, int(n % 4 in (0, 3))) for n in range(2400)]
    docs_df = make_documents_df(spark, rows)
    model = toxicity.train(docs_df, make_labels_df(spark, labels[:2000], "toxic"))
    scored_df = toxicity.with_scores(docs_df.where("doc_id >= 2000"), model)
    assert_rows(scored_df.selectExpr("doc_id", "int(score >= 0.5)"), labels[2000:])


def test_learns_pairwise_interactions_in_long_texts(spark):
    word_pairs = [
        ("zorp", "blips"),
        ("zorp", "rocks"),
        ("kind", "blips"),
        ("kind", "rocks"),
    ]
    rows = [
        (
            n,
            " ".join(
                [
                    *random_words(n, 200),
                    *word_pairs[n % 4],
                    *random_words(n + 5000, 200, "v"),
                ]
            ),
        )
        for n in range(2400)
    ]
    labels = [(n, int(n % 4 in (0, 3))) for n in range(2400)]
    docs_df = make_documents_df(spark, rows)
    model = toxicity.train(docs_df, make_labels_df(spark, labels[:2000], "toxic"))
    scored_df = toxicity.with_scores(docs_df.where("doc_id >= 2000"), model)
    assert_rows(scored_df.selectExpr("doc_id", "int(score >= 0.5)"), labels[2000:])


def test_learns_rare_interaction_in_real_documents_and_margin_matches_pairwise_sum(
    spark, data_root
):
    texts = {
        row["doc_id"]: row["text"] or ""
        for row in read_dataset_rows(f"{data_root}/sf0.1", "documents")
    }
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_dataset_rows(f"{data_root}/sf0.1", "labels")
    }
    non_toxic_ids = [doc_id for doc_id, toxic in labels.items() if not toxic][:270]
    for n, doc_id in enumerate(non_toxic_ids):
        texts[doc_id] += (" zorp blips", " zorp", " blips")[n % 3]
        labels[doc_id] = int(n % 3 == 0)
    held_out_labels = {doc_id: labels.pop(doc_id) for doc_id in non_toxic_ids[90:]}
    docs_df = make_documents_df(spark, [(n, texts[n]) for n in labels])
    model = toxicity.train(
        docs_df, make_labels_df(spark, list(labels.items()), "toxic")
    )
    scores = model.predict(pa.array([texts[doc_id] for doc_id in held_out_labels]))
    assert (
        np.mean((scores >= toxicity.THRESHOLD) == list(held_out_labels.values()))
        >= 0.95
    )

    (terms,) = toxicity._hash_terms(pa.array([texts[non_toxic_ids[90]]]))
    vectors = [
        vector
        for term, vector in zip(model.factor_terms, model.factors)
        if term in terms
    ]
    pairwise_sum = sum(
        float(first @ second) for first, second in combinations(vectors, 2)
    )
    assert pairwise_sum > 1 and model.margin(terms) == pytest.approx(
        model.bias + model.weights[terms].sum() + pairwise_sum, abs=1e-3
    )


def test_learns_weight_for_every_toxic_term_in_large_vocabulary(spark):
    toxic_terms = [f"z{n:03}" for n in range(600)]
    rows = list(enumerate(toxic_terms * 6 + [f"{n:04}" for n in range(3600)]))
    model = toxicity.train(
        make_documents_df(spark, rows),
        make_labels_df(spark, [(n, int(n < 3600)) for n, _ in rows], "toxic"),
    )
    *scores, oov_score = model.predict(pa.array([*toxic_terms, "new"]))
    assert min(scores) > max(oov_score, toxicity.THRESHOLD)


@pytest.mark.parametrize(
    ("module", "label"), [(quality, "quality"), (toxicity, "toxic")]
)
def test_handles_edge_case_rows_and_missing_labels(spark, no_documents, module, label):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark,
        [
            (9001, 0),
            (9002, 1),
            (9003, None),
            (None, 1),
            (9004, 0),
            (9004, 1),
            (9005, 1),
        ],
        label,
    )
    scored_df = module.with_scores(docs_df, module.train(docs_df, labels_df))
    assert_rows(
        scored_df.selectExpr("doc_id", "text", "score BETWEEN 0 AND 1"),
        [(*row, True) for row in EDGE_CASE_ROWS],
    )
    untrained_model = module.train(no_documents, labels_df)
    assert {
        row.score for row in module.with_scores(docs_df, untrained_model).collect()
    } == {0.5}
    assert module.with_scores(no_documents, untrained_model).collect() == []


def test_sample_respects_row_and_size_limits_without_truncating_texts(spark):
    docs_df = make_documents_df(spark, [(n, "x" * 10) for n in range(50)])
    labels_df = make_labels_df(spark, [(n, 1) for n in range(500)], "good")
    assert (
        training.sample_labelled_texts(docs_df, labels_df, "good", 7, 1000)[
            0
        ].to_pylist()
        == ["x" * 10] * 7
    )
    assert (
        training.sample_labelled_texts(docs_df, labels_df, "good", 7, 35)[0].to_pylist()
        == ["x" * 10] * 3
    )
