"""Tests that compare context mixing with a bit-by-bit reference, and unigram scores with SQL. All texts are synthetic."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from carespark.llm import context_mixing as mixing
from carespark.llm import reports, sql, unigrams
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, random_words
from tests.support import (
    NO_BROADCAST_SETTINGS,
    assert_matches_sql,
    assert_rows,
    settings,
)

TRAINING_TEXTS = [
    "The cat sat on the mat.",
    "the hat\tsat on a cat " * 3,
    "",
    "Ünï the",
    "Ünï the",
]


def iter_bit_contexts(text: str):
    """Yield the byte offset, bit value and per-predictor contexts for each bit of a text."""
    data = bytes([mixing.END] * 8) + text.encode().lower() + bytes([mixing.END])
    for pos in range(8, len(data)):
        word = data[
            max(
                [pos - 8]
                + [
                    n + 1
                    for n in range(pos - 8, pos)
                    if data[n] <= 0x20 or data[n] == mixing.END
                ]
            ) : pos
        ]
        contexts = [*(data[pos - order : pos] for order in mixing.CONTEXT_ORDERS), word]
        for bit_index, bit in enumerate(f"{data[pos]:08b}"):
            yield pos - 8, int(bit), [
                (n, context, f"{data[pos]:08b}"[:bit_index])
                for n, context in enumerate(contexts)
            ]


def reference_bit_cost(model, counts: Counter, text: str) -> float:
    """Return a text's code length in bits, predicting the probability of a 1 for each bit from exact contexts."""
    weights = model.weights.astype(float)
    gains = model.gains.astype(float)
    total = 0.0
    bits = list(iter_bit_contexts(text))
    for block_start in range(0, len(bits), 8 * mixing.BLOCK_BYTES):
        weight_updates = np.zeros_like(weights)
        gain_updates = np.zeros_like(gains)
        for _, bit, contexts in bits[
            block_start : block_start + 8 * mixing.BLOCK_BYTES
        ]:
            odds = [
                (counts[c, 1] + mixing.PRIOR_COUNT)
                / (counts[c, 0] + mixing.PRIOR_COUNT)
                for c in contexts
            ]
            inputs = np.rint(mixing.STEPS_PER_NAT * np.log(odds)) / mixing.STEPS_PER_NAT
            gate = int(inputs[-1] != 0) + int(abs(inputs[-1]) > abs(inputs[-2]))
            logit = float(
                np.clip(
                    weights[gate] @ inputs, 0.5 - mixing.LEVELS, mixing.LEVELS - 0.5
                )
            )
            probability = 1 / (1 + math.exp(-logit * gains[int(abs(logit))]))
            total -= math.log2(probability if bit else 1 - probability)
            weight_updates[gate] += mixing.MIXER_RATE * (bit - probability) * inputs
            gain_updates[int(abs(logit))] += (
                mixing.REFINER_RATE * (bit - probability) * logit
            )
        weights = (weights + weight_updates).clip(-1, 2)
        gains = (gains + gain_updates).clip(0.25, 2)
    return total


@pytest.fixture(scope="module")
def model(spark):
    return mixing.train(make_documents_df(spark, list(enumerate(TRAINING_TEXTS))))


def test_scores_match_bit_by_bit_reference(spark, model):
    counts = Counter(
        (c, bit)
        for text in TRAINING_TEXTS
        for _, bit, contexts in iter_bit_contexts(text)
        for c in contexts
    )
    texts = [
        None,
        "",
        "THE CAT",
        "a mat sat on Ünï the hat " * 30,
        "t" * 255,
        "t" * 256,
        "zq",
    ]
    scored_rows = (
        mixing.with_scores(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, scored_rows, strict=True):
        bits = reference_bit_cost(model, counts, text or "")
        assert row.score == pytest.approx(-bits * math.log10(2), rel=1e-3)
        assert row.bits_per_byte == pytest.approx(
            bits / (len((text or "").encode()) + 1), rel=1e-3
        )


def test_next_byte_probabilities_sum_to_one(model):
    windows = np.array([[*b"on the c", byte] for byte in range(256)], np.uint8)
    log_odds = (
        model.odds[mixing.compute_cell_indices(windows, model.slot_bits)]
        .view(np.int8)
        .reshape(256, mixing.PREDICTORS, 8)
    )
    initial_params = (
        np.repeat(values[None], 256, axis=0) for values in (model.weights, model.gains)
    )
    probabilities = 2.0 ** -mixing.predict_and_update(log_odds, *initial_params)
    assert (
        probabilities.sum() == pytest.approx(1, abs=1e-5)
        and chr(probabilities.argmax()) == "a"
    )


def test_mixer_adapts_within_a_text_without_affecting_other_texts(model):
    block = ("the cat sat on a hat " * 13)[:256]
    bits_1x, bits_2x, bits_9x, bits_10x, bits_1x_again = model.bits(
        pa.array([block, block * 2, block * 9, block * 10, block])
    )
    assert bits_10x - bits_9x < 0.95 * (bits_2x - bits_1x)
    assert (
        bits_1x_again
        == bits_1x
        == pytest.approx(model.bits(pa.array([block]))[0], rel=1e-6)
    )


def test_counts_are_independent_of_partitioning(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    single_partition, multi_partition = (
        mixing.count_corpus_cells(docs_df.repartition(n), 12) for n in (1, 5)
    )
    assert (single_partition == multi_partition).all()
    assert single_partition.sum() == 2 * mixing.PREDICTORS * sum(
        len((text or "").encode()) + 1 for _, text in EDGE_CASE_ROWS
    )


def test_initial_parameters_are_learned_from_long_texts(spark):
    rows = [(n, " ".join(random_words(n, 12_000))) for n in range(2)]
    assert min(len(text) for _, text in rows) > 32 << 10
    fitted_model = mixing.train(make_documents_df(spark, rows), 14)
    uniform_model = replace(
        fitted_model,
        weights=np.full_like(fitted_model.weights, 0.25),
        gains=np.ones_like(fitted_model.gains),
    )
    held_out_texts = pa.array([" ".join(random_words(n, 30)) for n in range(2, 40)])
    assert (
        fitted_model.bits(held_out_texts).sum()
        < uniform_model.bits(held_out_texts).sum()
    )


def test_initial_parameters_use_every_bit_and_are_independent_of_partitioning(spark):
    rows = [*EDGE_CASE_ROWS, *[(n, f"note {n}") for n in range(1500)]]
    docs_df = make_documents_df(spark, rows)
    single_partition, multi_partition = (
        mixing.train(docs_df.repartition(n), 12) for n in (1, 3)
    )
    assert (single_partition.weights == multi_partition.weights).all() and (
        single_partition.gains == multi_partition.gains
    ).all()
    assert mixing.count_patterns(docs_df, single_partition).sum() == 8 * sum(
        len((text or "").encode()) + 1 for _, text in rows
    )


def test_untrained_model_scores_eight_bits_per_byte(spark, no_documents):
    untrained_model = mixing.train(no_documents, slot_bits=8)
    assert mixing.with_scores(no_documents, untrained_model).collect() == []
    scored_df = mixing.with_scores(
        make_documents_df(spark, EDGE_CASE_ROWS), untrained_model
    )
    assert_rows(
        scored_df.select("doc_id", "text", "bits_per_byte"),
        [(*row, 8.0) for row in EDGE_CASE_ROWS],
    )


@pytest.mark.parametrize("common_tokens", [0, 3, 1000])
def test_unigram_scores_are_independent_of_broadcast_vocabulary_size(
    spark, common_tokens
):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), b""]

    training_rows = [*EDGE_CASE_ROWS, (1, "Told\x0bTWICE\xa0x " + "y" * 99)]
    rows = [*training_rows, (2, " ".join(random_words(1, 9)) + " ÜNÏ")]
    counts = Counter(token for _, text in training_rows for token in tokenize(text))
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS rare", "2 AS row", "3 AS token", "4 AS count"
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        scored_df = unigrams.with_scores(
            docs_df,
            unigrams.train(make_documents_df(spark, training_rows)),
            common_tokens=common_tokens,
        )
        total = counts.total() + len(counts) + 1
        assert_rows(
            scored_df.select(
                "doc_id", "n_tokens", "n_known", "base_score", "rare", "row"
            ),
            [
                (
                    n,
                    len(token_counts),
                    sum(map(bool, token_counts)),
                    sum(math.log10((c + 1) / total) for c in token_counts),
                    1,
                    2,
                )
                for n, token_counts in (
                    (n, [counts[token] for token in tokenize(text)]) for n, text in rows
                )
            ],
        )


def test_empty_vocabulary_treats_all_tokens_as_unknown(spark, no_documents):
    vocabulary = unigrams.train(no_documents)
    assert unigrams.with_scores(no_documents, vocabulary).collect() == []
    scored_df = unigrams.with_scores(make_documents_df(spark, [(1, "a b")]), vocabulary)
    assert_rows(scored_df.select("n_tokens", "n_known", "base_score"), [(3, 0, 0.0)])


def test_report_matches_sql_and_compresses_held_out_texts(spark, odd_dir):
    result = reports.language_model_scores(spark, odd_dir).toArrow()
    assert_matches_sql(
        result.drop(["score", "bits_per_byte"]), sql.UNIGRAM_SCORES, odd_dir
    )
    held_out_bits_per_byte = [
        row["bits_per_byte"] for row in result.to_pylist() if row["held_out"]
    ]
    assert (
        np.median(held_out_bits_per_byte) < 3 and max(result["score"].to_pylist()) < 0
    )
