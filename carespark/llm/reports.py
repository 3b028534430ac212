"""Per-document reports over a directory containing the Parquet tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carespark.llm import (
    context_mixing,
    decontamination,
    divergence,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    secret_scan,
    token_files,
    toxicity,
    unigrams,
)
from carespark.llm.corpus import select_id_and_text, load, load_documents
from carespark.llm.training import in_fold
from carespark.session import new_persistent_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
DOMAIN_COLUMN = "lang"
# Relative target weights for the language mixture: English has twice the weight of each other language.
LANGUAGE_WEIGHTS = {"en": 2.0}
OTHER_LANGUAGE_WEIGHT = 1.0


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_id_and_text(load_documents(spark, data_dir))


def _summarize_spans(spans_df: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return spans_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _select_predictions(
    scored_df: DataFrame, is_held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a hash for the known patterns, and all spans including random tokens."""
    return _summarize_spans(
        secret_scan.find_secrets(_load_texts(spark, data_dir)),
        list(secret_scan.SECRET_PATTERNS),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a hash for the base PII types, and a list of all spans."""
    return _summarize_spans(
        personal_data.with_pii_spans(_load_texts(spark, data_dir), keep_text=False),
        personal_data.BASE_PII_TYPES,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (1 of 5)."""
    docs = _load_texts(spark, data_dir)
    is_held_out = in_fold(5, 0)
    model = quality.train(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~is_held_out),
    )
    return _select_predictions(
        quality.with_scores(docs, model, keep_text=False),
        is_held_out,
        quality.QUALITY_THRESHOLD,
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold (1 of 4)."""
    docs = _load_texts(spark, data_dir)
    is_held_out = in_fold(4, 2)
    model = toxicity.train(
        load(spark, data_dir, "documents"),
        load(spark, data_dir, "labels").filter(~is_held_out),
    )
    return _select_predictions(
        toxicity.with_scores(docs, model, keep_text=False),
        is_held_out,
        toxicity.THRESHOLD,
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the number of overlapping words and the items they match."""
    overlap_df = decontamination.with_overlap(
        _load_texts(spark, data_dir),
        load(spark, data_dir, "benchmark"),
        keep_text=False,
    )
    return overlap_df.selectExpr(
        "doc_id",
        "overlap.n_words AS n_words",
        "overlap.n_hit AS n_hit",
        "bigint(size(overlap.item_ids)) AS n_items",
        "sha2(array_join(overlap.item_ids, ','), 256) AS items_sha256",
        "overlap.contaminated AS contaminated",
    )


def export_tokens(
    docs: DataFrame, output_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write token shards, read them back, and return each document's offset, token count and checksum.

    ``output_dir`` defaults to a new directory under the shared folder. ``tokenizer_dir``
    defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    output_dir = output_dir or new_persistent_folder(docs.sparkSession, "tokens")
    token_files.write_tokens(
        docs,
        output_dir,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
    )
    tokens_df = token_files.read_tokens(docs.sparkSession, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all documents as bit-packed token ids and return one summary row per document."""
    return export_tokens(load(spark, data_dir, "documents"))


def mixture_rates(
    spark: SparkSession, data_dir: str, weights: Mapping[str, float] = LANGUAGE_WEIGHTS
) -> DataFrame:
    """Report each document's sampling rate and copy count in a corpus-sized mixture with relative language ``weights``.

    ``domain`` is the document's most likely language. ``target_tokens`` is that language's token budget,
    and ``expected_tokens`` is its expected token count at the fitted rates.
    """
    docs = load_documents(spark, data_dir)
    model = mixing.train(docs, DOMAIN_COLUMN)
    mixture = mixing.fit_sampling_rates(
        docs,
        model,
        {name: weights.get(name, OTHER_LANGUAGE_WEIGHT) for name in model.domains},
    )
    mixture.warn_of_misses()
    domain, target_tokens, expected_tokens = (
        F.get(F.lit(list(values)), mixing.most_likely_domain())
        for values in (
            model.domains,
            mixture.targets.values(),
            mixture.expected.values(),
        )
    )
    return mixture.rates.withColumn(
        "repeats", F.explode(F.sequence(F.lit(1), "repeats"))
    ).select(
        "doc_id",
        "n_tokens",
        domain.alias("domain"),
        F.array_max("posterior").alias("membership"),
        "posterior",
        "rate",
        "copies",
        target_tokens.alias("target_tokens"),
        expected_tokens.alias("expected_tokens"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents it is directly similar to."""
    return near_duplicates.find_duplicate_clusters(_load_texts(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many frequently duplicated lines are dropped from each document, and a hash of the remaining text."""
    docs = _load_texts(spark, data_dir)
    deduplicated_df = line_dedup.apply_bitmaps(
        docs, line_dedup.build_keep_bitmaps(docs)
    )
    return deduplicated_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with context-mixing and unigram models trained without the ``held_out`` fold (1 of 7)."""
    docs = _load_texts(spark, data_dir)
    is_held_out = in_fold(7, 2)
    context_model = context_mixing.train(docs.filter(~is_held_out))
    unigram_model = unigrams.train(docs.filter(~is_held_out))
    return unigrams.with_scores(
        docs, unigram_model, beside=[context_mixing.build_scorer(spark, context_model)]
    ).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report term-distribution distances between same-language sources and each source's most overrepresented terms."""
    return divergence.compute_source_divergences(load_documents(spark, data_dir))
