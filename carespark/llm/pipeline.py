"""Pipeline from raw documents to token shards: quality filtering, deduplication, decontamination, mixing and export.

Each stage takes a session, the previous stage's output, and the directory containing ``labels`` and ``benchmark``.
All stages process texts of any length without truncation, treat null text as empty, and return empty output for
empty input. All but the last return a subset of their input rows with every column unchanged, whatever its name.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from carespark.llm import (
    corpus,
    decontamination,
    mixing,
    near_duplicates,
    quality,
    reports,
)
from carespark.session import workspace
from carespark.sources.folders import UniqueFolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a classifier on the quality labels and drop the documents it rejects.

    Documents scoring exactly at the threshold are kept. Duplicate rows are kept or dropped together, and rows
    with a null id are scored like any other.
    """
    return quality.filter_by_quality(
        docs, quality.train(docs, corpus.load(spark, data_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Repeated rows count as duplicates, as do all texts without words. Ties on id are broken by the smallest text
    hash, and a row with a null id is kept only if every id in its cluster is null.
    """
    return near_duplicates.keep_one_per_class(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text is copied from the benchmark.

    The threshold is inclusive. Texts without words are kept, and duplicate rows are kept or dropped together.
    """
    return decontamination.remove_contaminated(
        docs, corpus.load(spark, data_dir, "benchmark")
    )


def mix_domains(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    token_share: float | None = None,
) -> DataFrame:
    """Downsample each language that exceeds the token budget set by ``weights``. Documents are never upsampled.

    By default, each language is weighted by the square root of its token count and capped at that share of the
    whole input, so only the excess is dropped and a monolingual corpus is unchanged. With ``token_share``, the
    output has that fraction of the input's tokens, and large languages make up any shortfall from small ones.
    Duplicate rows are kept or dropped together. Rows with a null language are excluded from training, but are
    sampled based on their text like all other rows.
    """
    model = mixing.train(docs, reports.DOMAIN_COLUMN)
    budget_options = (
        {"token_share": 1.0, "share_shortfall": False}
        if token_share is None
        else {"token_share": token_share}
    )
    mixture = mixing.fit_sampling_rates(
        docs, model, weights, max_rate=1.0, **budget_options
    )
    mixture.warn_of_misses()
    return mixing.resample(docs, mixture)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token shards to a new directory in shared storage and return each document's location in the shards.

    An empty text produces only the end-of-document token. Duplicate rows are written once per occurrence.
    """
    return reports.export_tokens(docs)


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run the named stages on ``documents``, checkpointing intermediate results as Parquet in shared storage.

    A stage's scratch data and input checkpoint are deleted as soon as its output is written.
    """
    *filter_stages, (_, final_stage) = stages
    docs = corpus.load_documents(spark, data_dir)
    checkpoint = None
    with workspace(spark) as job_workspace:
        for _, stage in filter_stages:
            previous_checkpoint, checkpoint = checkpoint, UniqueFolder(
                spark, job_workspace.path, "documents"
            )
            with workspace(spark):
                stage(spark, docs, data_dir).write.parquet(checkpoint.path)
            docs = spark.read.parquet(checkpoint.path)
            if previous_checkpoint:
                previous_checkpoint.discard()
        return job_workspace.keep(final_stage(spark, docs, data_dir))
