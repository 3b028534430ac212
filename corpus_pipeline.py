"""Build token shards from raw documents: quality filtering, near-deduplication, decontamination, mixing and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carespark.llm import pipeline

STAGES = [
    ("quality", pipeline.filter_quality),
    ("near_duplicates", pipeline.drop_near_duplicates),
    ("decontamination", pipeline.decontaminate),
    ("mixing", pipeline.mix_domains),
    ("token_ids", pipeline.pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, and return each retained document's position in the token shards."""
    return pipeline.run_stages(spark, sf_dir, STAGES)
