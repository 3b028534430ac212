"""A unigram model with add-one smoothing over exact token counts, used as a baseline for stronger language models.

Texts are split on ASCII whitespace, with A-Z lower-cased and one end token added per text. The
vocabulary stays distributed. Only the most frequent tokens are broadcast, which scores most of each text
without a shuffle; the remaining tokens are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.arrays import (
    TokenizedTexts,
    sum_by_key_with_spill,
    lengths_to_offsets,
)
from carespark.llm.corpus import (
    TextMapper,
    map_texts,
    small_arrow_batches,
    iter_text_slices,
    unique_column_name,
    text_or_empty,
)
from carespark.session import ship_package, write_through

MAX_COMMON_TOKENS = 250_000
_MAX_COMMON_TOKEN_BYTES = 64
_END_TOKEN = ""


@dataclass(frozen=True)
class Vocabulary:
    """Token statistics. ``counts`` has one row per ``token`` with its ``count``; the end token is the empty string."""

    counts: DataFrame
    tokens: int
    distinct: int
    texts: int


def _count_partition_tokens(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_tokens(texts: pa.Array) -> pa.Table:
        tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
        tokens = pa.concat_arrays(
            [tokenized.vocabulary, pa.array([_END_TOKEN], texts.type)]
        )
        return pa.table(
            {
                "token": tokens,
                "count": np.append(np.bincount(tokenized.codes), len(texts)),
            }
        )

    for counts in sum_by_key_with_spill(
        (count_tokens(batch.columns[-1]) for batch in iter_text_slices(batches)),
        ["token"],
    ):
        yield from counts.to_batches()


def train(docs: DataFrame) -> Vocabulary:
    """Count the tokens in all texts, including duplicate rows. A null or empty text contributes only an end token."""
    ship_package(docs.sparkSession)
    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        _count_partition_tokens, "token string, count long"
    )
    with small_arrow_batches(docs.sparkSession):
        counts = write_through(
            partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
        )
    end_token_count = F.sum(F.when(F.col("token") == _END_TOKEN, F.col("count")))
    return Vocabulary(
        counts,
        *(
            total or 0
            for total in counts.agg(
                F.sum("count"), F.count("*"), end_token_count
            ).first()
        ),
    )


def _most_common_tokens(vocabulary: Vocabulary, limit: int) -> pa.Table:
    """Return the most frequent short tokens, using the lowest count threshold that yields at most ``limit`` of them."""
    short_tokens = vocabulary.counts.filter(
        F.octet_length("token") <= _MAX_COMMON_TOKEN_BYTES
    )
    # Bin counts on a log scale, four bins per doubling, so there are at most 256 bins.
    count_bin = F.floor(4 * F.log2("count"))
    histogram = sorted(short_tokens.groupBy(count_bin).count().collect(), reverse=True)
    top_bins = [
        bin_id
        for (bin_id, _), total in zip(
            histogram, np.cumsum([size for _, size in histogram])
        )
        if total <= limit
    ]
    return (
        short_tokens.filter(count_bin >= min(top_bins, default=math.inf))
        .toArrow()
        .combine_chunks()
    )


def with_scores(
    docs: DataFrame,
    vocabulary: Vocabulary,
    name: str = "base_score",
    common_tokens: int = MAX_COMMON_TOKENS,
    beside: Sequence[TextMapper] = (),
) -> DataFrame:
    """Replace ``text`` with its token count ``n_tokens``, in-vocabulary count ``n_known``, and log10 probability.

    A token seen ``c`` times has probability ``(c + 1) / (tokens + distinct + 1)``. ``common_tokens`` limits the
    broadcast size and does not affect results. All rows are kept, including duplicates, regardless of their id.
    Pass other models in ``beside`` to score them for comparison in the same pass over the texts.
    """
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        _most_common_tokens(vocabulary, common_tokens)
    )
    rare_col = unique_column_name(docs, "rare")
    row_id_col = unique_column_name(docs, "row")
    end_token_count = vocabulary.texts

    def score_common_tokens(texts: pa.Array) -> list:
        tokenized = TokenizedTexts.of(pc.ascii_lower(texts))
        indices = (
            pc.index_in(broadcast_counts.value["token"], tokenized.vocabulary)
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.zeros(len(tokenized.vocabulary) + 1, np.int64)
        counts[indices] = broadcast_counts.value["count"].to_numpy()
        is_rare = (counts == 0)[tokenized.codes]
        rare_offsets = lengths_to_offsets(is_rare)[tokenized.offsets]
        return [
            tokenized.counts + 1,
            tokenized.counts - np.diff(rare_offsets) + (end_token_count > 0),
            np.bincount(
                tokenized.rows, np.log10(counts + 1)[tokenized.codes], len(texts)
            )
            + math.log10(end_token_count + 1),
            pa.ListArray.from_arrays(
                rare_offsets, tokenized.vocabulary.take(tokenized.codes[is_rare])
            ),
            *(column for mapper in beside for column in mapper.function(texts)),
        ]

    columns = [
        f"n_tokens long, n_known long, {name} double, {rare_col} array<string>",
        *(m.columns for m in beside),
    ]
    partial_scores = map_texts(
        docs, score_common_tokens, ", ".join(columns), keep_text=False
    )
    with small_arrow_batches(docs.sparkSession):
        partial_scores = write_through(
            partial_scores.withColumn(row_id_col, F.monotonically_increasing_id())
        )
    # Only unknown or very long tokens can still be hot keys, and AQE can split the skewed partitions of this plain join.
    rare_counts = partial_scores.select(
        row_id_col, F.explode(rare_col).alias("token")
    ).join(vocabulary.counts, "token")
    rare_scores = rare_counts.groupBy(row_id_col).agg(
        F.expr("struct(count(*) AS known, sum(log10(count + 1)) AS logs)").alias(
            rare_col
        )
    )
    normaliser = F.col("n_tokens") * math.log10(
        vocabulary.tokens + vocabulary.distinct + 1
    )
    totals = {
        "n_known": F.expr(f"n_known + coalesce({rare_col}.known, 0)"),
        name: F.expr(f"{name} + coalesce({rare_col}.logs, 0)") - normaliser,
    }
    return (
        partial_scores.drop(rare_col)
        .join(rare_scores, row_id_col, "left")
        .withColumns(totals)
        .drop(row_id_col, rare_col)
    )
