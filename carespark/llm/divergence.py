"""Measure how far each source's term distribution diverges from other sources and from its language overall.

Terms are runs of ASCII letters and non-ASCII characters, with A-Z lower-cased. Counting follows the
stripes pattern with in-mapper combining (Lin and Dyer, 2010). A *stripe* holds the statistics of one term in
one language: its document frequency and its count in each source. Each task aggregates its documents into
stripes and spills them when it reaches its memory limit. Stripes are then merged by key. A merged stripe
holds the term's count in every source, so its contribution to all divergences is computed without a self-join.

A task emits one stripe per term and spill, regardless of source size or term frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carespark.llm.arrays import (
    SPILL_BYTES,
    TokenizedTexts,
    sum_by_key_with_spill,
    from_utf8_buffers,
    lengths_to_offsets,
    run_start_mask,
    sum_by_key,
    to_utf8_buffers,
)
from carespark.llm.corpus import iter_text_slices, text_or_empty
from carespark.operators.joins import lookup_join
from carespark.session import ship_package, get_parallelism, write_through
from carespark.validation import require_positive

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
# Probabilities are fixed-point integers (billionths), so all sums are exact.
PROBABILITY_SCALE = 1000**3
# Approximate number of (term, source) pairs in each shard of a language's terms.
SHARD_CELLS = 1 << 20

_CELL_KEYS = ["lang", "term", "source"]
_STRIPE_SCHEMA = "lang string, term string, documents long, sources array<string>, counts array<long>"
_DIVERGENCE_SCHEMA = "lang string, source string, part string, item string, value long"
_LETTER_FOLD_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalpha() else 0x20 for byte in range(256)
).lower()


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)


def _dictionary_encode(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.index_in(values, pc.unique(values)).to_numpy().astype(np.int64)


def _count_terms(batch: pa.RecordBatch) -> pa.Table:
    """Return the term ``count`` and document frequency (``documents``) per language, term and source in a batch."""
    group_keys = _dictionary_encode(batch["lang"]) * len(batch) + _dictionary_encode(
        batch["source"]
    )
    order = np.argsort(group_keys)
    batch = batch.take(order)
    group_keys = group_keys[order]
    data, offsets = to_utf8_buffers(batch["text"])
    words = TokenizedTexts.of(
        from_utf8_buffers(data.tobytes().translate(_LETTER_FOLD_TABLE), offsets)
    )
    term_codes, rows = np.divmod(
        np.sort(words.codes * np.int64(len(batch)) + words.rows), len(batch)
    )
    starts = np.flatnonzero(run_start_mask(term_codes, group_keys[rows]))
    bounds = np.append(starts, len(term_codes))
    return pa.table(
        {
            "lang": batch["lang"].take(rows[starts]),
            "term": words.vocabulary.cast(pa.string()).take(term_codes[starts]),
            "source": batch["source"].take(rows[starts]),
            "count": np.diff(bounds),
            "documents": np.diff(
                lengths_to_offsets(run_start_mask(term_codes, rows))[bounds]
            ),
        }
    )


def _stripes_to_cells(stripes: pa.RecordBatch) -> pa.Table:
    """Explode stripes into one cell per source. A stripe's first cell carries its full ``documents`` count."""
    parent_indices = stripes["sources"].value_parent_indices().to_numpy()
    return pa.table(
        {
            "lang": stripes["lang"].take(parent_indices),
            "term": stripes["term"].take(parent_indices),
            "source": stripes["sources"].flatten(),
            "count": stripes["counts"].flatten(),
            "documents": stripes["documents"].to_numpy()[parent_indices]
            * run_start_mask(parent_indices),
        }
    )


def _cells_to_stripes(cells: pa.Table) -> pa.RecordBatch:
    keys = _dictionary_encode(cells["lang"]) * len(cells) + _dictionary_encode(
        cells["term"]
    )
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    bounds = np.append(starts, len(order))
    return pa.record_batch(
        {
            "lang": cells["lang"].take(order[starts]).combine_chunks(),
            "term": cells["term"].take(order[starts]).combine_chunks(),
            "documents": np.diff(
                lengths_to_offsets(cells["documents"].to_numpy()[order])[bounds]
            ),
            "sources": pa.ListArray.from_arrays(
                bounds, cells["source"].take(order).combine_chunks()
            ),
            "counts": pa.ListArray.from_arrays(
                bounds, cells["count"].take(order).combine_chunks()
            ),
        }
    )


def _build_partial_stripes(
    spill_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(
        _cells_to_stripes,
        sum_by_key_with_spill(
            map(_count_terms, iter_text_slices(batches)), _CELL_KEYS, spill_bytes
        ),
    )


def _merge_sorted_stripes(
    min_documents: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge stripes that are sorted by key. Only the last key's merged stripe is buffered between batches."""
    pending = []
    is_frequent = pc.field("documents") >= min_documents
    for batch in filter(len, batches):
        merged = _cells_to_stripes(
            sum_by_key(list(map(_stripes_to_cells, [*pending, batch])), _CELL_KEYS)
        )
        is_last = pc.and_(
            *(pc.equal(merged[key], batch[key][-1]) for key in ("lang", "term"))
        )
        pending = [merged.filter(is_last)]
        yield from pa.table(merged.filter(pc.invert(is_last))).filter(
            is_frequent
        ).to_batches()
    for last_stripe in pending:
        yield from pa.table(last_stripe).filter(is_frequent).to_batches()


def build_term_stripes(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, spill_bytes: int = SPILL_BYTES
) -> DataFrame:
    """Build a stripe for each ``term`` that occurs in at least ``min_documents`` rows of a ``lang``.

    ``documents`` is the number of those rows. ``sources`` and ``counts`` are parallel arrays in no fixed order.
    """
    ship_package(docs.sparkSession)
    return (
        docs.select(
            _string_or_empty("lang"),
            _string_or_empty("source"),
            text_or_empty().alias("text"),
        )
        .mapInArrow(partial(_build_partial_stripes, spill_bytes), _STRIPE_SCHEMA)
        .repartition("term", "lang")
        .sortWithinPartitions(F.xxhash64("term", "lang"), "term", "lang")
        .mapInArrow(partial(_merge_sorted_stripes, min_documents), _STRIPE_SCHEMA)
    )


def smoothed_probabilities(
    counts: np.ndarray, totals: np.ndarray, vocab_size: int, smoothing: int = SMOOTHING
) -> np.ndarray:
    """Return ``1 + floor(PROBABILITY_SCALE * (count + smoothing) / (total + smoothing * vocab_size))``.

    Uses long division to avoid integer overflow.
    """
    divisor = np.maximum(totals + smoothing * vocab_size, 1)
    quotient = 0
    remainder = counts + smoothing
    for _ in range(3):
        digits, remainder = np.divmod(1000 * remainder, divisor)
        quotient = 1000 * quotient + digits
    return 1 + quotient


def _compute_shard_divergences(
    shard: pa.Table, smoothing: int, top_terms: int
) -> Iterator[pa.RecordBatch]:
    """Yield each source's partial L1 distances to the other sources and its top terms within one shard.

    In addition to the stripes, a shard has one row with a null term for each source of its language.
    """
    source_stats = shard.filter(shard["term"].is_null())
    stripes = shard.filter(shard["term"].is_valid()).sort_by("term")
    sources, terms, term_sources = (
        c.combine_chunks()
        for c in (source_stats["source"], stripes["term"], stripes["sources"])
    )
    totals = source_stats["total"].to_numpy()
    vocab_size = source_stats["vocabulary"][0].as_py()

    counts = np.zeros((len(sources), len(terms)), np.int64)
    cell_indices = (
        pc.index_in(term_sources.flatten(), sources).to_numpy(),
        term_sources.value_parent_indices().to_numpy(),
    )
    counts[cell_indices] = stripes["counts"].combine_chunks().flatten().to_numpy()
    source_probs = smoothed_probabilities(
        counts, totals[:, None], vocab_size, smoothing
    )
    excess_probs = (
        source_probs
        - smoothed_probabilities(
            counts.sum(axis=0), totals.sum(), vocab_size, smoothing
        )
    ) * (counts > 0)

    for source_idx, source in enumerate(sources):
        other_indices = np.flatnonzero(np.arange(len(sources)) != source_idx)
        distances = np.abs(source_probs - source_probs[source_idx]).sum(axis=1)[
            other_indices
        ]
        overrepresented = np.flatnonzero(excess_probs[source_idx] > 0)
        top_indices = overrepresented[
            np.argsort(-excess_probs[source_idx, overrepresented], kind="stable")[
                :top_terms
            ]
        ]
        yield pa.record_batch(
            {
                "lang": pa.repeat(
                    source_stats["lang"][0], len(other_indices) + len(top_indices)
                ),
                "source": pa.repeat(source, len(other_indices) + len(top_indices)),
                "part": pa.array(
                    ["pair"] * len(other_indices) + ["term"] * len(top_indices),
                    pa.string(),
                ),
                "item": pa.concat_arrays(
                    [sources.take(other_indices), terms.take(top_indices)]
                ),
                "value": np.concatenate(
                    [distances, excess_probs[source_idx, top_indices]]
                ),
            }
        )


def _assign_shards(docs: DataFrame, stripes: DataFrame, shard_cells: int) -> DataFrame:
    """Assign each stripe to one ``shard`` of its language.

    Each source's ``total`` and ``vocabulary`` are replicated to every shard of that language.
    """
    cells = stripes.selectExpr("lang", "posexplode(arrays_zip(sources, counts))")
    source_stats = write_through(
        cells.selectExpr(
            "lang",
            "col.sources AS source",
            "col.counts AS total",
            "int(pos = 0) AS terms",
        )
        .union(
            docs.select(
                _string_or_empty("lang"), _string_or_empty("source"), F.lit(0), F.lit(0)
            )
        )
        .groupBy("lang", "source")
        .agg(F.sum("total").alias("total"), F.sum("terms").alias("terms"))
    )
    num_shards = F.greatest(
        F.ceil(F.sum("terms") * F.count("*") / shard_cells), F.lit(1)
    ).alias("shards")
    lang_stats = write_through(
        source_stats.groupBy("lang").agg(F.sum("terms").alias("vocabulary"), num_shards)
    )
    replicated_stats = lookup_join(source_stats, lang_stats, ["lang"]).selectExpr(
        "lang",
        "source",
        "total",
        "vocabulary",
        "explode(sequence(0, shards - 1)) AS shard",
    )
    sharded_stripes = lookup_join(stripes, lang_stats, ["lang"]).selectExpr(
        "lang", "term", "sources", "counts", "pmod(xxhash64(term), shards) AS shard"
    )
    return sharded_stripes.unionByName(replicated_stats, allowMissingColumns=True)


def compute_source_divergences(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    smoothing: int = SMOOTHING,
    top_terms: int = TOP_TERMS,
    spill_bytes: int = SPILL_BYTES,
    shard_cells: int = SHARD_CELLS,
) -> DataFrame:
    """Return two rankings per ``lang`` and ``source``, as rows of ``part``, ``item``, ``value`` and ``rank``.

    Each source and each language gets a distribution over the language's frequent terms, computed by
    :func:`smoothed_probabilities`. Part ``pair`` lists every other source of the language with the L1
    distance between the two. Part ``term`` lists up to ``top_terms`` terms that occur in the source and are
    more probable there than in the language overall, with the excess probability. Rows are ranked by
    descending value, with ties broken by the item's UTF-8 bytes.

    A null text, language or source is treated as empty, and a duplicate row counts as another document. A
    source without terms is still compared; in a language without frequent terms all distances are 0.
    ``spill_bytes`` and ``shard_cells`` bound task memory and do not affect the result.
    """
    require_positive(
        min_documents=min_documents,
        smoothing=smoothing,
        top_terms=top_terms,
        shard_cells=shard_cells,
    )

    def process_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _compute_shard_divergences(
            pa.Table.from_batches(list(batches)), smoothing, top_terms
        )

    stripes = write_through(build_term_stripes(docs, min_documents, spill_bytes))
    shards = _assign_shards(docs, stripes, shard_cells).repartition(
        get_parallelism(docs.sparkSession), "lang", "shard"
    )
    rank_window = Window.partitionBy("lang", "source", "part").orderBy(
        F.desc("value"), "item"
    )
    return (
        shards.groupBy("lang", "shard")
        .applyInArrow(process_shard, _DIVERGENCE_SCHEMA)
        .groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )
