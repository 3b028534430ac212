"""Near-duplicate detection: a self-join on the Jaccard similarity of word shingles, with Bayesian candidate pruning.

1. Texts with identical shingle sets are deduplicated into one *node*, regardless of the number of copies.
2. Nodes that share a MinHash band are candidate pairs. These are pruned using signatures alone, and the
   remaining pairs are grouped into connected components (*candidate components*).
3. Only the texts in candidate components are shuffled. Their pairs are pruned, and the rest are verified exactly.

Large buckets and candidate components are split into tiles of bounded size. Pairs are never shuffled: each task
returns only link counts and a spanning forest.

A large group mostly consists of near duplicates of one text, which need no pairwise comparison. Each member is
therefore first compared only with the group's centre. Members close to it form the *core*: in a bucket they are
connected through the centre, and in a candidate component the triangle inequality guarantees that they are all
linked. Only non-core members are tiled, against each other and the core, and these tiles hold shingle sets
delta-encoded against the centre instead of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carespark.llm import minhash
from carespark.llm.arrays import (
    concat_ranges,
    release_memory,
    run_start_mask,
    slice_by_weight,
)
from carespark.llm.corpus import (
    SLICE_BYTES,
    select_id_and_text,
    select_keyed_texts,
    map_texts,
    unique_column_name,
    join_decisions,
)
from carespark.operators.components import connected_components
from carespark.operators.joins import lookup_join
from carespark.session import write_through
from carespark.validation import require_positive

SIMILARITY_THRESHOLD = 0.8
SHINGLE_WORDS = 5
TOLERANCE = 1e-4
BLOCK_ROWS = 1024
EDGES_PER_TASK = 1_000_000
_BLOCK_SHINGLES = 1 << 20
_PAIR_BATCH_SIZE = 1 << 18


def _compute_sketches(
    docs: DataFrame, shingle_words: int, band_width: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> list:
        shingle_sets = minhash.build_shingle_sets(texts, shingle_words)
        signatures = minhash.compute_signatures(shingle_sets)
        return [
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [len(shingles) for shingles in shingle_sets],
            [row.tobytes() for row in signatures.astype(np.uint8)],
            list(minhash.compute_band_keys(signatures, band_width)),
        ]

    schema = "node binary, shingles long, signature binary, bands array<long>"
    return map_texts(select_keyed_texts(docs), sketch_batch, schema, keep_text=False)


def _assign_single_block(members: DataFrame) -> DataFrame:
    return members.drop("blocks").withColumns({"block": F.lit(0), "other": F.lit(0)})


def _replicate_across_blocks(members: DataFrame, num_blocks: Column) -> DataFrame:
    """Hash each group's core and non-core rows into separate blocks, and replicate rows for pairwise comparison.

    A row is emitted once for each ``other`` block it must be compared with. Core blocks are numbered last and
    are not compared with each other.
    """
    subgroup_counts = members.groupBy("group", "is_core").agg(
        F.ceil(num_blocks).alias("blocks")
    )
    block_counts = subgroup_counts.groupBy("group").agg(
        F.expr("sum(if(is_core, 0, blocks)) AS rest"), F.sum("blocks").alias("blocks")
    )
    return lookup_join(
        members, write_through(block_counts.filter("rest > 0")), ["group"]
    ).selectExpr(
        *members.drop("is_core").columns,
        "if(is_core, rest + pmod(xxhash64(node), blocks - rest), pmod(xxhash64(node), rest)) AS block",
        "explode(sequence(0, if(is_core, rest, blocks) - 1)) AS other",
    )


def _tiled(dealt: DataFrame) -> DataFrame:
    """Repartition and sort rows into contiguous tiles, one per ``group`` and unordered (``block``, ``other``) pair."""
    return (
        dealt.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high", "block", "node")
    )


def _tile_offsets(rows: pa.Table) -> np.ndarray:
    is_tile_start = run_start_mask(
        *(rows[key].to_numpy() for key in ("group", "low", "high"))
    )
    return np.append(np.flatnonzero(is_tile_start), len(rows))


def _iter_complete_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rechunk sorted batches so that no tile is split across tables."""
    buffered = []
    for batch in filter(len, batches):
        rows = pa.Table.from_batches([*buffered, batch])
        last_tile_start = _tile_offsets(rows)[-2]
        if last_tile_start:
            yield rows[:last_tile_start]
        buffered = rows[last_tile_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
        release_memory()


class _TileBatch:
    """A batch of complete tiles.

    In a single-block tile, each row is paired with all later rows. In a two-block tile, each row of the first
    block is paired with every row of the second.
    """

    def __init__(self, rows: pa.Table):
        self.nodes = rows["node"].combine_chunks()
        self.signatures = np.frombuffer(
            b"".join(rows["signature"].to_numpy()), np.uint8
        ).reshape(len(rows), -1)
        self.offsets = _tile_offsets(rows)
        self.numbers = np.arange(len(rows))
        starts = self.offsets[:-1]
        sizes = np.diff(self.offsets)
        self.head, stop = np.repeat(starts, sizes), np.repeat(self.offsets[1:], sizes)
        low, high, block = (rows[key].to_numpy() for key in ("low", "high", "block"))
        second_block_start = self.head + np.repeat(
            np.add.reduceat((block == low).astype(np.int64), starts), sizes
        )
        self._first_partner = np.where(
            low == high,
            self.numbers + 1,
            np.where(block == low, second_block_start, stop),
        )
        self._partners = stop - self._first_partner

    def pairs(self, start: int, stop: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the index pairs to compare for rows ``start:stop``, in chunks of bounded size."""
        for chunk in slice_by_weight(self._partners[start:stop], _PAIR_BATCH_SIZE):
            indices = self.numbers[start:stop][chunk]
            yield np.repeat(indices, self._partners[indices]), concat_ranges(
                self._first_partner[indices], self._partners[indices]
            )


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (``left``, ``right``) pair in the union-find array ``roots``, in place."""
    while (disconnected := roots[left] != roots[right]).any():
        left = left[disconnected]
        right = right[disconnected]
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]


def _build_candidate_forest(
    batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float
):
    for rows in _iter_complete_tiles(batches):
        tiles = _TileBatch(rows)
        roots = tiles.numbers.copy()
        # Start with each tile's first row: this connects most near duplicates, so their other pairs can be skipped.
        _union_roots(
            roots,
            *minhash.prune_candidate_pairs(
                tiles.signatures, tiles.head, tiles.numbers, threshold, tolerance
            ),
        )
        for left, right in tiles.pairs(0, len(rows)):
            disconnected = roots[left] != roots[right]
            _union_roots(
                roots,
                *minhash.prune_candidate_pairs(
                    tiles.signatures,
                    left[disconnected],
                    right[disconnected],
                    threshold,
                    tolerance,
                ),
            )
        yield pa.record_batch(
            {"node": tiles.nodes, "root": tiles.nodes.take(roots)}
        ).filter(roots != tiles.numbers)


def _mark_core_candidates(
    batches: Iterator[pa.RecordBatch], threshold: float, tolerance: float
):
    """Add ``is_core``, true where a row's ``signature`` suggests it may meet the threshold against its ``centre``."""
    for batch in filter(len, batches):
        signature_bytes = b"".join(
            batch["signature"].to_pylist()
            + batch["centre"].field("signature").to_pylist()
        )
        signatures = np.frombuffer(signature_bytes, np.uint8).reshape(
            2 * len(batch), -1
        )
        indices = np.arange(len(batch))
        core_indices, _ = minhash.prune_candidate_pairs(
            signatures, indices, indices + len(batch), threshold, tolerance
        )
        yield batch.append_column("is_core", pa.array(np.isin(indices, core_indices)))


def _find_candidate_edges(
    nodes: DataFrame, num_blocks: Column, similarity_params: dict
) -> DataFrame:
    """Return a materialized forest that connects all candidate pairs that remain after pruning."""
    buckets = write_through(
        _with_block_counts(
            nodes.select("node", F.explode("bands").alias("group")), num_blocks
        )
    )
    signatures = nodes.select("node", "signature")
    block_assignments = _assign_single_block(
        buckets.filter("blocks = 1").join(signatures, "node")
    )
    core_edges = []
    if not buckets.filter("blocks > 1").isEmpty():
        large_buckets = write_through(
            buckets.filter("blocks > 1").drop("blocks").join(signatures, "node")
        )
        centres = write_through(
            large_buckets.groupBy("group").agg(
                F.min(F.struct("node", "signature")).alias("centre")
            )
        )
        with_centres = lookup_join(large_buckets, centres, ["group"])
        schema = f"{with_centres.schema.toDDL()}, is_core boolean"
        flagged = write_through(
            with_centres.mapInArrow(
                partial(_mark_core_candidates, **similarity_params), schema
            )
        )
        block_assignments = block_assignments.unionByName(
            _replicate_across_blocks(flagged.drop("centre"), num_blocks)
        )
        core_edges = [flagged.filter("is_core").select("node", "centre.node")]
    forest = _tiled(block_assignments).mapInArrow(
        partial(_build_candidate_forest, **similarity_params),
        "node binary, root binary",
    )
    return write_through(reduce(DataFrame.union, core_edges, forest))


def _delta_encode_shingles(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Replace each ``text`` of a large candidate component with its symmetric ``difference`` from the centre.

    The centre is the set of shingles found in a majority of the texts in the group's first block. Two texts with
    ``a`` and ``b`` shingles are linked if they differ in at most ``(a + b) * (1 - threshold) / (1 + threshold)``
    shingles. A text is flagged ``is_core`` if its difference is smaller than its own share of that bound.
    """

    def compute_centre(block: pa.Table) -> pa.Table:
        shingle_sets = minhash.build_shingle_sets(
            block["text"].combine_chunks(), shingle_words
        )
        shingles, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_counts=True
        )
        centre_bytes = shingles[2 * doc_freqs > len(shingle_sets)].tobytes()
        return block.select(["group", "blocks"])[:1].append_column(
            "centre", pa.array([centre_bytes], pa.binary())
        )

    def encode_block(block: pa.Table, centres: pa.Table) -> pa.Table:
        centre_shingles = np.frombuffer(
            b"".join(centres["centre"].to_pylist()), np.uint64
        )
        shingle_sets = minhash.build_shingle_sets(
            block["text"].combine_chunks(), shingle_words
        )
        differences = [
            np.setxor1d(shingles, centre_shingles, assume_unique=True).tobytes()
            for shingles in shingle_sets
        ]
        return block.select(passthrough_schema.names).append_column(
            "difference", pa.array(differences, pa.binary())
        )

    passthrough_schema = texts.drop("text", "blocks").schema.toNullable()
    texts = write_through(
        texts.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
    )
    centres = (
        texts.filter("block = 0")
        .groupBy("group")
        .applyInArrow(compute_centre, "group long, blocks long, centre binary")
    )
    replicated_centres = write_through(centres).selectExpr(
        "group", "centre", "explode(sequence(0, blocks - 1)) AS block"
    )
    cogrouped = texts.groupBy("group", "block").cogroup(
        replicated_centres.groupBy("group", "block")
    )
    is_core = (
        F.length("difference") / 8 * (1 + threshold)
        < F.col("shingles") * (1 - threshold) - 1e-6
    )
    encoded = cogrouped.applyInArrow(
        encode_block, f"{passthrough_schema.toDDL()}, difference binary"
    )
    return write_through(encoded.withColumn("is_core", is_core))


def _count_core_links(members: DataFrame) -> DataFrame:
    """Return each core member with the core's smallest node as ``root`` and its count of ``links`` within the core."""
    core_members = members.filter("is_core").select("group", "node", "copies")
    totals = write_through(
        core_members.groupBy("group").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
    )
    return lookup_join(core_members, totals, ["group"]).selectExpr(
        "node", "root", "rows - copies AS links"
    )


def _verify_pairs(
    rows: pa.Table, threshold: float, tolerance: float, shingle_words: int
) -> pa.RecordBatch:
    tiles = _TileBatch(rows)
    copies = rows["copies"].to_numpy()
    sizes = rows["shingles"].to_numpy()
    if "text" in rows.column_names:
        shingle_sets = minhash.build_shingle_sets(
            rows["text"].combine_chunks(), shingle_words
        )
    else:
        shingle_sets = [
            np.frombuffer(difference, np.uint64)
            for difference in rows["difference"].to_pylist()
        ]
    roots = tiles.numbers - tiles.head
    links = np.zeros(len(rows), np.int64)
    for start, stop in zip(tiles.offsets, tiles.offsets[1:]):
        candidates = [
            minhash.prune_candidate_pairs(
                tiles.signatures, *pairs, threshold, tolerance
            )
            for pairs in tiles.pairs(start, stop)
        ]
        left, right = map(np.concatenate, zip(*candidates))
        if len(left):
            is_similar = (
                minhash.jaccard(
                    shingle_sets[start:stop],
                    sizes[start:stop],
                    left - start,
                    right - start,
                )
                >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(links, left, copies[right])
            np.add.at(links, right, copies[left])
            _union_roots(roots[start:stop], left - start, right - start)
    columns = {
        "node": tiles.nodes,
        "root": tiles.nodes.take(roots + tiles.head),
        "links": links,
    }
    return pa.record_batch(columns).filter(links > 0)


def _build_verified_forest(
    batches: Iterator[pa.RecordBatch],
    threshold: float,
    tolerance: float,
    shingle_words: int,
):
    for rows in _iter_complete_tiles(batches):
        offsets = _tile_offsets(rows)
        payload = rows["text" if "text" in rows.column_names else "difference"]
        tile_bytes = np.add.reduceat(
            pc.binary_length(payload).to_numpy().astype(np.int64), offsets[:-1]
        )
        for chunk in slice_by_weight(tile_bytes, SLICE_BYTES):
            yield _verify_pairs(
                rows[offsets[chunk.start] : offsets[chunk.stop]],
                threshold,
                tolerance,
                shingle_words,
            )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to a single edge from each node to its root."""
    if buffered := list(filter(len, batches)):
        edges = pa.Table.from_batches(buffered)
        endpoints = pa.concat_arrays(
            edges["node"].chunks + edges["root"].chunks
        ).dictionary_encode()
        roots = np.arange(len(endpoints.dictionary))
        _union_roots(roots, *np.split(endpoints.indices.to_numpy(), 2))
        yield pa.record_batch(
            {
                "node": endpoints.dictionary,
                "component": endpoints.dictionary.take(roots),
            }
        )


def _connected_components(forest: DataFrame) -> DataFrame:
    """Label each ``node`` of a materialized forest with its ``component``.

    Each task contracts about ``EDGES_PER_TASK`` edges locally. If there are multiple tasks, their results are
    then merged by iterative distributed contraction.
    """
    num_tasks = forest.count() // EDGES_PER_TASK + 1
    components = (
        forest.select("node", "root")
        .repartition(num_tasks)
        .mapInArrow(_contract_edges, "node binary, component binary")
    )
    if num_tasks > 1:
        merged = connected_components(
            components.selectExpr("hex(node) AS src", "hex(component) AS dst")
        )
        components = merged.selectExpr(
            "unhex(node) AS node", "unhex(component) AS component"
        )
    return write_through(components)


def _with_block_counts(members: DataFrame, num_blocks: Column) -> DataFrame:
    """Drop singleton groups and add each remaining group's block count as ``blocks``."""
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("members"), F.ceil(num_blocks).alias("blocks")
    )
    return members.join(group_sizes.filter("members > 1").drop("members"), "group")


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    tolerance: float,
    block_rows: int,
) -> DataFrame:
    """Return each row's keys, its ``n_links``, and the smallest keys in its cluster as ``first``."""
    require_positive(
        threshold=threshold,
        shingle_words=shingle_words,
        tolerance=tolerance,
        block_rows=block_rows,
    )
    similarity_params = {"threshold": threshold, "tolerance": tolerance}
    sketches = write_through(
        _compute_sketches(
            docs, shingle_words, minhash.choose_band_width(**similarity_params)
        )
    )
    nodes = write_through(
        sketches.groupBy("node").agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(doc_id IS NULL AS unnamed, doc_id, text_key)) AS first"),
            *[F.first(name).alias(name) for name in ("shingles", "signature", "bands")],
        )
    )

    blocks_by_rows = F.count("*") / block_rows
    members = nodes.join(
        _connected_components(
            _find_candidate_edges(nodes, blocks_by_rows, similarity_params)
        ),
        "node",
    ).selectExpr(
        "first.doc_id",
        "first.text_key",
        "node",
        "copies",
        "shingles",
        "signature",
        "xxhash64(component) AS group",
    )

    def estimate_block_count(shingle_count: Column) -> Column:
        return F.greatest(
            blocks_by_rows,
            F.least(F.sum(shingle_count) / _BLOCK_SHINGLES, F.count("*")),
        )

    def join_texts(selected_members: DataFrame) -> DataFrame:
        return (
            join_decisions(select_id_and_text(docs), selected_members, "member")
            .select("member.*", "text")
            .dropDuplicates(["node"])
        )

    def verify_tiles(dealt: DataFrame) -> DataFrame:
        build_forest = partial(
            _build_verified_forest, **similarity_params, shingle_words=shingle_words
        )
        return _tiled(dealt).mapInArrow(
            build_forest, "node binary, root binary, links long"
        )

    members = write_through(
        _with_block_counts(members, estimate_block_count(F.col("shingles")))
    )
    verified = verify_tiles(
        _assign_single_block(join_texts(members.filter("blocks = 1")))
    )
    if not members.filter("blocks > 1").isEmpty():
        large_groups = _delta_encode_shingles(
            join_texts(members.filter("blocks > 1")), threshold, shingle_words
        )
        block_assignments = _replicate_across_blocks(
            large_groups, estimate_block_count(F.length("difference") / 8)
        )
        verified = verified.union(verify_tiles(block_assignments)).union(
            _count_core_links(large_groups)
        )
    verified = write_through(verified)

    link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = write_through(
        nodes.join(
            link_counts.join(_connected_components(verified), "node"), "node", "left"
        ).selectExpr(
            "node",
            "first",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(links, 0) AS n_links",
        )
    )
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    clustered_nodes = labelled.drop("first").join(representatives, "component")
    return sketches.join(clustered_nodes, "node").select(
        "doc_id", "text_key", "n_links", "first"
    )


def find_duplicate_clusters(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tolerance: float = TOLERANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, its ``n_links`` to other rows, and the smallest id in its cluster as ``class_id``.

    Every link is verified exactly. Banding and each of the four pruning steps miss a pair exactly at the
    threshold with a probability of about ``tolerance``, and more similar pairs far less often. Repeated rows are
    treated like any other duplicates, and all texts without words, including nulls, are duplicates of each other.
    ``class_id`` is null only if every id in the cluster is null.
    """
    clusters = _cluster_documents(docs, threshold, shingle_words, tolerance, block_rows)
    return clusters.selectExpr("doc_id", "first.doc_id AS class_id", "n_links")


def keep_one_per_class(
    docs: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Deduplicate ``docs`` to exactly one row per cluster, the one with the smallest id. Columns are unchanged."""
    clusters = _cluster_documents(docs, threshold, shingle_words, TOLERANCE, BLOCK_ROWS)
    representatives = clusters.filter(
        "doc_id <=> first.doc_id AND text_key = first.text_key"
    )
    key_counts = write_through(representatives.groupBy("doc_id", "text_key").count())
    temp_col = unique_column_name(docs, "kept")
    unique_docs = join_decisions(
        docs, key_counts.filter("count = 1").drop("count"), temp_col
    )
    deduplicated_docs = join_decisions(
        docs, key_counts.filter("count > 1").drop("count"), temp_col
    ).dropDuplicates([temp_col])
    return unique_docs.union(deduplicated_docs).drop(temp_col)
