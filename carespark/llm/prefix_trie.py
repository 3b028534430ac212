"""Build a trie of shared conversation prefixes to measure the savings from prefix caching or tree packing.

The trie is built bottom-up by repeated truncation. At each depth, starting from the deepest, the conversations that
end there are combined with the nodes carried up from the level below. Grouping these by prefix gives that depth's
nodes and their totals. Each node then drops its last turn and is carried up as a child for the next level.

One shuffle per depth would need as many jobs as the longest conversation has turns. Instead, conversations are
encoded as paths of turn hashes, sorted, and split into equal-sized *runs*, and each run is processed at all depths
in one pass. A hot prefix, such as one shared by a third of all conversations, simply spans many runs. Only nodes
on a run's first or last path can have members in other runs. These *open* nodes hold partial totals that are then
summed across runs.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carespark.llm.arrays import lengths_to_offsets
from carespark.operators.joins import lookup_join
from carespark.operators.ordering import with_row_number
from carespark.operators.rowwise import map_sorted_groups
from carespark.session import ship_package, get_parallelism, write_through
from carespark.validation import require_positive

RUN_LENGTH = 1024
_HASH_BYTES = 16
# ``member_bytes`` is the text size of all of a node's members from its turn onwards. ``node_bytes`` is the text
# size of its subtree with each node counted once.
_TOTALS = ("n_convs", "n_children", "n_leaves", "member_bytes", "node_bytes")
_TOTALS_SCHEMA = ", ".join(f"{name} long" for name in _TOTALS)
_NO_ID = np.iinfo(np.int64).max


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return one row per conversation with its concatenated turn hashes (``path``) and text byte lengths (``sizes``)."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.substring(
        F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
        1,
        2 * _HASH_BYTES,
    )
    turn = F.struct(
        "turn",
        role.alias("role"),
        digest.alias("digest"),
        F.octet_length(text).alias("size"),
    )
    hashed_turns = turns.select(F.col("conv_id").cast("long"), turn.alias("turn"))
    if conversations is not None:
        hashed_turns = hashed_turns.unionByName(
            conversations.select(F.col("conv_id").cast("long")),
            allowMissingColumns=True,
        )
    sorted_turns = (
        hashed_turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(F.expr("sort_array(collect_list(turn)) AS turns"))
    )
    return sorted_turns.selectExpr(
        "conv_id", "unhex(array_join(turns.digest, '')) AS path", "turns.size AS sizes"
    )


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    mismatches = np.frombuffer(left, np.uint8, length) != np.frombuffer(
        right, np.uint8, length
    )
    return (int(mismatches.argmax()) if mismatches.any() else length) // _HASH_BYTES


def _node_keys(path: bytes) -> list[bytes]:
    """Return a key for each prefix of ``path``, starting with the empty prefix. Keys are consistent across runs."""
    turn_hashes = (
        path[offset : offset + _HASH_BYTES]
        for offset in range(0, len(path), _HASH_BYTES)
    )
    return list(
        accumulate(
            turn_hashes,
            lambda key, turn_hash: hashlib.sha256(key + turn_hash).digest()[
                :_HASH_BYTES
            ],
            initial=b"",
        )
    )


def _build_unary_chains(
    nodes: dict[str, np.ndarray], depths: np.ndarray, added_bytes: np.ndarray
) -> dict[str, np.ndarray]:
    """Build the ancestors of ``nodes`` at the given ascending ``depths``, where no conversation ends or branches.

    Each ancestor has the same members as its only child. ``added_bytes``, indexed by depth and node, is the text
    size between the ancestor and the node.
    """
    return {name: np.tile(values, len(depths)) for name, values in nodes.items()} | {
        "member_bytes": (
            nodes["member_bytes"] + nodes["n_convs"] * added_bytes
        ).ravel(),
        "node_bytes": (nodes["node_bytes"] + nodes["n_children"] * added_bytes).ravel(),
        "depth": np.repeat(depths, len(nodes["row"])),
        "n_ends": np.zeros(added_bytes.size, np.int64),
    }


def _iter_nodes_bottom_up(
    conv_ids: np.ndarray, sizes: pa.ListArray, lcp: np.ndarray
) -> Iterator[dict[str, np.ndarray]]:
    """Yield the trie nodes of sorted conversations by level, deepest first. A node's ``row`` indexes its first member.

    ``lcp`` is the longest common prefix array: conversation ``i`` shares ``lcp[i]`` turns with its predecessor and
    ``lcp[i + 1]`` with its successor, either of which may be in another run. Values counted once per node are
    attributed to the run containing the node's first member overall. Grouping is a no-op at depths where no
    conversation ends or branches, so consecutive depths of that kind are processed in one step.
    """
    depths = sizes.value_lengths().to_numpy()
    turn_bytes = sizes.flatten().to_numpy().astype(np.int64)
    turn_offsets = lengths_to_offsets(depths)
    byte_offsets = lengths_to_offsets(turn_bytes)
    grouping_depths = np.unique(np.concatenate([depths, lcp, [-1, 0]]))[::-1]
    frontier = dict.fromkeys(("row", "conv_id", *_TOTALS), np.zeros(0, np.int64))
    for depth, next_depth in pairwise(grouping_depths):
        terminal_rows = np.flatnonzero(depths == depth)
        terminals = dict.fromkeys(_TOTALS, np.zeros_like(terminal_rows))
        terminals |= {
            "row": terminal_rows,
            "conv_id": conv_ids[terminal_rows],
            "n_convs": np.ones_like(terminal_rows),
        }
        order = np.argsort(np.concatenate([frontier["row"], terminal_rows]))
        merged = {
            name: np.concatenate([values, terminals[name]])[order]
            for name, values in frontier.items()
        }

        starts = np.flatnonzero((lcp[merged["row"]] < depth) | (merged["row"] == 0))
        rows = merged["row"][starts]
        nodes = {name: np.add.reduceat(merged[name], starts) for name in _TOTALS}
        nodes |= {
            "row": rows,
            "conv_id": np.minimum.reduceat(merged["conv_id"], starts),
        }
        stops = rows + nodes["n_convs"]
        starts_in_run = lcp[rows] < depth
        ends_in_run = lcp[stops] < depth
        last_turn_bytes = turn_bytes[turn_offsets[rows] + depth - 1] if depth else 0
        # Longer conversations sort last, so a node is a leaf if its last member across all runs ends at this depth.
        nodes["n_leaves"] += ends_in_run & (depths[stops - 1] == depth)
        nodes["member_bytes"] += nodes["n_convs"] * last_turn_bytes
        nodes["node_bytes"] += starts_in_run * last_turn_bytes
        is_open = ~(starts_in_run & ends_in_run)
        yield nodes | {
            "depth": np.full(len(rows), depth),
            "n_ends": np.searchsorted(terminal_rows, stops)
            - np.searchsorted(terminal_rows, rows),
            "is_open": is_open,
        }
        frontier = nodes | {"n_children": starts_in_run.astype(np.int64)}
        if len(chain_depths := np.arange(next_depth + 1, depth)):
            base_offsets = turn_offsets[rows] - 1
            chains = _build_unary_chains(
                frontier,
                chain_depths,
                byte_offsets[base_offsets + depth]
                - byte_offsets[base_offsets + chain_depths[:, None]],
            )
            yield chains | {"is_open": np.tile(is_open, len(chain_depths))}
            frontier = {name: chains[name][: len(rows)] for name in frontier}


def _build_run_nodes(run: pa.Table) -> pa.Table:
    """Build one run's trie nodes. ``run`` also holds the preceding (``side`` -1) and following (1) conversations."""
    run = run.sort_by("position")
    sides = run["side"].to_numpy()
    members = run.filter(pc.equal(run["side"], 0))
    adjacent_lcp = [
        _common_prefix_length(*pair) for pair in pairwise(run["path"].to_pylist())
    ]
    lcp = np.array(
        [-1] * int(sides[0] == 0) + adjacent_lcp + [-1] * int(sides[-1] == 0)
    )
    conv_ids = members["conv_id"].to_numpy()
    levels = list(
        _iter_nodes_bottom_up(conv_ids, members["sizes"].combine_chunks(), lcp)
    )[::-1]
    nodes = {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }

    sort_keys = nodes["depth"] * len(conv_ids) + nodes["row"]
    parent_indices = pa.array(
        np.searchsorted(sort_keys, sort_keys - len(conv_ids), "right") - 1,
        mask=nodes["depth"] == 0,
    )
    first_path_keys, last_path_keys = (
        _node_keys(members["path"][index].as_py()) for index in (0, -1)
    )
    node_attrs = zip(nodes["row"], nodes["depth"], nodes["is_open"])
    keys = pa.array(
        [
            (last_path_keys if row else first_path_keys)[depth] if is_open else None
            for row, depth, is_open in node_attrs
        ],
        "binary",
    )
    id_strings = list(map(str, conv_ids.tolist()))
    return pa.table(
        {
            "key": keys,
            "parent_key": keys.take(parent_indices),
            "conv_id": nodes["conv_id"],
            "parent_conv_id": pa.array(nodes["conv_id"]).take(parent_indices),
            "depth": nodes["depth"],
            "run": pa.repeat(run["run"][0], len(keys)),
            "ends": [
                ",".join(id_strings[row : row + count])
                for row, count in zip(nodes["row"], nodes["n_ends"])
            ],
            **{name: nodes[name] for name in _TOTALS},
        }
    )


def _finalize_node(key: bytes, parts: Iterator[dict]) -> tuple:
    """Merge an open node's partial aggregates, hashing the ids of conversations that end at it one run at a time."""
    min_conv_id = _NO_ID
    totals = Counter()
    ends_hash = hashlib.sha256()
    separator = ""
    for part in parts:
        min_conv_id = min(min_conv_id, part["conv_id"])
        totals.update({name: part[name] for name in _TOTALS})
        if part["ends"]:
            ends_hash.update((separator + part["ends"]).encode())
            separator = ","
    return (
        part["parent_key"],
        min_conv_id,
        part["depth"],
        ends_hash.hexdigest(),
        *(totals[name] for name in _TOTALS),
    )


def build_trie_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    run_length: int = RUN_LENGTH,
) -> DataFrame:
    """Return one row per distinct conversation prefix in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    A node is identified by its ``depth`` and the smallest ``conv_id`` among its ``n_convs`` members, the
    conversations that share its prefix. ``parent_conv_id`` identifies its parent and is null for the root, at
    depth 0. ``n_children`` counts its children and ``n_leaves`` the leaves in its subtree, including the node
    itself. ``saved_tokens`` is the UTF-8 bytes of text saved in its subtree by storing each shared turn once.
    ``ends_sha256`` is the hash of the sorted, comma-separated ids of the members that end at the node. An id that
    appears only in ``conversations`` ends at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then by text hash. A duplicate row
    counts as an additional turn. A null role or text is treated as empty, and rows with a null ``conv_id`` are
    ignored. Empty input produces no nodes. Texts are hashed in full and never shuffled. Each task holds 20 bytes
    per turn for ``run_length`` conversations; ``run_length`` does not affect the result.
    """
    require_positive(run_length=run_length)
    spark = turns.sparkSession
    ship_package(spark)
    run_id_expr = f"(position - 1 - side + {run_length}) div {run_length}"
    runs = (
        with_row_number(_build_paths(turns, conversations), ["path", "conv_id"])
        .selectExpr("*", "explode(array(-1, 0, 1)) AS side")
        .withColumn("run", F.expr(run_id_expr))
        .filter(f"side = 0 OR run != (position - 1 + {run_length}) div {run_length}")
    )
    run_node_schema = (
        "key binary, parent_key binary, conv_id long, parent_conv_id long, depth long, run long, ends string, "
        + _TOTALS_SCHEMA
    )

    def process_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run = pa.Table.from_batches(list(batches))
        # Skip runs with no members: the first and last conversations are also replicated to out-of-range runs.
        if 0 in run["side"].to_numpy():
            yield from _build_run_nodes(run).to_batches()

    run_nodes = write_through(
        runs.repartition(get_parallelism(spark), "run")
        .groupBy("run")
        .applyInArrow(process_run, run_node_schema)
    )
    merged_schema = f"parent_key binary, conv_id long, depth long, ends_sha256 string, {_TOTALS_SCHEMA}"
    merged_nodes = write_through(
        map_sorted_groups(
            run_nodes.filter("key IS NOT NULL"),
            "key",
            ["run"],
            _finalize_node,
            merged_schema,
        )
    )
    single_run_nodes = (
        run_nodes.filter("key IS NULL")
        .withColumn("ends_sha256", F.sha2("ends", 256))
        .drop("run", "ends")
    )
    parent_lookup = merged_nodes.selectExpr(
        "key AS parent_key", "conv_id AS open_parent_id"
    )
    nodes = lookup_join(
        single_run_nodes.unionByName(merged_nodes, allowMissingColumns=True),
        parent_lookup,
        ["parent_key"],
        "left",
    )
    return nodes.selectExpr(
        "conv_id",
        "depth",
        "coalesce(open_parent_id, parent_conv_id) AS parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "member_bytes - node_bytes AS saved_tokens",
        "ends_sha256",
    )
