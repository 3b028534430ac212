"""Check trie nodes against a brute-force enumeration of all prefixes. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from carespark.llm.prefix_trie import build_trie_nodes
from tests.support import NO_BROADCAST_SETTINGS, assert_rows, settings


def make_turns_df(spark, rows):
    conflicting_columns = [
        f"'x' AS {name}" for name in ("path", "depth", "key", "position", "turns")
    ]
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).selectExpr("*", *conflicting_columns)


def reference_trie(conversations: dict):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        node: sum(1 for other in ids_by_prefix if other and other[:-1] == node)
        for node in ids_by_prefix
    }
    for node, ids in ids_by_prefix.items():
        subtree = [other for other in ids_by_prefix if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(n) for n in ids if len(conversations[n]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            child_counts[node],
            sum(child_counts[other] == 0 for other in subtree),
            sum(
                (len(ids_by_prefix[other]) - 1) * len(other[-1][1].encode())
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


@pytest.mark.parametrize("run_length", [1, 7, 1024])
def test_nodes_are_independent_of_run_length(spark, run_length):
    rng = random.Random(run_length)
    messages = [("user", "hi"), ("bot", "hi"), ("user", "né \N{GRINNING FACE}")]
    conversations = {
        n: rng.choices(messages, k=rng.randrange(6))
        for n in rng.sample(range(-50, 500), 90)
    }
    conversations |= {n: [messages[0], messages[1]] for n in range(990, 1040)}
    conversations |= {2000: messages * 20, 2001: messages * 19 + messages[::-1]}
    rows = [
        (n, 10 * i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    ids_df = spark.createDataFrame([(n,) for n in conversations], "conv_id long")
    with settings(spark, NO_BROADCAST_SETTINGS if run_length == 7 else {}):
        nodes_df = build_trie_nodes(
            make_turns_df(spark, rng.sample(rows, len(rows))), ids_df, run_length
        )
        assert_rows(nodes_df, list(reference_trie(conversations)))


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "é" * 3_000_000
    rows = [
        (1, 0, "a", long_text),
        (1, None, None, None),
        (2, 5, "", ""),
        (2, 6, "a", long_text),
        (None, 0, "a", "lost"),
    ]
    rows += [(3, 0, "b", "x"), (3, 0, "a", "y"), (3, 0, "a", "y"), (4, 0, "ay", "")]
    rows += [(5, 0, "", ""), (5, 1, "a", long_text[1:])]
    conversations = {
        1: [("", ""), ("a", long_text)],
        2: [("", ""), ("a", long_text)],
        3: [("a", "y"), ("a", "y"), ("b", "x")],
        4: [("ay", "")],
        5: [("", ""), ("a", long_text[1:])],
    }
    assert_rows(
        build_trie_nodes(make_turns_df(spark, rows)),
        list(reference_trie(conversations)),
    )


def test_handles_empty_input_and_conversations_without_turns(spark):
    assert build_trie_nodes(make_turns_df(spark, [])).collect() == []
    nodes_df = build_trie_nodes(
        make_turns_df(spark, []), spark.range(3).toDF("conv_id"), run_length=2
    )
    assert_rows(nodes_df, list(reference_trie({0: [], 1: [], 2: []})))


@pytest.mark.parametrize("run_length", [2, 1024])
def test_handles_long_non_branching_paths(spark, run_length):
    rng = random.Random(run_length)
    conversations = {0: []}
    for n in range(1, 16):
        base_turns = conversations[rng.randrange(n)]
        new_turns = [
            ("user", "x" * rng.randrange(40)) for _ in range(rng.choice([0, 1, 25]))
        ]
        conversations[n] = base_turns[: rng.choice([7, 20, 100])] + new_turns
    rows = [
        (n, i, *turn)
        for n, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    nodes_df = build_trie_nodes(
        make_turns_df(spark, rows), spark.range(16).toDF("conv_id"), run_length
    )
    assert_rows(nodes_df, list(reference_trie(conversations)))


def test_handles_very_long_conversations(spark):
    turns_df = spark.range(90_000).selectExpr(
        "id div 60000 AS conv_id", "id AS turn", "'user' AS role", "'abc' AS text"
    )
    nodes = build_trie_nodes(turns_df).toArrow().sort_by("depth")
    assert nodes["n_convs"].to_pylist() == [2] * 30_001 + [1] * 30_000
    assert (
        nodes["saved_tokens"].to_pylist()
        == [90_000, *range(90_000, 0, -3)] + [0] * 30_000
    )
    assert nodes["n_children"].to_pylist() == [1] * 60_000 + [0]
