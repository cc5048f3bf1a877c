"""All chat turns in this file are synthetic test data."""

import hashlib
import random
from collections import defaultdict

import pytest

from matchframe.llm import prefix_trie
from matchframe.llm.prefix_trie import build_trie, describe_nodes
from matchframe.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, sort_rows, prose
from tests.llm.test_periodic_runs import split_words

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """Group conversations by every prefix and compute each node metric from its definition."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, ids_by_prefix):
        children[node[:-1]].append(node)
    for node, ids in ids_by_prefix.items():
        subtree = [node]
        for descendant in subtree:
            subtree += children[descendant]
        terminal_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        yield (
            ids[0],
            len(node),
            ids_by_prefix[node[:-1]][0] if node else None,
            len(ids),
            len(children[node]),
            sum(not children[prefix] for prefix in subtree),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(split_words(prefix[-1][1]))
                for prefix in subtree
                if prefix
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_turns_df(spark, conversations):
    rows = [
        (conv_id, 3 * position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return make_documents_df(spark, rows, TURNS_SCHEMA)


@pytest.mark.parametrize(
    ("block_paths", "segment_turns"), [(7, 1_000), (2_000, 128), (25, 3), (100, 1)]
)
def test_trie_matches_brute_force_across_block_and_segment_sizes(
    spark, block_paths, segment_turns
):
    rng = random.Random(block_paths)
    messages = [(role, text) for role in ("user", "bot") for text in ("", "two words")]
    conversations = {
        i - 50: rng.choices(messages, k=rng.randint(0, 6)) for i in range(200)
    }
    # A third of the conversations are identical, and three long ones diverge only at the end.
    conversations |= {1_000 - i: messages[1:] for i in range(100)}
    prefix = rng.choices(messages, k=150)
    conversations |= {
        2**62: prefix,
        2**62 + 1: prefix + messages,
        2**62 + 2: prefix + messages[::-1],
    }
    ids_df = create_local_dataframe(
        spark, [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = build_trie(
        make_turns_df(spark, conversations), ids_df, block_paths, segment_turns
    )
    assert sort_rows(describe_nodes(trie)) == sort_rows(brute_force(conversations))
    assert max(len(row.conv_ids) for row in trie.endings.collect()) <= block_paths


def test_long_conversations_are_split_into_segments(spark, configure, monkeypatch):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(3)
    messages = [("user", "go on"), ("bot", "one two three"), ("bot", "")]
    base_turns = rng.choices(messages, k=400)
    # Conversations end, or diverge from base_turns, at or next to a segment boundary.
    conversations = {
        900 - depth: base_turns[:depth] for depth in (15, 16, 17, 32, 319, 320, 400)
    }
    conversations |= {
        depth: base_turns[:depth] + messages[:1] * 40 for depth in (16, 47, 48, 49, 384)
    }
    # Swapping two segments must lead to a different node.
    conversations[1_000] = base_turns[16:32] + base_turns[:16] + base_turns[32:50]
    duplicates_df = make_documents_df(
        spark, [(2_000, None, *messages[0])] * 300, TURNS_SCHEMA
    )
    turns_df = make_turns_df(spark, conversations).union(duplicates_df)
    max_path_lengths = []
    conversations[2_000] = messages[:1] * 300

    def record_max_path_length(paths, size, original_fn=prefix_trie._peel_all):
        max_path_lengths.append(paths.selectExpr("max(size(words))").first()[0])
        return original_fn(paths, size)

    monkeypatch.setattr(prefix_trie, "_peel_all", record_max_path_length)
    trie = build_trie(turns_df, block_paths=20, segment_turns=16)
    assert sort_rows(describe_nodes(trie)) == sort_rows(brute_force(conversations))
    assert set(max_path_lengths) == {16}
    depths = dict(trie.nodes.selectExpr("hex(node_id)", "depth").collect())
    edges = (
        trie.nodes.where("depth > 0").selectExpr("hex(parent_id)", "depth").collect()
    )
    assert len(depths) == len(edges) + 1
    assert all(depths[parent] == depth - 1 for parent, depth in edges)


@pytest.mark.parametrize("segment_turns", [2, 128])
def test_handles_nulls_duplicates_and_long_texts(spark, segment_turns):
    long_text = prose("long", 20_000)
    rows = [
        *[(1, 0, "user", long_text), (1, None, None, None), (1, 0, "user", long_text)],
        *[(2, -1, "", ""), (2, 5, "user", long_text)],
        *[(3, 0, "a", "b:c"), (4, 0, "a:b", "c"), (None, 0, "user", "nobody's")],
    ]
    conversations = {
        1: [("", ""), ("user", long_text), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        3: [("a", "b:c")],
        4: [("a:b", "c")],
    }
    result_df = describe_nodes(
        build_trie(
            make_documents_df(spark, rows, TURNS_SCHEMA), segment_turns=segment_turns
        )
    )
    assert sort_rows(result_df) == sort_rows(brute_force(conversations))


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes_df = build_trie(make_documents_df(spark, rows, TURNS_SCHEMA)).nodes
    assert sort_rows(nodes_df.select("depth", "n_convs")) == [(0, 2), (1, 2), (2, 2)]


def test_empty_input_returns_no_nodes(spark):
    assert describe_nodes(
        build_trie(make_documents_df(spark, [], TURNS_SCHEMA))
    ).isEmpty()
