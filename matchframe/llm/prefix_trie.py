"""Build a prefix trie of conversation turns and count the words saved by prefix sharing.

A node at depth d is a distinct prefix of d turns (role and text); its *members* are the
conversations with that prefix. The trie is reduced bottom-up: at each depth, the conversations that
end there are combined with the nodes propagated from below, then regrouped without their last turn.
Each node is therefore discovered and aggregated in the same step.

One shuffle per depth would need as many jobs as the longest conversation has turns, and a common
prefix would skew the data onto one task. Instead, Spark sorts the conversations by their turn
digests and splits them into evenly sized blocks, each reduced across all depths. Only nodes on a
block's first and last path can have members in other blocks. These two *open* paths and their
partial aggregates are sorted and reduced again with those of the other blocks, until one block
remains. Texts are never shuffled; a conversation takes 20 bytes per turn regardless of text length.

A single conversation may hold a large share of all turns, so long ones are split into *segments*.
Each segment starts at its *stem*, the node for the preceding turns. A stem's id is derived from the
sum of the preceding segments' digests (Bellare and Micciancio, 1997), so no task needs all of them.
The deeper segments are reduced first, all together, giving the aggregates below each stem. Running
totals of these along each conversation then supply the subtree aggregates for each segment.

Turns are ordered by `turn`, nulls first, with ties broken by digest; duplicate rows count as
repeated turns. A null role or text is treated as an empty string. Rows with a null `conv_id` are
dropped. Empty input produces no nodes, not even a root.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe.llm.staging import split_hot_keys, stage
from matchframe.operators.series import SeriesSpec
from matchframe.sources.scratch import Staged

BLOCK_PATHS = 2_000
SEGMENT_TURNS = 128

_DIGEST_BYTES = 16
_ROOT_ID_SQL = f"X'{bytes(_DIGEST_BYTES).hex()}'"
# Segment digests are summed in 60-bit lanes.
_LANES = 4
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_AGGREGATES_SCHEMA = (
    "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
)
# A path's `sums` holds partial aggregates, by depth, for the members reduced up to that depth.
_BLOCK_RESULT_SCHEMA = f"""
    node struct<node_id binary, parent_id binary, depth long, {_AGGREGATES_SCHEMA}, parent_conv_id long>,
    open struct<stem binary, base long, tip binary, path binary, words array<int>,
        conv_id long, sums array<array<long>>>,
    ending struct<node_id binary, conv_ids array<long>>"""


@dataclass(frozen=True)
class PrefixTrie:
    nodes: DataFrame
    """node_id, parent_id, depth, the minimum member `conv_id` of the node and its parent, and counts:

    `n_convs` (members), `n_children`, `n_leaves` (leaves in the subtree) and `saved_tokens` (words
    saved in the subtree by storing each node's turn once rather than once per member).
    """
    endings: DataFrame
    """The sorted `conv_ids` that end at each `node_id`, with one row per block that contains any."""


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    block_paths: int = BLOCK_PATHS,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from rows with conv_id, turn, role and text.

    Ids in `conversations` that have no turns belong only to the root. The block and segment sizes
    bound task memory and affect only the node ids.
    """
    if block_paths < 3 or segment_turns < 1:
        raise ValueError(
            "a segment must hold a turn, and a block more than its two open paths"
        )
    with stage(_turns_to_steps(turns, conversations)) as steps, ExitStack() as stack:
        # The file row index spreads duplicate rows across tasks and is stable across task retries.
        indexed_steps = steps.select("*", "_metadata.row_index")
        short_convs, long_convs = split_hot_keys(
            indexed_steps, "conv_id", F.count("step"), segment_turns - 1
        )
        paths = _build_full_paths(short_convs)
        if long_convs is not None:
            segments = stack.enter_context(
                stage(_split_into_segments(long_convs, segment_turns))
            )
            paths = paths.unionByName(_with_subtree_aggregates(segments, block_paths))
        passes = [
            table.rows
            for table in _peel_all(stack.enter_context(stage(paths)), block_paths)
        ]

    pass_nodes = [_part(df, "node") for df in passes]
    nodes = reduce(DataFrame.union, pass_nodes)
    boundary_nodes = reduce(DataFrame.union, pass_nodes[1:] or pass_nodes)
    # Only parents that span blocks were still unresolved when their children were finalised.
    parents = boundary_nodes.selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id"
    ).distinct()
    # Drop duplicate stems: each also appears, with its parent, at the end of the preceding segment.
    nodes = nodes.where("parent_id IS NOT NULL OR depth = 0")
    unresolved_nodes = nodes.where("parent_conv_id IS NULL").drop("parent_conv_id")
    resolved_nodes = unresolved_nodes.join(parents, "parent_id", "left")
    nodes = nodes.where("parent_conv_id IS NOT NULL").unionByName(resolved_nodes)
    return PrefixTrie(nodes, _part(passes[0], "ending"))


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return node statistics keyed by minimum member id and depth, with an `ends_sha256` digest.

    The digest covers the sorted, comma-separated ids of the conversations that end at the node. It
    is order-dependent, so the rows of `endings` are hashed sequentially.
    """

    def compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for node_id, rows in groupby(_rows(batches), itemgetter("node_id")):
            digest = hashlib.sha256(next(rows)["ids"].encode())
            for row in rows:
                digest.update(f",{row['ids']}".encode())
            yield {"node_id": node_id, "digest": digest.hexdigest()}

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(
            pa.RecordBatch.from_pylist, _blocks(compute_digests(batches), BLOCK_PATHS)
        )

    sorted_endings = trie.endings.repartition("node_id").sortWithinPartitions(
        "node_id", "conv_ids"
    )
    serialised_ids = sorted_endings.select(
        "node_id", F.concat_ws(",", "conv_ids").alias("ids")
    )
    digests = serialised_ids.mapInArrow(
        process_partition, "node_id binary, digest string"
    )
    return trie.nodes.join(digests, "node_id", "left").select(
        *("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves"),
        "saved_tokens",
        F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _turns_to_steps(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Convert each turn to a `step` (turn, digest, words), adding a null step per listed conversation."""
    conv_id = F.col("conv_id").cast("long").alias("conv_id")
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256)
    step = F.struct(
        "turn",
        F.substring(digest, 1, 2 * _DIGEST_BYTES).alias("digest"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).alias("words"),
    )
    steps = turns.select(conv_id, step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select(conv_id), allowMissingColumns=True
        )
    return steps.where("conv_id IS NOT NULL")


def _gathered(steps: DataFrame, *keys: str) -> DataFrame:
    """Collect each key's steps into `path` and `words`, seeding `sums` at the path's final depth."""
    grouped = steps.groupBy(*keys).agg(
        F.sort_array(F.collect_list("step")).alias("steps")
    )
    return grouped.selectExpr(
        *keys,
        "unhex(array_join(steps.digest, '')) AS path",
        "steps.words AS words",
        "array(array(size(steps), conv_id, 1, 0, 0, 0)) AS sums",
    )


def _build_full_paths(steps: DataFrame) -> DataFrame:
    root_exprs = f"{_ROOT_ID_SQL} AS stem", "0L AS base", "binary(NULL) AS tip"
    return _gathered(steps, "conv_id").selectExpr("*", *root_exprs)


def _split_into_segments(steps: DataFrame, size: int) -> DataFrame:
    """Split conversations into paths of `size` turns, each from a `stem` at depth `base` to a `tip`.

    The tip is the next segment's stem. The last segment is shorter, possibly empty, and has no tip.
    """
    turns = steps.where("step IS NOT NULL").select("conv_id", "step.*", "row_index")
    turn_spec = SeriesSpec(("conv_id",), ("turn", "digest", "row_index"))
    numbered = turn_spec.totals_before(turns, {"place": "1"}).selectExpr(
        "conv_id",
        f"place - place % {size} AS base",
        "struct(place, digest, words) AS step",
    )
    last_segments = turns.groupBy("conv_id").agg(
        F.expr(f"count(1) - count(1) % {size} AS base")
    )
    paths = _gathered(
        numbered.unionByName(last_segments, allowMissingColumns=True), "conv_id", "base"
    )

    lane_template = "CAST(conv(substr(digest, {}, 15), 16, 10) AS decimal(19))"
    lanes = {
        f"lane_{index}": lane_template.format(1 + 15 * index) for index in range(_LANES)
    }

    def node_id_sql(sums: Iterable[str]) -> str:
        return f"unhex(left(sha2(concat_ws(',', {', '.join(sums)}), 256), {2 * _DIGEST_BYTES}))"

    stem = node_id_sql(lanes)
    tip = node_id_sql(f"{prefix_sum} + {value}" for prefix_sum, value in lanes.items())
    digest = "sha2(concat(binary(concat(base, ':')), path), 256) AS digest"
    with stage(paths.selectExpr("*", digest)) as hashed_paths:
        running_totals = SeriesSpec(("conv_id",), ("base",)).totals_before(
            hashed_paths, lanes
        )
    return running_totals.selectExpr(
        *paths.columns,
        f"IF(base = 0, {_ROOT_ID_SQL}, {stem}) AS stem",
        f"IF(size(words) = {size}, {tip}, NULL) AS tip",
    )


def _with_subtree_aggregates(segments: DataFrame, block_paths: int) -> DataFrame:
    """Add partial aggregates to the segments ending at each tip, which sum to its subtree totals.

    The subtree between a stem and the next stems is attributed to the member with the smallest id.
    It replaces one leaf, the stem itself.
    """
    with_tips = segments.withColumn("depth", F.col("base") + F.size("words")).where(
        "tip IS NOT NULL"
    )
    contributions = {"leaves": "nvl(n_leaves - 1, 0)", "saved": "nvl(saved_tokens, 0)"}
    bottom_up_spec = SeriesSpec(("conv_id",), ("base",), descending=True)
    with ExitStack() as stack:
        passes = map(
            stack.enter_context, _peel_all(segments.where("base > 0"), block_paths)
        )
        subtree_nodes = reduce(DataFrame.union, [_part(df, "node") for df in passes])
        stems = subtree_nodes.where("parent_id IS NULL").drop(
            "node_id", "parent_id", "parent_conv_id"
        )
        running_totals = bottom_up_spec.totals_before(
            with_tips.join(stems, ["conv_id", "depth"], "left"), contributions
        )
    sums_sql = """array(array(size(words), conv_id, 1,
        nvl(n_children, 0), nvl(n_leaves, 0) + leaves, nvl(saved_tokens, 0) + saved))"""
    updated_segments = running_totals.withColumn("sums", F.expr(sums_sql)).select(
        *segments.columns
    )
    return updated_segments.union(segments.where("tip IS NULL"))


def _peel_all(paths: DataFrame, block_paths: int) -> list[Staged]:
    """Reduce blocks repeatedly until no open paths remain, returning one staged table per pass."""
    schema = StructType.fromDDL(_BLOCK_RESULT_SCHEMA)
    sort_keys = ("stem", "path", "conv_id")

    def run_pass(paths: DataFrame, last: bool) -> Staged:
        process_partition = partial(
            _reduce_blocks, size=block_paths, last=last, schema=to_arrow_schema(schema)
        )
        return stage(
            paths.sortWithinPartitions(*sort_keys).mapInArrow(process_partition, schema)
        )

    passes = [run_pass(paths.repartitionByRange(*sort_keys), last=False)]
    while n_open := (paths := _part(passes[-1].rows, "open")).count():
        last, n_partitions = n_open <= block_paths, n_open // block_paths
        partitioned = (
            paths.repartition(1)
            if last
            else paths.repartitionByRange(n_partitions, "stem", "path")
        )
        passes.append(run_pass(partitioned, last))
    return passes


def _part(block_results: DataFrame, name: str) -> DataFrame:
    return block_results.where(F.isnotnull(name)).select(f"{name}.*")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _blocks(rows: Iterator[dict], size: int) -> Iterator[list[dict]]:
    while block := list(islice(rows, size)):
        yield block


def _reduce_blocks(
    batches: Iterable[pa.RecordBatch], size: int, last: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for block in _blocks(_rows(batches), size):
        for path in block:
            path["ids"] = _compute_node_ids(path["stem"], path["path"], path["tip"])
        nodes, open_paths = _reduce_block(
            block, edges=[] if last else [block[0], block[-1]]
        )
        by_end_node = groupby(
            (path for path in block if not path["tip"]), lambda path: path["ids"][-1]
        )
        endings = [
            (node_id, [path["conv_id"] for path in paths])
            for node_id, paths in by_end_node
        ]
        for name, rows in zip(schema.names, (nodes, open_paths, endings), strict=True):
            columns = [
                rows if field == name else [None] * len(rows) for field in schema.names
            ]
            yield pa.record_batch(columns, schema=schema)


def _compute_node_ids(stem: bytes, path: bytes, tip: bytes | None) -> list[bytes]:
    """Return a node id for every prefix of a path, starting with its stem."""
    hasher = hashlib.blake2b(stem, digest_size=_DIGEST_BYTES)
    ids = [stem]
    for start in range(0, len(path), _DIGEST_BYTES):
        hasher.update(path[start : start + _DIGEST_BYTES])
        ids.append(hasher.digest())
    return [*ids[:-1], tip] if tip else ids


def _reduce_block(
    block: Sequence[dict], edges: Sequence[dict]
) -> tuple[list[tuple], list[tuple]]:
    """Return a sorted block's finalised nodes and its boundary paths (`edges`) with partial sums."""
    entries_by_depth = defaultdict(list)
    finalised = []
    edge_sums = [[] for _ in edges]
    for path in block:
        for depth, *sums in path["sums"]:
            entries_by_depth[depth].append((path, sums, None))
    open_nodes = {
        node: sums
        for edge, sums in zip(edges, edge_sums)
        for node in enumerate(edge["ids"])
    }

    frontier = []
    for depth in range(max(entries_by_depth), -1, -1):
        entries_by_node = defaultdict(list)
        for entry in frontier + entries_by_depth.pop(depth, []):
            entries_by_node[entry[0]["ids"][depth]].append(entry)
        frontier = []
        for node_id, entries in entries_by_node.items():
            (path, *_), sums, children = zip(*entries)
            conv_ids, *counts = zip(*sums)
            conv_id, (n_convs, n_children, n_leaves, saved_tokens) = min(conv_ids), map(
                sum, counts
            )
            resolved_conv_id = None if (depth, node_id) in open_nodes else conv_id
            finalised += [(*child, resolved_conv_id) for child in children if child]
            if resolved_conv_id is None:
                partial_sums = [
                    depth,
                    conv_id,
                    n_convs,
                    n_children,
                    n_leaves,
                    saved_tokens,
                ]
                open_nodes[depth, node_id].append(partial_sums)
                continue
            parent_id = path["ids"][depth - 1] if depth else None
            saved_tokens += (n_convs - 1) * path["words"][depth - 1] if depth else 0
            position = node_id, parent_id, path["base"] + depth
            node = *position, conv_id, n_convs, n_children, n_leaves or 1, saved_tokens
            frontier.append(
                (path, (conv_id, n_convs, 1, n_leaves or 1, saved_tokens), node)
            )
    finalised += [(*root, None) for *_, root in frontier]
    get_path_fields = itemgetter("stem", "base", "tip", "path", "words")
    paths = [
        (*get_path_fields(edge), None, sums) for edge, sums in zip(edges, edge_sums)
    ]
    return finalised, [path for path in paths if path[-1]]
