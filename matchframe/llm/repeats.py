"""Exact substring deduplication: remove every long passage that occurs more than once in a corpus.

A byte is removed if it lies in a window of `length` bytes that also occurs elsewhere, in the same
text or another one. All occurrences are removed, including overlapping ones. Windows never cross
documents and are matched against the original input. `SuffixIndex` narrows the search to excerpts
whose anchors share a prefix; this module compares them in full, byte by byte, so the result is exact.

Null and empty texts, and texts shorter than a window, are unchanged. Every input row produces one
output row, even if its id is null or duplicated; duplicate rows count as repeats of each other. An
empty table produces an empty result. The output is binary, since a span may split a character.
A very long text is indexed in one-megabyte chunks and is loaded in full only to be sliced.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches, pack_binary_array, unpack_binary_array
from matchframe.llm.documents import KEY_TYPE, document_key, text_bytes
from matchframe.llm.staging import split_hot_keys, stage
from matchframe.llm.suffix_arrays import AnchorSampling, merge_spans
from matchframe.llm.suffix_index import SuffixIndex
from matchframe.sources.scratch import create_scratch_folder

MIN_REPEAT_BYTES = 200
# A core shared by more excerpts than this is split up instead of being compared in one task.
HOT_KEY_THRESHOLD = 1_000

SPAN_SCHEMA = f"key {KEY_TYPE}, start int, size int"
FETCHED_EXCERPT_SCHEMA = f"key {KEY_TYPE}, start int, lead int, data binary"

_EXCERPT_COLUMNS = ["key", "start", "lead", "data"]


def remove_repeats(
    documents: DataFrame, length: int = MIN_REPEAT_BYTES, batches: int = 4
) -> DataFrame:
    """Index a full table in batches and remove its repeated passages; see `remove_spans`.

    The number of batches bounds the size of each shuffle and does not affect the result.
    """
    folder = create_scratch_folder(documents.sparkSession, "suffix-index")
    try:
        index = SuffixIndex(folder, length)
        batch_col = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
        for batch_id in range(batches):
            index.add(str(batch_id), documents.where(batch_col == batch_id))
        return remove_spans(documents, find_repeated_spans(index, documents))
    finally:
        folder.discard()


def find_repeated_spans(
    index: SuffixIndex, documents: DataFrame, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return possibly overlapping spans (key, start, size) that cover exactly the repeated windows.

    `documents` must be the rows of all batches in the index. `crowd` is the hot-key threshold.
    """
    matches = index.matches()
    confirmed_spans = matches.where("settled").select("key", "start", "size")
    with stage(fetch_excerpts(matches.where("NOT settled"), documents)) as excerpts:
        return stage(
            confirmed_spans.union(compare_excerpts(excerpts, index.sampling, crowd))
        ).rows


def remove_spans(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each row's doc_id, n_bytes, merged `removed` spans (start, end) and `kept` bytes."""

    def process_batch(batch):
        texts = batch["data"].to_pylist()
        removed_spans = []
        cleaned_texts = []
        for data, starts, ends in zip(texts, batch["starts"], batch["ends"]):
            runs = []
            if starts.is_valid:
                merged = merge_spans(starts.values.to_numpy(), ends.values.to_numpy())
                runs = list(zip(*(offsets.tolist() for offsets in merged)))
            boundaries = [0, *(offset for run in runs for offset in run), len(data)]
            removed_spans.append(runs)
            cleaned_texts.append(
                b"".join(data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
            )
        yield batch["key"].field("doc_id"), [
            len(data) for data in texts
        ], removed_spans, cleaned_texts

    spans_by_key = spans.groupBy("key").agg(
        F.collect_set(
            F.struct("start", (spans["start"] + spans["size"]).alias("end"))
        ).alias("all")
    )
    span_bounds = spans_by_key.select("key", "all.start", "all.end").toDF(
        "key", "starts", "ends"
    )
    texts = documents.select(document_key(), text_bytes()).join(
        span_bounds, "key", "left"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_batches(texts, process_batch, schema)


def fetch_excerpts(matches: DataFrame, documents: DataFrame) -> DataFrame:
    """Fetch the bytes of each matched excerpt, once per document row that contains it."""

    def process_batch(batch):
        data, offsets = unpack_binary_array(batch["data"])
        rows = batch["places"].value_parent_indices().to_numpy()
        starts, sizes, leads = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        view = memoryview(data)
        buffer_starts = offsets[rows] + starts
        excerpt_bytes = b"".join(
            view[a:b]
            for a, b in zip(buffer_starts.tolist(), (buffer_starts + sizes).tolist())
        )
        excerpts = pack_binary_array(
            np.frombuffer(excerpt_bytes, np.uint8), np.append(0, np.cumsum(sizes))
        )
        yield batch["key"].take(rows), starts, leads, excerpts

    locations = F.sort_array(F.collect_set(F.struct("start", "size", "lead"))).alias(
        "places"
    )
    texts = documents.select(document_key(), text_bytes())
    matched_texts = texts.join(matches.groupBy("key").agg(locations), "key")
    return map_batches(matched_texts, process_batch, FETCHED_EXCERPT_SCHEMA)


def core_hash(sampling: AnchorSampling) -> Column:
    """Return the `core` grouping key of a fetched excerpt; see `compare_excerpts`."""
    return F.xxhash64(F.substring("data", F.col("lead") + 1, sampling.depth)).alias(
        "core"
    )


def compare_excerpts(
    excerpts: DataFrame, sampling: AnchorSampling, crowd: int
) -> DataFrame:
    """Return the spans of windows that occur more than once among the excerpts.

    Equal windows lie in excerpts with the same *core*: the bytes, starting at the anchor, that all
    their windows cover. As in quicksort, a core's excerpts are partitioned around a pivot until each
    group is small enough (at most `crowd` rows) to be sorted in one task.
    """

    def process_batch(batch):
        rows, run_offsets, n_windows = _find_repeated_runs(
            batch["data"], batch["lead"].to_numpy(), sampling
        )
        starts = batch["start"].to_numpy()[rows] + run_offsets
        yield batch["key"].take(rows), starts, n_windows + sampling.length - 1

    pending_df = excerpts.select(core_hash(sampling), *_EXCERPT_COLUMNS)
    cold_dfs = []
    spans = []
    while pending_df is not None:
        cold_df, pending_df = split_hot_keys(pending_df, "core", F.count("*"), crowd)
        cold_dfs.append(cold_df)
        if pending_df is not None:
            confirmed_spans, pending_df = split_at_pivots(pending_df, sampling)
            spans.append(confirmed_spans)
    cold_spans = map_batches(
        reduce(DataFrame.unionByName, cold_dfs),
        process_batch,
        SPAN_SCHEMA,
        group="core",
    )
    return reduce(DataFrame.union, spans, cold_spans)


def split_at_pivots(
    excerpts: DataFrame, sampling: AnchorSampling
) -> tuple[DataFrame, DataFrame]:
    """Partition each `core` around a random pivot; return repeated spans and unresolved excerpts.

    The windows that match the pivot form one span. Earlier windows cover the first mismatch going
    backwards from the anchor, and later ones the first going forwards. Equal windows have the same
    mismatch, so each end is re-keyed by that position and byte. An excerpt therefore produces at
    most one span and two shorter excerpts, however many excerpts share its core.
    """
    length, anchor = sampling.length, sampling.choices

    def process_batch(batch):
        aligned, min_dist, max_dist = _align_on_anchors(
            batch["data"], batch["lead"].to_numpy(), sampling
        )
        pivot = pa.RecordBatch.from_struct_array(batch["pivot"])
        pivot_aligned, pivot_min, pivot_max = _align_on_anchors(
            pivot["data"], pivot["lead"].to_numpy(), sampling
        )
        backward_lcp = _common_prefix_lengths(
            aligned[:, anchor - 1 :: -1], pivot_aligned[:, anchor - 1 :: -1]
        )
        backward_lcp = np.minimum(backward_lcp, np.minimum(max_dist, pivot_max))
        forward_lcp = _common_prefix_lengths(
            aligned[:, anchor:], pivot_aligned[:, anchor:]
        )
        forward_lcp = np.minimum(forward_lcp, length - np.maximum(min_dist, pivot_min))

        # Below, a window is identified by the distance from its start to the anchor.
        def build_spans(
            kind: str, source, rows: np.ndarray, lower, upper, mismatch_pos=None
        ) -> tuple:
            source = source.take(rows)
            lower = lower[rows]
            upper = upper[rows]
            starts = source["start"].to_numpy() + source["lead"].to_numpy() - upper
            sizes = upper - lower + length
            extra_cols = [pa.nulls(len(rows))] * 3
            if mismatch_pos is not None:
                positions = np.arange(aligned.shape[1]) - (anchor - upper)[:, None]
                selected = aligned[rows]
                data = selected[(positions >= 0) & (positions < sizes[:, None])]
                branches = mismatch_pos[rows] << 8 | aligned[rows, mismatch_pos[rows]]
                extra_cols = (
                    batch["core"].take(rows),
                    branches,
                    pack_binary_array(data, np.append(0, sizes.cumsum())),
                )
            return [kind] * len(rows), source["key"], starts, sizes, upper, *extra_cols

        left_range = (
            np.maximum(min_dist, backward_lcp + 1),
            max_dist,
            anchor - 1 - backward_lcp,
        )
        right_range = (
            min_dist,
            np.minimum(backward_lcp, length - forward_lcp - 1),
            anchor + forward_lcp,
        )
        for lower, upper, mismatch_pos in left_range, right_range:
            rows = np.flatnonzero(lower <= upper)
            yield build_spans("open", batch, rows, lower, upper, mismatch_pos)
        is_pivot = batch["is_pivot"].to_numpy(False)
        match_range = (length - forward_lcp, backward_lcp)
        matched_rows = np.flatnonzero(
            (length - forward_lcp <= backward_lcp) & ~is_pivot
        )
        dedup_keys = np.c_[batch["core"].to_numpy(), forward_lcp, backward_lcp][
            matched_rows
        ]
        yield build_spans("equal", batch, matched_rows, *match_range)
        yield build_spans(
            "equal",
            pivot,
            matched_rows[np.unique(dedup_keys, True, axis=0)[1]],
            *match_range,
        )
        yield build_spans("pivot", batch, np.flatnonzero(is_pivot), *match_range)

    excerpt_struct = F.struct(*_EXCERPT_COLUMNS)
    random_pivot = F.min(
        F.struct(F.xxhash64("core", "key", "start"), excerpt_struct.alias("row"))
    )["row"]
    with stage(excerpts.groupBy("core").agg(random_pivot.alias("pivot"))) as pivots:
        paired = excerpts.join(pivots, "core").withColumn(
            "is_pivot", excerpt_struct == F.col("pivot")
        )
        schema = (
            f"kind string, {SPAN_SCHEMA}, lead int, core long, branch long, data binary"
        )
        segments = stage(map_batches(paired, process_batch, schema)).rows
    span_cols = ["key", "start", "size"]
    duplicate_pivots = (
        segments.where("kind = 'pivot'").groupBy(*span_cols).count().where("count > 1")
    )
    unresolved = segments.where("kind = 'open'").selectExpr(
        "xxhash64(core, branch) AS core", *_EXCERPT_COLUMNS
    )
    return (
        segments.where("kind = 'equal'")
        .select(*span_cols)
        .union(duplicate_pivots.select(*span_cols)),
        unresolved,
    )


def _align_on_anchors(
    excerpts, leads: np.ndarray, sampling: AnchorSampling
) -> tuple[np.ndarray, ...]:
    """Return byte rows anchored at column `choices`, and min and max window-to-anchor distances."""
    length = sampling.length
    choices = sampling.choices
    data, offsets = unpack_binary_array(excerpts)
    windows = sliding_window_view(np.pad(data, (choices, length)), choices + length)
    return windows[offsets[:-1] + leads], leads - (np.diff(offsets) - length), leads


def _find_repeated_runs(
    excerpts, leads: np.ndarray, sampling: AnchorSampling
) -> tuple[np.ndarray, ...]:
    """Return runs of repeated windows as (excerpt index, offset of the run, window count).

    Two windows that start d bytes before their anchors are equal if they match for length - d
    bytes forwards from the anchors and for d bytes backwards.
    """
    length = sampling.length
    choices = sampling.choices
    aligned, min_dist, _ = _align_on_anchors(excerpts, leads, sampling)
    forward_rank, forward_lcp = _compute_ranks_and_lcp(aligned[:, choices:])
    backward_rank, backward_lcp = _compute_ranks_and_lcp(aligned[:, choices - 1 :: -1])

    is_repeated = np.zeros((choices + 2, len(leads)), np.int8)
    for distance in range(choices):
        rows = np.flatnonzero((min_dist <= distance) & (distance <= leads))
        forward_ids = np.cumsum(forward_lcp < length - distance)[forward_rank[rows]]
        backward_ids = np.cumsum(backward_lcp < distance)[backward_rank[rows]]
        _, group_ids, counts = np.unique(
            forward_ids << 32 | backward_ids, return_inverse=True, return_counts=True
        )
        is_repeated[distance + 1, rows] = counts[group_ids] > 1
    rows, boundaries = np.nonzero(np.diff(is_repeated, axis=0).T)
    rows = rows[::2]
    start_dist = boundaries[::2]
    end_dist = boundaries[1::2]
    return rows, leads[rows] - end_dist + 1, end_dist - start_dist


def _compute_ranks_and_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's lexicographic rank and the longest common prefix (LCP) array, by rank."""
    strings = np.ascontiguousarray(strings)
    order = np.argsort(strings.view(f"S{strings.shape[1]}").ravel())
    return np.argsort(order), np.append(
        0, _common_prefix_lengths(strings[order[1:]], strings[order[:-1]])
    )


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each pair of rows."""
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
