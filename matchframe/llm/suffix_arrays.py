"""Sparse suffix arrays over blocks of text, sampled so that no long repeat can be missed.

A *window* is a substring of the minimum repeat length. Each window selects one of the suffixes that
start in it as its *anchor*, using a minimiser of its own bytes (Grabowski and Raniszewski, 2015).
Identical windows select the same relative position, so their anchors share the first `depth` bytes
and are adjacent after sorting. Consecutive windows usually select the same anchor; the byte range
that they cover is the anchor's *excerpt*.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from matchframe.llm.batches import map_batches, pack_binary_array, unpack_binary_array
from matchframe.llm.documents import KEY_TYPE

# An excerpt spans `size` bytes from `start` in document `key`; `lead` is its anchor's relative offset.
EXCERPT_COLUMNS = ("key", "start", "size", "lead")
EXCERPT_SCHEMA = f"key {KEY_TYPE}, start int, size int, lead int"

_BLOCK_BYTES = 1 << 20
_MAX_DEPTH = 32
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class AnchorSampling:
    """Anchor sampling parameters derived from the window `length`."""

    length: int

    @property
    def depth(self) -> int:
        """The number of leading bytes of a suffix used as its sort key."""
        return min(_MAX_DEPTH, (self.length + 1) // 2)

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions per window."""
        return self.length - self.depth + 1


def sort_blocks(texts: DataFrame, sampling: AnchorSampling) -> DataFrame:
    """Sort the anchors within each 1 MiB block of (key, data) rows, without a shuffle.

    `prefix` is set only on the first anchor with that prefix, which represents the others in the
    index, so even the most frequent passage adds one entry per block. Anchors that share a prefix
    are flagged as `tied`. Excerpts duplicated within a block are confirmed repeats: they are
    emitted as `settled` spans, and only one copy is kept as an anchor.
    """

    def sort_batch(batch):
        data, offsets = unpack_binary_array(batch["data"])
        for block_start in range(0, len(data) - sampling.length + 1, _BLOCK_BYTES):
            block = data[block_start : block_start + _BLOCK_BYTES + sampling.length - 1]
            boundaries = np.clip(offsets - block_start, 0, len(block))
            for starts, *columns in _sort_block(block, boundaries, sampling):
                row_indices = (
                    np.searchsorted(offsets, block_start + starts, "right") - 1
                )
                yield batch["key"].take(row_indices), block_start + starts - offsets[
                    row_indices
                ], *columns

    schema = f"{EXCERPT_SCHEMA}, prefix binary, tied boolean, settled boolean"
    return map_batches(texts, sort_batch, schema)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]


def _sort_block(
    block: np.ndarray, boundaries: np.ndarray, sampling: AnchorSampling
) -> Iterator[tuple]:
    depth = sampling.depth
    starts, ends, anchors = _find_excerpts(block, boundaries, sampling)
    if not len(starts):
        return
    prefixes = sliding_window_view(block, depth)[anchors].view(f"S{depth}").ravel()
    order = np.argsort(prefixes, kind="stable")
    starts = starts[order]
    ends = ends[order]
    anchors = anchors[order]
    prefixes = prefixes[order]
    is_first = np.append(True, prefixes[1:] != prefixes[:-1])
    is_tied = ~(is_first & np.append(is_first[1:], True))

    text = block.tobytes()
    seen = {}
    indices = np.arange(len(order))
    first_indices = indices.copy()
    tied_spans = zip(
        indices[is_tied].tolist(), starts[is_tied].tolist(), ends[is_tied].tolist()
    )
    first_indices[is_tied] = [
        seen.setdefault(text[start:end], i) for i, start, end in tied_spans
    ]
    unique_indices = np.flatnonzero(first_indices == indices)
    prefix_column = pack_binary_array(
        prefixes.view(np.uint8), np.arange(len(order) + 1) * depth
    )
    prefix_column = prefix_column.take(
        pa.array(unique_indices, mask=~is_first[unique_indices])
    )
    sizes = (ends - starts)[unique_indices]
    leads = (anchors - starts)[unique_indices]
    yield starts[unique_indices], sizes, leads, prefix_column, is_tied[
        unique_indices
    ], np.zeros(len(unique_indices), bool)

    is_duplicate = np.bincount(first_indices)[first_indices] > 1
    text_id_bits = np.searchsorted(boundaries, starts[is_duplicate], "right") << 32
    merged = merge_spans(
        text_id_bits | starts[is_duplicate], text_id_bits | ends[is_duplicate]
    )
    starts, ends = (packed_offsets & 0xFFFFFFFF for packed_offsets in merged)
    nulls = pa.nulls(len(starts))
    all_true = np.ones(len(starts), bool)
    yield starts, ends - starts, nulls, nulls, ~all_true, all_true


def _find_excerpts(
    block: np.ndarray, boundaries: np.ndarray, sampling: AnchorSampling
) -> tuple[np.ndarray, ...]:
    """Return excerpt starts, ends and anchors, skipping windows that cross the sorted `boundaries`."""
    n_windows = len(block) - sampling.length + 1
    ngrams = np.ndarray(len(block), "<u8", block.tobytes() + bytes(7), strides=(1,))
    minimisers = ngrams & np.uint64((1 << 8 * min(sampling.depth, 8)) - 1)
    minimisers *= _HASH_MULTIPLIER
    minimisers &= np.uint64(0xFFFFFFFF << 32)
    minimisers |= np.arange(len(block), dtype=np.uint64)
    width = 1
    while step := min(width, sampling.choices - width):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
        width += step
    anchors = minimisers[:n_windows].astype(np.uint32)

    is_split = np.ones(n_windows + 1, bool)
    is_split[1:-1] = anchors[1:] != anchors[:-1]
    is_split[
        np.clip(np.append(boundaries, boundaries - sampling.length + 1), 0, n_windows)
    ] = True
    split_offsets = np.flatnonzero(is_split)
    starts = split_offsets[:-1]
    ends = split_offsets[1:] + sampling.length - 1
    in_bounds = ends <= boundaries[np.searchsorted(boundaries, starts, "right")]
    return (
        starts[in_bounds],
        ends[in_bounds],
        anchors[starts[in_bounds]].astype(np.int64),
    )
