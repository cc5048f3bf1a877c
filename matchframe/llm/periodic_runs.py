"""Find consecutively repeated word sequences and collapse each to a single period.

A *run* is a maximal periodic span of words with smallest period q, covering at least `min_words`
words and `min_repeats` periods. Words are separated by ASCII whitespace.

Runs are found by internal pattern matching (Kociumaka, Radoszewski, Rytter and Waleń, 2015). If
b <= q < 2b for a power of two b, a run contains an aligned block of b words that recurs q words
later. Each block's occurrences in the b positions that follow it are found with range successor
queries on a wavelet tree over the suffix array. They form an arithmetic progression, which leaves
at most three candidate periods; each match is then extended in both directions. No hashing is used,
so the result is exact.

No shuffle is needed. Each task indexes one batch of texts at a time; a very long text is indexed in
full, using up to 250 bytes per word. Null, empty and blank texts have no runs and collapse to the
empty string. Every input row produces one output row, even with a null or duplicate id, and empty
input gives an empty result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches
from matchframe.llm.documents import doc_id, sanitise_text
from matchframe.llm.substrings import SuffixArray, WaveletTree

MIN_WORDS = 6
MIN_REPEATS = 4

_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = """doc_id long, n_words long,
    runs array<struct<start: long, length: long, period: long>>, collapsed string"""


def find_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Return each row's doc_id, n_words, `runs` sorted by start and period, and `collapsed` text.

    Word positions are zero-based. The collapsed text drops every word that falls in a run after its
    first period and joins the remaining words with single spaces.
    """
    if min_repeats < 4:
        raise ValueError(
            "three candidates per block find all runs only from four repeats on"
        )

    def process_batch(batch):
        tokens = pc.ascii_split_whitespace(batch["text"])
        is_non_empty = pc.not_equal(tokens.flatten(), "")
        words = tokens.flatten().filter(is_non_empty)
        text_ids = np.arange(len(tokens) + 1)
        word_text_ids = tokens.value_parent_indices().filter(is_non_empty).to_numpy()
        text_offsets = np.searchsorted(word_text_ids, text_ids)

        runs = _find_maximal_repeats(
            words.dictionary_encode().indices.to_numpy(), text_offsets, min_repeats
        )
        run_text_ids, starts, lengths, periods = runs[:, runs[2] >= min_words]
        run_structs = pa.StructArray.from_arrays(
            [starts, lengths, periods], _RUN_FIELDS
        )
        drop_start_counts, drop_end_counts = (
            np.bincount(
                text_offsets[run_text_ids] + starts + offset, minlength=len(words) + 1
            )
            for offset in (periods, lengths)
        )
        keep_mask = np.cumsum(drop_start_counts - drop_end_counts)[:-1] == 0
        kept_words = pa.ListArray.from_arrays(
            np.searchsorted(word_text_ids[keep_mask], text_ids), words.filter(keep_mask)
        )
        yield (
            batch["doc_id"],
            np.diff(text_offsets),
            pa.ListArray.from_arrays(
                np.searchsorted(run_text_ids, text_ids), run_structs
            ),
            pc.binary_join(kept_words, pa.scalar(" ", words.type)),
        )

    return map_batches(
        documents.select(doc_id(), sanitise_text().alias("text")),
        process_batch,
        _SCHEMA,
    )


def summarise_runs(document_runs: DataFrame) -> DataFrame:
    """Return the run count, longest run, and run and text digests for each row of `find_runs`.

    Ties for the longest run are broken by earliest start, then by shortest period.
    """
    longest = F.array_min(
        F.transform("runs", lambda run: F.struct(-run["length"], run.alias("run")))
    )["run"]
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", *map(run.getField, _RUN_FIELDS)),
    )
    return document_runs.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.*",
        F.expr("1000 * longest.length DIV longest.period AS exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _find_maximal_repeats(
    word_ids: np.ndarray, text_offsets: np.ndarray, min_repeats: int
) -> np.ndarray:
    """Return sorted runs of at least `min_repeats` periods as four rows: text, start, length, period."""
    # Give each text its own alphabet and sentinel so that matches cannot cross text boundaries.
    sizes = np.diff(text_offsets) + 1
    text_ids = np.repeat(np.arange(len(sizes)), sizes)
    suffixes = SuffixArray(
        text_ids << 32 | np.insert(word_ids + 1, text_offsets[1:], 0)
    )
    positions = (np.arange(len(text_ids)) - text_offsets[text_ids] - text_ids).astype(
        np.int32
    )

    blocks, periods = _find_candidate_periods(suffixes, positions)
    starts = blocks - suffixes.common_before(blocks, blocks + periods)
    lengths = (
        blocks + periods + suffixes.common_after(blocks, blocks + periods) - starts
    )
    matches = np.stack([periods, lengths, starts])[:, lengths >= min_repeats * periods]
    # A span also matches at multiples of its period. Deduplicate, keeping the smallest period.
    matches = matches[:, np.lexsort(matches)]
    periods, lengths, starts = matches[:, np.diff(matches[1:], prepend=-1).any(axis=0)]
    runs = np.stack([text_ids[starts], positions[starts], lengths, periods])
    return runs[:, np.lexsort([periods, starts])]


def _find_candidate_periods(suffixes: SuffixArray, positions: np.ndarray) -> np.ndarray:
    """Return two rows: the positions of aligned blocks and their candidate periods."""
    tree = WaveletTree(positions[suffixes.order])
    candidates = []

    def find_next_occurrences(
        blocks: np.ndarray, ranges: np.ndarray, min_distance, size: int
    ) -> tuple:
        """Return the indices and distances of blocks that recur within [min_distance, 2 * size)."""
        distances = (
            tree.successor(ranges, positions[blocks] + min_distance) - positions[blocks]
        )
        in_range = np.flatnonzero((distances > 0) & (distances < 2 * size))
        return in_range, distances[in_range]

    for level in range(len(suffixes.ranks)):
        size = 1 << level
        blocks = np.flatnonzero(positions & (size - 1) == 0)
        ranges = suffixes.occurrences(level, blocks)
        repeated = np.flatnonzero(ranges[1] - ranges[0] > 1)
        first_idx, first_dist = find_next_occurrences(
            blocks[repeated], ranges[:, repeated], size, size
        )
        blocks, ranges = blocks[repeated[first_idx]], ranges[:, repeated[first_idx]]
        second_idx, second_dist = find_next_occurrences(
            blocks, ranges, first_dist + 1, size
        )
        candidates += [(blocks, first_dist), (blocks[second_idx], second_dist)]

        # In a longer progression, the step is a period of the block. A run with a longer period must
        # align the end of that periodicity at the block with its end at the later occurrences.
        blocks, first_dist, step = (
            blocks[second_idx],
            first_dist[second_idx],
            second_dist - first_dist[second_idx],
        )
        block_lcp, match_lcp = (
            suffixes.common_after(pos, pos + step)
            for pos in (blocks, blocks + first_dist)
        )
        aligned_dist = first_dist + match_lcp - block_lcp
        is_candidate = (aligned_dist > second_dist) & (aligned_dist < 2 * size)
        candidates.append((blocks[is_candidate], aligned_dist[is_candidate]))
    return np.hstack(candidates)
