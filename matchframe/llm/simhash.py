"""Near-duplicate detection with SimHash: similar texts get fingerprints that differ in few bits.

Text is split into words on ASCII whitespace, with A-Z lower-cased. Each shingle of consecutive
words is hashed with XXH64, and a fingerprint bit is set if more than half of the hashes have it set;
a tie gives 0. A text shorter than a shingle counts as one shingle. Null, empty and blank texts have
fingerprint 0, which is matched like any other. Fingerprints are deduplicated before the search for
near duplicates.

A group is identified by its smallest id, with nulls last. Every input row produces one output row,
so duplicate rows share a group. An empty table produces an empty result. Very long texts are not
truncated or sampled.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches, unpack_binary_array
from matchframe.llm.components import connected_components
from matchframe.llm.documents import (
    KEY_TYPE,
    document_key,
    drop_documents,
    key_order,
    text_bytes,
)
from matchframe.llm.hamming import find_near_duplicate_edges
from matchframe.llm.slice_hashes import hash_slices
from matchframe.llm.staging import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_SEED = 42
_SPACE = np.uint8(ord(" "))
# Four bit positions are counted at once in 16-bit lanes; the block size prevents lane overflow.
_LANES = np.uint64(0x0001_0001_0001_0001)
_BLOCK_SHINGLES = 2**16 - 1


def simhash(data: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the fingerprint of a UTF-8 text as a signed 64-bit integer."""
    return int(simhash_batch(pa.array([data], pa.large_binary()), shingle_words)[0])


def simhash_batch(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Compute `simhash` for each text in a binary array without nulls, vectorised over its buffer."""
    words, starts, ends, text_indices = _extract_shingles(texts, shingle_words)
    bit_counts = np.zeros((len(texts), 64), np.int64)
    for block_start in range(0, len(text_indices), _BLOCK_SHINGLES):
        block = slice(block_start, block_start + _BLOCK_SHINGLES)
        hashes = hash_slices(words, starts[block], ends[block], _SEED)
        text_starts = np.flatnonzero(np.diff(text_indices[block], prepend=-1))
        for bit in range(16):
            sums = np.add.reduceat(hashes >> bit & _LANES, text_starts).astype("<u8")
            bit_counts[text_indices[block_start + text_starts], bit::16] += sums.view(
                "<u2"
            ).reshape(-1, 4)
    majority = 2 * bit_counts > np.bincount(text_indices, minlength=len(texts))[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _extract_shingles(
    texts: pa.Array, size: int
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return lower-cased, space-terminated words and each shingle's start, end and text index."""
    data, offsets = unpack_binary_array(texts)
    data = np.insert(data, offsets[1:], _SPACE)
    is_whitespace = (data == _SPACE) | ((ord("\t") <= data) & (data <= ord("\r")))
    is_word_end = is_whitespace & ~np.roll(is_whitespace, 1)
    word_ends = np.flatnonzero(is_word_end)
    data[word_ends] = _SPACE
    words = data[is_word_end | ~is_whitespace]
    word_offsets = np.append(0, np.flatnonzero(words == _SPACE) + 1)

    first_words = np.searchsorted(word_ends, offsets + np.arange(len(offsets)))
    n_words = np.diff(first_words)
    counts = np.maximum(n_words - size + 1, n_words > 0)
    start_words = np.arange(counts.sum()) + (
        first_words[:-1] - counts.cumsum() + counts
    ).repeat(counts)
    ends = word_offsets[start_words + np.minimum(n_words, size).repeat(counts)] - 1
    return (
        words.tobytes().lower(),
        word_offsets[start_words],
        ends,
        np.arange(len(texts)).repeat(counts),
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's doc_id, fingerprint (a long) and component_id, the component's smallest id.

    Components connect fingerprints within a Hamming distance of `max_distance`.
    """
    return _assign_representatives(documents, shingle_words, max_distance).select(
        "key.doc_id",
        F.col("value").alias("fingerprint"),
        F.col("keeper.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id in each near-duplicate group, unchanged."""
    representatives = _assign_representatives(documents, shingle_words, max_distance)
    return drop_documents(documents, representatives.where("key != keeper"))


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    def process_batch(batch):
        yield batch["key"], simhash_batch(batch["data"], shingle_words)

    texts = documents.select(document_key(), text_bytes())
    fingerprints = stage(
        map_batches(texts, process_batch, f"key {KEY_TYPE}, value long")
    ).rows
    with stage(
        fingerprints.groupBy("value").agg(F.min(key_order()).alias("first"))
    ) as distinct:
        components = connected_components(
            find_near_duplicate_edges(distinct, max_distance)
        )
        labelled = stage(
            distinct.join(components.toDF("value", "component"), "value", "left")
        ).rows
    connected = labelled.where("component IS NOT NULL")
    min_keys = stage(
        connected.groupBy("component").agg(F.min("first").alias("first"))
    ).rows
    representatives = labelled.where("component IS NULL").unionByName(
        connected.drop("first").join(min_keys, "component")
    )
    return fingerprints.join(
        representatives.select("value", F.col("first.key").alias("keeper")), "value"
    )
