"""Exact token counts for texts of any length, using overlap resynchronisation.

A long text is split into overlapping chunks, which are distributed across the cluster and encoded
independently. Tokens near the ends of a chunk may be wrong. However, BPE merges never cross a piece
(pre-token) boundary, and a boundary depends only on the `Vocabulary.context_bytes` around it. A
boundary at least that far inside a chunk is therefore *stable*: it is also a boundary of the full
text, and the tokens between two stable boundaries match those of the full text. Adjacent chunks are
spliced at a stable boundary that they share. If they share none, as inside a very long word, the
text is split again with a larger overlap; in the worst case one chunk contains the entire text.

Every input row produces one output row, even if its id is null or duplicated. A null or empty text
has zero tokens. An empty table produces an empty result.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches
from matchframe.llm.documents import KEY_TYPE, document_key, text_bytes
from matchframe.llm.expressions import let
from matchframe.llm.staging import stage
from matchframe.llm.vocabulary import Vocabulary

_OVERLAP_GROWTH_FACTOR = 8
_BOUNDARY_MAP_TYPE = "map<long, long>"


def count_tokens(
    documents: DataFrame,
    vocabulary: Vocabulary,
    chunk_bytes: int = 16_384,
    overlap: int = 128,
) -> DataFrame:
    """Return each row's doc_id, n_bytes, n_tokens, and the `overlap` at which its chunks aligned.

    A chunk extends `overlap` bytes into each adjacent chunk; single-chunk texts report an overlap
    of 0. Neither `chunk_bytes` nor `overlap` affects the counts.
    """
    if min(chunk_bytes, overlap) < 1:
        raise ValueError("chunk_bytes and overlap must be positive")
    texts = documents.select(document_key(), text_bytes())
    is_long = F.length("data") > chunk_bytes
    count_dfs = [_count_unchunked(texts.where(~is_long), vocabulary)]
    pending = texts.where(is_long)
    while True:
        chunks = _split_into_chunks(
            pending, max(chunk_bytes, 2 * overlap), overlap
        ).repartition("key", "start")
        merged_counts = stage(
            _merge_chunk_counts(_encode_chunks(chunks, vocabulary, overlap))
        ).rows
        count_dfs.append(
            merged_counts.where("n_tokens IS NOT NULL")
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_rows")))
            .select(
                "key.doc_id", "n_bytes", "n_tokens", F.lit(overlap).alias("overlap")
            )
        )
        unaligned_keys = merged_counts.where("n_tokens IS NULL").select("key")
        if unaligned_keys.isEmpty():
            return reduce(DataFrame.unionByName, count_dfs)
        pending = texts.where(is_long).join(
            stage(unaligned_keys).rows, "key", "left_semi"
        )
        overlap *= _OVERLAP_GROWTH_FACTOR


def _count_unchunked(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    def count_batch(batch):
        encoding = vocabulary.encode(batch["data"])
        yield batch["doc_id"], np.diff(encoding.text_offsets), np.diff(
            encoding.tokens_before_text
        )

    schema = "doc_id long, n_bytes long, n_tokens long"
    counts = map_batches(texts.select("key.doc_id", "data"), count_batch, schema)
    return counts.withColumn("overlap", F.lit(0).cast("long"))


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into overlapping chunks aligned to UTF-8 character boundaries."""

    def align_to_char_boundary(data: bytes, offset: int) -> int:
        while 0 < offset < len(data) and data[offset] & 0xC0 == 0x80:
            offset += 1
        return max(offset, 0)

    def split_batch(batch):
        chunks = []
        for key, data in zip(batch["key"].to_pylist(), batch["data"].to_pylist()):
            for offset in range(0, len(data), stride):
                start = align_to_char_boundary(data, offset - overlap)
                end = align_to_char_boundary(data, offset + stride + overlap)
                chunks.append((key, len(data), start, data[start:end]))
        yield zip(*chunks)

    return map_batches(
        texts, split_batch, f"key {KEY_TYPE}, n_bytes long, start long, data binary"
    )


def _encode_chunks(
    chunks: DataFrame, vocabulary: Vocabulary, overlap: int
) -> DataFrame:
    """Return each chunk's token count and the stable piece boundaries in its overlaps.

    `head` and `tail` map a byte offset in the full text to the number of chunk tokens before it.
    """
    margin = vocabulary.context_bytes

    def encode_batch(batch):
        encoding = vocabulary.encode(batch["data"])
        byte_offsets = encoding.text_offsets
        token_offsets = encoding.tokens_before_text
        starts, ends = byte_offsets[:-1], byte_offsets[1:]
        shifts = batch["start"].to_numpy() - starts

        def find_boundaries(
            lower_bounds: np.ndarray, upper_bounds: np.ndarray
        ) -> list[dict[int, int]]:
            start_indices = np.searchsorted(
                encoding.piece_offsets, np.maximum(lower_bounds, starts + margin)
            )
            end_indices = np.searchsorted(
                encoding.piece_offsets, np.minimum(upper_bounds, ends - margin)
            )
            boundary_maps = []
            for start, end, shift, token_offset in zip(
                start_indices, end_indices, shifts, token_offsets
            ):
                boundaries = encoding.piece_offsets[start:end] + shift
                tokens_before = encoding.tokens_before_piece[start:end] - token_offset
                boundary_maps.append(
                    dict(zip(boundaries.tolist(), tokens_before.tolist()))
                )
            return boundary_maps

        heads = find_boundaries(starts, starts + 2 * overlap)
        tails = find_boundaries(ends - 2 * overlap, ends)
        yield batch["key"], batch["n_bytes"], batch["start"], np.diff(
            token_offsets
        ), heads, tails

    schema = (
        f"key {KEY_TYPE}, n_bytes long, start long, n_tokens long, "
        f"head {_BOUNDARY_MAP_TYPE}, tail {_BOUNDARY_MAP_TYPE}"
    )
    return map_batches(chunks, encode_batch, schema)


def _merge_chunk_counts(chunks: DataFrame) -> DataFrame:
    """Aggregate n_tokens per text; it is null if two adjacent chunks share no stable boundary."""
    distinct_chunks = chunks.groupBy("key", "n_bytes", "start").agg(
        F.first(F.struct("start", "n_tokens", "head", "tail")).alias("chunk"),
        F.count("*").alias("n_rows"),
    )
    sorted_chunks = F.array_sort(
        F.collect_list("chunk"),
        lambda a, b: F.signum(a["start"] - b["start"]).cast("int"),
    )
    texts = distinct_chunks.groupBy("key", "n_bytes").agg(
        sorted_chunks.alias("chunks"), F.max("n_rows").alias("n_rows")
    )

    def count_net_tokens(chunk: Column, index: Column) -> Column:
        """Count this chunk's tokens before the splice point, minus the next chunk's tokens before it."""
        next_chunk = F.get("chunks", index + 1)
        shared_boundaries = F.array_intersect(
            F.map_keys(chunk["tail"]), F.map_keys(next_chunk["head"])
        )
        net_tokens = let(
            F.array_min(shared_boundaries),
            lambda offset: chunk["tail"][offset] - next_chunk["head"][offset],
        )
        return F.when(next_chunk.isNull(), chunk["n_tokens"]).otherwise(net_tokens)

    total = F.aggregate(
        F.transform("chunks", count_net_tokens),
        F.lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return texts.select("key", "n_bytes", "n_rows", total.alias("n_tokens"))
