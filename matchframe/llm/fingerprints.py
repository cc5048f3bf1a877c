"""Fuzzy fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A rolling hash of the last seven characters triggers a piece boundary about once per *block size*,
and each piece adds one character to the signature. An edit only changes the characters of affected
pieces, so the edit distance between two signatures estimates how much the texts overlap. The format
is `block size:signature:signature at twice the block size`. Signatures are never truncated: if one
would be too long, the block size is increased instead.

Repetitive text has so few distinct windows that they trigger either never or constantly. Kornblum's
fallback to a smaller block size would leave such text with no block size in common with its edited
copies. Instead, a window that recurs within one block does not trigger again, and pieces are capped
at two blocks, so the signature is about as long as for other text of the same length.

Null text has the same fingerprint as empty text. Equal texts have equal fingerprints regardless of
other columns. Each input row produces one output row, and empty input produces empty output.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import to_code_points, limit_arrow_batch_size
from matchframe.llm.documents import sanitise_text

_ROLLING_WINDOW_SIZE = 7
_MIN_BLOCK_SIZE = 3
_TARGET_PIECES = 64
_MAX_PIECES = 256
_LETTERS_PER_HASH = 5
_STRETCH_CHARS = 1 << 20
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_letters + string.digits + "+/").encode(), np.uint8
)


def with_fingerprint(
    documents: DataFrame, text: str = "text", output: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of `text` as column `output`, replacing any column with that name."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(map(fingerprint, texts.to_pylist()), pa.string())

    limit_arrow_batch_size(documents.sparkSession)
    return documents.withColumn(output, fingerprints(sanitise_text(text)))


def fingerprint_similarity(first: Column | str, second: Column | str) -> Column:
    """Return the normalised Levenshtein similarity (0 to 1) at the smallest common block size.

    Equal fingerprints score 1, and those with no common block size score 0. The result is null if
    either input is null or does not start with a block size.
    """

    def parse(fingerprint: Column | str) -> tuple[Column, Column, Column]:
        size, fine, coarse = (
            F.split_part(fingerprint, F.lit(":"), F.lit(i)) for i in (1, 2, 3)
        )
        return size.try_cast("long"), fine, coarse

    def edit_similarity(a: Column, b: Column) -> Column:
        return 1 - F.levenshtein(a, b) / F.greatest(F.length(a), F.length(b), F.lit(1))

    (size, fine, coarse), (other_size, other_fine, other_coarse) = parse(first), parse(
        second
    )
    return (
        F.when(size == other_size, edit_similarity(fine, other_fine))
        .when(2 * size == other_size, edit_similarity(coarse, other_fine))
        .when(size == 2 * other_size, edit_similarity(fine, other_coarse))
        .when(size != other_size, 0.0)
    )


def fingerprint(text: str) -> str:
    block_size = _MIN_BLOCK_SIZE
    while block_size * _TARGET_PIECES < len(text):
        block_size *= 2
    hashes = _text_hashes(text)
    while len(signature := _compute_signature(hashes, block_size)) > _MAX_PIECES:
        block_size *= 2
    return f"{block_size}:{signature}:{_compute_signature(hashes, 2 * block_size)}"


def _text_hashes(text: str) -> np.ndarray:
    """Compute the rolling hash at each character, in chunks to keep temporary arrays small."""
    hashes = np.empty(len(text), np.uint32)
    padded = "\0" * (_ROLLING_WINDOW_SIZE - 1) + text
    for start in range(0, len(text), _STRETCH_CHARS):
        stop = start + _STRETCH_CHARS
        hashes[start:stop] = _rolling_hashes(
            to_code_points(padded[start : stop + _ROLLING_WINDOW_SIZE - 1])
        )
    return hashes


def _rolling_hashes(code_points: np.ndarray) -> np.ndarray:
    n_windows = len(code_points) - _ROLLING_WINDOW_SIZE + 1
    hashes = np.ones(n_windows, np.uint32)
    for offset in range(_ROLLING_WINDOW_SIZE):
        hashes += code_points[offset : offset + n_windows]
        hashes *= _HASH_MULTIPLIER
    hashes ^= hashes >> 15
    return hashes * _HASH_MULTIPLIER


def _find_trigger_points(hashes: np.ndarray, block_size: int) -> Iterator[int]:
    """Yield the offset after each low-hash window unseen in the last block, then the end offset."""
    candidates = np.flatnonzero(hashes[:-1] < (1 << 32) // block_size)
    last_seen = {}
    for offset in map(int, candidates):
        window_hash = hashes.item(offset)
        if offset - last_seen.get(window_hash, -block_size) >= block_size:
            yield offset + 1
        last_seen[window_hash] = offset
    yield len(hashes)


def _find_piece_starts(hashes: np.ndarray, block_size: int) -> list[int]:
    starts = [0]
    for end in _find_trigger_points(hashes, block_size):
        while end - (start := starts[-1]) > 2 * block_size:
            starts.append(
                start
                + _forced_split_length(
                    hashes[start : start + 2 * block_size], block_size
                )
            )
        starts.append(end)
    return starts[:-1]


def _forced_split_length(hashes: np.ndarray, block_size: int) -> int:
    """Return the split offset for two blocks with no trigger: after the second's minimum hash.

    Ties are broken by the block of text preceding each window. Because the split is content-defined,
    piece boundaries resynchronise after an insertion, unlike those of fixed-length pieces.
    """
    sums = hashes.cumsum(dtype=np.uint32)
    ranks = hashes[block_size:].astype(np.uint64) << 32 | (
        sums[block_size:] - sums[:block_size]
    )
    return block_size + int(ranks.argmin()) + 1


def _compute_signature(hashes: np.ndarray, block_size: int) -> str:
    """Encode each piece as one base64 character.

    A run of identical pieces cycles through their hash, six bits at a time. Repeating a single
    character would make unrelated runs collide with probability 1/64.
    """
    if not len(hashes):
        return ""
    piece_hashes = np.add.reduceat(
        hashes, _find_piece_starts(hashes, block_size), dtype=np.uint32
    )
    positions = np.arange(len(piece_hashes))
    is_run_start = np.ones(len(piece_hashes), bool)
    is_run_start[1:] = piece_hashes[1:] != piece_hashes[:-1]
    run_offsets = positions - np.maximum.accumulate(positions * is_run_start)
    shifts = 26 - 6 * (run_offsets % _LETTERS_PER_HASH)
    return (
        _BASE64_ALPHABET[(piece_hashes * _HASH_MULTIPLIER >> shifts) & 63]
        .tobytes()
        .decode()
    )
