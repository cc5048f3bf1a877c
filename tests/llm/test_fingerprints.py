import itertools
import random
import string

import pytest

from matchframe.llm import fingerprints
from matchframe.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    with_fingerprint,
)
from matchframe.session import create_local_dataframe
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose


def compute_similarities(spark, pairs):
    pairs_df = create_local_dataframe(spark, pairs, "a string, b string")
    return [
        value
        for (value,) in pairs_df.select(fingerprint_similarity("a", "b")).collect()
    ]


def test_signatures_are_compared_at_a_common_block_size(spark):
    pairs = [
        ("6:abcd:xy", "6:abzd:qq"),
        ("6:abcd:xy", "12:xz:k"),
        ("12:xz:k", "6:abcd:xy"),
        ("6:abcd:xy", "24:abcd:xy"),
        ("3::", "3::"),
        ("3::", None),
        ("3::", ""),
        ("no:finger:print", "6:abcd:xy"),
    ]
    assert compute_similarities(spark, pairs) == [
        0.75,
        0.5,
        0.5,
        0.0,
        1.0,
        None,
        None,
        None,
    ]


def test_similarity_tracks_text_overlap(spark):
    text, other = prose(1, 3_000), prose(2, 3_000)
    half = len(text) // 2
    versions = [
        text,
        f"A new opening. {text}",
        text[:half] + other[half:],
        text[:half],
        other,
    ]
    pairs = [(fingerprint(text), fingerprint(version)) for version in versions]
    identical, shifted, rewritten, truncated, unrelated = compute_similarities(
        spark, pairs
    )
    assert identical == 1 and 0.9 < shifted < 1 and unrelated < 0.15
    assert [rewritten, truncated] == pytest.approx([0.5, 0.5], abs=0.2)


def make_repetitive_text(seed: int) -> str:
    """Repeat one phrase to fill 20,000 characters. The text and its edits are synthetic."""
    return (f"{prose(seed, 2 + seed % 12)} " * 5_000)[:20_000]


def test_similarity_tracks_overlap_of_repetitive_texts(spark):
    texts = [make_repetitive_text(seed) for seed in range(40)]
    other = prose("other", 4_000)[:20_000]

    def compare_with_edited(edit):
        return compute_similarities(
            spark, [(fingerprint(text), fingerprint(edit(text))) for text in texts]
        )

    approx_half = pytest.approx([0.5] * len(texts), abs=0.2)
    assert (
        compare_with_edited(lambda text: text[:10_000] + other[10_000:]) == approx_half
    )
    assert (
        compare_with_edited(lambda text: other[:10_000] + text[10_000:]) == approx_half
    )
    changed = compare_with_edited(lambda text: f"{text[:9_000]}#{text[9_001:]}")
    shifted = compare_with_edited(lambda text: f"A new opening. {text}")
    assert min(changed + shifted) > 0.8
    # An edited chunk hashes to the same signature character with probability 1/64.
    assert (changed + shifted).count(1) < 5


def test_unrelated_repetitive_texts_have_low_similarity(spark):
    text_fingerprints = [fingerprint(make_repetitive_text(seed)) for seed in range(40)]
    similarities = compute_similarities(
        spark, itertools.combinations(text_fingerprints, 2)
    )
    assert max(similarities) < 0.5 and sum(similarities) / len(similarities) < 0.15


def test_chunk_boundaries_resynchronise_in_small_vocabulary_text(spark):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(prose(seed, 3).split(), k=3_000)) for seed in range(20)
    ]
    pairs = [
        (fingerprint(text), fingerprint(f"A new opening. {text}")) for text in texts
    ]
    assert min(compute_similarities(spark, pairs)) > 0.8


def test_large_text_fingerprint_depends_on_suffix_and_has_bounded_length():
    text = prose(1, 3_000) * 60
    assert len({fingerprint(text + suffix) for suffix in "abcdef"}) > 3
    assert all(len(fingerprint(prose(seed, 4) * 2_000)) < 600 for seed in range(200))


def test_fingerprint_is_independent_of_batch_size(monkeypatch):
    text = prose(3, 400)
    expected = fingerprint(text)
    monkeypatch.setattr(fingerprints, "_STRETCH_CHARS", 37)
    assert fingerprint(text) == expected


def reference_fingerprint(text):
    """Compute the fingerprint from its definition, character by character with Python integers."""
    mask = 2**32 - 1
    multiplier = 0x9E3779B1
    hashes = []
    for end in range(1, len(text) + 1):
        value = 1
        for character in text[max(end - 7, 0) : end].rjust(7, "\0"):
            value = (value + ord(character)) * multiplier & mask
        hashes.append((value ^ value >> 15) * multiplier & mask)
    prefix_sums = [0, *itertools.accumulate(hashes)]

    def compute_signature(block_size):
        triggers = [
            i for i, value in enumerate(hashes[:-1]) if value < 2**32 // block_size
        ]
        ends = [
            i + 1
            for i in triggers
            if hashes[i] not in hashes[max(i - block_size + 1, 0) : i]
        ]
        boundaries, signature = [0], ""
        for end in [*ends, len(text)] if text else []:
            while end - boundaries[-1] > 2 * block_size:
                candidates = range(
                    boundaries[-1] + block_size + 1, boundaries[-1] + 2 * block_size + 1
                )
                ranks = [
                    (
                        hashes[i - 1],
                        prefix_sums[i] - prefix_sums[i - block_size] & mask,
                        i,
                    )
                    for i in candidates
                ]
                boundaries.append(min(ranks)[2])
            boundaries.append(end)
        chunk_hashes = [
            prefix_sums[b] - prefix_sums[a] & mask
            for a, b in itertools.pairwise(boundaries)
        ]
        for chunk_hash, run in itertools.groupby(chunk_hashes):
            for _, shift in zip(run, itertools.cycle([26, 20, 14, 8, 2])):
                signature += f"{string.ascii_letters}{string.digits}+/"[
                    chunk_hash * multiplier >> shift & 63
                ]
        return signature

    sizes = (3 << exponent for exponent in itertools.count())
    block_size = next(
        size
        for size in sizes
        if 64 * size >= len(text) and len(compute_signature(size)) <= 256
    )
    return f"{block_size}:{compute_signature(block_size)}:{compute_signature(2 * block_size)}"


def test_fingerprints_match_reference_implementation(spark):
    rows = [
        *make_edge_case_rows(),
        *[(n, prose(n, 3**n) * (7 - n)) for n in range(7)],
        (7, "ab" * 900 + "c"),
    ]
    result_df = with_fingerprint(make_documents_df(spark, rows)).select(
        "doc_id", "fingerprint"
    )
    assert sort_rows(result_df) == sort_rows(
        (doc_id, reference_fingerprint(text or "")) for doc_id, text in rows
    )


def test_with_fingerprint_handles_edge_case_rows(spark):
    result_df = with_fingerprint(
        make_documents_df(spark, make_edge_case_rows()), output="hash"
    ).select("doc_id", "hash")
    assert sort_rows(result_df) == sort_rows(
        (doc_id, fingerprint(text or "")) for doc_id, text in make_edge_case_rows()
    )
    assert fingerprint("") == "3::"
    assert with_fingerprint(make_documents_df(spark, [])).isEmpty()
