import hashlib
import random
import re

import numpy as np
import pytest

from matchframe.llm.periodic_runs import find_runs, summarise_runs
from matchframe.llm.substrings import SuffixArray, WaveletTree
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_runs(words, min_words=6, min_repeats=4):
    """Find periodic runs by checking every period at every word position."""
    codes = np.unique(words, return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // min_repeats + 1):
        matches = np.r_[False, codes[period:] == codes[:-period], False]
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        long_enough = ends + period - starts >= max(min_words, min_repeats * period)
        for start, end in zip(starts[long_enough].tolist(), ends[long_enough].tolist()):
            runs.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in runs.items()), key=lambda run: run[::2]
    )


def brute_force(rows, **limits):
    for doc_id, text in rows:
        words = split_words(text)
        runs = reference_runs(words, **limits)
        removed = {
            i
            for start, length, period in runs
            for i in range(start + period, start + length)
        }
        yield doc_id, len(words), runs, " ".join(
            w for i, w in enumerate(words) if i not in removed
        )


def reference_summary(rows):
    for doc_id, _, runs, collapsed in brute_force(rows):
        longest = min(runs, key=lambda run: (-run[1], run), default=None)
        stats = (*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4
        runs_csv = "".join(
            f"{start},{length},{period}\n" for start, length, period in runs
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, collapsed)
        ]
        yield doc_id, len(runs), *stats, *digests


def collect_runs(df):
    return sort_rows(
        (doc_id, n_words, list(map(tuple, runs)), collapsed)
        for doc_id, n_words, runs, collapsed in df.collect()
    )


def make_nested_repeats(rng, depth):
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    unit = [
        word
        for _ in range(rng.randint(1, 2))
        for word in make_nested_repeats(rng, depth - 1)
    ]
    return (unit * 14)[: rng.randint(1, len(unit) * (14 if depth == 1 else 6))]


def test_range_successors_match_linear_scan():
    rng = np.random.default_rng(1)
    values = rng.integers(0, 64, 200, dtype=np.int32)
    ranges = np.sort(rng.integers(0, 201, (2, 3_000)), 0)
    lower_bounds = rng.integers(0, 70, 3_000)
    expected = [
        min(values[a:b][values[a:b] >= x], default=-1)
        for a, b, x in zip(*ranges, lower_bounds)
    ]
    assert WaveletTree(values).successor(ranges, lower_bounds).tolist() == expected


def test_suffixes_are_sorted():
    symbols = [*random.Random(2).choices([1, 2], k=100), *[1, 2] * 40, 0]
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert SuffixArray(np.array(symbols)).order.tolist() == expected


def test_run_requires_six_words_and_four_repeats(spark):
    rows = [
        (1, "x " * 5),
        (2, "so x x x\tx\n x x y"),
        (3, "a b " * 3 + "a"),
        (4, "a b " * 4 + "a"),
    ]
    assert collect_runs(find_runs(make_documents_df(spark, rows))) == [
        (1, 5, [], "x x x x x"),
        (2, 8, [(1, 6, 1)], "so x y"),
        (3, 7, [], "a b a b a b a"),
        (4, 9, [(0, 9, 2)], "a b"),
    ]


@pytest.mark.parametrize("limits", [{}, {"min_words": 1, "min_repeats": 5}])
def test_nested_and_overlapping_runs_match_brute_force(spark, limits):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(make_nested_repeats(rng, 1 + doc_id % 4)))
        for doc_id in range(1_500)
    ]
    # In these rows each block occurs many times in its window, but only one offset is the period.
    rows += [
        (-size, "b " * (size % 7) + ("a " * size + "b ") * 4) for size in range(1, 140)
    ]
    result = collect_runs(find_runs(make_documents_df(spark, rows), **limits))
    assert result == sort_rows(brute_force(rows, **limits))


def test_handles_edge_case_rows_and_long_periods(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "same " * 3),
        (2, "same " * 3),
        (3, f"{prose(1, 3_000)} " * 5),
    ]
    runs_df = find_runs(make_documents_df(spark, rows))
    assert collect_runs(runs_df) == sort_rows(brute_force(rows))
    assert sort_rows(summarise_runs(runs_df)) == sort_rows(reference_summary(rows))


def test_handles_empty_input_and_blank_text(spark):
    assert find_runs(make_documents_df(spark, [])).isEmpty()
    assert collect_runs(find_runs(make_documents_df(spark, [(1, " ")]))) == [
        (1, 0, [], "")
    ]
