import hashlib
import random
from collections import Counter
from itertools import groupby

import pytest

from matchframe.llm import queries, repeats
from matchframe.llm.documents import read_table
from matchframe.llm.suffix_index import SuffixIndex
from tests.llm.corpus import make_documents_df, sort_rows, make_edge_case_rows, prose


def brute_force(rows, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    ngram_counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        runs = [
            list(run)
            for masked, run in groupby(range(len(text)), mask.__getitem__)
            if masked
        ]
        cleaned = bytes(byte for byte, masked in zip(text, mask) if not masked)
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], cleaned


def collect_results(df):
    return sort_rows(
        (doc_id, size, list(map(tuple, spans)), bytes(cleaned))
        for doc_id, size, spans, cleaned in df.collect()
    )


def test_removes_only_repeats_that_reach_min_length(spark):
    at_threshold = "".join(map(str, range(100, 166))) + "ab"
    below_threshold = "9z" * 99
    passage = prose(0, 60)
    rows = [
        (1, f"{prose(1, 50)}<{at_threshold}>{prose(2, 50)}"),
        (2, f"{prose(3, 50)}[{at_threshold}]"),
        (3, f"<{below_threshold}q>{prose(4, 50)}"),
        (4, f"{prose(5, 50)}[{below_threshold}q]"),
        (5, f"{passage} {prose(6, 40)} {passage}"),
        (6, prose(7, 90)[:150]),
        (7, prose(7, 90)[150:300]),
        (8, prose(7, 90)),
        *make_edge_case_rows(),
    ]
    result = collect_results(
        repeats.remove_repeats(make_documents_df(spark, rows), batches=3)
    )
    assert result == sort_rows(brute_force(rows, 200))
    removed_bytes = {doc_id: size - len(cleaned) for doc_id, size, _, cleaned in result}
    assert [removed_bytes[doc_id] for doc_id in (1, 2, 3, 4, 6, 7, 8)] == [
        200,
        200,
        0,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(("length", "crowd"), [(3, 1_000), (14, 2), (70, 1)])
def test_splitting_hot_keys_preserves_results(spark, folder, length, crowd):
    rng = random.Random(length)
    fragments = [
        "".join(rng.choices("ab\0", k=rng.randint(1, 2 * length))) for _ in range(12)
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(0, 5))))
        for doc_id in range(40)
    ]
    index = SuffixIndex(folder, length, shards=2)
    corpus_df = make_documents_df(spark, rows)
    index.add("all", corpus_df)
    result_df = repeats.remove_spans(
        corpus_df, repeats.find_repeated_spans(index, corpus_df, crowd)
    )
    assert collect_results(result_df) == sort_rows(brute_force(rows, length))


def test_hot_passage_produces_bounded_rows_per_excerpt(spark, monkeypatch):
    passage = prose(0, 60)
    original_split = repeats.split_at_pivots
    counts = []
    rows = [
        (n, f"{prose(2 * n, 30)} {passage} {prose(2 * n + 1, 30)}")
        for n in range(1, 1_501)
    ]
    rows += rows[:3]

    def spy_split(excerpts, sampling):
        resolved_df, remaining_df = original_split(excerpts, sampling)
        counts.append((excerpts.count(), resolved_df.count() + remaining_df.count()))
        return resolved_df, remaining_df

    monkeypatch.setattr(repeats, "split_at_pivots", spy_split)
    result_df = repeats.remove_repeats(make_documents_df(spark, rows), batches=1)
    assert collect_results(result_df) == sort_rows(brute_force(rows, 200))
    input_counts, output_counts = zip(*counts)
    assert (
        input_counts[0] > repeats.HOT_KEY_THRESHOLD
        and sum(output_counts) < 4 * input_counts[0]
    )


def test_index_levels_merge_in_powers_of_two_and_persist_across_restarts(spark, folder):
    rows = [
        (doc_id, f"{prose(doc_id, 40)} {prose(doc_id % 3 + 10, 30)}")
        for doc_id in range(5)
    ]
    sizes = []
    for row in rows:
        folder.next_version().created()
        index = SuffixIndex(folder, 100, shards=2)
        index.add(f"batch {row[0]}", make_documents_df(spark, [row]))
        sizes.append(index.level_sizes)
    index.add("batch 2", make_documents_df(spark, rows[2:3]))
    assert sizes == [[1], [2], [2, 1], [4], [4, 1]] and index.level_sizes == [4, 1]
    corpus_df = make_documents_df(spark, rows)
    result_df = repeats.remove_spans(
        corpus_df, repeats.find_repeated_spans(index, corpus_df)
    )
    assert collect_results(result_df) == sort_rows(brute_force(rows, 100))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
    with pytest.raises(ValueError, match="100 bytes"):
        SuffixIndex(folder, 50)


def test_finds_repeat_spanning_block_boundary(spark):
    text = random.Random(1).randbytes(600_000).hex()
    rows = [(1, text), (2, f"<{text[2**20 - 150 : 2**20 + 150]}>")]
    result_df = repeats.remove_repeats(make_documents_df(spark, rows), batches=1)
    assert [row[2] for row in collect_results(result_df)] == [
        [(2**20 - 150, 2**20 + 150)],
        [(1, 301)],
    ]


def test_handles_empty_input(spark):
    assert repeats.remove_repeats(make_documents_df(spark, []), batches=2).isEmpty()


def test_report_matches_brute_force(spark, tiny_dir):
    rows = read_table(spark, tiny_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            size,
            size - len(cleaned),
            len(spans),
            hashlib.sha256(cleaned).hexdigest(),
        )
        for doc_id, size, spans, cleaned in brute_force(rows, 200)
    ]
    assert sort_rows(queries.repeated_passages(spark, tiny_dir)) == sort_rows(expected)
