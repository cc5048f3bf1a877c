import random
from itertools import combinations

import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from matchframe.llm import queries, simhash
from matchframe.llm.components import connected_components
from matchframe.llm.documents import read_table
from matchframe.llm.hamming import find_near_duplicate_edges
from matchframe.session import create_local_dataframe
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    prose,
    min_non_null,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_near_pairs(values, radius):
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def brute_force(rows):
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_near_pairs(values, 3))
    return [
        (
            doc_id,
            v,
            min_non_null(i for i, other in fingerprints if other in components[v]),
        )
        for doc_id, v in fingerprints
    ]


def test_batch_fingerprints_match_per_text_reference():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aZé \t\n\x0e\x08", k=size % 25)) for size in range(500)
    ]
    texts += [
        *(text or "" for _, text in make_edge_case_rows()),
        "same " * 140_000,
        prose(0, 70_000),
        "",
    ]
    actual = simhash.simhash_batch(
        pa.array(["not in the slice", *texts], pa.binary())[1:]
    )
    assert actual.tolist() == [
        to_signed_int64(reference_simhash(text)) for text in texts
    ]
    assert simhash.simhash_batch(pa.array([], pa.binary())).tolist() == []


@pytest.mark.parametrize(
    ("radius", "cell_limit"),
    [(0, 10**6), (1, 10**6), (2, 10**6), (3, 10**6), (3, 150), (4, 3_000)],
)
def test_near_duplicate_edges_yield_same_components_as_brute_force(
    spark, radius, cell_limit
):
    rng, values = random.Random(radius), set()
    for size in [2] * 250 + [60]:
        centre = rng.getrandbits(64)
        bit_flips = (rng.sample(range(64), rng.randint(1, 5)) for _ in range(size - 1))
        values |= {
            to_signed_int64(centre),
            *(
                to_signed_int64(centre ^ sum(1 << b for b in bits))
                for bits in bit_flips
            ),
        }
    values |= {0, -1, -(2**63), 7, to_signed_int64(7 << 61)}
    df = create_local_dataframe(spark, [(value,) for value in values], "value long")
    edges = find_near_duplicate_edges(df, radius, cell_limit).collect()
    assert reference_components(values, edges) == reference_components(
        values, find_near_pairs(values, radius)
    )


def test_connected_components_of_path_and_star_graphs_spanning_batches(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 4})
    edges = [
        *[(i, i + 1) for i in range(60)],
        *[(500, i) for i in range(100, 140)],
        (-1, -2),
    ]
    random.Random(1).shuffle(edges)
    labels = dict(
        connected_components(
            create_local_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    actual = {a: frozenset(b for b in labels if labels[a] == labels[b]) for a in labels}
    assert actual == reference_components(
        {node for edge in edges for node in edge}, edges
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_per_group(spark):
    base_text = prose(1, 1_500)
    near_duplicates = [
        (doc_id, f"{base_text} {prose(doc_id, 2)}") for doc_id in range(10, 20)
    ]
    rows = [
        *near_duplicates,
        (1, "Two Words"),
        (2, "two\twords"),
        (3, "É b c"),
        (4, "é b c"),
        *make_edge_case_rows(),
    ]
    corpus_df = make_documents_df(spark, rows)
    expected = brute_force(rows)
    groups_df = simhash.find_near_duplicate_groups(corpus_df)
    assert sort_rows(groups_df) == sort_rows(
        (doc_id, to_signed_int64(value), group) for doc_id, value, group in expected
    )
    assert len({group for _, _, group in expected[:10]}) < 4
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.dtypes == corpus_df.dtypes
    representatives = {
        row for row, (doc_id, _, group) in zip(rows, expected) if doc_id == group
    }
    assert sort_rows(deduplicated_df.select("doc_id", "text")) == sort_rows(
        representatives
    )


def test_shingles_span_block_boundaries():
    text = " ".join(f"w{i}" * 9_000 for i in range(60))
    assert simhash.simhash(text.encode()) == to_signed_int64(reference_simhash(text))


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_report_matches_brute_force(spark, tiny_dir):
    expected = brute_force(
        read_table(spark, tiny_dir).select("doc_id", "text").collect()
    )
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in expected]
    assert sort_rows(queries.near_copies(spark, tiny_dir)) == sort_rows(expected)
