import math

import numpy as np
import pytest

from matchframe.llm import queries
from matchframe.llm.documents import read_table
from matchframe.llm.routing import partition_graph, build_knn_graph
from matchframe.llm.vector_search import VectorIndex, find_nearest_neighbours
from tests.llm.corpus import make_documents_df, sort_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows, query_rows, count):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows])
    for query_id, query in query_rows:
        scores = (vectors * query).cumsum(axis=1)[:, -1] + 0.0
        top_indices = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][
            :count
        ]
        for rank, i in enumerate(top_indices, 1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return len(
        ground_truth
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    ) / len(ground_truth)


def make_clustered_vectors(rows, num_clusters, seed=0):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 24))
    return centroids[np.arange(rows) % num_clusters] + 0.4 * rng.normal(size=(rows, 24))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(make_clustered_vectors(2_000, 16), 10)
    partition_ids = partition_graph(neighbours, 3)
    assert np.bincount(partition_ids).tolist() == [250] * 8
    assert (partition_ids[neighbours] == partition_ids[:, None]).mean() > 0.85


def test_clustered_vectors_need_few_probes(spark):
    rows = list(enumerate(make_clustered_vectors(8_000, 53).tolist()))
    index = VectorIndex.build(make_documents_df(spark, rows, VECTORS_SCHEMA), 3_000)
    query_rows = rows[::10]
    probes = index.probes_for(
        make_documents_df(spark, query_rows[::2], VECTORS_SCHEMA), trials=200
    )
    actual = index.search(
        make_documents_df(spark, query_rows[1::2], VECTORS_SCHEMA), 20, probes
    ).collect()
    assert index.root_sizes.sum() == len(rows) and probes <= len(index.root_sizes) / 8
    assert recall(actual, brute_force(rows, query_rows[1::2], 20)) >= 0.9


def test_large_partitions_are_split_and_reloaded_index_preserves_recall(spark, folder):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(12_000, 5)) @ rng.normal(size=(5, 16))
    rows = list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1)[:, None]).tolist())
    )
    VectorIndex.build(
        make_documents_df(spark, rows, VECTORS_SCHEMA), sample_rows=250, part_rows=200
    ).save(folder)
    index = VectorIndex.load(folder)
    query_rows = rows[::20]
    sizes = [size for _, size in index.rows.groupBy("part").count().collect()]
    assert (
        index.root_sizes.max() > 1_000 and sum(sizes) == len(rows) and max(sizes) <= 400
    )

    probes = index.probes_for(make_documents_df(spark, query_rows[::2], VECTORS_SCHEMA))
    actual = index.search(
        make_documents_df(spark, query_rows[1::2], VECTORS_SCHEMA), 20, probes
    ).collect()
    assert (
        probes < len(sizes) / 8
        and recall(actual, brute_force(rows, query_rows[1::2], 20)) >= 0.9
    )


@pytest.mark.parametrize("part_rows", [2_000, 30])
def test_exhaustive_tiled_search_is_exact_with_ties_and_skew(spark, part_rows):
    vectors = np.random.default_rng(1).integers(-2, 3, (600, 5)) + 0.5
    vectors[::3] = 2.5
    rows = list(enumerate(vectors.tolist(), -300))
    index = VectorIndex.build(
        make_documents_df(spark, rows, VECTORS_SCHEMA), 64, part_rows
    )
    result_df = index.search(
        make_documents_df(spark, rows[::7], VECTORS_SCHEMA), 9, probes=100, tile_rows=50
    )
    assert bool(index.levels) == (part_rows == 30)
    assert sort_rows(result_df) == sort_rows(brute_force(rows, rows[::7], 9))


@pytest.mark.parametrize("sizes", [{}, {"sample_rows": 50, "part_rows": 40}])
def test_search_probes_extra_partitions_to_fill_top_k(spark, sizes):
    vectors_df = make_documents_df(
        spark, list(enumerate(make_clustered_vectors(256, 16).tolist())), VECTORS_SCHEMA
    )
    result_df = VectorIndex.build(vectors_df, **sizes).search(
        vectors_df, count=100, probes=1
    )
    assert result_df.count() == 256 * 100


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 2.0, 0.0]),
        (1, [-3.0, 0.0, 0.0]),
        (2, [1.0, 1.0, 4.0]),
        (2, [1.0, 1.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (1, [-3.0]),
        *valid_rows[2:],
        *enumerate(invalid_vectors, 10),
        (None, [9.0]),
    ]
    df = make_documents_df(spark, rows, VECTORS_SCHEMA)
    assert sort_rows(find_nearest_neighbours(df, df)) == sort_rows(
        brute_force(valid_rows, valid_rows[:3], 20)
    )


@pytest.mark.parametrize(("rows", "asking"), [(0, 1), (1, 1), (2, 0)])
def test_returns_empty_without_candidates_or_queries(spark, rows, asking):
    input_dfs = [
        make_documents_df(spark, [(1, [1.0]), (2, [2.0])][:size], VECTORS_SCHEMA)
        for size in (rows, asking)
    ]
    assert find_nearest_neighbours(*input_dfs).isEmpty()


def test_report_meets_recall_target_on_unclustered_vectors(spark, tiny_dir):
    rows = (
        read_table(spark, tiny_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = list(
        brute_force(rows, [row for row in rows if row.vec_id % 20 == 0], 20)
    )
    actual = queries.nearest_embeddings(spark, tiny_dir).collect()
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
