"""Approximate maximum inner product search using learned partitions.

A `Router` is trained on a bounded sample and assigns every row to the most likely of up to 64
partitions. An oversized partition is split recursively by its own router, trained in a task on a
sample of its rows. Leaf partition sizes are therefore independent of the total row count, and the
driver holds only the root router.

A query is routed to its most likely leaf partitions, whose rows are ranked by exact inner product.
The number of probes is calibrated: ground truth for a bounded sample of the queries is computed by
brute force against all rows, and the search probes enough partitions to reach the target recall on
that sample.

Each partition is searched in tiles of bounded size, so a partition skewed in rows or queries is
spread over many tasks. Each tile emits only its top k per query; the full set of query-candidate
pairs is never materialised as rows.

Rows have a `vec_id` and an `embedding`. Rows with a null id are ignored, as are vectors that are
null, empty, zero or contain a null or non-finite component. Vectors of different lengths are padded
with zeros. A query never matches rows with its own id. Rows that share an id are separate
candidates; queries that share an id are deduplicated to the lexicographically smallest vector. Ties
are broken by the smaller id. The result is empty if there are no rows or no queries.
"""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchframe.llm.routing import Router, rank_within_groups
from matchframe.llm.staging import stage
from matchframe.session import create_local_dataframe
from matchframe.sources.folders import Folder

NEIGHBOURS = 20
TARGET_RECALL = 0.95
# Maximum sample sizes for training a router and for measuring recall.
SAMPLE_ROWS = 16_384
CALIBRATION_QUERIES = 512
# Approximate target partition size. Partitions with more than twice as many rows are split.
PARTITION_ROWS = 2_048
TILE_ROWS = 32_768

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, part long"
_PROBE_SCHEMA = "query_id long, part long, likelihood double, held long, turn long"
_STATE_FILE = "index.json"
# A partition id is its parent's id followed by `_HALVINGS` bits; nine levels fit into a long.
_HALVINGS, _ROOT, _MOST_LEVELS = 6, 1, 9
_LEAST_SAMPLED, _MOST_SAMPLED = 16, 256
_MAX_SCORES_PER_BATCH = 1_000_000

_log = logging.getLogger(__name__)


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = NEIGHBOURS,
    recall: float = TARGET_RECALL,
) -> DataFrame:
    """Index `embeddings` and return each query's top `count` neighbours; see `VectorIndex.search`."""
    if (index := VectorIndex.build(embeddings)) is None:
        return create_local_dataframe(embeddings.sparkSession, [], _RESULT_SCHEMA)
    return index.search(queries, count, index.probes_for(queries, count, recall))


@dataclass(frozen=True)
class VectorIndex:
    """All valid `rows` with their leaf partition (`part`), and the tree of routers that assigns it."""

    rows: DataFrame
    root: Router
    root_sizes: np.ndarray
    levels: Sequence[DataFrame]
    """Per non-root level: each split `part`, its router's parameters (`numbers`) and child `sizes`."""

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        part_rows: int = PARTITION_ROWS,
    ) -> VectorIndex | None:
        """Index all valid rows, or return None if there are none.

        A router has at most one partition per 16 sampled rows. Rows that no router can separate,
        such as duplicate vectors, stay in one partition.
        """
        vectors = _filter_valid_embeddings(embeddings)
        total, dimensions = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        if not total:
            return None
        sample = _to_vector_matrix(
            _sample_by_hash(vectors, sample_rows, total, "graph")["vector"], dimensions
        )
        root = Router.fit(sample, _count_bisections(len(sample), 2**_HALVINGS))

        @F.arrow_udf("long")
        def assign_partition(column: pa.Array) -> pa.Array:
            return pa.array(
                _ROOT << _HALVINGS
                | root.scores(_to_vector_matrix(column, dimensions)).argmax(1)
            )

        rows = stage(vectors.withColumn("part", assign_partition("vector"))).rows
        leaf_dfs = []
        levels = []
        root_sizes = np.array(_partition_sizes_by_parent(rows).first()["sizes"])
        while root_sizes.max() > 2 * part_rows and len(levels) < _MOST_LEVELS:
            if (
                routers := _fit_routers(rows, dimensions, sample_rows, part_rows)
            ).isEmpty():
                break
            leaf_dfs.append(
                rows.join(routers, "part", "left_anti").select(*rows.columns)
            )
            rows = stage(_route_to_partitions(rows, routers, dimensions)).rows
            levels.append(
                stage(routers.join(_partition_sizes_by_parent(rows), "part")).rows
            )
        if leaf_dfs:
            rows = stage(reduce(DataFrame.union, leaf_dfs, rows)).rows
        return cls(rows, root, root_sizes, levels)

    def save(self, folder: Folder) -> None:
        """Save the index as a new version in `folder`, committed only once fully written."""
        version = folder.next_version()
        for i, table in enumerate([self.rows, *self.levels]):
            table.write.parquet((version / f"table-{i}").path)
        root_state = self.root.to_numbers(), self.root.dimensions
        version.write_text(
            _STATE_FILE,
            json.dumps([root_state, self.root_sizes.tolist(), len(self.levels)]),
        )

    @classmethod
    def load(cls, folder: Folder) -> VectorIndex:
        if (version := folder.latest_version(_STATE_FILE)) is None:
            raise FileNotFoundError(f"no vector index is saved in {folder.path}")
        root_state, sizes, depth = json.loads(version.read_text(_STATE_FILE))
        paths = [(version / f"table-{i}").path for i in range(depth + 1)]
        rows, *levels = map(folder.spark.read.parquet, paths)
        return cls(rows, Router.from_numbers(*root_state), np.array(sizes), levels)

    def probes_for(
        self,
        queries: DataFrame,
        count: int = NEIGHBOURS,
        recall: float = TARGET_RECALL,
        trials: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return a probe count that reaches the target `recall` on a sample of `trials` queries."""
        unique_queries = _deduplicate_queries(queries)
        dimensions = self.root.dimensions
        query_sample = _sample_by_hash(
            unique_queries, trials, unique_queries.count(), "trials"
        )

        def search_exact(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _top_k_in_tile(
                    query_sample, pa.table(batch), count, dimensions
                ).to_batches()

        def compute_recall_curve(probes: int) -> np.ndarray:
            probe_df = self._visits(
                queries.sparkSession.createDataFrame(query_sample), 0, probes
            )
            hit_counts = (
                ground_truth.join(probe_df, ["query_id", "part"])
                .groupBy("turn")
                .count()
            )
            hits_by_rank = dict(hit_counts.collect())
            return (
                np.cumsum([hits_by_rank.get(rank, 0) for rank in range(1, probes + 1)])
                / total
            )

        with stage(
            _rank_top_k(self.rows.mapInArrow(search_exact, _CANDIDATE_SCHEMA), count)
        ) as ground_truth:
            if not (total := ground_truth.count()):
                return 1
            probes, recall = 2**_HALVINGS, min(recall, 1.0)
            while (curve := compute_recall_curve(probes))[-1] < recall:
                probes *= 4
            probes = int(np.searchsorted(curve, recall)) + 1
            # Recheck recall: a narrower beam may prune a partition whose children would rank highly.
            while self.levels and (curve := compute_recall_curve(probes))[-1] < recall:
                probes = math.ceil(probes * 1.5)
        _log.info("probing %d parts for a recall of %.3f", probes, curve[probes - 1])
        return probes

    def search(
        self, queries: DataFrame, count: int, probes: int, tile_rows: int = TILE_ROWS
    ) -> DataFrame:
        """Return query_id, 1-based rank, vec_id and exact score of the top rows in the probed partitions.

        A query probes additional partitions if needed to return `count` rows.
        """
        unique_queries = stage(_deduplicate_queries(queries)).rows
        dimensions = self.root.dimensions
        probe_df = stage(
            self._visits(unique_queries, count, probes).select("query_id", "part")
        ).rows

        def rerank(query_tile: pa.Table, candidate_tile: pa.Table) -> pa.Table:
            return _top_k_in_tile(query_tile, candidate_tile, count, dimensions)

        candidates = _apply_to_tile_pairs(
            probe_df, self.rows, rerank, _CANDIDATE_SCHEMA, unique_queries, tile_rows
        )
        return _rank_top_k(candidates, count).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _visits(self, queries: DataFrame, count: int, probes: int) -> DataFrame:
        """Select each query's leaf partitions by beam search; `turn` is the probe rank."""
        root = self.root
        root_sizes = self.root_sizes
        dimensions = self.root.dimensions

        def probe_root(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _select_probe_partitions(
                    batch, _ROOT, root, root_sizes, count, probes
                ).to_batches()

        def probe_children(query_tile: pa.Table, router_tile: pa.Table) -> pa.Table:
            (row,) = router_tile.to_pylist()
            router = Router.from_numbers(row["numbers"], dimensions)
            return _select_probe_partitions(
                query_tile, row["part"], router, np.array(row["sizes"]), count, probes
            )

        probe_df = queries.mapInArrow(probe_root, _PROBE_SCHEMA)
        query_window = Window.partitionBy("query_id").orderBy(
            F.desc("likelihood"), "part"
        )
        candidates_before = F.sum("held").over(query_window) - F.col("held")
        for routers in self.levels:
            probe_df = stage(probe_df).rows
            leaf_probes = probe_df.join(routers, "part", "left_anti")
            probe_df = (
                leaf_probes.unionByName(
                    _apply_to_tile_pairs(
                        probe_df, routers, probe_children, _PROBE_SCHEMA, queries
                    )
                )
                .withColumn("turn", F.row_number().over(query_window))
                .where(F.col("turn") <= max(probes, count + 1))
                .withColumn(
                    "due", (F.col("turn") <= probes) | (candidates_before <= count)
                )
                .where("due")
                .drop("due")
            )
        return probe_df


def _count_bisections(sample_size: int, target_partitions: float) -> int:
    max_bisections = math.floor(math.log2(max(sample_size / _LEAST_SAMPLED, 1)))
    return min(max_bisections, math.ceil(math.log2(target_partitions)), _HALVINGS)


def _fit_routers(
    df: DataFrame, dimensions: int, sample_rows: int, part_rows: int
) -> DataFrame:
    """Return fitted router parameters (`numbers`) for each oversized `part` that can be split."""

    def fit_router(sample: pa.Table) -> pa.Table:
        vectors = _to_vector_matrix(sample.sort_by("draw")["vector"], dimensions)[
            :sample_rows
        ]
        target_partitions = sample["count"][0].as_py() / part_rows
        router = Router.fit(vectors, _count_bisections(len(vectors), target_partitions))
        is_splittable = len(np.unique(router.scores(vectors).argmax(axis=1))) > 1
        router_table = pa.table(
            {"part": sample["part"][:1], "numbers": [router.to_numbers()]}
        )
        return router_table if is_splittable else router_table[:0]

    oversized_partitions = stage(
        df.groupBy("part").count().where(F.col("count") > 2 * part_rows)
    ).rows
    sample_size = F.least(
        F.lit(sample_rows), _MOST_SAMPLED * F.col("count") / part_rows
    )
    hashed = df.join(oversized_partitions, "part").withColumn(
        "draw", F.xxhash64("part", "vector")
    )
    sample = (
        hashed.where(F.pmod("draw", "count") < sample_size).drop("vec_id").distinct()
    )
    routers = sample.groupBy("part").applyInArrow(
        fit_router, "part long, numbers array<double>"
    )
    return stage(routers).rows


def _route_to_partitions(
    df: DataFrame, routers: DataFrame, dimensions: int
) -> DataFrame:
    """Return the rows whose partition has a router, each assigned to its most likely child."""

    def route(vector_tile: pa.Table, router_tile: pa.Table) -> pa.Table:
        (row,) = router_tile.to_pylist()
        router = Router.from_numbers(row["numbers"], dimensions)
        child_indices = router.scores(
            _to_vector_matrix(vector_tile["vector"], dimensions)
        ).argmax(axis=1)
        partition_ids = row["part"] << _HALVINGS | child_indices
        return vector_tile.select(["vec_id", "vector"]).append_column(
            "part", pa.array(partition_ids)
        )

    return _apply_to_tile_pairs(df, routers, route, df.schema)


def _partition_sizes_by_parent(df: DataFrame) -> DataFrame:
    """Return each parent partition's row count per possible child, with 0 for empty children."""
    child_index = F.col("part") % 2**_HALVINGS
    counts = df.groupBy("part").count()
    by_parent = counts.groupBy(F.shiftright("part", _HALVINGS).alias("parent"))
    child_counts = by_parent.agg(
        F.map_from_entries(F.collect_list(F.struct(child_index, "count"))).alias(
            "known"
        )
    )
    sizes_expr = f"transform(sequence(0L, {2**_HALVINGS - 1}), own -> nvl(known[own], 0)) AS sizes"
    return child_counts.selectExpr("parent AS part", sizes_expr)


def _select_probe_partitions(
    queries: pa.Table,
    parent_id: int,
    router: Router,
    sizes: np.ndarray,
    count: int,
    probes: int,
) -> pa.Table:
    """Select each query's top `probes` child partitions, adding more until they exceed `count` rows."""
    non_empty = np.flatnonzero(sizes)
    scores = router.scores(_to_vector_matrix(queries["vector"], router.dimensions))[
        :, non_empty
    ]
    if "likelihood" in queries.column_names:
        scores += queries["likelihood"].to_numpy()[:, None]
    ranking = np.argsort(-scores, axis=1, kind="stable")
    ranked_sizes = sizes[non_empty][ranking]
    rows, ranks = np.nonzero(
        (np.arange(len(non_empty)) < probes)
        | (ranked_sizes.cumsum(1) - ranked_sizes <= count)
    )
    selected = ranking[rows, ranks]
    return pa.table(
        {
            "query_id": queries["query_id"].take(rows),
            "part": parent_id << _HALVINGS | non_empty[selected],
            "likelihood": scores[rows, selected],
            "held": ranked_sizes[rows, ranks],
            "turn": ranks + 1,
        }
    )


def _apply_to_tile_pairs(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    queries: DataFrame | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Split both sides of each `part` into tiles by hash, and apply `func` to every left-right pair.

    Left-side rows are counted before the vectors from `queries` are joined on.
    """
    hash_keys = {"left": left.columns[0], "right": right.columns[0]}
    tile_counts = [
        df.groupBy("part").agg(F.ceil(F.count("*") / tile_rows).alias(f"{side}_tiles"))
        for side, df in zip(hash_keys, (left, right), strict=True)
    ]
    grid = stage(tile_counts[0].join(tile_counts[1], "part")).rows

    def group_by_tile(df: DataFrame, side: str, other_side: str) -> GroupedData:
        tiled = df.join(grid, "part").select(
            *df.columns,
            F.pmod(F.xxhash64(hash_keys[side]), f"{side}_tiles").alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_side}_tiles") - 1)).alias(
                f"{other_side}_tile"
            ),
        )
        return tiled.groupBy("part", "left_tile", "right_tile")

    left_groups = group_by_tile(
        left if queries is None else left.join(queries, "query_id"), "left", "right"
    )
    return left_groups.cogroup(group_by_tile(right, "right", "left")).applyInArrow(
        func, schema
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding AS vector")
    # Spark orders NaN above every number, so the upper bound check also rejects NaN.
    min_value = F.array_min("vector")
    max_value = F.array_max("vector")
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~F.exists("vector", F.isnull)
    )
    return df.where(
        F.isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    by_id = _filter_valid_embeddings(queries).groupBy(F.col("vec_id").alias("query_id"))
    return by_id.agg(F.min("vector").alias("vector"))


def _sample_by_hash(df: DataFrame, size: int, total_rows: int, salt: str) -> pa.Table:
    """Sample up to `size` rows by hash, so that the result is deterministic across runs."""
    row_hash = F.xxhash64(F.lit(salt), *df.columns)
    prefilter = F.pmod(row_hash, F.lit(max(total_rows, 1))) < 2 * size + 100
    return df.where(prefilter).orderBy(row_hash).limit(size).toArrow()


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    query_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(query_window)).where(
        F.col("rank") <= count
    )


def _to_vector_matrix(
    column: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to `dimensions`."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix[:, :dimensions]


def _top_k_in_tile(
    query_tile: pa.Table, candidate_tile: pa.Table, count: int, dimensions: int
) -> pa.Table:
    """Return each query's top `count` candidates in a tile, as `_CANDIDATE_SCHEMA` rows."""
    queries, vectors = (
        _to_vector_matrix(tile["vector"], dimensions)
        for tile in (query_tile, candidate_tile)
    )
    query_ids = query_tile["query_id"].to_numpy()
    ids = candidate_tile["vec_id"].to_numpy()
    # Among duplicate vectors, only those with the smallest ids can be in any query's top k.
    _, vector_groups = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )
    unique_pairs, inverse = np.unique([vector_groups, ids], axis=1, return_inverse=True)
    eligible = np.flatnonzero(rank_within_groups(*unique_pairs)[inverse] <= count)
    vectors = vectors[eligible]
    ids = ids[eligible]
    partition_ids = candidate_tile["part"].to_numpy()[eligible]

    # Rounding in a matrix product varies by position, so use it only to shortlist candidates.
    tolerance = 1e-12 * np.abs(queries).sum(axis=1) * np.abs(vectors).max(initial=0)
    batch_size = _MAX_SCORES_PER_BATCH // (len(ids) + 1) + 1
    kth = max(len(ids) - count, 0)
    results = [(query_ids[:0], ids[:0], tolerance[:0], partition_ids[:0])]
    for start in range(0, len(queries) if len(ids) else 0, batch_size):
        batch = slice(start, start + batch_size)
        is_not_self = query_ids[batch, None] != ids
        approx_scores = np.where(is_not_self, queries[batch] @ vectors.T, -np.inf)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance[batch]
        rows, cols = np.nonzero(is_not_self & (approx_scores >= threshold[:, None]))
        components = zip(queries[batch].T, vectors.T, strict=True)
        scores = sum(
            query_values[rows] * vector_values[cols]
            for query_values, vector_values in components
        )
        order = np.lexsort([ids[cols], -scores, rows])
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
        cols = cols[top_k]
        results.append(
            (
                query_ids[batch][rows[top_k]],
                ids[cols],
                scores[top_k],
                partition_ids[cols],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["query_id", "vec_id", "score", "part"],
    )
