"""Distributed connected components using iterative local contraction.

Each iteration merges every node into the smallest node among itself and its neighbours. The merged
node IDs are then pseudorandomly permuted, so each iteration uses a new ordering and the algorithm
converges in a logarithmic number of iterations (Lacki, Mirrokni and Wlodarczyk, 2018). A node's
neighbours are only aggregated, never collected into an adjacency list.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.batches import map_batches
from matchframe.llm.staging import stage

EDGE_SCHEMA = "a long, b long"


def compute_star_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each node to its component's smallest node, preserving connectivity."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return nodes[has_parent], nodes[roots[has_parent]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an opaque `component` label for each `node` with an edge (a, b) to another node."""
    leaders_by_step = []
    remaining = stage(edges.where("a != b"))
    while not leaders_by_step or not remaining.rows.isEmpty():
        with remaining as edges, stage(
            map_batches(edges, _sparsify_edges, EDGE_SCHEMA)
        ) as star_edges:
            leaders_by_step.append(stage(_select_leaders(star_edges)).rows)
            remaining = stage(_contract_edges(star_edges, leaders_by_step[-1]))
    remaining.discard()

    labels = None
    for step, leaders in reversed(list(enumerate(leaders_by_step))):
        component = F.struct(F.lit(step).alias("step"), "leader")
        if labels is not None:
            leader_labels = stage(labels.withColumnRenamed("node", "leader")).rows
            leaders = leaders.join(leader_labels, "leader", "left")
            component = F.coalesce("component", component)
        labels = leaders.select("node", component.alias("component"))
    return labels


def _sparsify_edges(batch):
    yield compute_star_edges(batch["a"].to_numpy(), batch["b"].to_numpy())


def _select_leaders(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("low")
    )
    return endpoints.groupBy("node").agg(_xorshift(F.min("low")).alias("leader"))


def _xorshift(node_id: Column) -> Column:
    """Apply one xorshift step. The mapping is bijective, so distinct IDs never collide."""
    node_id = node_id.bitwiseXOR(F.shiftleft(node_id, 21))
    node_id = node_id.bitwiseXOR(F.shiftrightunsigned(node_id, 35))
    return node_id.bitwiseXOR(F.shiftleft(node_id, 4))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return edges.select("new_a", "new_b").toDF("a", "b").where("a != b")
