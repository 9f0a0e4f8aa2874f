"""Distributed connected components for graphs that do not fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vaultloom.operators.skew import skew_join
from vaultloom.storage import materialize

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, checkpoint_dir: str, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``edges`` must have two non-null columns of the same type. Each iteration is materialized in
    ``checkpoint_dir``, which must exist as long as the result is in use. In each iteration, every task
    contracts its edges to one root per local component. Roots assigned to the same node are
    connected, and the edges between them form the next iteration's graph. Roots are chosen by a hash
    that is reseeded each iteration, so even a long chain shrinks by a constant factor each time.
    High-degree nodes do not cause skew: their edges can span tasks, and each task emits the node once.
    """
    edges = edges.toDF("a", "b")
    levels = []
    for seed in count():
        oriented = edges.selectExpr(
            f"IF(xxhash64({seed}, a) < xxhash64({seed}, b), array(b, a), array(a, b)) AS ends"
        ).selectExpr("ends[0] AS a", "ends[1] AS b")
        # Co-locating a node's edges guarantees progress. The initial graph is the largest and
        # is usually already grouped, so skip the shuffle in the first iteration.
        partitioned = oriented.distinct().hint("rebalance", "a") if levels else oriented
        window = "OVER (PARTITION BY node ORDER BY root)"
        roots = materialize(
            _contract_edges(partitioned, seed, edges_in_memory)
            .selectExpr(
                "*",
                f"first(root) {window} AS chosen",
                f"row_number() {window} = 1 AS first",
            )
            .where("first OR root != chosen"),
            checkpoint_dir,
        )
        levels.append(roots.where("first").select("node", "root"))
        edges = roots.where("NOT first").selectExpr("root AS a", "chosen AS b")
        if edges.isEmpty():
            break

    labels = levels.pop().toDF("node", "component")
    for level in reversed(levels):
        labels = skew_join(
            level, labels.toDF("root", "component"), ["root"]
        ).selectExpr("node", "coalesce(component, root) AS component")
    return labels


def _contract_edges(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Map each node to the lowest-ranked ``root`` reachable within each chunk of edges."""

    def contract_chunk(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = pa.Table.from_batches(chunk).columns
        endpoints = pa.concat_arrays(a.chunks + b.chunks).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), np.int64)
        ranks[codes] = np.concatenate([rank_a.to_numpy(), rank_b.to_numpy()])
        rank_order = np.argsort(ranks)
        left, right = np.split(np.argsort(rank_order)[codes], 2)
        parent = np.arange(len(ranks))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            roots_differ = parent[left] != parent[right]
            left = parent[left[roots_differ]]
            right = parent[right[roots_differ]]
        nodes = endpoints.dictionary.take(rank_order)
        return pa.record_batch({"node": nodes, "root": nodes.take(parent)})

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        n_edges = 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_in_memory):
                chunk.append(batch.slice(start, edges_in_memory))
                n_edges += chunk[-1].num_rows
                if n_edges >= edges_in_memory:
                    yield contract_chunk(chunk)
                    chunk = []
                    n_edges = 0
        if chunk:
            yield contract_chunk(chunk)

    ranked = edges.selectExpr(
        "a",
        "b",
        *(f"xxhash64({seed}, {endpoint}) AS rank_{endpoint}" for endpoint in "ab"),
    )
    return ranked.mapInArrow(contract_partition, edges.toDF("node", "root").schema)
