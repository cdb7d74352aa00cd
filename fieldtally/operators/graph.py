"""Connected components and transitive closure in O(log(path length)) iterations."""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    xxhash64,
)

from fieldtally.operators.joins import attach
from fieldtally.sources.scratch import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`a`, `b`) with a representative `component` node.

    Each iteration contracts the components within each partition to their local roots. Nodes that
    span partitions link those roots, and these links form the smaller graph for the next iteration.
    """
    levels = []
    for seed in count():
        # A node has at most one root per partition, which bounds the size of collect_set.
        roots = checkpoint(
            _find_local_roots(edges, seed)
            .groupBy("node")
            .agg(collect_set("root").alias("roots"))
        )
        levels.append(roots.select("node", array_min("roots").alias("component")))
        boundary_nodes = roots.filter(array_size("roots") > 1)
        if boundary_nodes.isEmpty():
            break
        root_edges = boundary_nodes.select(
            array_min("roots").alias("a"), explode("roots").alias("b")
        )
        edges = root_edges.filter(col("a") != col("b")).distinct()

    components = levels.pop()
    for level in reversed(levels):
        joined = attach(level, components.toDF("component", "final"), ["component"])
        components = joined.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def transitive_closure(edges: DataFrame) -> DataFrame:
    """Return all pairs of distinct nodes with a directed path from `source` to `target`.

    Each iteration doubles the maximum path length. Cycles and multiple parents are supported.
    """
    is_not_self_loop = col("source") != col("target")
    paths = checkpoint(
        edges.filter(is_not_self_loop).distinct().withColumn("steps", lit(1))
    )
    max_steps = 1
    while not (frontier := paths.filter(col("steps") == max_steps)).isEmpty():
        extended_paths = (
            frontier.select("source", col("target").alias("via"))
            .join(paths.withColumnRenamed("source", "via"), "via")
            .select("source", "target", (col("steps") + max_steps).alias("steps"))
        )
        paths = checkpoint(
            paths.unionByName(extended_paths.filter(is_not_self_loop))
            .groupBy("source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        max_steps *= 2
    return paths.drop("steps")


def _find_local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's root per partition: the lowest-hash node reachable within that partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_roots(batches):
        batches = list(batches)
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        endpoints = pa.concat_arrays(
            table["a"].chunks + table["b"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(endpoints.dictionary), dtype=np.int64)
        hashes[codes] = np.concatenate(
            [table["a_hash"].to_numpy(), table["b_hash"].to_numpy()]
        )
        # Union-find over nodes indexed in hash order: link each root to its smallest adjacent root.
        hash_order = np.argsort(hashes)
        a, b = np.argsort(hash_order)[codes].reshape(2, -1)
        root = np.arange(len(hash_order))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        nodes = endpoints.dictionary.take(hash_order)
        yield pa.record_batch([nodes, nodes.take(root)], names=["node", "root"])

    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.select("a", "b").withColumns(
        {f"{endpoint}_hash": xxhash64(lit(seed), endpoint) for endpoint in ("a", "b")}
    )
    # Rebalancing co-locates a node's edges, but splits high-degree nodes to keep partitions small.
    return (
        hashed_edges.withColumn("owner", greatest("a_hash", "b_hash"))
        .hint("rebalance", "owner")
        .mapInArrow(find_roots, f"node {node_type}, root {node_type}")
    )
