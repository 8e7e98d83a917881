"""Connected components by iterative contraction, without holding a whole component in memory.

A node is a struct of `first`, the smallest id among the rows it represents, and a unique `serial`
number. The root of a component is the node with the smallest `first` (nulls last), so the component
id can be read directly from the root.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from lexiloupe.operators.lookup import LookupTable
from lexiloupe.sources.scratch import materialize
from lexiloupe.sources.shipping import ship_package

NODE_TYPE = "struct<first: bigint, serial: bigint>"
EDGES_SCHEMA = f"node {NODE_TYPE}, other {NODE_TYPE}"
EDGES_PER_GROUP = 1 << 18


def make_node(first: Column, serial: Column) -> Column:
    """Build the `node` struct column."""
    return struct(first, serial).cast(NODE_TYPE).alias("node")


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a copy of `labels` with the edges (`left`, `right`) merged in by union-find.

    `labels` maps each index to the smallest index in its component.
    """
    labels = labels.copy()
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed_labels := labels[labels], labels):
            labels = compressed_labels
    return labels


def connected_components(
    edges: DataFrame, expected_edges: int, links_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return the component `root` of each node in `edges` (node, other), keyed by `serial`.

    Each iteration hash-partitions the edges into groups by one endpoint, using a new seed, and
    contracts the components within each group to their roots. If a node gets several roots, edges
    between them are passed to the next iteration. Paths shrink geometrically, and each iteration is
    materialized to shared storage. Final roots are propagated back through lookup joins, which
    spread the nodes of a skewed component across several tasks.

    `edges` is evaluated once. `expected_edges` only sets the first iteration's number of groups.
    """
    ship_package(edges.sparkSession)
    levels, n_edges = [], max(expected_edges, 1)
    while n_edges:
        local_roots = _contract_components(
            edges, n_edges, links_per_group, seed=len(levels)
        )
        # Even a high-degree node has at most one root per `links_per_group` edges.
        level = materialize(
            local_roots.groupBy("serial").agg(collect_set("root").alias("roots"))
        )
        min_root = array_min("roots")
        levels.append(level.select("serial", min_root.alias("root")))
        other_roots = explode(array_remove("roots", min_root))
        edges = level.select(other_roots.alias("node"), min_root.alias("other"))
        n_edges = edges.count()
    roots = levels.pop()
    for level in reversed(levels):
        root_lookup = LookupTable.measure(roots.toDF("via", "final"), "via")
        joined_df = root_lookup.join(
            level.withColumn("via", col("root.serial")), "left"
        )
        roots = materialize(
            joined_df.select("serial", coalesce("final", "root").alias("root"))
        )
    return roots


def _contract_components(
    edges: DataFrame, n_edges: int, links_per_group: int, seed: int
) -> DataFrame:
    """Return each node's local root in every group it appears in.

    The rebalance hint splits groups that are skewed by a high-degree node.
    """
    endpoint_hash = least(xxhash64(lit(seed), "node"), xxhash64(lit(seed), "other"))
    group = pmod(endpoint_hash, lit(math.ceil(n_edges / links_per_group))).alias(
        "group"
    )
    partitioned_df = edges.select("node", "other", group).hint("rebalance", "group")

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches, links_per_group):
            endpoints = pa.concat_arrays(
                [*table["node"].chunks, *table["other"].chunks]
            )
            sort_order = pc.sort_indices(
                endpoints, [("first", "ascending"), ("serial", "ascending")]
            )
            serials = endpoints.field("serial").take(sort_order).to_numpy()
            is_new_node = np.append(True, serials[1:] != serials[:-1])
            node_indices = np.empty(len(endpoints), np.int64)
            node_indices[sort_order.to_numpy()] = np.cumsum(is_new_node) - 1
            labels = merge_labels(
                np.arange(is_new_node.sum()), *node_indices.reshape(2, -1)
            )
            roots = endpoints.take(sort_order.filter(is_new_node).take(labels))
            yield pa.record_batch({"serial": serials[is_new_node], "root": roots})

    # Sort into a total order so that a retried task produces the same roots.
    sorted_df = partitioned_df.sortWithinPartitions(
        endpoint_hash, "node", "other"
    ).drop("group")
    return sorted_df.mapInArrow(contract_partition, f"serial bigint, root {NODE_TYPE}")


def _rebatch(batches: Iterable[pa.RecordBatch], n_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `n_rows` rows. The last table may be smaller."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        while len(table) > n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        pending = table.to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
