"""Distributed connected components for graphs of any size with 64-bit integer node IDs.

Small-star and large-star steps alternate (Kiveris et al., 2014), and each task runs union-find on
its partition in the small-star step. A component never has to be collected in a single task.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunefold.operators.joins import lookup_join
from tunefold.sources.scratch import stored

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 500_000


def contract_to_stars(
    edge_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    """Contract a task's edges, preserving connectivity, by linking each node to its lowest reachable node."""
    buffer, n_buffered = [], 0
    for batch in edge_batches:
        buffer.append(batch)
        n_buffered += len(batch[0])
        if n_buffered > 2 * EDGES_PER_TASK:
            buffer = [_union_find(buffer)]
            n_buffered = len(buffer[0][0])
            if n_buffered > EDGES_PER_TASK:
                yield pa.record_batch(list(buffer.pop()), ["node", "parent"])
                n_buffered = 0
    if buffer:
        yield pa.record_batch(list(_union_find(buffer)), ["node", "parent"])


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in ``edges`` with its ``root``, the lowest node ID in its component.

    Each edge points from a ``node`` to a lower ``parent``. Every iteration is materialized to shared storage.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return contract_to_stars(
            (batch["node"].to_numpy(), batch["parent"].to_numpy()) for batch in batches
        )

    forest = stored(edges)
    while True:
        candidates = forest.select(
            F.explode(F.array("node", "parent")).alias("node"), "parent"
        )
        roots = stored(
            candidates.groupBy("node").agg(
                F.min("parent").alias("root"), F.max("parent").alias("rival")
            )
        )
        if not roots.filter(F.col("root") != F.col("rival")).count():
            return roots.drop("rival")
        with_roots = lookup_join(
            forest, roots.select(F.col("node").alias("parent"), "root"), "parent"
        )
        n_partitions = math.ceil(forest.count() / links_per_task)
        partitioned = with_roots.select(
            "node", F.col("root").alias("parent")
        ).repartition(n_partitions, "node")
        forest = stored(partitioned.mapInArrow(contract_partition, EDGE_SCHEMA))


def _union_find(
    edge_batches: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run vectorized union-find: attach each edge's higher root to its lower root, then compress paths."""
    nodes, node_indices = np.unique(
        np.concatenate(edge_batches, axis=1), return_inverse=True
    )
    left, right = node_indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := root[root], root):
            root = compressed
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]
