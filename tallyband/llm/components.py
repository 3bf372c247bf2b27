"""Connected components for graphs of any size, including skewed graphs with one giant component.

Every edge points from a node to a smaller one. Each iteration redirects edges to their target's target (pointer
jumping), then groups them by source node and merges them within each partition. These are the large-star and
small-star steps of Kiveris et al. (2014), so the number of iterations is logarithmic in the component size. No step
collects all incoming edges of a node, since a large component would then overload a single task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, explode

from tallyband.llm.frames import hash_salt
from tallyband.storage import IterationStager, stage_table

MAX_EDGES_IN_MEMORY = 1_000_000


def _to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to one from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    left, right = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "root": nodes[root[is_child]]})


def _merge_within_partitions(edges: DataFrame, max_edges: int) -> DataFrame:
    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
            if sum(chunk.shape[1] for chunk in buffer) >= max_edges:
                star_edges = _to_star_edges(np.hstack(buffer))
                # Keep the last node's edge buffered so it can merge with that node's edges in the next batch.
                is_last_node = star_edges["node"].to_numpy() == buffer[-1][0, -1]
                buffer = [
                    np.stack(
                        [
                            column.to_numpy()[is_last_node]
                            for column in star_edges.columns
                        ]
                    )
                ]
                yield star_edges.filter(~is_last_node)
        if buffer:
            yield _to_star_edges(np.hstack(buffer))

    return edges.mapInArrow(merge_partition, "node bigint, root bigint")


def find_component_roots(
    edges: DataFrame, *, links_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Given edges as two integer columns, map each `node` to its `root`, the smallest node in its component.

    Roots have no row of their own. Edges with a null endpoint are ignored. Each iteration is staged in shared storage.
    """
    node, root = col("node"), col("root")
    salt = hash_salt(node)
    edges = (
        edges.toDF("node", "root")
        .dropna()
        .select(node.cast("bigint"), root.cast("bigint"))
    )
    stager = IterationStager(edges.sparkSession)
    while True:
        edges = stager.stage(_merge_within_partitions(edges, links_in_memory))
        endpoints = edges.unionByName(
            edges.select(salt.alias("salt"), root.alias("node")),
            allowMissingColumns=True,
        )
        nodes = endpoints.groupBy(node).agg(
            F.min(root).alias("next"),
            count(root).alias("targets"),
            collect_set("salt").alias("salts"),
        )
        unconverged = stage_table(
            nodes.filter("targets > 1 OR targets = 1 AND size(salts) > 0")
        )
        if unconverged.isEmpty():
            return edges
        shortcuts = unconverged.select(
            node.alias("root"), explode("salts").alias("salt"), "next"
        )
        joined = edges.withColumn("salt", salt).join(
            shortcuts.hint("merge"), ["root", "salt"], "left"
        )
        targets = joined.groupBy(node).agg(
            collect_set(coalesce("next", root)).alias("roots")
        )
        edges = targets.sortWithinPartitions(node).select(
            node, explode("roots").alias("root")
        )
