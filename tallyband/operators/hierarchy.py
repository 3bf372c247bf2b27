"""Resolve the root (`head`) of each node in a parent-child hierarchy, with cycle detection.

Uses pointer jumping. Every node starts a path towards its root, and each iteration appends the path of the next
node to visit, so paths double in length and a chain of n nodes takes about log2(n) iterations. Each iteration reads
only the output of the previous one, so the workload shrinks as paths terminate.

For each path, `head` is the last node reached, `next` is that node's parent (null once terminated), `depth` is the
number of hops, and `lowest` is the smallest parent ID seen.
"""

from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, lit, when

from tallyband.functions.names import col
from tallyband.operators.joins import join
from tallyband.storage import IterationStager, stage_table

# Each path is only a few numeric columns, so this many rows fit in about 10 MB.
BROADCAST_WALKS = 200_000

_WALK = ("head", "next", "depth", "lowest")


class _TraversalResult(NamedTuple):
    ended: DataFrame
    endless: DataFrame
    endless_count: int


def _as_continuations(paths: DataFrame) -> DataFrame:
    """Rename columns so that each path can be joined on `via` to extend the paths that reach its start node."""
    return paths.selectExpr(
        "node AS via", *(f"{name} AS rest_{name}" for name in _WALK)
    )


def _extend_walks(
    active_paths: DataFrame, continuations: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Extend each path with its continuation. A path with none points to a node not in the input and terminates."""
    keyed_paths = active_paths.withColumnRenamed("next", "via")
    if use_broadcast:
        joined = keyed_paths.join(broadcast(continuations), "via", "left")
    else:
        joined = join(keyed_paths, continuations, "via", "left", match_missing=False)
    return joined.selectExpr(
        "node",
        "parent",
        "coalesce(rest_head, head) AS head",
        "rest_next AS next",
        "depth + coalesce(rest_depth + 1, 0) AS depth",
        "least(lowest, rest_lowest) AS lowest",
        "rest_next IS NULL OR rest_lowest < lowest AS changed",
        *continuations.columns,
    )


def _run_walks(edges: DataFrame, num_edges: int) -> _TraversalResult:
    """Traverse the parent links and split the paths into terminated and cyclic ones.

    Once an iteration terminates no path and decreases no `lowest`, every remaining path leads into a cycle and has
    seen that cycle's smallest node ID.
    """
    is_terminated = F.col("next").isNull()
    paths = edges.selectExpr(
        "node",
        "parent",
        "node AS head",
        "parent AS next",
        "0L AS depth",
        "parent AS lowest",
    )
    terminated = paths.filter(is_terminated)
    continuations = _as_continuations(paths)
    max_continuations = num_edges
    stager = IterationStager(edges.sparkSession)
    while True:
        extended = _extend_walks(
            paths.filter(~is_terminated),
            continuations,
            max_continuations <= BROADCAST_WALKS,
        )
        observation = Observation()
        metrics = (
            count("*").alias("size"),
            count("next").alias("going"),
            count_if("changed").alias("changed"),
        )
        staged = stager.stage(extended.observe(observation, *metrics))
        num_paths, num_active, num_changed = itemgetter("size", "going", "changed")(
            observation.get
        )
        paths = staged.select(paths.columns)
        if num_active < num_paths:
            terminated = terminated.unionByName(
                stage_table(paths.filter(is_terminated))
            )
        if not num_active or not num_changed:
            return _TraversalResult(
                terminated, paths.filter(~is_terminated), num_active
            )
        # Of the previously terminated paths, the next iteration can only reach those appended in this one.
        appended = staged.filter("rest_head IS NOT NULL AND rest_next IS NULL").select(
            continuations.columns
        )
        continuations = _as_continuations(paths).unionByName(appended.distinct())
        max_continuations = 2 * num_paths


def resolve_heads(df: DataFrame, node: str, parent: str) -> DataFrame:
    """Return `head`, `depth` and `looped` for each node. Node IDs must be numeric, unique and non-missing.

    `head` is the root: the last node in the input reached by following parent links or, if the path enters a cycle,
    the smallest node ID in that cycle. `depth` is the number of hops until the path first reaches the root.
    """
    edges = df.select(col(node).alias("node"), col(parent).alias("parent"))
    terminated, cyclic, num_cyclic = _run_walks(edges, edges.count())
    resolved = terminated.withColumn("looped", lit(False))
    if num_cyclic:
        # Only a cycle's smallest node is its own smallest ancestor. Removing its parent link breaks the cycle.
        acyclic_edges = cyclic.select(
            "node",
            when(F.col("lowest") != F.col("node"), F.col("parent")).alias("parent"),
        )
        resolved = resolved.unionByName(
            _run_walks(acyclic_edges, num_cyclic).ended.withColumn("looped", lit(True))
        )
    return resolved.select(F.col("node").alias(node), "head", "depth", "looped")
