"""Ancestry, connected components and heaviest paths for many independent graphs with integer nodes.

Each graph is identified by ``keys``. Graphs whose row count is within a threshold are solved in a
single task. Larger graphs use a logarithmic number of join iterations, each materialized to
shared storage. Both strategies return the same exact result.
"""

from collections.abc import Sequence
from functools import reduce

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from tallywatch.functions.bitmaps import bitmap_bit, bitmap_word
from tallywatch.operators.skew import split_by_group_size
from tallywatch.storage import Workspace, checkpoint, materialize_to_parquet

MAX_SMALL_GRAPH_ROWS = 25_000

# Pointer jumps per iteration. With three, each iteration reaches four times as far up a chain as the previous one.
_JUMPS_PER_PASS = 3


def compute_ancestry(
    edges: DataFrame, keys: Sequence[str], small_graph_rows: int = MAX_SMALL_GRAPH_ROWS
) -> DataFrame:
    """Compute each node's ``depth`` (longest path to it) and counts of ``ancestors`` and ``sources`` (root ancestors).

    ``edges`` has ``node`` and ``parent`` columns, and a parent's id must be lower than its child's.
    A self-loop only declares the node.
    """
    edge_and_parent_loop = F.array(
        F.struct(F.col("node"), F.col("parent")),
        F.struct(F.col("parent").alias("node"), F.col("parent")),
    )
    all_edges = checkpoint(
        edges.select(*keys, F.inline(edge_and_parent_loop)).distinct()
    )
    small, large = split_by_group_size(all_edges, keys, small_graph_rows)
    result = _solve_per_graph(small, keys, _bitset_ancestry, "node", "parent")
    return (
        result
        if large is None
        else result.unionByName(_ancestry_by_chain_contraction(large, keys))
    )


def connected_components(
    edges: DataFrame, keys: Sequence[str], small_graph_rows: int = MAX_SMALL_GRAPH_ROWS
) -> DataFrame:
    """Label each ``node`` with ``component``, the lowest node id in its connected component.

    ``edges`` has ``node`` and ``other`` columns. Declare an isolated node with a self-loop.
    """
    small, large = split_by_group_size(
        checkpoint(edges.select(*keys, "node", "other")), keys, small_graph_rows
    )
    result = _solve_per_graph(small, keys, _union_find, "node", "other")
    return (
        result
        if large is None
        else result.unionByName(connected_components_by_contraction(large, keys))
    )


def connected_components_by_contraction(
    df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``connected_components`` for graphs of any size, using only joins and partial aggregation.

    Each iteration merges every node into the first of itself and its neighbours in a pseudo-random
    order, which is reseeded every second iteration. Cliques and stars contract within two iterations,
    and any graph within a logarithmic number. See Łącki et al., "Connected Components at Scale
    via Local Contractions", 2018.
    """
    node, other = F.col("node"), F.col("other")
    reverse_edge = F.struct(other.alias("node"), node.alias("other"))

    def relabel(input_df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        targets = mapping.select(
            *keys, node.alias(column), F.col("component").alias("target")
        )
        return (
            input_df.join(targets, [*keys, column], "left")
            .withColumn(column, F.coalesce("target", column))
            .drop("target")
        )

    with Workspace(df.sparkSession, "components") as workspace:
        edges = workspace.table(
            "edges",
            df.select(*keys, F.inline(F.array(F.struct(node, other), reverse_edge))),
        )
        mappings: list[DataFrame] = []
        while not mappings or not edges.isEmpty():
            seed = F.lit(len(mappings) // 2)
            candidate = F.when(
                F.xxhash64(seed, other) < F.xxhash64(seed, node), other
            ).otherwise(node)
            merges = edges.groupBy(*keys, "node").agg(
                F.min_by(candidate, F.xxhash64(seed, candidate)).alias("component")
            )
            mappings.append(workspace.table(f"moves {len(mappings)}", merges))
            contracted = relabel(
                relabel(edges, "node", mappings[-1]), "other", mappings[-1]
            )
            edges = workspace.table("edges", contracted.where(node != other).distinct())

        labels = mappings.pop()
        while mappings:
            labels = relabel(mappings.pop(), "component", labels)
        labels = materialize_to_parquet(labels, "labels")
    min_nodes = materialize_to_parquet(
        labels.groupBy(*keys, "component").agg(F.min(node).alias("lowest")), "lowest"
    )
    return labels.join(min_nodes, [*keys, "component"]).select(
        *keys, node, F.col("lowest").alias("component")
    )


@F.arrow_udf(LongType())
def heaviest_path(graphs: pa.Array) -> pa.Array:
    """Compute each graph's maximum path weight in linear time, or 0 for an empty graph.

    Each graph must fit in one row, as a list of (node, parents, weight) sorted by node. Parents are
    ignored unless they appear in the list and have a lower id than their child.
    """

    def max_path_weight(nodes: list[dict]) -> int:
        path_weights: dict[int, int] = {}
        for node, parents, weight in map(dict.values, nodes):
            path_weights[node] = weight + max(
                (path_weights.get(parent, 0) for parent in parents or ()), default=0
            )
        return max(path_weights.values(), default=0)

    return pa.array([max_path_weight(graph.as_py()) for graph in graphs], pa.int64())


def _long_struct_array_type(*names: str) -> ArrayType:
    return ArrayType(StructType([StructField(name, LongType()) for name in names]))


def _solve_per_graph(
    edges: DataFrame, keys: Sequence[str], solver, src_col: str, dst_col: str
) -> DataFrame:
    graphs = edges.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct(src_col, dst_col))).alias("edges")
    )
    solutions = graphs.select(
        *keys, solver(f"edges.{src_col}", f"edges.{dst_col}").alias("nodes")
    )
    return solutions.select(*keys, F.inline_outer("nodes"))


@F.pandas_udf(_long_struct_array_type("node", "depth", "ancestors", "sources"))
def _bitset_ancestry(nodes: pd.Series, parents: pd.Series) -> pd.Series:
    """Traverse each graph's edges in node order, tracking each node's ancestors in an integer bitset."""

    def traverse(
        child_ids: list[int], parent_ids: list[int]
    ) -> list[tuple[int, int, int, int]]:
        bit_index = {node: i for i, node in enumerate(dict.fromkeys(child_ids))}
        depth = dict.fromkeys(bit_index, 0)
        ancestors = dict.fromkeys(bit_index, 0)
        for node, parent in zip(child_ids, parent_ids, strict=True):
            if parent != node:
                depth[node] = max(depth[node], depth[parent] + 1)
                ancestors[node] |= ancestors[parent] | 1 << bit_index[parent]
        sources = sum(1 << i for node, i in bit_index.items() if depth[node] == 0)
        return [
            (node, depth[node], bits.bit_count(), (bits & sources).bit_count())
            for node, bits in ancestors.items()
        ]

    return pd.Series(
        [
            traverse(src.tolist(), dst.tolist())
            for src, dst in zip(nodes, parents, strict=True)
        ]
    )


@F.pandas_udf(_long_struct_array_type("node", "component"))
def _union_find(nodes: pd.Series, others: pd.Series) -> pd.Series:
    def label_components(
        src_ids: list[int], dst_ids: list[int]
    ) -> list[tuple[int, int]]:
        parent = {node: node for node in src_ids + dst_ids}

        def find_root(node: int) -> int:
            while parent[node] != node:
                parent[node] = parent[parent[node]]
                node = parent[node]
            return node

        for edge in zip(src_ids, dst_ids, strict=True):
            low, high = sorted(map(find_root, edge))
            parent[high] = low
        return [(node, find_root(node)) for node in parent]

    return pd.Series(
        [
            label_components(src.tolist(), dst.tolist())
            for src, dst in zip(nodes, others, strict=True)
        ]
    )


def _ancestry_by_chain_contraction(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Contract each chain into its head, compute the heads' ancestry, then add each node's offset from its head."""
    edges = df.where(F.col("parent") != F.col("node"))
    with Workspace(df.sparkSession, "ancestry") as workspace:
        chains = _find_chains(df, edges, keys, workspace)
        heads = _chain_transitive_closure(chains, edges, keys, workspace)
        offset = F.col("offset")
        result = chains.join(heads, [*keys, "head"], "left").select(
            *keys,
            "node",
            *(
                (F.coalesce(name, F.lit(0)) + offset).alias(name)
                for name in ("depth", "ancestors")
            ),
            F.coalesce("sources", F.least(offset, F.lit(1))).alias("sources"),
        )
        return materialize_to_parquet(result, "ancestry")


def _find_chains(
    df: DataFrame, edges: DataFrame, keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Find each node's chain ``head`` and its ``offset`` from that head by pointer jumping.

    An edge belongs to a chain if its parent has exactly one child and its child has exactly one parent.
    """
    edge = F.struct(F.min("node").alias("node"), F.min("parent").alias("parent"))
    sole_edge = F.when(F.count("*") == 1, edge).alias("edge")
    by_child, by_parent = (
        edges.groupBy(*keys, col).agg(sole_edge).select(*keys, "edge.*")
        for col in ("node", "parent")
    )
    linked = (
        df.select(*keys, "node")
        .distinct()
        .join(by_child.dropna().intersect(by_parent), [*keys, "node"], "left")
    )
    has_parent = F.col("parent").isNotNull()
    initial_state = {
        "head": F.coalesce("parent", "node"),
        "offset": has_parent.cast("long"),
        "open": has_parent,
    }
    chains = workspace.table("placed", linked.withColumns(initial_state).drop("parent"))
    while not chains.where("open").isEmpty():
        pointers = chains.select(
            *keys,
            F.col("node").alias("head"),
            F.struct("head", "offset", "open").alias("above"),
        )
        ancestor = F.col("above")
        jump = {
            "head": ancestor["head"],
            "offset": F.col("offset") + ancestor["offset"],
            "open": ancestor["open"],
        }
        for _ in range(_JUMPS_PER_PASS):
            chains = (
                chains.join(pointers, [*keys, "head"]).withColumns(jump).drop("above")
            )
        chains = workspace.table("placed", chains)
    return chains


def _chain_transitive_closure(
    chains: DataFrame, edges: DataFrame, keys: Sequence[str], workspace: Workspace
) -> DataFrame:
    """Compute the ancestry of each chain ``head`` that has parents. Ancestors are stored as bitmaps, 64 ids per row.

    Each iteration doubles the hop count between chains. ``reachable`` holds the ancestors within that many
    hops, and ``frontier`` holds the chains exactly that many hops away, with the longest path's ``length``.
    """
    bit = bitmap_bit(F.col("node"))
    offset = F.col("offset")
    head_edges = edges.join(chains.where(offset == 0), [*keys, "node"]).select(
        *keys, "head", "parent"
    )
    tails = chains.select(*keys, "node", "head", offset + 1).toDF(
        *keys, "parent", "far", "length"
    )
    frontier = workspace.table(
        "frontier", head_edges.join(tails, [*keys, "parent"]).drop("parent")
    )
    non_root_heads = frontier.select(
        *keys, F.col("head").alias("node"), F.lit(True).alias("has_parents")
    ).distinct()
    is_source = (offset == 0) & F.col("has_parents").isNull()
    chain_bitmaps = (
        chains.join(non_root_heads, [*keys, "node"], "left")
        .groupBy(
            *keys, F.col("head").alias("far"), bitmap_word(F.col("node")).alias("word")
        )
        .agg(
            F.bit_or(bit).alias("ancestors"),
            F.bit_or(F.when(is_source, bit).otherwise(0)).alias("sources"),
        )
    )

    def merge(*dfs: DataFrame) -> DataFrame:
        words = reduce(DataFrame.unionByName, dfs).groupBy(*keys, "head", "word")
        bitmaps = (F.bit_or(name).alias(name) for name in ("ancestors", "sources"))
        return workspace.table(
            "reach", words.agg(*bitmaps, F.max("depth").alias("depth"))
        )

    reachable = merge(
        frontier.join(chain_bitmaps, [*keys, "far"]).withColumnRenamed(
            "length", "depth"
        )
    )
    while not frontier.isEmpty():
        expanded = frontier.join(
            reachable.withColumnRenamed("head", "far"), [*keys, "far"]
        )
        reachable = merge(
            reachable,
            expanded.withColumn("depth", F.col("depth") + F.col("length")).drop(
                "far", "length"
            ),
        )
        next_hops = frontier.withColumnsRenamed({"head": "via", "length": "further"})
        hops = (
            frontier.withColumnRenamed("far", "via")
            .join(next_hops, [*keys, "via"])
            .groupBy(*keys, "head", "far")
        )
        frontier = workspace.table(
            "frontier",
            hops.agg(F.max(F.col("length") + F.col("further")).alias("length")),
        )

    counts = (F.sum(F.bit_count(name)).alias(name) for name in ("ancestors", "sources"))
    return workspace.table(
        "heads",
        reachable.groupBy(*keys, "head").agg(F.max("depth").alias("depth"), *counts),
    )
