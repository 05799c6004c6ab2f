"""Link similar sets in long posting lists without an all-pairs comparison or any loss of recall.

Each member of a dense group (``in_crowd``) is first compared with one hub, the most representative set in its
posting lists. Members that match their hub form a connected cluster (``camp``), so a million near-duplicates
cost a million comparisons. That leaves links between clusters and among members that did not match their hub.
Prefix filtering on the full sets (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
prunes nearly all of those candidates, and the rest are compared in tiles of bounded size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.llm.batches import Ragged
from tallywatch.llm.shingles import SimilarityConfig
from tallywatch.storage import Workspace

# Approximate number of shingles on each side of a tile.
TILE_SHINGLES = 1 << 16


def find_dense_group_members(
    sets: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return each set in a dense group with its ``hub`` and the ``prefix`` of its shared shingles, rarest first.

    Any matching set must contain a shingle from that prefix. Sets with too many unique shingles to match are dropped.
    """
    shingles = sets.where("in_crowd").select(
        "set_id", "n_shingles", F.explode("hashes").alias("shingle")
    )
    shingle_counts = workspace.table(
        "holders", shingles.groupBy("shingle").count().where("count > 1")
    )
    size, n_shared = F.col("n_shingles"), F.count("*")
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "shingle")))["shingle"]
    prefix_length = F.greatest(
        n_shared - F.ceil(size * similarity.percent / 100) + 1, F.lit(0)
    )
    set_stats = (
        shingles.join(shingle_counts, "shingle")
        .groupBy("set_id", "n_shingles")
        .agg(
            n_shared.alias("n_shared"),
            F.slice(rarest_first, 1, prefix_length.cast("int")).alias("prefix"),
            (F.sum(1 - 1 / F.col("count")) / size).alias("typicality"),
        )
    )
    profiles = workspace.table(
        "profiles", set_stats.join(candidates.select("set_id", "long_lists"), "set_id")
    )

    postings = profiles.select(
        "set_id", "typicality", F.explode("long_lists").alias("value")
    )
    hub_id = F.max_by("set_id", F.struct("typicality", "set_id"))
    hubs = workspace.table("hubs", postings.groupBy("value").agg(hub_id.alias("hub")))
    assigned_hubs = (
        postings.join(hubs, "value")
        .groupBy("set_id")
        .agg(F.mode("hub", deterministic=True).alias("hub"))
    )
    return (
        profiles.where(F.size("prefix") > 0)
        .drop("long_lists", "typicality")
        .join(assigned_hubs, "set_id")
    )


def find_non_hub_links(
    sets: DataFrame,
    members: DataFrame,
    verified_links: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> DataFrame:
    """Return document id pairs that, with the ``verified_links`` to hubs, connect all matching dense group members."""
    hub_links = verified_links.select(
        F.col("one").alias("set_id"),
        F.col("other").alias("hub"),
        F.lit(True).alias("reached"),
    )
    is_connected = F.col("reached").isNotNull() | (F.col("set_id") == F.col("hub"))
    clusters = members.join(hub_links.distinct(), ["set_id", "hub"], "left").withColumn(
        "camp", F.struct("hub", is_connected.alias("connected"))
    )
    assignments = workspace.table(
        "seats", _assign_index_and_probe_sides(clusters, similarity)
    )

    def count_blocks(side: Column) -> Column:
        return F.ceil(F.sum(F.when(side, F.col("n_shingles"))) / TILE_SHINGLES)

    is_index = F.col("is_host")
    block_counts = assignments.groupBy("camp").agg(
        count_blocks(is_index).alias("host_blocks"),
        count_blocks(~is_index).alias("guest_blocks"),
    )

    def assign_blocks(side: Column, count_col: str) -> Column:
        """Hash each set to one block on its own side and replicate it across all blocks on the other side."""
        own_block = F.array(F.pmod(F.xxhash64("set_id"), F.col(count_col)))
        return F.explode(
            F.when(side, own_block).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiles = (
        assignments.join(workspace.table("grids", block_counts.dropna()), "camp")
        .join(sets.select("set_id", "doc_id", "hashes").where("in_crowd"), "set_id")
        .withColumn("row", assign_blocks(is_index, "host_blocks"))
        .withColumn("column", assign_blocks(~is_index, "guest_blocks"))
        .groupBy("camp", "row", "column")
    )
    return tiles.applyInArrow(
        lambda tile: _find_spanning_links(tile, similarity), "node long, other long"
    )


def _assign_index_and_probe_sides(
    clusters: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Per cluster, find members that could be a pair's smaller set (index) and sets that could be the larger (probe).

    Positional filtering: two sets can overlap only from their rarest common shingle onward.
    This gives an upper bound on the size of a matching set, stored in ``room``.
    """
    size = F.col("n_shingles")
    percent = similarity.percent
    max_match_size = (
        F.floor((F.col("n_shared") - F.col("place")) * (100 + percent) / percent) - size
    )
    postings = clusters.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).withColumn("room", max_match_size)
    index_side = postings.where(F.col("room") >= size)
    size_bounds = index_side.groupBy("shingle", F.col("camp").alias("host_camp")).agg(
        F.min(size).alias("smallest"), F.max("room").alias("most_room")
    )
    already_connected = F.col("camp.connected") & (F.col("camp") == F.col("host_camp"))
    in_bounds = (F.col("smallest") <= F.least(size, "room")) & (
        size <= F.col("most_room")
    )
    probe_side = (
        postings.join(size_bounds, "shingle")
        .where(~already_connected & in_bounds)
        .select("set_id", size, "host_camp", F.lit(False))
    )
    return (
        index_side.select("set_id", size, "camp", F.lit(True).alias("is_host"))
        .union(probe_side)
        .distinct()
    )


def _find_spanning_links(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare all probe and index sets exactly, returning only links that merge separate connected components."""
    doc_ids = tile["doc_id"].to_numpy()
    is_index = tile["is_host"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    unique_hashes, shingle_ids = np.unique(
        tile["hashes"].combine_chunks().flatten().to_numpy(), return_inverse=True
    )
    sets = Ragged.of_lengths(shingle_ids, sizes)
    index_sets = sets.where(is_index[sets.owners])
    inverted_index = Ragged.of_lengths(
        index_sets.owners[np.argsort(index_sets.values)],
        np.bincount(index_sets.values, minlength=len(unique_hashes)),
    )
    components, links = np.arange(len(sets)), []
    for probe, shingles in enumerate(sets):
        if is_index[probe]:
            continue
        overlap = np.bincount(inverted_index.take(shingles).values, minlength=len(sets))
        matches = np.flatnonzero(
            similarity.links(overlap, sizes, sizes[probe])
            & (components != components[probe])
        )
        matched_components, first_indices = np.unique(
            components[matches], return_index=True
        )
        components[np.isin(components, matched_components)] = components[probe]
        links += [
            (doc_ids[probe], match_id) for match_id in doc_ids[matches[first_indices]]
        ]
    return pa.table(list(np.array(links, np.int64).reshape(-1, 2).T), ["node", "other"])
