"""Compare the skew-aware operators with naive, single-task reference implementations."""

from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallywatch.operators.graphs import compute_ancestry, connected_components
from tallywatch.operators.intervals import overlap_profile
from tallywatch.operators.quantiles import exact_percentiles
from tallywatch.operators.ranking import rank_globally
from tallywatch.operators.skew import (
    broadcast_if_small,
    salted_left_join,
    split_by_group_size,
    tiled_left_join,
)
from tallywatch.operators.windows import (
    Ordering,
    collapse_runs,
    with_neighbours,
    with_running,
)
from tests.checks import rows

LEVELS = [[], [0], [3], [2, 6]]


@pytest.fixture(scope="module")
def series() -> list[tuple]:
    """Return rows for dense, sparse, null and single-row keys, including negative positions and null values."""
    rng = Random(3)
    positions = {
        "dense": range(-40, 160),
        "sparse": rng.sample(range(900), 60),
        None: range(0, 90, 3),
        "one": [7],
    }
    records, value = [], 1
    for key, key_positions in positions.items():
        for position in sorted(key_positions):
            value = value if rng.random() < 0.8 else rng.choice([None, 1, 2])
            records.append((key, position, value))
    return records


@pytest.fixture(scope="module")
def frame(spark, series):
    return spark.createDataFrame(
        Random(4).sample(series, len(series)), "key string, place long, reading long"
    )


@pytest.mark.parametrize("block_bits", LEVELS)
@pytest.mark.parametrize(("behind", "ahead"), [(1, 0), (0, 1), (2, 3)])
def test_with_neighbours_matches_native_window(frame, block_bits, behind, ahead):
    def build_columns(window):
        return {
            "around": F.collect_list("place").over(window.rowsBetween(-behind, ahead))
        }

    result_df = with_neighbours(
        frame, Ordering(["key"], ["place"], block_bits), build_columns, behind, ahead
    )
    assert rows(result_df) == rows(
        frame.withColumns(build_columns(Window.partitionBy("key").orderBy("place")))
    )


@pytest.mark.parametrize("block_bits", LEVELS)
@pytest.mark.parametrize("descending", [False, True])
def test_running_aggregates_match_native_window(frame, block_bits, descending):
    measures = {"total": (F.sum, F.col("reading")), "lowest": (F.min, F.col("reading"))}
    result_df = with_running(
        frame,
        Ordering(["key"], ["place"], block_bits, descending),
        measures,
        {"final": "total"},
    )
    window = Window.partitionBy("key").orderBy(
        F.desc("place") if descending else "place"
    )
    group_total = F.sum("reading").over(Window.partitionBy("key"))
    expected_df = frame.select(
        "*", F.sum("reading").over(window), F.min("reading").over(window), group_total
    )
    assert rows(result_df) == rows(expected_df)


@pytest.mark.parametrize("block_bits", LEVELS)
def test_collapse_runs_merges_across_block_boundaries(frame, series, block_bits):
    runs = [
        (key, value, [row[1] for row in run])
        for (key, value), run in groupby(series, lambda row: row[::2])
    ]
    expected = set()
    for preceding, (key, value, positions), following in zip(
        [None, *runs], runs, [*runs[1:], None], strict=False
    ):
        previous_run = (preceding[1],) if preceding and preceding[0] == key else None
        next_run = (following[2][0],) if following and following[0] == key else None
        expected.add((key, positions[0], value, len(positions), previous_run, next_run))
    ordering = Ordering(["key"], ["place"], block_bits)
    actual = collapse_runs(
        frame, ordering, F.col("reading"), {"length": (F.sum, F.lit(1))}
    ).collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == expected


def test_overlap_profile_matches_brute_force_count(spark):
    rng, time_unit = Random(9), 50_000
    intervals = [
        (start, start + rng.randrange(-1, 6))
        for start in rng.choices(range(-20, 100), k=60)
    ]
    concurrency = Counter(ts for start, end in intervals for ts in range(start, end))
    peak_ts = min(concurrency, key=lambda ts: (-concurrency[ts], ts))
    df = spark.createDataFrame(
        [("k", a * time_unit, b * time_unit) for a, b in intervals],
        "key string, start long, end long",
    )
    expected = (
        "k",
        concurrency.total() * time_unit,
        len(concurrency) * time_unit,
        concurrency[peak_ts],
        peak_ts * time_unit,
    )
    assert rows(overlap_profile(df, ["key"], "start", "end")) == [expected]


def test_global_ranking_handles_ties_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    scores_df = spark.range(500).withColumn("score", F.least(F.col("id") % 7, F.lit(2)))
    ranked_df = rank_globally(scores_df, [F.desc("score"), F.asc("id")])
    expected = sorted(range(500), key=lambda i: (-min(i % 7, 2), i))
    assert rows(ranked_df, "position", "id") == list(enumerate(expected, start=1))


@pytest.mark.parametrize("sortable_rows", [0, 5, 1_000])
def test_percentiles_are_exact_for_small_and_large_groups(spark, sortable_rows):
    rng = Random(5)
    groups = {
        size: [rng.choice([-3, 0, rng.randrange(1 << 22)]) for _ in range(size)]
        for size in (1, 2, 4, 20, 301)
    }
    df = spark.createDataFrame(
        [(size, v) for size, group in groups.items() for v in group], "size int, v long"
    )
    percentiles = [0, 5, 25, 50, 55, 100]
    result_df = exact_percentiles(
        df, ["size"], {f"p{p}": ("v", p) for p in percentiles}, sortable_rows
    )
    expected = [
        (n, *(sorted(group)[max(-(-p * n // 100), 1) - 1] for p in percentiles))
        for n, group in groups.items()
    ]
    assert rows(result_df) == expected


def test_salted_and_tiled_joins_match_native_left_join(spark, frame):
    lookup_df = spark.createDataFrame(
        [("dense", "D"), ("one", "O"), ("unused", "U")], "key string, label string"
    )
    expected = rows(frame.join(lookup_df, "key", "left"))
    assert rows(salted_left_join(frame, lookup_df, ["key"], "place")) == expected
    assert (
        rows(tiled_left_join(frame, lookup_df, ["key"], F.shiftright("place", 4)))
        == expected
    )


def test_broadcasts_only_when_measured_size_is_within_limit(spark):
    df = spark.range(100)
    assert broadcast_if_small(df, limit=100) is df
    assert broadcast_if_small(df, limit=10_000) is not df


def test_split_by_group_size_separates_large_groups(frame):
    non_null_df = frame.dropna(subset="key")
    small_df, large_df = split_by_group_size(non_null_df, ["key"], limit=60)
    assert (small_df.count(), large_df.count()) == (61, 200)
    assert split_by_group_size(non_null_df, ["key"], limit=200)[1] is None


@pytest.mark.parametrize("small_graph_rows", [30, 10_000])
def test_ancestry_matches_in_memory_traversal(spark, small_graph_rows):
    rng = Random(6)
    graphs = {
        "chain": [(node, node - 1) for node in range(-5, 140)],
        "tangle": [
            (node * 9, rng.randrange(max(node - 6, 0), node + 1) * 9)
            for node in [*range(40)] * 2
        ],
        "diamond": [(1, 0), (2, 0), (3, 1), (3, 2), (3, 2), (9, 9)],
    }
    expected = []
    for name, edges in graphs.items():
        ancestors, depth = defaultdict(set), defaultdict(int)
        for node, parent in sorted(edge for edge in edges if edge[0] != edge[1]):
            ancestors[node] |= ancestors[parent] | {parent}
            depth[node] = max(depth[node], depth[parent] + 1)
        for node in {endpoint for edge in edges for endpoint in edge}:
            expected.append(
                (
                    name,
                    node,
                    depth[node],
                    len(ancestors[node]),
                    sum(not depth[a] for a in ancestors[node]),
                )
            )
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result_df = compute_ancestry(
        spark.createDataFrame(edge_rows, "graph string, node int, parent int"),
        ["graph"],
        small_graph_rows,
    )
    assert rows(result_df) == sorted(expected)


@pytest.mark.parametrize("small_graph_rows", [5, 10_000])
def test_connected_components_match_min_label_propagation(spark, small_graph_rows):
    rng = Random(7)
    path = rng.sample(range(1 << 34), 40)
    graphs = {
        "winding": list(zip(path, path[1:], strict=False)),
        "hub": [(50, leaf) for leaf in range(100)],
        "scattered": [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
        + [(99, 99)],
        "tiny": [(1, 2), (3, 3)],
    }
    expected = []
    for name, edges in graphs.items():
        labels = {node: node for edge in edges for node in edge}
        for src, dst in edges * len(edges):
            labels[src] = labels[dst] = min(labels[src], labels[dst])
        expected += [(name, *node_label) for node_label in labels.items()]
    edge_rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    result_df = connected_components(
        spark.createDataFrame(edge_rows, "graph string, node long, other long"),
        ["graph"],
        small_graph_rows,
    )
    assert rows(result_df) == sorted(expected)


def test_ancestry_of_long_chain_writes_bounded_scratch_rows_per_node(
    spark, scratch_tables
):
    num_nodes = 100_000
    chain_df = spark.range(1, num_nodes).selectExpr(
        "'chain' AS graph", "id AS node", "id - 1 AS parent"
    )
    extra_edge_df = spark.sql(f"SELECT 'chain', {num_nodes // 2}L, -1L")
    actual = rows(
        compute_ancestry(chain_df.union(extra_edge_df), ["graph"]),
        "node",
        "depth",
        "ancestors",
        "sources",
    )
    extra_ancestor_counts = [int(node >= num_nodes // 2) for node in range(num_nodes)]
    expected = [
        (node, node, node + extra, min(node, 1) + extra)
        for node, extra in enumerate(extra_ancestor_counts)
    ]
    assert actual == [(-1, 0, 0, 0), *expected]
    assert sum(count for _, count in scratch_tables) < 12 * num_nodes
