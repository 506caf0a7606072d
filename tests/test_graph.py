"""Compare graph operators with dense matrices on a grid with empty cells, a skewed cell and null coordinates."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from overbank.operators import graph, neighbours, propagation
from overbank.plans.graph import node_features, stored_graph, structure
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from tests.support import write_input_tables, create_df, table, collect_sorted_tuples

NODE_SCHEMA = "patch_id bigint, state string, event_year int, pixel_row int, pixel_col int, features array<double>"


@pytest.fixture(scope="module")
def patches() -> list[tuple]:
    """Return patch rows clustered around a corner shared by four blocks."""
    rng = np.random.default_rng(5)
    corner = 8 * propagation.BLOCK_CELLS
    positions = [
        tuple(map(int, position))
        for position in rng.integers(corner - 70, corner + 70, (500, 2))
    ]
    positions += [(corner, corner - 8)] * 200
    positions += [
        (None, corner),
        (corner, None),
        (None, None),
        (0, 0),
        (0, 8),
        (2**31 - 1, 0),
    ]
    return [
        (
            patch_id,
            "AB"[patch_id % 7 == 0],
            2020 + (patch_id % 5 == 0),
            *position,
            rng.normal(size=3),
        )
        for patch_id, position in enumerate(positions)
    ]


def links(patches, get_cell, radius) -> np.ndarray:
    cells = [None if None in patch[3:5] else get_cell(patch) for patch in patches]
    adjacency = np.zeros((len(patches),) * 2)
    for (src, src_cell), (dst, dst_cell) in product(enumerate(cells), repeat=2):
        if src_cell and dst_cell and patches[src][1:3] == patches[dst][1:3]:
            adjacency[src, dst] = (
                0
                < max(abs(src_cell[0] - dst_cell[0]), abs(src_cell[1] - dst_cell[1]))
                <= radius
            )
    return adjacency


def build_grid_adjacency(patches, radius) -> np.ndarray:
    return links(patches, lambda patch: (patch[3] // 8, patch[4] // 8), radius)


def build_rank_adjacency(patches) -> np.ndarray:
    def get_dense_ranks(patch):
        group_patches = [
            other
            for other in patches
            if other[1:3] == patch[1:3] and None not in other[3:5]
        ]
        return tuple(
            len({other[axis] for other in group_patches if other[axis] < patch[axis]})
            for axis in (3, 4)
        )

    return links(patches, get_dense_ranks, 1)


def normalise_adjacency(adjacency: np.ndarray) -> np.ndarray:
    with_self_loops = adjacency + np.eye(len(adjacency))
    return with_self_loops / np.sqrt(
        np.outer(with_self_loops.sum(1), with_self_loops.sum(1))
    )


def column(df, column_name) -> np.ndarray:
    return np.array(
        [value for _, value in collect_sorted_tuples(df, "patch_id", column_name)]
    )


def test_full_three_by_three_grid_has_forty_edges(spark):
    rows = [
        (3 * row + col, "A", 2020, 8 * row, 8 * col)
        for row, col in product(range(3), repeat=2)
    ]
    assert (
        neighbours.build_neighbour_edges(
            neighbours.with_grid_cells(create_df(spark, NODE_SCHEMA, rows), 8)
        ).count()
        == 40
    )


@pytest.mark.parametrize("radius", [1, 2])
def test_weighted_adjacency(spark, many_partitions, monkeypatch, patches, radius):
    monkeypatch.setattr(neighbours, "NODES_PER_PART", 2)
    nodes_df = neighbours.with_grid_cells(create_df(spark, NODE_SCHEMA, patches), 8)
    expected = normalise_adjacency(build_grid_adjacency(patches, radius))
    nonzero_entries = np.column_stack([*expected.nonzero(), expected[expected > 0]])
    np.testing.assert_allclose(
        collect_sorted_tuples(neighbours.weighted_adjacency(nodes_df, radius)),
        nonzero_entries,
    )


def test_ranked_edges_and_neighbour_means(spark, many_partitions, patches):
    nodes_df = neighbours.with_ranked_cells(create_df(spark, NODE_SCHEMA, patches))
    adjacency = build_rank_adjacency(patches)
    assert collect_sorted_tuples(
        neighbours.build_neighbour_edges(nodes_df), "src_patch_id", "dst_patch_id"
    ) == list(zip(*adjacency.nonzero()))

    result_df = propagation.with_neighbour_mean(nodes_df)
    neighbour_sums = adjacency @ np.stack([patch[5] for patch in patches])
    np.testing.assert_array_equal(column(result_df, "neighbor_count"), adjacency.sum(1))
    expected_means = neighbour_sums / np.maximum(adjacency.sum(1), 1)[:, None]
    np.testing.assert_allclose(
        column(result_df, "neighbor_mean"), expected_means, atol=1e-12
    )


@pytest.mark.parametrize(("hops", "radius"), [(1, 1), (3, 1), (2, 2)])
def test_propagation_matches_adjacency_matrix_powers(
    spark, many_partitions, patches, hops, radius
):
    nodes_df = neighbours.with_grid_cells(create_df(spark, NODE_SCHEMA, patches), 8)
    result_df = propagation.with_propagated_features(nodes_df, hops, radius)
    adjacency = normalise_adjacency(build_grid_adjacency(patches, radius))
    expected = np.stack([patch[5] for patch in patches])
    for hop in range(1, hops + 1):
        expected = adjacency @ expected
        np.testing.assert_allclose(column(result_df, f"hop{hop}"), expected, atol=1e-12)


def test_validate_graph_counts_each_violation_type(spark):
    nodes = [
        (1, 2019, 172),
        (2, 2019, 172),
        (3, 2019, 172),
        (4, 2020, 52),
        (5, 2021, 172),
    ]
    edges = [(1, 2, 2019), (2, 1, 2019), (9, 4, 2020), (8, 9, 2022)]
    report_df = graph.validate_graph(
        create_df(
            spark, "patch_id int, event_year int, feature_count int", nodes
        ).withColumn("state", lit("A")),
        create_df(
            spark, "src_patch_id int, dst_patch_id int, event_year int", edges
        ).withColumn("state", lit("A")),
        create_df(
            spark,
            "state string, year int",
            [("A", 2019), ("A", 2019), ("A", 2020), ("B", 2021)],
        ),
    )
    assert collect_sorted_tuples(report_df.drop("state")) == [
        (2019, 3, 2, 0, 1, 0, 0, True),
        (2020, 1, 1, 1, 0, 1, 0, False),
        (2021, 1, 0, 0, 1, 0, 1, False),
        (2022, 0, 1, 1, 0, 0, 0, False),
    ]


def test_stored_scaler_recovers_raw_values(spark, data_dir, tmp_path):
    features_df = node_features.graph_node_features(spark, data_dir, str(tmp_path))
    patch_states_df = spark.read.parquet(f"{data_dir}/patches.parquet").select(
        "patch_id", "state"
    )
    scaler_df = Outputs(spark, str(tmp_path)).read("feature_scaler")
    joined_df = features_df.join(patch_states_df, "patch_id").join(
        scaler_df, ["state", "feature_index"]
    )
    assert (
        joined_df.where("abs(scaled_value * scale + mean - raw_value) < 1e-12").count()
        == features_df.count()
    )


def test_stored_edges_match_ranked_edges_after_mapping_global_ids(
    spark, data_dir, tmp_path
):
    nodes_df = structure.combined_state_graph(spark, data_dir, str(tmp_path))
    patch_id_by_node = dict(
        collect_sorted_tuples(nodes_df, "global_node_id", "patch_id")
    )
    stored_edges = collect_sorted_tuples(
        Outputs(spark, str(tmp_path)).read("edges"),
        "src_global_node_id",
        "dst_global_node_id",
    )
    expected = collect_sorted_tuples(
        structure.ranked_grid_edges(spark, data_dir), "src_patch_id", "dst_patch_id"
    )
    assert (
        sorted(
            (patch_id_by_node[src], patch_id_by_node[dst]) for src, dst in stored_edges
        )
        == expected
    )


def test_graph_dataset_is_consistent_and_rebuilt_only_when_patches_change(
    spark, data_dir, tmp_path
):
    manifest = collect_sorted_tuples(
        stored_graph.graph_dataset(spark, data_dir, str(tmp_path))
    )
    violations_df = (
        Outputs(spark, str(tmp_path))
        .read("validation")
        .agg(F.sum("dangling_edges"), F.sum("narrow_nodes"))
    )
    assert violations_df.first() == (0, 0)
    files_before = set(tmp_path.rglob("*"))
    assert (
        collect_sorted_tuples(
            stored_graph.graph_dataset(spark, data_dir, str(tmp_path))
        )
        == manifest
    )
    assert set(tmp_path.rglob("*")) == files_before

    subset_dir = write_input_tables(
        spark,
        tmp_path / "fewer",
        patches=load(spark, data_dir, "patches").orderBy("patch_id").limit(5),
    )
    assert stored_graph.graph_dataset(spark, [subset_dir, data_dir], str(tmp_path)).agg(
        F.sum("nodes")
    ).first() == (5,)


def test_edges_between_skewed_cells_are_spread_across_partitions(
    spark, many_partitions
):
    nodes_df = create_df(
        spark,
        NODE_SCHEMA,
        [(patch_id, "A", 2020, 0, 8 * (patch_id % 2)) for patch_id in range(4000)],
    )
    edges_df = neighbours.build_neighbour_edges(neighbours.with_grid_cells(nodes_df, 8))
    partition_sizes = [
        count for _, count in edges_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 2 * 2000**2
        and max(partition_sizes) < sum(partition_sizes) / 2
    )


def test_node_features_match_hand_computed_values(spark):
    s1_pre = [0, 0, 1, 1, *[0.5] * 12]
    patch = {
        "s1_pre": s1_pre,
        "s1_flood": [1, 0, 0, 1, *[0.25] * 12],
        "dem": [0, 0, 0, 0.5],
        "flood_mask": [1, 0, 0, 0],
    }
    node = graph.build_graph_nodes(table(spark, "patches", [patch])).first()
    assert (len(node.raw_features), node.target_fraction, node.target_binary) == (
        172,
        0.25,
        1,
    )
    assert node.raw_features[0:16:4] == [0.5, 0.5, 0, 1]
    assert node.raw_features[32:48:4] == pytest.approx([0, 0.5**0.5, -1, 1])
    assert node.raw_features[33:48:4] == [-0.25, 0, -0.25, -0.25]
    assert node.raw_features[48:] == pytest.approx(
        [0.125, 3**0.5 / 8, 0, 0.5, *[0] * 120]
    )
