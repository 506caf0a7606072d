"""Build edges, edge weights and global node IDs for a graph spanning all states."""

from pyspark.sql import DataFrame, SparkSession

from overbank.functions.layers import PATCH_SIZE
from overbank.operators import graph, neighbours, sequences
from overbank.operators.patch_table import PATCH_IDS, POSITION
from overbank.plans.hydrology.series import state_daily_hydrology
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import run_in_parallel, stage


def grid_edges(
    spark: SparkSession, data_dir: str, radius: int = 1, patch_size: int = PATCH_SIZE
) -> DataFrame:
    """Build edges between patches in neighbouring grid cells within each state and year."""
    return neighbours.build_neighbour_edges(
        neighbours.with_grid_cells(_load_patch_positions(spark, data_dir), patch_size),
        radius,
    )


def ranked_grid_edges(spark: SparkSession, data_dir: str, radius: int = 1) -> DataFrame:
    """Build edges between patches in adjacent occupied rows and columns, for archives with unknown spacing."""
    return neighbours.build_neighbour_edges(
        neighbours.with_ranked_cells(_load_patch_positions(spark, data_dir)), radius
    )


def normalized_adjacency(
    spark: SparkSession, data_dir: str, radius: int = 1, patch_size: int = PATCH_SIZE
) -> DataFrame:
    """Build the sparse, degree-normalised adjacency matrix with self-loops for graph convolution."""
    return neighbours.weighted_adjacency(
        neighbours.with_grid_cells(_load_patch_positions(spark, data_dir), patch_size),
        radius,
    )


def combined_state_graph(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, radius: int = 1
) -> DataFrame:
    """Assign contiguous node and sequence IDs across all states, for use as array indices in training.

    Writes ``edges`` using the global node IDs, and each state's ID ranges to ``state_ranges``.
    """
    outputs = Outputs.of(spark, output_dir, "graph")
    (nodes, edges), state_years = run_in_parallel(
        spark,
        lambda: store_structure(
            _load_patch_positions(spark, data_dir), outputs, radius
        ),
        lambda: stage(sequences.sequence_years(state_daily_hydrology(spark, data_dir))),
    )
    columns = (
        "patch_id",
        "state",
        "node_id",
        "global_node_id",
        "sequence_index",
        "degree",
        "first_neighbor_id",
    )
    return sequences.attach_sequence_index(
        graph.with_degrees(nodes, edges), state_years
    ).select(*columns)


def store_structure(
    positions: DataFrame, outputs: Outputs, radius: int
) -> tuple[DataFrame, DataFrame]:
    """Assign node IDs, write the ranked-grid edges and state ranges, and return the nodes and edges."""
    nodes = stage(neighbours.with_ranked_cells(stage(graph.with_global_ids(positions))))
    edges = outputs.write(
        "edges", neighbours.build_neighbour_edges(nodes, radius, ["global_node_id"])
    )
    ranges = outputs.write("state_ranges", graph.state_ranges(nodes, edges))
    return graph.with_state_ids(nodes, ranges), edges


def _load_patch_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "patches").select(*PATCH_IDS, *POSITION, "raster_id")
