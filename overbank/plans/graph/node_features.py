"""Node features, with and without neighbourhood aggregation. Results have one row per patch and feature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import get, posexplode_outer

from overbank.functions.layers import PATCH_SIZE
from overbank.operators import events, features, graph, neighbours, propagation
from overbank.plans.hydrology.series import event_hydrology
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage


def graph_node_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each patch's 172 statistics, both raw and standardised within its state.

    Writes the means and scales to ``feature_scaler`` so that the same scaling can be applied to new patches.
    """
    nodes = scaled_nodes(
        load(spark, data_dir, "patches"), Outputs.of(spark, output_dir, "graph")
    )
    return _explode_features(
        nodes,
        "raw_features",
        "raw_value",
        _feature_at_index("features").alias("scaled_value"),
    )


def neighbor_feature_mean(
    spark: SparkSession, data_dir: str, radius: int = 1
) -> DataFrame:
    """Return each standardised feature and its mean over the patch's ranked-grid neighbours."""
    nodes = neighbours.with_ranked_cells(scaled_nodes(load(spark, data_dir, "patches")))
    nodes = propagation.with_neighbour_mean(nodes, radius)
    neighbour_mean = _feature_at_index("neighbor_mean").alias("neighbor_mean")
    return _explode_features(
        nodes, "features", "own_value", "neighbor_count", neighbour_mean
    )


def feature_propagation(
    spark: SparkSession,
    data_dir: str,
    hops: int = 2,
    radius: int = 1,
    patch_size: int = PATCH_SIZE,
) -> DataFrame:
    """Propagate standardised features over the grid graph for ``hops`` hops (a parameter-free graph convolution)."""
    nodes = neighbours.with_grid_cells(
        scaled_nodes(load(spark, data_dir, "patches")), patch_size
    )
    later_hop_cols = (
        _feature_at_index(f"hop{hop}").alias(f"hop{hop}_value")
        for hop in range(2, hops + 1)
    )
    return _explode_features(
        propagation.with_propagated_features(nodes, hops, radius),
        "hop1",
        "hop1_value",
        *later_hop_cols,
    )


def event_node_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 72 non-optical features: radar and elevation statistics, followed by event hydrology."""
    hydrology = events.filter_to_yearly_events(
        event_hydrology(spark, data_dir), load(spark, data_dir, "flood_events")
    )
    nodes = graph.build_event_nodes(load(spark, data_dir, "patches"), stage(hydrology))
    return _explode_features(nodes, "raw_features", "raw_value")


def scaled_nodes(patches: DataFrame, outputs: Outputs | None = None) -> DataFrame:
    """Build graph nodes with ``features`` standardised per state, reading the pixel data only once."""
    nodes = stage(graph.build_graph_nodes(patches))
    scaler = features.fit_scaler(nodes, ["state"], "raw_features")
    scaler = outputs.write("feature_scaler", scaler) if outputs else stage(scaler)
    return features.standardize(nodes, scaler, ["state"], "raw_features", "features")


def _explode_features(
    nodes: DataFrame, array_col: str, value_col: str, *extra_cols: Column | str
) -> DataFrame:
    # A non-outer explode adds an empty-array filter, which would evaluate each array two more times.
    exploded = nodes.select(
        "*", posexplode_outer(array_col).alias("feature_index", value_col)
    )
    return exploded.select("patch_id", "feature_index", value_col, *extra_cols)


def _feature_at_index(array_col: str) -> Column:
    return get(array_col, "feature_index")
