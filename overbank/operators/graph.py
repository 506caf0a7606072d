"""Patch graph nodes: features, targets, ID assignment and validation of a stored graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    when,
)

from overbank.functions.layers import LAYER_CHANNELS, MASK, flood_fraction
from overbank.functions.numeric import threshold_label
from overbank.functions.patch_statistics import (
    GRAPH_BLOCKS,
    RADAR_BLOCKS,
    patch_statistics,
)
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.ordering import number_rows
from overbank.operators.patch_table import attach_hydrology

# Minimum fraction of flooded pixels for a node to be labelled as flooded.
NODE_FLOOD_FRACTION = 0.01


def build_graph_nodes(
    patches: DataFrame, blocks: Sequence[str] = GRAPH_BLOCKS
) -> DataFrame:
    """Build one node per patch, with ``raw_features``, the flooded fraction and a binary flood label."""
    nodes = patches.withColumns(
        {
            "raw_features": patch_statistics(blocks),
            "target_fraction": flood_fraction(MASK),
        }
    )
    nodes = nodes.drop(*LAYER_CHANNELS, MASK)
    return nodes.withColumn(
        "target_binary", threshold_label(col("target_fraction"), NODE_FLOOD_FRACTION)
    )


def build_event_nodes(patches: DataFrame, event_features: DataFrame) -> DataFrame:
    """Build nodes without optical statistics and append the state-year's event features to ``raw_features``."""
    feature_cols = [
        name for name in event_features.columns if name not in STATE_YEAR_KEY
    ]
    nodes = attach_hydrology(build_graph_nodes(patches, RADAR_BLOCKS), event_features)
    return nodes.withColumn(
        "raw_features", concat("raw_features", array(*feature_cols))
    ).drop(*feature_cols)


def with_global_ids(nodes: DataFrame) -> DataFrame:
    """Add a zero-based ``global_node_id``, ordered by state, year, chunk and position within the chunk."""
    return number_rows(
        nodes, [], ["state", "event_year", "chunk_id", "local_patch"], "global_node_id"
    )


def state_ranges(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each state's half-open range of global IDs, with its node and edge counts."""
    ranges = nodes.groupBy("state").agg(
        F.min("global_node_id").alias("start_node_id"),
        (F.max("global_node_id") + 1).alias("end_node_id"),
        count("*").alias("nodes"),
    )
    return ranges.join(
        edges.groupBy("state").agg(count("*").alias("edges")), "state", "left"
    ).fillna(0, ["edges"])


def with_state_ids(nodes: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add a zero-based ``node_id`` within each state."""
    node_id = col("global_node_id") - col("start_node_id")
    return nodes.join(ranges.select("state", "start_node_id"), "state").select(
        *nodes.columns, node_id.alias("node_id")
    )


def with_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's out-degree and the lowest global ID among its out-neighbours."""
    out_degrees = edges.groupBy(col("src_global_node_id").alias("global_node_id")).agg(
        count("*").cast("int").alias("degree"),
        F.min("dst_global_node_id").alias("first_neighbor_id"),
    )
    return nodes.join(out_degrees, "global_node_id", "left").fillna(0, ["degree"])


def validate_graph(
    nodes: DataFrame, edges: DataFrame, sequences: DataFrame, id_col: str = "patch_id"
) -> DataFrame:
    """Count the integrity violations that would break training, per state and year.

    Nodes must have a ``feature_count``; edge endpoints must be named ``src_<id_col>`` and ``dst_<id_col>``.
    Isolated nodes are reported but do not make a graph invalid.
    """
    src, dst = f"src_{id_col}", f"dst_{id_col}"
    joined = edges
    for endpoint in (src, dst):
        joined = joined.join(
            nodes.select(
                col(id_col).alias(endpoint), lit(True).alias(f"has_{endpoint}")
            ),
            endpoint,
            "left",
        )
    edge_counts = joined.groupBy(*STATE_YEAR_KEY).agg(
        count("*").alias("edges"),
        count_if(isnull(f"has_{src}") | isnull(f"has_{dst}")).alias("dangling_edges"),
    )

    linked_nodes = edges.select(
        explode(array(src, dst)).alias(id_col), lit(True).alias("is_linked")
    ).distinct()
    sequence_keys = sequences.select(
        "state", col("year").alias("event_year"), lit(True).alias("has_sequence")
    ).distinct()
    node_counts = (
        nodes.withColumn(
            "is_narrow",
            col("feature_count") < nodes.agg(F.max("feature_count")).scalar(),
        )
        .join(linked_nodes, id_col, "left")
        .groupBy(*STATE_YEAR_KEY)
        .agg(
            count("*").alias("nodes"),
            count_if(isnull("is_linked")).alias("isolated_nodes"),
            count_if("is_narrow").alias("narrow_nodes"),
        )
        .join(sequence_keys, STATE_YEAR_KEY, "left")
        .withColumn(
            "nodes_without_sequence", when(isnull("has_sequence"), col("nodes"))
        )
    )

    count_cols = [
        "nodes",
        "edges",
        "dangling_edges",
        "isolated_nodes",
        "narrow_nodes",
        "nodes_without_sequence",
    ]
    is_valid = expr(
        "edges > 0 AND dangling_edges + narrow_nodes + nodes_without_sequence = 0"
    )
    report = node_counts.join(edge_counts, STATE_YEAR_KEY, "full").fillna(0, count_cols)
    return report.select(*STATE_YEAR_KEY, *count_cols, is_valid.alias("is_valid"))
