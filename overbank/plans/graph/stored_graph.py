"""Build and persist the training graph tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, count, lit

from overbank.functions.patch_statistics import GRAPH_BLOCKS, statistic_names
from overbank.operators import graph, sequences
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.patch_table import PATCH_IDS, POSITION
from overbank.plans.graph.node_features import scaled_nodes
from overbank.plans.graph.structure import store_structure
from overbank.plans.hydrology.series import monsoon_sequences
from overbank.sources.signatures import compute_signature
from overbank.sources.store import Outputs
from overbank.sources.tables import as_folders, load
from overbank.sources.workspace import stage


def graph_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    radius: int = 1,
    sequence_length: int = sequences.MONSOON_DAYS,
    rebuild: bool = False,
) -> DataFrame:
    """Write the graph training dataset and return its manifest, with one row per state.

    Writes ``nodes``, ``edges``, ``sequences``, ``feature_scaler``, ``state_ranges``,
    ``chunk_summary`` and a ``validation`` report. The ``manifest`` is written last. Unless ``rebuild``
    is set, the build is skipped if the existing manifest matches the patches, sequences and settings.
    """
    outputs = Outputs.of(spark, output_dir, "graph")
    settings = graph_settings(radius, sequence_length)
    patches = load(spark, data_dir, "patches")
    sequence_steps = stage(monsoon_sequences(spark, data_dir, sequence_length))
    signature = compute_signature(
        [patches, sequences.normalise_for_signature(sequence_steps)], settings
    )
    manifest = outputs.table("manifest")
    if manifest.exists():
        existing = manifest.read()
        if (
            not rebuild
            and "signature" in existing.columns
            and existing.select("signature").first() == (signature,)
        ):
            return existing.drop("signature")
        # Clear the manifest first so a failed run cannot leave new tables with a stale manifest.
        manifest.write(existing.limit(0))

    outputs.write("sequences", sequence_steps)
    state_years = sequence_steps.select("state", "year").distinct()
    indexed_nodes, edges = store_structure(
        patches.select(*PATCH_IDS, *POSITION, "raster_id"), outputs, radius
    )
    node_data = scaled_nodes(patches, outputs).select(
        "patch_id", "features", "target_fraction", "target_binary"
    )
    nodes = outputs.write(
        "nodes",
        sequences.attach_sequence_index(indexed_nodes, state_years).join(
            node_data, "patch_id"
        ),
    )

    outputs.write(
        "chunk_summary",
        nodes.groupBy(*STATE_YEAR_KEY, "chunk_id").agg(count("*").alias("nodes")),
    )
    outputs.write("validation", graph_validation(spark, outputs.folder))
    metadata_columns = {
        name: lit(value)
        for name, value in (settings | {"signature": signature}).items()
    }
    return manifest.write(
        outputs.read("state_ranges").withColumns(metadata_columns)
    ).drop("signature")


def graph_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report issues that would break training, per state and year, in the ``graph_dataset`` output at ``data_dir``."""
    nodes, edges, sequence_steps = map(
        Outputs(spark, as_folders(data_dir)[0]).read, ("nodes", "edges", "sequences")
    )
    nodes_with_counts = nodes.withColumn("feature_count", array_size("features"))
    return graph.validate_graph(
        nodes_with_counts, edges, sequence_steps, "global_node_id"
    )


def graph_settings(radius: int, sequence_length: int) -> dict[str, int | float]:
    """Return the graph build settings required for training."""
    return {
        "node_feature_dim": len(statistic_names(GRAPH_BLOCKS)),
        "flood_threshold": graph.NODE_FLOOD_FRACTION,
        "sequence_length": sequence_length,
        "neighbor_radius": radius,
    }
