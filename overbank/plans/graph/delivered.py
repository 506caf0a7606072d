"""Build one training graph per delivery and state directly from delivered chunk files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    count,
    count_if,
    isnull,
    lit,
    map_filter,
    map_keys,
    posexplode,
    xxhash64,
)

from overbank.functions.layers import MASK, REQUIRED_LAYERS
from overbank.operators import features, graph, neighbours, sequences
from overbank.operators.ordering import number_rows
from overbank.operators.patch_table import POSITION
from overbank.operators.relational import filter_valid_rows
from overbank.plans.graph.stored_graph import graph_settings
from overbank.plans.hydrology.series import monsoon_sequences
from overbank.sources.chunk_patches import PATCH_KEYS, ChunkFiles
from overbank.sources.chunks import CHUNK_KEYS
from overbank.sources.resumable import ResumableTables
from overbank.sources.signatures import rows_digest
from overbank.sources.store import Outputs
from overbank.sources.workspace import run_in_parallel, stage

GRAPH_KEYS = ["drive", "state"]
_OPTICAL = ["s2_pre", "s2_flood"]
_NODE_ORDER = ["event_year", "chunk_id", "local_patch", "folder"]
_TARGETS = ["target_fraction", "target_binary"]


def delivered_chunk_graph(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    radius: int = 1,
    sequence_length: int = sequences.MONSOON_DAYS,
) -> DataFrame:
    """Build a node per delivered patch and return a row for each of its 172 features, standardised per graph.

    Edges connect nodes with known positions in the same folder. Optical layers are zero-filled unless both
    the pre-flood and flood layers are usable. Only graphs whose files, sequences or settings have changed are
    rebuilt; see ``stored_graphs``. When ``folder`` is given, that directory tree is read instead of ``drive_files``.
    """
    files = ChunkFiles.of(spark, data_dir, folder)
    store = stored_graphs(Outputs.of(spark, output_dir, "delivered_graphs"))
    settings = {
        name: lit(value)
        for name, value in graph_settings(radius, sequence_length).items()
    }
    chunks, steps = run_in_parallel(
        spark,
        lambda: stage(files.inspect()),
        lambda: stage(monsoon_sequences(spark, data_dir, sequence_length)),
    )
    state_years = steps.select("state", "year").distinct()
    steps = stage(
        sequences.attach_sequence_index(
            steps.withColumnRenamed("year", "event_year"), state_years
        )
    )

    file_digests = (
        files.versions().groupBy(*GRAPH_KEYS).agg(rows_digest("version").alias("files"))
    )
    sequence_digests = (
        sequences.normalise_for_signature(steps)
        .groupBy("state")
        .agg(rows_digest("*").alias("steps"))
    )
    signature = xxhash64("files", "steps", *settings.values()).alias("signature")
    graph_signatures = file_digests.join(sequence_digests, "state", "left").select(
        *GRAPH_KEYS, signature
    )
    store.build(
        graph_signatures,
        lambda graphs: _build_graph_tables(
            graphs, files, chunks, steps, radius, settings
        ),
    )

    feature_rows = store.read("nodes").select(
        "*", posexplode("features").alias("feature_index", "scaled_value")
    )
    return feature_rows.select(
        *PATCH_KEYS,
        "feature_index",
        "scaled_value",
        "node_id",
        "degree",
        "sequence_index",
        *_TARGETS
    )


def stored_graphs(outputs: Outputs) -> ResumableTables:
    """Return the output tables of ``delivered_chunk_graph``, all keyed by ``drive`` and ``state``.

    The tables are ``nodes``, ``edges``, ``sequences``, ``feature_scaler``, ``chunk_summary`` (which
    counts unknown positions), ``skipped_chunks``, ``ignored_optical`` and the ``manifest``.
    """
    return ResumableTables(outputs, "graphs", GRAPH_KEYS)


def _build_graph_tables(
    graphs: DataFrame,
    files: ChunkFiles,
    chunks: DataFrame,
    steps: DataFrame,
    radius: int,
    settings: dict[str, Column],
) -> dict[str, DataFrame]:
    chunks = chunks.join(graphs, GRAPH_KEYS, "left_semi")
    chunks = chunks.withColumn(
        "lacking", array_except(lit(_OPTICAL), map_keys("files"))
    )
    has_optical = array_size("lacking") == 0
    selected_files = map_filter(
        "files",
        lambda name, _: name.isin(*REQUIRED_LAYERS, MASK)
        | name.isin(_OPTICAL) & has_optical,
    )
    nodes = stage(
        graph.build_graph_nodes(files.read(chunks.withColumn("files", selected_files)))
    )
    node_positions = number_rows(
        nodes.drop("raw_features"), GRAPH_KEYS, _NODE_ORDER, "node_id"
    )
    node_positions = stage(neighbours.with_ranked_cells(stage(node_positions)))
    edges = neighbours.build_neighbour_edges(
        node_positions, radius, ["node_id", "drive"]
    ).withColumnRenamed("src_drive", "drive")
    edges = stage(edges.drop("dst_drive"))
    scaler = stage(features.fit_scaler(nodes, GRAPH_KEYS, "raw_features"))

    degrees = edges.groupBy(*GRAPH_KEYS, col("src_node_id").alias("node_id")).agg(
        count("*").cast("int").alias("degree")
    )
    sequence_indexes = steps.select("state", "event_year", "sequence_index").distinct()
    node_metadata = node_positions.join(
        degrees, [*GRAPH_KEYS, "node_id"], "left"
    ).fillna(0, "degree")
    node_metadata = stage(
        node_metadata.join(sequence_indexes, ["state", "event_year"], "left")
    )
    scaled_features = features.standardize(
        nodes, scaler, GRAPH_KEYS, "raw_features", "features"
    ).select(*PATCH_KEYS, "features")
    metadata_cols = (
        "event_year",
        *PATCH_KEYS,
        *POSITION,
        "node_id",
        "degree",
        "sequence_index",
        *_TARGETS,
    )
    count_aggs = (
        count("*").alias("nodes"),
        F.sum("degree").alias("edges"),
        F.sum("target_binary").alias("flooded_nodes"),
    )
    unknown_position_count = count_if(isnull("pixel_row")).alias("unknown_positions")
    return {
        "nodes": node_metadata.select(*GRAPH_KEYS, *metadata_cols).join(
            scaled_features, PATCH_KEYS
        ),
        "edges": edges,
        "sequences": graphs.select(*GRAPH_KEYS).join(steps, "state"),
        "feature_scaler": scaler,
        "chunk_summary": node_metadata.groupBy(*GRAPH_KEYS, *CHUNK_KEYS).agg(
            *count_aggs, unknown_position_count
        ),
        "skipped_chunks": chunks.where(col("problem").isNotNull()).select(
            *GRAPH_KEYS, *CHUNK_KEYS, "problem"
        ),
        "ignored_optical": filter_valid_rows(chunks)
        .where(~has_optical)
        .select(*GRAPH_KEYS, *CHUNK_KEYS, "lacking"),
        "manifest": node_metadata.groupBy(*GRAPH_KEYS)
        .agg(*count_aggs)
        .withColumns(settings),
    }
