"""Train node models on patch features, neighbour features and the year's rainfall and river sequence.

Models use all states unless ``states`` selects a subset for a regional model. Inputs are clipped to
``max_z_score`` standard deviations from the training mean; this limit is saved with the model.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from overbank.functions.layers import PATCH_SIZE
from overbank.functions.patch_statistics import RADAR_BLOCKS
from overbank.models import nodes as heads
from overbank.operators import events, graph, maps, metrics, neighbours, splits
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.patch_table import POSITION
from overbank.operators.relational import last_per_key
from overbank.operators.sequences import EVENT_SEQUENCE_DAYS, MONSOON_DAYS
from overbank.plans.hydrology.series import (
    event_hydrology,
    event_sequences,
    monsoon_sequences,
)
from overbank.plans.learning.patch_models import VALIDATION_YEARS
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage


def node_flood_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_years: Sequence[int] = VALIDATION_YEARS,
    states: Sequence[str] | None = None,
    max_z_score: float = heads.MAX_Z_SCORE,
) -> DataFrame:
    """Predict each patch's flood probability and save the model, ``predictions`` and evaluation reports.

    Falls back to a random split by state-year if the training or validation set is missing a class.
    """
    outputs = Outputs.lasting(spark, output_dir, "node_classifier")
    nodes = graph.build_graph_nodes(_load_patches(spark, data_dir, states))
    nodes = stage(
        heads.with_sequence_summary(
            nodes, monsoon_sequences(spark, data_dir), MONSOON_DAYS
        )
    )
    nodes = stage(neighbours.with_ranked_cells(nodes))
    split = splits.year_split(nodes, "target_binary", validation_years)
    if not split.has_both_classes():
        split = splits.group_split(nodes, "target_binary", STATE_YEAR_KEY)
    split.require_both_classes()

    scored = heads.classify_nodes(
        split.rows, heads.fit_classifier(split, outputs, max_z_score)
    )
    label = col("target_binary").alias("y_true")
    predictions = outputs.write(
        "predictions",
        _format_predictions(
            scored, "node_classifier", label, "probability", "prediction"
        ),
    )
    outputs.write_all(
        split_summary=split.summary(STATE_YEAR_KEY),
        metrics=metrics.compute_slice_metrics(predictions, []),
        class_reports=metrics.build_classification_report(
            metrics.confusion_counts(predictions, ["split_name"]), ["split_name"]
        ),
    )
    return predictions


def node_fraction_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_years: Sequence[int] = VALIDATION_YEARS,
    states: Sequence[str] | None = None,
    max_z_score: float = heads.MAX_Z_SCORE,
) -> DataFrame:
    """Predict each patch's flood fraction from its neighbourhood and the hydrology of that year's flood event.

    Validates on the latest year if ``validation_years`` has no patches. Saves the model, ``predictions``,
    ``metrics``, and the ``unused_events`` from years with multiple events.
    """
    outputs = Outputs.lasting(spark, output_dir, "node_regressor")
    flood_events = load(spark, data_dir, "flood_events")
    outputs.write("unused_events", events.unused_events(flood_events))
    event_features, sequence_steps = (
        events.filter_to_yearly_events(job(spark, data_dir), flood_events)
        for job in (event_hydrology, event_sequences)
    )
    nodes = graph.build_event_nodes(
        _load_patches(spark, data_dir, states), stage(event_features)
    )
    nodes = heads.with_sequence_summary(nodes, sequence_steps, EVENT_SEQUENCE_DAYS)
    nodes = stage(neighbours.with_grid_cells(nodes, PATCH_SIZE))
    split = splits.year_split(nodes, "target_binary", validation_years)
    if not split.classes(splits.VALIDATION):
        split = splits.year_split(
            nodes, "target_binary", list(nodes.agg(F.max("event_year")).first())
        )
    return _fit_and_predict_fractions(split, "node_regressor", max_z_score, outputs)


def node_prediction_map(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    states: Sequence[str] | None = None,
    max_z_score: float = heads.MAX_Z_SCORE,
    patch_size: int = PATCH_SIZE,
    per_raster: bool = False,
) -> DataFrame:
    """Map actual and predicted flood fractions for each state's latest year, which is held out from training.

    Predictions use radar and elevation features within two hops, plus the monsoon sequence. Each cell
    uses the patch with the highest ID, or is empty if it has no patch. If ``per_raster`` is set, builds
    one map per state and raster. Saves the model, ``predictions`` for all patches and ``metrics``.
    """
    nodes = graph.build_graph_nodes(
        _load_patches(spark, data_dir, states), RADAR_BLOCKS
    )
    nodes = heads.with_sequence_summary(
        nodes, monsoon_sequences(spark, data_dir), MONSOON_DAYS
    )
    split = splits.latest_year_split(
        stage(neighbours.with_grid_cells(nodes, patch_size)), "target_binary"
    )
    predictions = _fit_and_predict_fractions(
        split,
        "map_regressor",
        max_z_score,
        Outputs.lasting(spark, output_dir, "node_map"),
    )

    group_keys = ["state", "raster_id"] if per_raster else ["state"]
    held_out = predictions.where(col("split_name") == splits.VALIDATION).dropna(
        subset=maps.GRID_CELL_KEY
    )
    cell_keys = [*group_keys, "event_year", *maps.GRID_CELL_KEY]
    cells = last_per_key(
        held_out.select(*cell_keys, "patch_id", "target_fraction", "pred_fraction"),
        cell_keys,
        ["patch_id"],
    )
    return maps.build_dense_maps(cells, predictions, group_keys)


def _fit_and_predict_fractions(
    split: splits.Split, model_name: str, max_z_score: float, outputs: Outputs
) -> DataFrame:
    scored = heads.regress_nodes(
        split.rows, heads.fit_regressor(split, outputs, max_z_score)
    )
    predictions = outputs.write(
        "predictions", _format_predictions(scored, model_name, "pred_fraction")
    )
    outputs.write(
        "metrics", metrics.compute_fraction_metrics(predictions, ["split_name"])
    )
    return predictions


def _format_predictions(
    scored: DataFrame, model_name: str, *result_columns: Column | str
) -> DataFrame:
    grid_columns = col("cell_row").cast("int").alias("grid_row"), col("cell_col").cast(
        "int"
    ).alias("grid_col")
    location_columns = (
        "patch_id",
        *STATE_YEAR_KEY,
        "raster_id",
        *POSITION,
        *grid_columns,
    )
    return scored.select(
        lit(model_name).alias("model_name"),
        *location_columns,
        "split_name",
        "target_fraction",
        *result_columns
    )


def _load_patches(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None
) -> DataFrame:
    return splits.filter_scope(load(spark, data_dir, "patches"), states)
