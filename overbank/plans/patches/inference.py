"""Pixel-level inference on the patch archive.

The inference jobs accept a ``pixel_model`` column, such as a trained network wrapped in ``two_branch_model``.
They default to the built-in radar model.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    count,
    explode,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
)

from overbank.functions.layers import LAYER_CHANNELS
from overbank.functions.numeric import threshold_label
from overbank.functions.pixel_models import (
    BRANCHES,
    INPUT_CHANNELS,
    model_input,
    model_or_default,
)
from overbank.operators import metrics, patch_table
from overbank.operators.events import STATE_YEAR_KEY
from overbank.sources.resumable import ResumableTable
from overbank.sources.signatures import rows_digest
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage

_CHUNK = [*STATE_YEAR_KEY, "chunk_id"]
_PREDICTIONS = """
    patch_id bigint, state string, event_year int, chunk_id bigint,
    probabilities array<double>, pred_flood_fraction double"""


def model_input_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 input channels of each segmentation network branch for every pixel."""
    branches = array(
        *(
            struct(lit(name).alias("branch"), model_input(name).alias("tensor"))
            for name in BRANCHES
        )
    )
    channel_exprs = (
        f"double(tensor[pixel_index * {len(INPUT_CHANNELS)} + {index}]) AS {name}"
        for index, name in enumerate(INPUT_CHANNELS)
    )
    return (
        load(spark, data_dir, "patches")
        .select("patch_id", array_size("dem").alias("pixels"), inline(branches))
        .withColumn("pixel_index", explode(sequence(lit(0), col("pixels") - 1)))
        .selectExpr("patch_id", "branch", "pixel_index", *channel_exprs)
    )


def patch_mask_inference(
    spark: SparkSession, data_dir: str, pixel_model: Column | None = None
) -> DataFrame:
    """Predict a flood probability and a mask value for every pixel of every patch."""
    probabilities = posexplode(model_or_default(pixel_model)).alias(
        "pixel_index", "probability"
    )
    pixels_df = load(spark, data_dir, "patches").select("patch_id", probabilities)
    return pixels_df.withColumn(
        "predicted_mask",
        threshold_label(col("probability"), metrics.DECISION_THRESHOLD),
    )


def stored_patch_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pixel_model: Column | None = None,
    model_version: str | None = None,
) -> DataFrame:
    """Write every patch's pixel probabilities and report whether each chunk was ``saved`` or skipped.

    Reruns are incremental and score only new, changed or corrupt chunks. A custom ``pixel_model``
    requires a ``model_version``; changing the version rescores all chunks.
    """
    if pixel_model is not None and not model_version:
        raise ValueError(
            "Give the pixel_model a model_version, so that its results are not mixed with another's."
        )
    patches_df = load(spark, data_dir, "patches")
    predictions_table = stored_predictions(Outputs.of(spark, output_dir, "predictions"))
    signature = rows_digest(
        lit(model_version or ""), "patch_id", *LAYER_CHANNELS
    ).alias("signature")
    expected_chunks_df = stage(
        patches_df.groupBy(*_CHUNK).agg(count("*").alias("expected_rows"), signature)
    )

    def score_chunks(chunks_df: DataFrame) -> DataFrame:
        probabilities = (
            model_or_default(pixel_model).cast("array<double>").alias("probabilities")
        )
        scored_df = patches_df.join(chunks_df, _CHUNK, "left_semi").select(
            "patch_id", *_CHUNK, probabilities
        )
        return scored_df.withColumn(
            "pred_flood_fraction", patch_table.mean_probability()
        )

    return predictions_table.build(expected_chunks_df, score_chunks).select(
        *_CHUNK, col("expected_rows").alias("patch_count"), "status"
    )


def stored_predictions(outputs: Outputs) -> ResumableTable:
    """Return the table that ``stored_patch_predictions`` writes to."""
    return ResumableTable(outputs, "pixel_predictions", _CHUNK, _PREDICTIONS)


def patch_prediction_summary(
    spark: SparkSession, data_dir: str, pixel_model: Column | None = None
) -> DataFrame:
    """Compare labelled and predicted flood fractions per state and year to detect model bias."""
    predictions_df = patch_table.with_predictions(
        load(spark, data_dir, "patches"), model_or_default(pixel_model)
    )
    return predictions_df.groupBy(*STATE_YEAR_KEY).agg(
        count("*").alias("patch_count"),
        avg("label_flood_fraction").alias("label_flood_fraction"),
        avg("pred_flood_fraction").alias("pred_flood_fraction"),
        avg("is_flood").alias("flood_rate"),
    )


def segmentation_metrics(
    spark: SparkSession, data_dir: str, pixel_model: Column | None = None
) -> DataFrame:
    """Evaluate pixel probabilities against the ground-truth masks per state and year."""
    return metrics.compute_segmentation_metrics(
        load(spark, data_dir, "patches"), model_or_default(pixel_model), STATE_YEAR_KEY
    )
