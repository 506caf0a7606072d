"""Flatten patch pixel arrays into tables of statistics, predictions and labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
)

from overbank.functions.layers import MASK, flood_fraction, flooded_pixels
from overbank.functions.numeric import floor_div, threshold_label
from overbank.functions.patch_statistics import (
    ALL_BLOCKS,
    STATISTICS,
    count_block_channels,
    patch_statistics,
    statistic_names,
)
from overbank.functions.vectors import array_sum
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.ordering import index_block, number_rows

PATCH_IDS = ["patch_id", "state", "event_year", "chunk_id", "local_patch"]
POSITION = ["pixel_row", "pixel_col"]

# Minimum fraction of flooded pixels for a patch to be labelled as flooded.
PATCH_FLOOD_FRACTION = 0.02


def with_statistics(
    patches: DataFrame, blocks: Sequence[str] = ALL_BLOCKS
) -> DataFrame:
    """Add one column per block, channel and statistic (228 columns when all blocks are used)."""
    stat_exprs = [
        f"statistics[{index}] AS {name}"
        for index, name in enumerate(statistic_names(blocks))
    ]
    return patches.withColumn("statistics", patch_statistics(blocks)).selectExpr(
        *patches.columns, *stat_exprs
    )


def statistics_by_channel(
    patches: DataFrame, blocks: Sequence[str] = ALL_BLOCKS
) -> DataFrame:
    """Return patch statistics in long format, with one row per patch, block and channel."""
    index_by_name = {name: index for index, name in enumerate(statistic_names(blocks))}
    layout = ", ".join(
        f"struct('{block}', {channel}, {index_by_name[f'{block}_c{channel}_mean']}, {count_block_channels(block)})"
        for block in blocks
        for channel in range(count_block_channels(block))
    )
    channels = patches.select(
        "patch_id", patch_statistics(blocks).alias("statistics")
    ).selectExpr("*", f"inline(array({layout})) AS (layer, channel, start, step)")
    stat_exprs = (
        f"statistics[start + {index} * step] AS {name}_value"
        for index, name in enumerate(STATISTICS)
    )
    return channels.selectExpr("patch_id", "layer", "channel", *stat_exprs)


def mean_probability() -> Column:
    return array_sum("probabilities") / array_size("probabilities")


def with_predictions(patches: DataFrame, probabilities: Column) -> DataFrame:
    """Add each patch's mean pixel probability as ``pred_flood_fraction``, along with its labels."""
    predictions = patches.withColumn("probabilities", probabilities).withColumn(
        "pred_flood_fraction", mean_probability()
    )
    return _with_labels(predictions.drop("probabilities"))


def attach_stored_predictions(patches: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join the stored ``pred_flood_fraction`` and add labels, falling back to the mask if it is missing."""
    return _with_labels(
        patches.join(
            predictions.select("patch_id", "pred_flood_fraction"), "patch_id", "left"
        )
    )


def attach_hydrology(patches: DataFrame, yearly_features: DataFrame) -> DataFrame:
    """Left-join hydrology features on state and ``event_year``, filling missing values with 0."""
    feature_cols = [
        name for name in yearly_features.columns if name not in STATE_YEAR_KEY
    ]
    return patches.join(yearly_features, STATE_YEAR_KEY, "left").fillna(0, feature_cols)


def most_flooded(patches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` patches by flooded pixel count."""
    pixel_counts = patches.select(
        *PATCH_IDS, flooded_pixels(MASK).alias("flooded_pixels")
    )
    return pixel_counts.orderBy(desc("flooded_pixels"), "patch_id").limit(k)


def sample_evenly_spaced(patches: DataFrame, max_per_chunk: int) -> DataFrame:
    """Sample up to ``max_per_chunk`` patches per chunk, evenly spaced from first to last."""
    chunk_keys = [*STATE_YEAR_KEY, "chunk_id"]
    numbered = number_rows(
        patches,
        chunk_keys,
        ["local_patch"],
        "place",
        index_block("local_patch"),
        count_name="size",
    )
    last_index = greatest(col("size") - 1, lit(1))
    num_intervals = least("size", lit(max_per_chunk)) - 1
    # A patch is sampled only if the first sample index at or after its row number equals that row number.
    next_sample = floor_div(
        ceil(col("place") * num_intervals / last_index) * last_index,
        greatest(num_intervals, lit(1)),
    )
    return numbered.where(next_sample == col("place")).drop("place", "size")


def _with_labels(patches: DataFrame) -> DataFrame:
    fraction = coalesce("pred_flood_fraction", "label_flood_fraction")
    labelled = patches.withColumn("label_flood_fraction", flood_fraction(MASK))
    return labelled.withColumn(
        "is_flood", threshold_label(fraction, PATCH_FLOOD_FRACTION)
    )
