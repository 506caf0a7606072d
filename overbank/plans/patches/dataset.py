"""Jobs that build the flat per-patch training table for tree models and profile the archive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from overbank.functions.layers import LAYER_CHANNELS, MASK, flood_fraction
from overbank.functions.pixel_models import model_or_default
from overbank.operators import patch_table, splits
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.summaries import describe_by
from overbank.plans.hydrology.series import yearly_hydrology_stats
from overbank.plans.patches.inference import stored_predictions
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage


def patch_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-patch mean, standard deviation, min and max of each channel and its change during the flood."""
    return patch_table.statistics_by_channel(load(spark, data_dir, "patches"))


def aligned_patch_dataset(
    spark: SparkSession,
    data_dir: str,
    pixel_model: Column | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Return one row per patch with its position, 228 statistics, flood prediction and label, and yearly hydrology.

    ``is_flood`` is derived by thresholding ``pred_flood_fraction``, so using that column as a feature
    leaks the target. The ablation experiment measures the leakage. If ``predictions_dir`` is set,
    inference is skipped and the output of ``stored_patch_predictions`` in that directory is joined
    instead. Patches without a prediction are then labelled from their mask.
    """
    hydrology_df = stage(
        yearly_hydrology_stats(spark, data_dir).withColumnRenamed("year", "event_year")
    )
    features_df = patch_table.with_statistics(
        patch_table.attach_hydrology(load(spark, data_dir, "patches"), hydrology_df)
    )
    if predictions_dir:
        predictions_table = stored_predictions(Outputs(spark, predictions_dir))
        predictions_df = patch_table.attach_stored_predictions(
            features_df, predictions_table.read()
        )
    else:
        predictions_df = patch_table.with_predictions(
            features_df, model_or_default(pixel_model)
        )
    return predictions_df.drop(*LAYER_CHANNELS, MASK, "raster_id")


def group_holdout_split(
    spark: SparkSession,
    data_dir: str,
    groups: Sequence[str] = tuple(STATE_YEAR_KEY),
    share: float = 0.2,
) -> DataFrame:
    """Hold out state-years for validation (20% by default), keeping each flood's patches in the same split.

    Override ``groups`` to split by chunk, or by ``patch_id`` for a random split.
    """
    split_df = splits.hold_out_groups(load(spark, data_dir, "patches"), groups, share)
    return split_df.select(
        "patch_id", *STATE_YEAR_KEY, "split_name", "validation_groups"
    )


def mask_fraction_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flood fraction distribution per state and year, to check targets before training."""
    return describe_by(
        _load_flood_fractions(spark, data_dir), STATE_YEAR_KEY, "flood_fraction"
    )


def sampled_flood_share(
    spark: SparkSession, data_dir: str, per_chunk: int = 50
) -> DataFrame:
    """Estimate each state's flood fraction from evenly spaced patches, weighting all years equally."""
    sample_df = patch_table.sample_evenly_spaced(
        _load_flood_fractions(spark, data_dir), per_chunk
    )
    yearly_df = sample_df.groupBy(*STATE_YEAR_KEY).agg(
        count("*").alias("patches"), avg("flood_fraction").alias("share")
    )
    return yearly_df.groupBy("state").agg(
        F.sum("patches").alias("sampled_patches"), avg("share").alias("flood_share")
    )


def top_flooded_patches(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the ``k`` most flooded patches, which are the most useful for inspecting a segmentation model."""
    return patch_table.most_flooded(load(spark, data_dir, "patches"), k)


def _load_flood_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "patches").select(
        *patch_table.PATCH_IDS, flood_fraction(MASK).alias("flood_fraction")
    )
