"""Train tree models on the aligned patch dataset.

Each experiment writes its models and reports to a separate subdirectory of ``output_dir`` and
reuses the saved models if its features, training rows and settings are unchanged. Labels come
from ``pixel_model``, which defaults to the built-in radar model. Because the labels are derived
from the inputs, ``mask_metrics`` also evaluates the predictions against the masks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from overbank.functions.numeric import threshold_label
from overbank.functions.patch_statistics import ALL_BLOCKS, statistic_names
from overbank.models.experiment import run_experiment
from overbank.models.preparation import ZeroFilled
from overbank.models.trees import PATCH_TREES, TreeSettings
from overbank.operators import metrics, splits
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.features import with_state_id
from overbank.operators.patch_table import PATCH_FLOOD_FRACTION, POSITION
from overbank.operators.readings import YEARLY_COLUMNS
from overbank.plans.patches.dataset import aligned_patch_dataset
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage

LABEL = "is_flood"
FEATURES = (
    *statistic_names(ALL_BLOCKS),
    *POSITION,
    "pred_flood_fraction",
    *YEARLY_COLUMNS,
    "state_id",
)
VALIDATION_YEARS = (2023,)
_IDS = ("patch_id", *STATE_YEAR_KEY)


def pooled_patch_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    validation_years: Sequence[int] = VALIDATION_YEARS,
    settings: TreeSettings = PATCH_TREES,
    pixel_model: Column | None = None,
) -> DataFrame:
    """Train a random forest and boosted trees on all states and return predictions for the held-out years."""
    split = split_by_year(
        _load_model_dataset(spark, data_dir, pixel_model), validation_years
    )
    return _fit_and_predict(
        split, FEATURES, settings, Outputs.lasting(spark, output_dir, "pooled")
    )


def ablation_patch_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    excluded: str = "pred_flood_fraction",
    validation_years: Sequence[int] = VALIDATION_YEARS,
    settings: TreeSettings = PATCH_TREES,
    pixel_model: Column | None = None,
) -> DataFrame:
    """Run the pooled experiment with one feature excluded, by default the one the label is derived from."""
    if excluded not in FEATURES:
        raise ValueError(f"Cannot exclude {excluded!r}, which is not a feature.")
    features = tuple(name for name in FEATURES if name != excluded)
    split = split_by_year(
        _load_model_dataset(spark, data_dir, pixel_model), validation_years
    )
    return _fit_and_predict(
        split,
        features,
        settings,
        Outputs.lasting(spark, output_dir, f"without_{excluded}"),
    )


def cross_state_patch_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_state: str | None = None,
    settings: TreeSettings = PATCH_TREES,
    pixel_model: Column | None = None,
) -> DataFrame:
    """Return predictions for a state held out from training, by default the last in alphabetical order."""
    dataset = _load_model_dataset(spark, data_dir, pixel_model)
    state = held_out_state or dataset.agg(F.max("state")).first()[0] or ""
    split = splits.region_split(dataset, LABEL, [state])
    outputs = Outputs.lasting(spark, output_dir, "cross_state")
    return _fit_and_predict(split, FEATURES, settings, outputs)


def split_by_year(dataset: DataFrame, validation_years: Sequence[int]) -> splits.Split:
    """Hold out the given years, falling back to a random split by state-year if either set is empty."""
    split = splits.year_split(dataset, LABEL, validation_years)
    if split.classes(splits.TRAIN) and split.classes(splits.VALIDATION):
        return split
    return splits.group_split(dataset, LABEL, STATE_YEAR_KEY)


def _load_model_dataset(
    spark: SparkSession, data_dir: str, pixel_model: Column | None
) -> DataFrame:
    return stage(
        with_state_id(
            aligned_patch_dataset(spark, data_dir, pixel_model),
            load(spark, data_dir, "states"),
        )
    )


def _fit_and_predict(
    split: splits.Split,
    features: Sequence[str],
    settings: TreeSettings,
    outputs: Outputs,
) -> DataFrame:
    predictions = run_experiment(split, _IDS, ZeroFilled(features), settings, outputs)
    mask_label = threshold_label(
        col("label_flood_fraction"), PATCH_FLOOD_FRACTION
    ).alias("y_true")
    relabelled = predictions.drop("y_true").join(
        split.side(splits.VALIDATION).select("patch_id", mask_label), "patch_id"
    )
    outputs.write(
        "mask_metrics", metrics.compute_summary_metrics(relabelled, ["model_name"])
    )
    return predictions
