"""Metrics, curves and maps computed from the ``patch_scores`` table after deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from overbank.functions.numeric import finite_or_null, threshold_label
from overbank.operators import maps, metrics
from overbank.operators.graph import NODE_FLOOD_FRACTION
from overbank.operators.splits import VALIDATION
from overbank.sources.tables import load
from overbank.sources.workspace import stage

_MODEL = ["model_name"]
_MODEL_STATE = ["model_name", "state"]


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix on the validation set."""
    return metrics.confusion_counts(
        _load_labelled_scores(spark, data_dir).where(_is_validation()), _MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's validation precision, recall and F1, per class and averaged."""
    return metrics.build_classification_report(
        confusion_matrix(spark, data_dir), _MODEL
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full validation ROC and precision-recall curves, for choosing an operating threshold."""
    return metrics.compute_curves(
        _load_labelled_scores(spark, data_dir).where(_is_validation()), _MODEL
    )


def metrics_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per split and per validation state, to expose overfitting and weak regions."""
    return metrics.compute_slice_metrics(_load_labelled_scores(spark, data_dir), _MODEL)


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute flood fraction errors per model and state, plus detection metrics at a 10% flood threshold."""
    scores = (
        _load_scores(spark, data_dir, "pred_fraction").where(_is_validation()).dropna()
    )
    return metrics.compute_fraction_metrics(stage(scores), _MODEL_STATE)


def prediction_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build dense maps of true and predicted flood fractions for each validation year, with colour limits."""
    scores = stage(_load_scores(spark, data_dir, "pred_fraction"))
    return maps.build_dense_maps(
        scores.where(_is_validation()).drop("split_name"), scores, _MODEL_STATE
    )


def _is_validation() -> Column:
    return col("split_name") == VALIDATION


def _load_scores(spark: SparkSession, data_dir: str, score_col: str) -> DataFrame:
    """Load the deduplicated target and ``score_col`` per model and cell, replacing non-finite values with null."""
    value_cols = (
        finite_or_null(col(name)).alias(name) for name in ("target_fraction", score_col)
    )
    key_cols = [*_MODEL_STATE, "event_year", *maps.GRID_CELL_KEY, "split_name"]
    return (
        load(spark, data_dir, "patch_scores").select(*key_cols, *value_cols).distinct()
    )


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = _load_scores(spark, data_dir, "probability").dropna()
    return scores.withColumn(
        "y_true", threshold_label(col("target_fraction"), NODE_FLOOD_FRACTION)
    )
