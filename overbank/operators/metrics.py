"""Exact evaluation metrics. ``predictions`` rows have a ``y_true`` of 0 or 1 and a ``probability``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_if,
    desc,
    explode,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
)

from overbank.functions.layers import MASK
from overbank.functions.numeric import (
    EPSILON,
    clip,
    pearson,
    safe_divide,
    threshold_label,
)
from overbank.operators.ordering import running_totals
from overbank.operators.relational import join_null_safe

DECISION_THRESHOLD = 0.5
# Minimum flood fraction at which a regression result is reported as a flood.
REPORT_FRACTION = 0.10
_LOG_CLIP = 1e-7


def confusion_counts(
    predictions: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Return the confusion matrix counts ``tn``, ``fp``, ``fn`` and ``tp`` per group."""
    actual = col("y_true") == 1
    predicted = col("probability") >= threshold
    outcomes = {
        "tn": ~actual & ~predicted,
        "fp": ~actual & predicted,
        "fn": actual & ~predicted,
        "tp": actual & predicted,
    }
    return predictions.groupBy(*keys).agg(
        *(count_if(condition).alias(name) for name, condition in outcomes.items())
    )


def build_classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class metrics and their macro and support-weighted averages from confusion counts."""
    tn, fp, fn, tp = map(col, ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp
    flood = _precision_recall_f1(tp, fp, fn)
    non_flood = _precision_recall_f1(tn, fn, fp)

    def build_report_row(name: str, flood_weight: Column, support: Column) -> Column:
        scores = (
            (
                flood_weight * flood[metric] + (1 - flood_weight) * non_flood[metric]
            ).alias(metric)
            for metric in flood
        )
        return struct(lit(name).alias("report_row"), *scores, support.alias("support"))

    report_rows = array(
        build_report_row("non_flood", lit(0.0), tn + fp),
        build_report_row("flood", lit(1.0), tp + fn),
        build_report_row("macro avg", lit(0.5), total),
        build_report_row("weighted avg", safe_divide(tp + fn, total), total),
    )
    return counts.select(
        *keys, inline(report_rows), safe_divide(tp + tn, total).alias("accuracy")
    )


def cumulative_counts_by_threshold(
    predictions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute cumulative class counts by descending probability. Ties are aggregated before sorting."""
    counts = predictions.groupBy(*keys, "probability").agg(
        count_if(col("y_true") == 1).alias("positives"),
        count_if(col("y_true") == 0).alias("negatives"),
    )
    return running_totals(
        counts, keys, [desc("probability")], ["positives", "negatives"]
    )


def compute_curves(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, using each distinct probability as a threshold."""
    return curves_from_counts(cumulative_counts_by_threshold(predictions, keys), keys)


def curves_from_counts(cumulative_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    tp = col("positives_running")
    fp = col("negatives_running")
    return cumulative_counts.select(
        *keys,
        col("probability").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        try_divide(tp, "positives_total").alias("recall"),
        try_divide(fp, "negatives_total").alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def compute_summary_metrics(
    predictions: DataFrame, keys: Sequence[str], threshold: float = DECISION_THRESHOLD
) -> DataFrame:
    """Compute metrics at ``threshold``, plus ROC AUC and average precision if both classes are present."""
    return metrics_from_counts(
        cumulative_counts_by_threshold(predictions, keys), keys, threshold
    )


def metrics_from_counts(
    cumulative_counts: DataFrame,
    keys: Sequence[str],
    threshold: float = DECISION_THRESHOLD,
) -> DataFrame:
    positives = col("positives")
    negatives = col("negatives")
    cumulative_tp = col("positives_running")
    cumulative_fp = col("negatives_running")
    total_positives = F.sum(positives)
    total_negatives = F.sum(negatives)
    row_count = total_positives + total_negatives
    tp, fp = (
        F.sum(count * threshold_label(col("probability"), threshold))
        for count in (positives, negatives)
    )

    has_both_classes = (total_positives > 0) & (total_negatives > 0)
    # For each negative, count the positives with a higher probability; ties count as half.
    auc = (
        F.sum(negatives * (cumulative_tp - positives / 2))
        / total_positives
        / total_negatives
    )
    average_precision = (
        F.sum(positives * (cumulative_tp / (cumulative_tp + cumulative_fp)))
        / total_positives
    )
    return cumulative_counts.groupBy(*keys).agg(
        row_count.alias("row_count"),
        (total_positives / row_count).alias("flood_rate"),
        ((tp + total_negatives - fp) / row_count).alias("accuracy"),
        *(
            score.alias(name)
            for name, score in _precision_recall_f1(
                tp, fp, total_positives - tp
            ).items()
        ),
        when(has_both_classes, auc).alias("roc_auc"),
        when(has_both_classes, average_precision).alias("average_precision"),
    )


def compute_slice_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute summary metrics per split (with a null ``state``) and per state for the validation split."""
    null_state = lit(None).cast("string")
    states = when(
        col("split_name") == "validation", array(null_state, "state")
    ).otherwise(array(null_state))
    return compute_summary_metrics(
        predictions.withColumn("state", explode(states)), [*keys, "split_name", "state"]
    )


def compute_fraction_metrics(
    df: DataFrame, keys: Sequence[str], report_fraction: float = REPORT_FRACTION
) -> DataFrame:
    """Compute regression and binary classification metrics for ``pred_fraction`` against ``target_fraction``."""
    target = col("target_fraction")
    predicted = col("pred_fraction")
    errors = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        avg(F.abs(predicted - target)).alias("mae"),
        sqrt(avg((predicted - target) ** 2)).alias("rmse"),
        pearson(predicted, target).alias("correlation"),
    )
    predictions = df.select(
        *keys,
        threshold_label(target, report_fraction).alias("y_true"),
        predicted.alias("probability"),
    )
    binary_cols = (
        col(name).alias(f"binary_{name}")
        for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
    )
    return join_null_safe(
        errors,
        compute_summary_metrics(predictions, keys, report_fraction).select(
            *keys, *binary_cols
        ),
        keys,
    )


def compute_segmentation_metrics(
    patches: DataFrame, probabilities: Column, keys: Sequence[str]
) -> DataFrame:
    """Compute soft Dice (per-patch mean and pooled), IoU, pixel accuracy, and cross-entropy plus Dice loss."""
    y, p = col("y"), col("p")
    actual_flood = y == 1
    predicted_flood = p > DECISION_THRESHOLD
    clipped_p = clip(p, _LOG_CLIP, 1 - _LOG_CLIP)
    per_patch = (
        patches.select(
            "patch_id",
            *keys,
            inline(arrays_zip(col(MASK).alias("y"), probabilities.alias("p"))),
        )
        .groupBy("patch_id", *keys)
        .agg(
            F.count("*").alias("pixels"),
            F.sum(y * p).alias("overlap"),
            F.sum(y + p).alias("mass"),
            count_if(actual_flood & predicted_flood).alias("both"),
            count_if(actual_flood | predicted_flood).alias("either"),
            F.sum(-log(when(actual_flood, clipped_p).otherwise(1 - clipped_p))).alias(
                "entropy"
            ),
        )
    )
    pixel_count, soft_overlap, dice_denominator, intersection, union = map(
        F.sum, ("pixels", "overlap", "mass", "both", "either")
    )
    dice_mean = avg((2 * col("overlap") + 1) / (col("mass") + 1))
    return per_patch.groupBy(*keys).agg(
        F.count("*").alias("patch_count"),
        dice_mean.alias("dice_mean"),
        ((2 * soft_overlap + EPSILON) / (dice_denominator + EPSILON)).alias(
            "dice_pooled"
        ),
        ((intersection + EPSILON) / (union + EPSILON)).alias("iou"),
        (1 - (union - intersection) / pixel_count).alias("pixel_accuracy"),
        (F.sum("entropy") / pixel_count + 1 - dice_mean).alias("loss"),
    )


def _precision_recall_f1(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1": safe_divide(2 * tp, 2 * tp + fp + fn),
    }
