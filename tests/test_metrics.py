import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from overbank.operators import maps, metrics
from tests.support import create_df, collect_sorted_tuples

PREDICTION_SCHEMA = "model string, y_true int, probability double"


def test_builds_classification_report_from_confusion_matrix(spark):
    confusion_df = create_df(
        spark,
        "tn bigint, fp bigint, fn bigint, tp bigint",
        [(31_650, 3_038, 221, 5_091)],
    )
    assert {
        name: scores
        for name, *scores in metrics.build_classification_report(
            confusion_df, []
        ).collect()
    } == {
        "non_flood": pytest.approx(
            [0.99306580, 0.91241928, 0.95103592, 34_688, 0.918525]
        ),
        "flood": pytest.approx([0.62627629, 0.95839608, 0.75753292, 5_312, 0.918525]),
        "macro avg": pytest.approx(
            [0.80967105, 0.93540768, 0.85428442, 40_000, 0.918525]
        ),
        "weighted avg": pytest.approx(
            [0.94435615, 0.918525, 0.92533872, 40_000, 0.918525]
        ),
    }


def test_missing_class_has_zero_scores_and_null_ranking_metrics(spark):
    predictions_df = create_df(spark, PREDICTION_SCHEMA, [("m", 0, 0.1), ("m", 0, 0.1)])
    report_df = metrics.build_classification_report(
        metrics.confusion_counts(predictions_df, []), []
    )
    assert report_df.where("report_row = 'flood'").first() == ("flood", 0, 0, 0, 0, 1)
    assert collect_sorted_tuples(metrics.compute_curves(predictions_df, [])) == [
        (0.1, 0, 2, None, 1, 0)
    ]
    assert collect_sorted_tuples(
        metrics.compute_summary_metrics(predictions_df, []),
        "roc_auc",
        "average_precision",
    ) == [(None, None)]


def test_ranking_metrics_match_brute_force_reference(spark, many_partitions):
    rng = np.random.default_rng(6)
    labels = rng.integers(0, 2, 600)
    scores = np.where(
        rng.random(600) < 1 / 3, 0.5, np.round(rng.random(600) * 0.7 + 0.3 * labels, 2)
    )
    predictions_df = create_df(
        spark,
        PREDICTION_SCHEMA,
        [("m", *row) for row in zip(labels, scores)] + [("other", 1, 0.9)],
    )

    pairwise_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    expected = (
        np.mean((pairwise_diffs > 0) + (pairwise_diffs == 0) / 2),
        np.mean(precisions),
        np.mean((scores >= 0.5) == labels),
    )
    summary_df = metrics.compute_summary_metrics(predictions_df, ["model"]).where(
        "model = 'm'"
    )
    assert summary_df.select(
        "roc_auc", "average_precision", "accuracy"
    ).first() == pytest.approx(expected)

    expected_points = [
        (score, sum(labels[scores >= score]), sum(1 - labels[scores >= score]))
        for score in np.unique(scores)
    ]
    assert (
        collect_sorted_tuples(
            metrics.compute_curves(predictions_df, ["model"]).where("model = 'm'"),
            "threshold",
            "tp",
            "fp",
        )
        == expected_points
    )


def test_constant_prediction_has_null_correlation_and_chance_level_auc(spark):
    schema = "model string, target_fraction double, pred_fraction double"
    predictions_df = create_df(spark, schema, [("m", 0, 0.1), ("m", 0.4, 0.1)])
    scores = metrics.compute_fraction_metrics(predictions_df, ["model"]).first()
    assert scores[1:] == pytest.approx(
        (2, 0.2, math.sqrt(0.05), None, 0.5, 0.5, 1, 2 / 3, 0.5)
    )


def test_segmentation_metrics_match_hand_computed_values(spark):
    rows = [(1, [1, 0], [1.0, 0.5]), (2, [1, 0], [0.0, 0.0])]
    patches_df = create_df(
        spark, "patch_id int, flood_mask array<tinyint>, scores array<double>", rows
    )
    dice_mean = (3 / 3.5 + 1 / 2) / 2
    loss = (math.log(2) - math.log(1e-7)) / 4 + 1 - dice_mean
    expected = 2, dice_mean, 2 / 3.5, 0.5, 0.75, loss
    assert metrics.compute_segmentation_metrics(
        patches_df, F.col("scores"), []
    ).first() == pytest.approx(expected, abs=1e-6)


def test_dense_maps_fill_missing_cells_and_compute_limits_from_unfiltered_rows(spark):
    schema = "model string, event_year int, grid_row int, grid_col int, target_fraction double, pred_fraction double"
    scores_df = create_df(
        spark, schema, [("m", 2023, 1, 1, 0.0, None), ("m", 2022, 5, 5, 1.0, None)]
    )
    assert collect_sorted_tuples(
        maps.build_dense_maps(
            scores_df.where(F.col("event_year") == 2023), scores_df, ["model"]
        )
    ) == [
        ("m", 2023, row, col, 0.0 if row == col == 1 else None, None, 0.98, 0.1)
        for row in (0, 1)
        for col in (0, 1)
    ]
