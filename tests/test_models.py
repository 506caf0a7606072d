"""Models are evaluated on held-out rows. Tests of the surrounding pipeline use a few shallow trees."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from overbank.operators import metrics
from overbank.plans.hydrology.district_days import daily_dataset
from overbank.plans.learning import node_models, patch_models
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import run_in_parallel
from tests.support import write_input_tables, collect_sorted_tuples


def copy_with_modified_patches(spark, data_dir, target_dir, transform) -> str:
    """Copy the model input tables to `target_dir`, applying `transform` to the patches table."""
    tables = {
        name: load(spark, data_dir, name)
        for name in ("rain_readings", "river_readings", "states")
    }
    return write_input_tables(
        spark, target_dir, patches=transform(load(spark, data_dir, "patches")), **tables
    )


@pytest.fixture(scope="module")
def experiments(spark, data_dir, tmp_path_factory):
    """Train the three experiments in parallel, since boosting runs many small sequential jobs."""
    output_dir = tmp_path_factory.mktemp("experiments")
    jobs = (
        patch_models.pooled_patch_models,
        patch_models.ablation_patch_models,
        patch_models.cross_state_patch_models,
    )
    return output_dir, dict(
        zip(
            jobs,
            run_in_parallel(
                spark, *(partial(job, spark, data_dir, str(output_dir)) for job in jobs)
            ),
        )
    )


@pytest.mark.parametrize(
    ("job", "folder", "held_out", "least_auc"),
    [
        (patch_models.pooled_patch_models, "pooled", "event_year = 2023", 0.9),
        (
            patch_models.ablation_patch_models,
            "without_pred_flood_fraction",
            "event_year = 2023",
            0.85,
        ),
        (
            patch_models.cross_state_patch_models,
            "cross_state",
            "state = max(state) OVER ()",
            0.9,
        ),
    ],
)
def test_patch_experiments_generalise_and_write_reports(
    spark, data_dir, experiments, job, folder, held_out, least_auc
):
    output_dir = experiments[0]
    predictions = experiments[1][job]
    patches = (
        load(spark, data_dir, "patches")
        .select("patch_id", expr(held_out).alias("held_out"))
        .where("held_out")
    )
    model_names = ["boosted_trees", "random_forest"]
    expected_rows = [
        (name, *row)
        for name in model_names
        for row in collect_sorted_tuples(patches, "patch_id")
    ]
    assert collect_sorted_tuples(predictions, "model_name", "patch_id") == expected_rows
    assert predictions.where(
        "probability NOT BETWEEN 0 AND 1 OR prediction != int(probability >= 0.5)"
    ).isEmpty()

    outputs = Outputs(spark, str(output_dir / folder))
    assert outputs.read("metrics").where(col("roc_auc") >= least_auc).count() == len(
        model_names
    )
    assert [
        outputs.read(report).count()
        for report in ("split_summary", "class_reports", "confusion")
    ] == [2, 8, 2]
    assert outputs.read("mask_metrics").where("roc_auc > 0.8").count() == len(
        model_names
    )
    assert outputs.read("model_sizes").where("trees BETWEEN 2 AND 500").count() == len(
        model_names
    )
    importances = outputs.read("feature_importances")
    assert importances.agg(F.sum("importance_percent")).first()[0] == pytest.approx(200)
    assert importances.where(
        "feature LIKE '%flood_fraction'"
    ).isEmpty() == folder.startswith("without")
    assert importances.count() == 2 * (240 - folder.startswith("without"))


def test_ablation_rejects_unknown_feature(spark, data_dir):
    with pytest.raises(ValueError, match="not a feature"):
        patch_models.ablation_patch_models(
            spark, data_dir, excluded="label_flood_fraction"
        )


def test_single_class_split_raises(spark, data_dir, tmp_path):
    unchanged_in_2023 = when(col("event_year") == 2023, col("s1_pre")).otherwise(
        col("s1_flood")
    )
    input_dir = copy_with_modified_patches(
        spark,
        data_dir,
        tmp_path,
        lambda patches: patches.withColumn("s1_flood", unchanged_in_2023),
    )
    with pytest.raises(ValueError, match="Both splits"):
        patch_models.pooled_patch_models(spark, input_dir, str(tmp_path / "out"))


def test_node_classifier_generalises(spark, any_data_dir, tmp_path):
    predictions = node_models.node_flood_classifier(spark, any_data_dir, str(tmp_path))
    assert collect_sorted_tuples(predictions, "patch_id") == collect_sorted_tuples(
        load(spark, any_data_dir, "patches"), "patch_id"
    )
    assert (
        metrics.compute_summary_metrics(predictions.where("event_year = 2023"), [])
        .first()
        .roc_auc
        > 0.9
    )


def test_node_regressor_beats_mean_baseline_on_latest_year(
    spark, any_data_dir, tmp_path
):
    predictions = node_models.node_fraction_regressor(
        spark, any_data_dir, str(tmp_path), validation_years=[2050]
    )
    validation_pdf = predictions.where("split_name = 'validation'").toPandas()
    target = validation_pdf["target_fraction"]
    predicted = validation_pdf["pred_fraction"]
    assert set(validation_pdf["event_year"]) == {2023} and predicted.between(0, 1).all()
    assert (predicted - target).abs().mean() < 0.5 * (
        target - target.mean()
    ).abs().mean()
