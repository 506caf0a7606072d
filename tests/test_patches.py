import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import array_repeat, col, lit, transform

from overbank.functions.patch_statistics import patch_statistics
from overbank.functions.pixel_models import two_branch_model
from overbank.operators import patch_table
from overbank.operators.readings import YEARLY_COLUMNS
from overbank.plans.patches import dataset, inference
from overbank.plans.statements import build_statement
from overbank.sources.tables import load
from tests.support import (
    assert_same_rows,
    write_input_tables,
    read_input_rows,
    run_sql,
    table,
    collect_sorted_tuples,
)


def test_aligned_dataset_joins_statistics_labels_and_hydrology(spark, any_data_dir):
    result = dataset.aligned_patch_dataset(spark, any_data_dir).toArrow()
    context = run_sql(build_statement("patch_context"), any_data_dir)
    assert set(YEARLY_COLUMNS) < set(context.column_names)
    assert_same_rows(result.select(context.column_names), context)

    channel_stats = run_sql(
        build_statement("patch_channel_stats"), any_data_dir
    ).to_pandas()
    expected = channel_stats.pivot(index="patch_id", columns=["layer", "channel"])
    expected.columns = [
        f"{layer}_c{channel}_{name.removesuffix('_value')}"
        for name, layer, channel in expected
    ]
    statistics = (
        result.to_pandas().set_index("patch_id").drop(columns=context.column_names[1:])
    )
    assert statistics.shape[1] == 228
    pd.testing.assert_frame_equal(statistics, expected, check_like=True, atol=1e-12)


def test_custom_model_receives_channels_last_tensors(spark, data_dir):
    def load_model():
        return (
            lambda pre, flood: (flood[..., 1] + pre[..., 4] + pre[..., 14]).transpose(
                0, 2, 1
            )[..., None]
            / 3
        )

    expected = []
    for patch in sorted(
        read_input_rows(data_dir, "patches"), key=lambda row: row["patch_id"]
    ):
        blue_band = (patch["s2_pre"] or [0] * 64)[:64]
        expected += list(
            np.mean([patch["s1_flood"][64:128], blue_band, patch["dem"]], axis=0)
            .reshape(8, 8)
            .T.ravel()
        )
    pixels = inference.patch_mask_inference(
        spark, data_dir, two_branch_model(load_model, patch_size=8, batch_size=7)
    )
    np.testing.assert_allclose(
        pixels.orderBy("patch_id", "pixel_index").toPandas()["probability"],
        expected,
        atol=1e-6,
    )


def test_layer_shape_mismatch_raises(spark):
    patches = table(spark, "patches", [{"dem": [0.0] * 4, "s1_pre": [0.0] * 8}] * 2)
    with pytest.raises(PythonException, match="must have shape"):
        patches.select(patch_statistics(["s1_pre"])).collect()


def test_label_falls_back_to_mask_when_prediction_is_missing(spark):
    patches = table(
        spark,
        "patches",
        [{"patch_id": patch_id, "flood_mask": [1, 0, 0, 0]} for patch_id in (0, 1)],
    )
    predictions = spark.range(1).select(
        col("id").alias("patch_id"), lit(0.01).alias("pred_flood_fraction")
    )
    labelled = patch_table.attach_stored_predictions(patches, predictions)
    assert collect_sorted_tuples(
        labelled, "patch_id", "label_flood_fraction", "is_flood"
    ) == [(0, 0.25, 0), (1, 0.25, 1)]


@pytest.mark.parametrize("per_chunk", [1, 2, 7])
def test_samples_evenly_spaced_patches(spark, per_chunk):
    chunk_sizes = [1, 2, 7, 8, 30]
    rows = [
        {"chunk_id": size, "local_patch": 3 * index}
        for size in chunk_sizes
        for index in range(size)
    ]
    expected = [
        (size, 3 * int(index))
        for size in chunk_sizes
        for index in np.linspace(0, size - 1, min(size, per_chunk))
    ]
    sample = patch_table.sample_evenly_spaced(table(spark, "patches", rows), per_chunk)
    assert collect_sorted_tuples(sample, "chunk_id", "local_patch") == expected


def test_stored_predictions_resume_by_chunk_and_join_aligned_dataset(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    partial_data_dir = write_input_tables(
        spark,
        tmp_path,
        patches=load(spark, data_dir, "patches").where("event_year < 2023"),
    )
    inference.stored_patch_predictions(spark, partial_data_dir, output_dir)
    joined = dataset.aligned_patch_dataset(spark, data_dir, predictions_dir=output_dir)
    for year, pred_fraction, label_fraction, is_flood in collect_sorted_tuples(
        joined, "event_year", "pred_flood_fraction", "label_flood_fraction", "is_flood"
    ):
        assert (pred_fraction is None) == (year == 2023)
        assert is_flood == (
            (label_fraction if pred_fraction is None else pred_fraction) >= 0.02
        )

    resumed_status = inference.stored_patch_predictions(
        spark, data_dir, output_dir
    ).selectExpr("event_year = 2023 AS new", "status")
    assert collect_sorted_tuples(resumed_status.distinct()) == [
        (False, "skipped_existing"),
        (True, "saved"),
    ]
    new_model_status = inference.stored_patch_predictions(
        spark, data_dir, output_dir, array_repeat(lit(0.5), 64), "constant"
    )
    assert collect_sorted_tuples(new_model_status.select("status").distinct()) == [
        ("saved",)
    ]


def test_prediction_summaries_match_hand_computed_values(spark, tmp_path):
    common_fields = {"state": "Marsh", "chunk_id": 0}
    masks = [(2020, 0, [1, 1, 0, 0]), (2020, 1, [0, 0, 0, 0]), (2021, 0, [1, 1, 1, 1])]
    rows = [
        common_fields | {"event_year": year, "local_patch": patch, "flood_mask": mask}
        for year, patch, mask in masks
    ]
    data_dir = write_input_tables(spark, tmp_path, patches=rows)
    summary = inference.patch_prediction_summary(
        spark, data_dir, transform("flood_mask", lambda pixel: pixel / 2)
    )
    assert collect_sorted_tuples(summary.drop("state")) == [
        (2020, 2, 0.25, 0.125, 0.5),
        (2021, 1, 1, 0.5, 1),
    ]
    assert collect_sorted_tuples(dataset.sampled_flood_share(spark, data_dir)) == [
        ("Marsh", 3, 0.625)
    ]
