"""Tests for query plan properties that only matter on a cluster."""

import re
import subprocess
import sys

import numpy as np
import pytest
from pyspark import cloudpickle

from overbank.functions.channels import scaled_backscatter
from overbank.functions.tiles import split_into_tiles
from overbank.operators import coverage, events, layers, neighbours, propagation
from overbank.plans.graph.structure import grid_edges
from overbank.plans.hydrology.series import daily_river, event_hydrology
from overbank.plans.patches.inference import segmentation_metrics
from overbank.sources import hydro_csv, rasters
from overbank.sources.chunk_patches import ChunkFiles
from overbank.sources.csv_files import CsvFiles
from overbank.sources.tables import load
from overbank.sources.workspace import stage
from tests.support import create_drive_files_df, create_df, table


@pytest.fixture
def executed_plan(capsys):
    def get_executed_plan(df) -> str:
        df.toArrow()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


@pytest.fixture
def tiny_skew_limits(configure, many_partitions):
    """Use Spark's default AQE skew join handling, with thresholds scaled down for test data."""
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")


@pytest.mark.parametrize(
    "operator",
    [coverage.valid_coverage, coverage.preview_coverage, layers.radar_pixels],
)
def test_large_scene_uses_skew_join_when_catalog_is_not_broadcast(
    spark, tiny_skew_limits, executed_plan, operator
):
    image = np.random.default_rng(7).normal(size=(2, 128, 128))
    scenes = table(
        spark, "scenes", [{"scene_id": 1, "sensor": "s1", "height": 128, "width": 128}]
    )
    tiles = table(
        spark,
        "scene_tiles",
        [{"scene_id": 1, **tile} for tile in split_into_tiles(image)],
    )
    assert "skew=true" in executed_plan(operator(scenes, tiles.repartition(4)))


def test_large_csv_uses_skew_join_when_layouts_are_not_broadcast(
    spark, tiny_skew_limits, executed_plan
):
    content = "Date,Rainfall\n" + "".join(
        f"2021-08-01,{amount}\n" for amount in range(30_000)
    )
    files = CsvFiles.from_table(
        create_drive_files_df(spark, {"large.csv": content.encode()})
    )
    assert "skew=true" in executed_plan(
        hydro_csv.summarise_days(files, hydro_csv.infer_layouts(files))
    )


def test_feature_propagation_uses_skew_join_for_dense_cell(
    spark, tiny_skew_limits, executed_plan
):
    schema = "state string, event_year int, pixel_row int, pixel_col int, features array<double>"
    nodes = create_df(
        spark, schema, [("A", 2021, 0, 0, [i / 7]) for i in range(3000)]
    ).repartition(4)
    assert "skew=true" in executed_plan(
        propagation.with_propagated_features(neighbours.with_grid_cells(nodes, 8))
    )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            daily_river,
            {
                "state_name",
                "district",
                "acquisition_time",
                "measure_name",
                "measure_value",
                "state",
            },
        ),
        (
            grid_edges,
            {"patch_id", "state", "event_year", "pixel_row", "pixel_col", "raster_id"},
        ),
        (
            segmentation_metrics,
            {"patch_id", "state", "event_year", "s1_pre", "s1_flood", "flood_mask"},
        ),
    ],
)
def test_jobs_prune_unused_columns(spark, data_dir, executed_plan, job, columns):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", executed_plan(job(spark, data_dir))
    )
    assert set(re.findall(r"(\w+)#", ",".join(scans))) == columns


def test_each_field_is_parsed_once(spark, data_dir, executed_plan):
    assert (
        executed_plan(daily_river(spark, data_dir)).count(
            "regexp_replace(acquisition_time"
        )
        == 1
    )


def test_event_features_scan_each_readings_table_once(
    spark, data_dir, executed_plan, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        events, "stage", lambda df: plans.append(executed_plan(df)) or stage(df)
    )
    plans.append(executed_plan(event_hydrology(spark, data_dir)))
    assert len(re.findall(r"FileScan parquet \[state_name", "".join(plans))) == 2


def test_source_files_are_decoded_before_any_shuffle(
    spark, data_dir, many_partitions, executed_plan
):
    files = load(spark, data_dir, "drive_files")
    chunks = ChunkFiles.from_table(files)
    raw_files = files.where("file_path LIKE '%/raw/%.npy'")
    catalog = stage(
        rasters.raster_catalog(
            rasters.inspect_rasters(raw_files, files.where("file_path LIKE '%.json'"))
        )
    )
    for decoded in (
        chunks.read(stage(chunks.inspect())),
        rasters.tile_rasters(raw_files, catalog),
    ):
        decode_subplan = re.search(
            r"(?s)MapInArrow.*?FileScan[^\n]*", executed_plan(decoded)
        )[0]
        assert (
            "file_bytes" in decode_subplan.splitlines()[-1]
            and "Exchange" not in decode_subplan
        )


def test_pickled_task_code_runs_without_package_installed(tmp_path):
    script = "import pickle, sys, numpy; print(pickle.load(sys.stdin.buffer)(numpy.zeros((2, 1))).max())"
    result = subprocess.run(
        [sys.executable, "-c", f"import sys; sys.modules['overbank'] = None; {script}"],
        input=cloudpickle.dumps(scaled_backscatter),
        cwd=tmp_path,
        capture_output=True,
        check=True,
    )
    assert result.stdout.strip() == b"1.0"
