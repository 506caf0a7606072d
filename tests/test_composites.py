"""Tests that composites are averaged in one streaming pass, regardless of the number of scenes per tile position."""

import re

import numpy as np
import pytest

from overbank.operators.composites import average_scenes

TILE_GEOMETRY_COLUMNS = ["tile_row", "height", "width"]
SCENE_COUNT = 1800


@pytest.fixture
def tiles(spark):
    """Return tiles at two positions (one null), each spanning multiple batches. Some bands are all zeros."""
    return spark.range(SCENE_COUNT, numPartitions=3).selectExpr(
        "id AS scene_id",
        "nullif(int(id % 2), 1) AS tile_row",
        "32 AS height",
        "32 AS width",
        "concat(array_repeat(float(id % 3), 1024), array_repeat(float(id % 4), 1024)) AS pixels",
    )


def test_plan_has_single_python_operator(tiles, capsys):
    average_scenes(tiles, TILE_GEOMETRY_COLUMNS, np.abs, np.negative).explain()
    assert len(re.findall("EvalPython|InArrow|InPandas", capsys.readouterr().out)) == 1


@pytest.mark.parametrize("any_band", [False, True])
def test_averages_all_scenes_per_tile_position(tiles, any_band):
    rows = (
        average_scenes(
            tiles, TILE_GEOMETRY_COLUMNS, np.abs, np.negative, any_band=any_band
        )
        .orderBy("scene_id")
        .collect()
    )
    assert [(row.scene_id, row.tile_row) for row in rows] == [(0, 0), (1, None)]
    for row in rows:
        values = np.arange(row.scene_id, SCENE_COUNT, 2) % [[3], [4]]
        counts = (
            values.any(axis=0).sum() if any_band else np.count_nonzero(values, axis=1)
        )
        assert row.pixels == pytest.approx(
            np.repeat(-values.sum(axis=1) / counts, 1024)
        )
