"""Deduplicate tiles, fill in missing tiles and explode tiles into pixels.

Joins and shuffles operate on whole tiles. Pixels are exploded into rows only in the last step, inside generated code.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, col, explode, least, lit, pmod

from overbank.functions.numeric import span
from overbank.functions.tiles import (
    TILE_SIZE,
    TILE_KEY,
    band_value,
    last_tile_index,
    tile_area,
)
from overbank.operators.relational import explode_grid, join_skewed
from overbank.sources.workspace import stage

SCENE_TILE = ["scene_id", *TILE_KEY]


def deduplicate_tiles(scenes: DataFrame, tiles: DataFrame, num_bands: int) -> DataFrame:
    """Deduplicate the tiles of the given scenes and truncate each to its first ``num_bands`` bands.

    Duplicates are detected from the key columns alone, so pixel data is only sorted for duplicated tiles.
    """
    scene_tiles = join_skewed(
        tiles, scenes.select("scene_id"), ["scene_id"], "left_semi"
    )
    scene_tiles = scene_tiles.withColumn(
        "pixels", F.slice("pixels", 1, tile_area() * num_bands)
    )
    duplicate_keys = stage(
        scene_tiles.groupBy(*SCENE_TILE).count().where(col("count") > 1)
    )
    deduplicated = scene_tiles.join(
        duplicate_keys, SCENE_TILE, "left_semi"
    ).dropDuplicates(SCENE_TILE)
    return scene_tiles.join(duplicate_keys, SCENE_TILE, "left_anti").unionByName(
        deduplicated
    )


def fill_missing_tiles(
    scenes: DataFrame, tiles: DataFrame, num_bands: int
) -> DataFrame:
    """Return each scene's full tile grid with the scene's columns, filling missing tiles with NaN."""
    expected_tiles = explode_grid(
        scenes,
        {"tile_row": last_tile_index("height"), "tile_col": last_tile_index("width")},
    ).withColumns(
        {
            "height": least(
                col("height") - col("tile_row") * TILE_SIZE, lit(TILE_SIZE)
            ),
            "width": least(col("width") - col("tile_col") * TILE_SIZE, lit(TILE_SIZE)),
        }
    )
    existing_tiles = deduplicate_tiles(scenes, tiles, num_bands).select(
        *SCENE_TILE, "pixels"
    )
    nan_pixels = array_repeat(lit(math.nan).cast("float"), tile_area() * num_bands)
    return expected_tiles.join(existing_tiles, SCENE_TILE, "left").withColumn(
        "pixels", coalesce("pixels", nan_pixels)
    )


def explode_pixels(
    tiles: DataFrame, keys: Sequence[str], channels: Sequence[str], stride: int = 1
) -> DataFrame:
    """Explode tiles into one row per pixel and one column per channel, sampling both axes at ``stride``."""
    pixels = tiles
    for axis, index_col, size_col in (
        ("pixel_row", "tile_row", "height"),
        ("pixel_col", "tile_col", "width"),
    ):
        tile_start = col(index_col) * TILE_SIZE
        positions = span(
            tile_start + pmod(-tile_start, stride),
            tile_start + col(size_col) - 1,
            stride,
        )
        pixels = pixels.withColumn(axis, explode(positions))
    offset = (col("pixel_row") % TILE_SIZE) * col("width") + col(
        "pixel_col"
    ) % TILE_SIZE
    channel_cols = (
        band_value(index, offset).cast("double").alias(name)
        for index, name in enumerate(channels)
    )
    return pixels.select(*keys, "pixel_row", "pixel_col", *channel_cols)
