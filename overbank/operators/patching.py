"""Extract training patches from raster layers.

Windows are filtered and sampled using only the mask. Pixels are extracted only for selected windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
)

from overbank.functions.layers import LAYER_CHANNELS, MASK, flooded_pixels
from overbank.functions.numeric import floor_div, span
from overbank.functions.tensors import flat_map_rows
from overbank.functions.tiles import TILE_SIZE, TILE_KEY
from overbank.operators.catalog import AREA_YEAR_KEY
from overbank.sources.workspace import stage

_CHANNELS = LAYER_CHANNELS | {MASK: 1}


@dataclass(frozen=True)
class PatchGrid:
    """Square sliding windows of ``size`` pixels, ``stride`` apart. Partial windows at the edge are dropped."""

    size: int = 128
    stride: int = 128

    def count(self, dim: str) -> Column:
        return floor_div(col(f"grid_{dim}") - self.size, self.stride) + 1

    def overlapping(self, tile_axis: str, dim: str) -> Column:
        """Return the origins, along one axis, of the windows that overlap the row's tile."""
        start = col(tile_axis) * TILE_SIZE
        first = greatest(floor_div(start - self.size, self.stride) + 1, lit(0))
        last = least(floor_div(start + col(dim) - 1, self.stride), self.count(dim) - 1)
        return span(first * self.stride, last * self.stride, self.stride).cast(
            "array<int>"
        )


def window_fractions(
    masks: DataFrame, grid: PatchGrid, keys: Sequence[str] = (*AREA_YEAR_KEY, "state")
) -> DataFrame:
    """Compute each window's origin, flood fraction and row-major ``window_index``. ``keys`` identify a mask."""

    def get_bounds(origin: str, tile_axis: str, dim: str) -> tuple[Column, Column]:
        start = col(origin) - col(tile_axis) * TILE_SIZE
        return greatest(start, lit(0)), least(start + grid.size, col(dim))

    (top, bottom), (left, right) = get_bounds(
        "pixel_row", "tile_row", "height"
    ), get_bounds("pixel_col", "tile_col", "width")
    row_pixels = F.slice("pixels", col("line") * col("width") + left + 1, right - left)
    window_row, window_col = (
        floor_div(col(origin), grid.stride) for origin in ("pixel_row", "pixel_col")
    )
    window_index = window_row * grid.count("width") + window_col
    return (
        masks.withColumn("pixel_row", explode(grid.overlapping("tile_row", "height")))
        .withColumn("pixel_col", explode(grid.overlapping("tile_col", "width")))
        .withColumn("line", explode(sequence(top, bottom - 1)))
        .groupBy(*keys, "pixel_row", "pixel_col", window_index.alias("window_index"))
        .agg((F.sum(flooded_pixels(row_pixels)) / grid.size**2).alias("flood_fraction"))
    )


def extract_patches(
    layers: DataFrame, selected_windows: DataFrame, grid: PatchGrid
) -> DataFrame:
    """Add a pixel array for each layer and the mask to the selected windows. Missing layers are zero-filled.

    Windows are grouped by anchor tile, the tile containing their origin. Each group is processed
    by one task, which receives only the tiles overlapped by windows anchored there.
    """
    anchor_keys = [*AREA_YEAR_KEY, "anchor_row", "anchor_col"]

    def explode_anchors(tile_axis: str, dim: str) -> Column:
        origin_tiles = transform(
            grid.overlapping(tile_axis, dim),
            lambda origin: floor_div(origin, TILE_SIZE),
        )
        return explode(array_distinct(origin_tiles))

    tiles = (
        layers.withColumn("anchor_row", explode_anchors("tile_row", "height"))
        .withColumn("anchor_col", explode_anchors("tile_col", "width"))
        .select(
            *anchor_keys,
            struct("layer", *TILE_KEY, "height", "width", "pixels").alias("piece"),
        )
    )
    windows = stage(
        selected_windows.groupBy(
            *AREA_YEAR_KEY,
            floor_div(col("pixel_row"), TILE_SIZE).alias("anchor_row"),
            floor_div(col("pixel_col"), TILE_SIZE).alias("anchor_col"),
        ).agg(collect_list(struct(*selected_windows.columns)).alias("windows"))
    )
    required_tiles = tiles.join(windows, anchor_keys, "left_semi")
    anchor_groups = (
        required_tiles.groupBy(*anchor_keys)
        .agg(collect_list("piece").alias("pieces"))
        .join(windows, anchor_keys)
    )
    schema = ", ".join(
        [
            selected_windows.schema.toDDL(),
            *(f"{name} array<float>" for name in _CHANNELS),
        ]
    )
    patches = flat_map_rows(
        anchor_groups, lambda group: _extract_windows(group, grid.size), schema
    )
    return patches.withColumn(MASK, col(MASK).cast("array<tinyint>"))


def _extract_windows(group: dict, size: int) -> Iterator[dict]:
    mosaic_size = TILE_SIZE * (1 + (TILE_SIZE + size - 2) // TILE_SIZE)
    mosaics = {
        name: np.zeros((channels, mosaic_size, mosaic_size), np.float32)
        for name, channels in _CHANNELS.items()
    }
    for tile in group["pieces"]:
        top, left = (tile["tile_row"] - group["anchor_row"]) * TILE_SIZE, (
            tile["tile_col"] - group["anchor_col"]
        ) * TILE_SIZE
        height, width = tile["height"], tile["width"]
        mosaics[tile["layer"]][:, top : top + height, left : left + width] = tile[
            "pixels"
        ].reshape(-1, height, width)
    for window in group["windows"]:
        top, left = window["pixel_row"] % TILE_SIZE, window["pixel_col"] % TILE_SIZE
        yield window | {
            name: mosaic[:, top : top + size, left : left + size].ravel()
            for name, mosaic in mosaics.items()
        }
