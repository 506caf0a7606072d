"""Bilinear resampling between north-up grids that share a coordinate system.

The target grid is split into blocks. Each source tile is replicated to the blocks it can affect, and
each block is interpolated independently, so the work per block does not depend on scene size.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from overbank.functions.numeric import EPSILON, floor_div, span
from overbank.functions.tensors import flat_map_rows
from overbank.functions.tiles import (
    TILE_SIZE,
    TILE_FIELDS,
    TILE_KEY,
    split_into_tiles,
    last_tile_index,
)
from overbank.operators.relational import explode_grid, join_skewed
from overbank.operators.tiling import deduplicate_tiles

_BLOCK = 4 * TILE_SIZE


def resample_to_grid(
    sources: DataFrame, tiles: DataFrame, keys: Sequence[str], num_bands: int
) -> DataFrame:
    """Resample each source scene onto its ``grid``, returning tiles with exactly ``num_bands`` bands.

    Each pixel is interpolated from the four surrounding source pixel centres, ignoring nodata and
    non-finite values. It is 0 if all four are ignored, if it lies outside the scene, or if the band is missing.
    """
    geometry = struct(
        struct(*keys).alias("keys"),
        _axis_mapping("height", col("origin_y") - col("grid.origin_y")).alias("rows"),
        _axis_mapping("width", col("grid.origin_x") - col("origin_x")).alias("cols"),
        "nodata",
    )
    jobs = sources.select("scene_id", geometry.alias("job"))
    last_row, last_col = (
        last_tile_index(f"job.{axis}.target_side", _BLOCK) for axis in ("rows", "cols")
    )
    blocks = explode_grid(jobs, {"block_row": last_row, "block_col": last_col})
    replicated_tiles = (
        join_skewed(deduplicate_tiles(sources, tiles, num_bands), jobs, ["scene_id"])
        .withColumn(
            "block_row",
            explode(_affected_blocks(col("job.rows"), "tile_row", "height")),
        )
        .withColumn(
            "block_col", explode(_affected_blocks(col("job.cols"), "tile_col", "width"))
        )
        .select(
            "job",
            "block_row",
            "block_col",
            struct(*TILE_KEY, "height", "width", "pixels").alias("piece"),
        )
    )
    tiles_by_block = (
        replicated_tiles.unionByName(blocks, allowMissingColumns=True)
        .groupBy("job", "block_row", "block_col")
        .agg(collect_list("piece").alias("pieces"))
    )
    schema = f"{sources.select(*keys).schema.toDDL()}, {TILE_FIELDS}"
    return flat_map_rows(
        tiles_by_block, lambda block: _interpolate(block, num_bands), schema
    )


def _axis_mapping(dim: str, offset: Column) -> Column:
    """Describe both grids along one axis. ``offset`` runs from the source origin to the target origin, in map units."""
    return struct(
        offset.alias("offset"),
        col("pixel_size").alias("source_step"),
        col(dim).alias("source_side"),
        col("grid.pixel_size").alias("target_step"),
        col(f"grid.{dim}").alias("target_side"),
    )


def _affected_blocks(axis: Column, tile_axis: str, dim: str) -> Column:
    """Return the target blocks along an axis with a pixel centre within one source pixel of the tile's pixel centres."""

    def to_target_index(source_index: Column) -> Column:
        return ((source_index + 0.5) * axis["source_step"] - axis["offset"]) / axis[
            "target_step"
        ] - 0.5

    first = greatest(ceil(to_target_index(col(tile_axis) * TILE_SIZE - 1)), lit(0))
    last = least(
        floor(to_target_index(col(tile_axis) * TILE_SIZE + col(dim))),
        axis["target_side"] - 1,
    )
    return when(first <= last, span(floor_div(first, _BLOCK), floor_div(last, _BLOCK)))


def _interpolate(block: dict, num_bands: int) -> Iterator[dict]:
    job = block["job"]
    top = block["block_row"] * _BLOCK
    left = block["block_col"] * _BLOCK
    rows = _source_positions(job["rows"], top)
    cols = _source_positions(job["cols"], left)
    weighted_sum, total_weight = np.zeros((2, num_bands, len(rows), len(cols)))
    for source_tile in block["pieces"]:
        values = source_tile["pixels"].reshape(
            -1, source_tile["height"], source_tile["width"]
        )
        has_data = np.isfinite(values) & (values != job["nodata"])
        row_slice, row_weights = _interpolation_weights(
            rows, job["rows"], source_tile["tile_row"], source_tile["height"]
        )
        col_slice, col_weights = _interpolation_weights(
            cols, job["cols"], source_tile["tile_col"], source_tile["width"]
        )
        weighted_sum[: len(values), row_slice, col_slice] += (
            row_weights @ np.where(has_data, values, 0) @ col_weights.T
        )
        total_weight[: len(values), row_slice, col_slice] += (
            row_weights @ has_data @ col_weights.T
        )
    image = np.divide(
        weighted_sum,
        total_weight,
        out=np.zeros_like(weighted_sum),
        where=total_weight > EPSILON,
    )
    return ({**job["keys"], **tile} for tile in split_into_tiles(image, top, left))


def _source_positions(axis: dict, start: int) -> np.ndarray:
    """Return a block's pixel centres as fractional source pixel indices."""
    centres = np.arange(start, min(start + _BLOCK, axis["target_side"])) + 0.5
    return (axis["offset"] + centres * axis["target_step"]) / axis["source_step"] - 0.5


def _interpolation_weights(
    positions: np.ndarray, axis: dict, tile_index: int, length: int
) -> tuple[slice, np.ndarray]:
    """Return the slice of ``positions`` that a tile affects and their linear weights for each tile row or column."""
    start = tile_index * TILE_SIZE
    affected = slice(
        *np.searchsorted(
            positions,
            [max(start - 1, -0.5), min(start + length, axis["source_side"] - 0.5)],
        )
    )
    return affected, np.maximum(
        0, 1 - np.abs(positions[affected, None] - np.arange(start, start + length))
    )
