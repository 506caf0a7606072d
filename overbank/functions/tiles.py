"""Helpers for 32x32 raster tiles, whose ``pixels`` are stored in band-sequential, row-major order."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, get, lit, when

from overbank.functions.numeric import floor_div, is_finite
from overbank.functions.tensors import to_list_array
from overbank.session import use_small_batches

TILE_SIZE = 32
TILE_KEY = ["tile_row", "tile_col"]
TILE_FIELDS = "tile_row int, tile_col int, height int, width int, pixels array<float>"

# Required band count per sensor: VV and VH for radar; blue, green, red and near infrared for optical.
REQUIRED_BANDS = {"s1": 2, "s2": 4}

_TILES_PER_BATCH = 256


def required_bands(sensor: Column) -> Column:
    return coalesce(
        *(
            when(sensor == name, num_bands)
            for name, num_bands in REQUIRED_BANDS.items()
        ),
        lit(1)
    )


def tile_area() -> Column:
    return F.col("height") * F.col("width")


def band(band_index: Column | int, pixels_col: str = "pixels") -> Column:
    """Return the pixels of one band of the tile."""
    return F.slice(pixels_col, tile_area() * band_index + 1, tile_area())


def band_value(band_index: Column | int, offset: Column) -> Column:
    """Return a band's value at a pixel offset in the tile, or null if the band does not exist."""
    return get("pixels", tile_area() * band_index + offset)


def is_valid_pixel(value: Column, nodata: Column) -> Column:
    """Return whether a pixel is finite and not the nodata value. A null ``nodata`` excludes nothing."""
    return is_finite(value) & ~value.eqNullSafe(nodata.cast("float"))


def map_bands(func: Callable[..., np.ndarray], *arrays: Column | str) -> Column:
    """Compute new ``pixels`` for each tile by applying a pixel-wise NumPy function to ``[band, pixel]`` matrices.

    ``func`` receives one matrix for ``pixels`` and one for each of ``arrays``, which must match ``pixels``
    in length or hold one value per band. Tiles of the same shape in a batch are concatenated and processed
    in one call. Spark interprets array lambdas element by element, which is far slower for these formulas.
    """
    use_small_batches(SparkSession.active())

    def concat_tiles(column: pa.ListArray, num_bands: int, area: int) -> np.ndarray:
        tiles = (
            column.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(column), num_bands, -1)
        )
        return (
            np.broadcast_to(tiles, (len(column), num_bands, area))
            .swapaxes(0, 1)
            .reshape(num_bands, -1)
        )

    @arrow_udf("array<float>")
    def map_bands_udf(areas: pa.Array, *columns: pa.Array) -> pa.Array:
        group_keys = np.column_stack(
            [
                areas,
                columns[0].value_lengths(),
                np.arange(len(areas)) // _TILES_PER_BATCH,
            ]
        )
        unique_keys, group_ids = np.unique(group_keys, axis=0, return_inverse=True)
        results = []
        for group_id, (area, num_values, _) in enumerate(unique_keys):
            group_mask = group_ids == group_id
            result = func(
                *(
                    concat_tiles(column.filter(group_mask), num_values // area, area)
                    for column in columns
                )
            )
            results.append(
                to_list_array(
                    result.reshape(-1, group_mask.sum(), area)
                    .swapaxes(0, 1)
                    .astype(np.float32)
                )
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(group_ids, kind="stable"))
        )

    return map_bands_udf(tile_area(), "pixels", *arrays)


def last_tile_index(length_col: str, tile_size: int = TILE_SIZE) -> Column:
    """Return the index of the last tile along an axis whose length in pixels is given by ``length_col``."""
    return floor_div(F.col(length_col) - 1, tile_size)


def split_into_tiles(image: np.ndarray, top: int = 0, left: int = 0) -> Iterator[dict]:
    """Split a ``[band, row, column]`` image into tiles. The image origin must be aligned to the tile grid."""
    for row in range(0, image.shape[1], TILE_SIZE):
        for col in range(0, image.shape[2], TILE_SIZE):
            tile = image[:, row : row + TILE_SIZE, col : col + TILE_SIZE]
            yield {
                "tile_row": (top + row) // TILE_SIZE,
                "tile_col": (left + col) // TILE_SIZE,
                "height": tile.shape[1],
                "width": tile.shape[2],
                "pixels": tile.astype(np.float32).ravel(),
            }
