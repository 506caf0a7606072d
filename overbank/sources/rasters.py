"""Ingestion of raw raster files, each with a JSON sidecar of the same name holding its grid metadata.

``rasters`` rows contain either a file's ``file_bytes`` or only its ``location``. Files referenced
by location can be any size, because each task reads only its own strip.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    struct,
    when,
    xxhash64,
)

from overbank.functions.numeric import floor_div
from overbank.functions.parsing import parse_json
from overbank.functions.tensors import flat_map_rows
from overbank.functions.tiles import (
    TILE_SIZE,
    TILE_FIELDS,
    TILE_KEY,
    split_into_tiles,
    is_valid_pixel,
    required_bands,
    tile_area,
)
from overbank.operators.relational import (
    join_skewed,
    repartition_by_row_count,
    filter_valid_rows,
)
from overbank.sources.files import open_file
from overbank.sources.raster_formats import NPY, Raster, RasterFormat

VALUES_PER_STRIP = 16_000_000
_GRID_FIELDS = {
    "sensor": "string",
    "crs": "string",
    "origin_x": "double",
    "origin_y": "double",
    "pixel_size": "double",
}


def inspect_rasters(
    rasters: DataFrame, sidecars: DataFrame, raster_format: RasterFormat = NPY
) -> DataFrame:
    """Return each raster's dimensions and grid metadata, with any rejection reason in ``problem``."""

    def read_shape(file: dict) -> list[dict]:
        return [{"file_path": file["file_path"], **_inspect_file(file, raster_format)}]

    shapes = flat_map_rows(
        rasters,
        read_shape,
        "file_path string, band_count int, height int, width int, problem string",
    )
    problem = coalesce(
        when(col("sensor").isNull(), "missing or broken grid description"),
        "problem",
        when(col("band_count") < required_bands(col("sensor")), "too few bands"),
    )
    return shapes.join(
        _parse_grid_descriptions(sidecars, raster_format.suffix), "file_path", "left"
    ).withColumn("problem", problem)


def raster_catalog(inspection_results: DataFrame) -> DataFrame:
    """Return the valid rasters with a ``scene_id``, which is a hash of the path and so is stable across runs."""
    return filter_valid_rows(inspection_results).select(_scene_id(), "*")


def tile_rasters(
    rasters: DataFrame, catalog: DataFrame, raster_format: RasterFormat = NPY
) -> DataFrame:
    """Split the catalogued rasters into tiles with the ``scene_tiles`` schema."""

    def tile_strip(strip: dict) -> Iterator[dict]:
        with open_file(strip) as stream:
            for top, image in _iter_tile_rows(
                raster_format.open(stream), strip["top"], strip["strip_rows"]
            ):
                yield from (
                    {"scene_id": strip["scene_id"], **tile}
                    for tile in split_into_tiles(image, top)
                )

    def tile_file(file: dict) -> Iterator[dict]:
        if not (profile := _inspect_file(file, raster_format))["problem"]:
            yield from tile_strip(file | {"top": 0, "strip_rows": profile["height"]})

    schema = f"scene_id bigint, {TILE_FIELDS}"
    if "file_bytes" in rasters.columns:
        # Tile each file before joining to the catalog to avoid shuffling whole files.
        tiles = flat_map_rows(
            rasters.select(_scene_id(), "file_bytes"), tile_file, schema
        )
        return join_skewed(tiles, catalog.select("scene_id"), ["scene_id"], "left_semi")

    strip_rows = TILE_SIZE * ceil(
        VALUES_PER_STRIP / TILE_SIZE / col("band_count") / col("width")
    )
    files = rasters.join(
        catalog.select(
            "file_path", "scene_id", "height", strip_rows.alias("strip_rows")
        ),
        "file_path",
    )
    strips = files.withColumn(
        "top", explode(sequence(lit(0), col("height") - 1, "strip_rows"))
    )
    return flat_map_rows(
        repartition_by_row_count(strips, rows_per_task=4), tile_strip, schema
    )


def summarise_tiles(tiles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the top-left map coordinates and the count and mean of valid pixels per tile and band."""
    valid_value = when(is_valid_pixel(col("value"), col("nodata")), col("value"))
    band = floor_div(col("offset"), tile_area()).cast("int")
    band_stats = (
        join_skewed(tiles, catalog.select("scene_id", "nodata"), ["scene_id"])
        .select("*", posexplode("pixels").alias("offset", "value"))
        .groupBy("scene_id", *TILE_KEY, "height", "width", band.alias("band"))
        .agg(
            F.count(valid_value).cast("int").alias("valid_pixels"),
            avg(valid_value).alias("mean_value"),
        )
    )
    tile_columns = "file_path", "band", *TILE_KEY, "sensor", "height", "width"
    tile_x = col("origin_x") + TILE_SIZE * col("tile_col") * col("pixel_size")
    tile_y = col("origin_y") - TILE_SIZE * col("tile_row") * col("pixel_size")
    return (
        join_skewed(band_stats, catalog.drop("height", "width"), ["scene_id"])
        .withColumns({"tile_x": tile_x, "tile_y": tile_y})
        .select(*tile_columns, "tile_x", "tile_y", "valid_pixels", "mean_value")
    )


def _scene_id() -> Column:
    return xxhash64("file_path").alias("scene_id")


def _inspect_file(file: dict, raster_format: RasterFormat) -> dict:
    with open_file(file) as stream:
        # Caller-supplied formats may raise any exception; one bad file must not fail the job.
        try:
            return _profile_raster(raster_format.open(stream))
        except Exception as error:
            return {"problem": f"unreadable: {error}"}


def _profile_raster(raster: Raster) -> dict:
    if len(raster.shape) != 3 or 0 in raster.shape:
        return {"problem": f"shape {raster.shape} is not bands, rows and columns"}
    bands, height, width = raster.shape
    is_all_nan = all(
        np.isnan(image).all() for _, image in _iter_tile_rows(raster, 0, height)
    )
    return {
        "band_count": bands,
        "height": height,
        "width": width,
        "problem": "only NaN" if is_all_nan else None,
    }


def _iter_tile_rows(
    raster: Raster, start_row: int, count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Iterate over up to ``count`` pixel rows from ``start_row``, one row of tiles at a time."""
    end_row = min(start_row + count, raster.shape[1])
    return (
        (top, raster.rows(top, min(top + TILE_SIZE, end_row)))
        for top in range(start_row, end_row, TILE_SIZE)
    )


def _parse_grid_descriptions(sidecars: DataFrame, suffix: str) -> DataFrame:
    """Parse JSON sidecars into grid metadata keyed by raster path, dropping incomplete records."""
    field_types = _GRID_FIELDS | {"nodata": "double"}
    documents = sidecars.select(
        concat(regexp_replace("file_path", r"\.json\z", ""), lit(suffix)).alias(
            "file_path"
        ),
        parse_json(
            col("file_bytes").cast("string"),
            ", ".join(f"{name} variant" for name in field_types),
        ).alias("json"),
    )
    fields = (
        col("json")[name].try_cast(data_type).alias(name)
        for name, data_type in field_types.items()
    )
    return documents.select("file_path", inline(array(struct(*fields)))).dropna(
        subset=list(_GRID_FIELDS)
    )
