"""Model-ready layers: each area-year's radar, optical and elevation channels on a common grid.

Layers are tile tables. ``sources`` are valid scenes with their ``layer`` name and their ``grid``.
With ``composite``, the scenes of a layer are averaged; otherwise each scene becomes a separate layer.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, get

from overbank.functions.channels import (
    MAX_ELEVATION_M,
    scale_backscatter_column,
    scaled_backscatter,
    scaled_elevation,
    scaled_reflectance,
    with_polarisation_mixes,
    with_spectral_indices,
)
from overbank.functions.layers import OPTICAL_BANDS
from overbank.functions.tiles import TILE_FIELDS, TILE_KEY, band, map_bands
from overbank.operators.catalog import AREA_YEAR_KEY
from overbank.operators.composites import average_scenes
from overbank.operators.relational import join_skewed
from overbank.operators.resampling import resample_to_grid
from overbank.operators.tiling import fill_missing_tiles, explode_pixels
from overbank.sources.workspace import stage

LAYER_SCENE_KEY = [*AREA_YEAR_KEY, "layer", "scene_id"]
LAYER_SCHEMA = f"""
    area_id bigint, event_year int, layer string, scene_id bigint, state string,
    grid_height int, grid_width int, {TILE_FIELDS}"""

_LAYER_COLUMNS = [*LAYER_SCENE_KEY, "state", "grid_height", "grid_width"]
_TILE_COLUMNS = [*_LAYER_COLUMNS, *TILE_KEY, "height", "width"]
_COMPOSITE_GROUP_KEY = [name for name in _TILE_COLUMNS if name != "scene_id"]
_POLARISATIONS = ["vv", "vh"]


def radar_pixels(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return one row per scene pixel with the four radar channels in double precision."""
    filled_tiles = fill_missing_tiles(
        scenes.select("scene_id", "height", "width"), tiles, len(_POLARISATIONS)
    )
    vv, vh = map(col, _POLARISATIONS)
    return (
        explode_pixels(filled_tiles, ["scene_id"], _POLARISATIONS)
        .withColumns({name: scale_backscatter_column(name) for name in _POLARISATIONS})
        .withColumns({"vv_minus_vh": vv - vh, "vv_plus_vh": vv + vh})
    )


def build_layers(
    sources: DataFrame, tiles: DataFrame, composite: bool = False
) -> DataFrame:
    """Build the layers for every sensor present in ``sources``."""
    sensors = {sensor for (sensor,) in sources.select("sensor").distinct().collect()}
    layers = build_radar_layers(sources, tiles, composite)
    if "s2" in sensors:
        layers = layers.unionByName(build_optical_layers(sources, tiles, composite))
    return (
        layers.unionByName(build_elevation_layers(sources, tiles))
        if "dem" in sensors
        else layers
    )


def build_radar_layers(
    sources: DataFrame, tiles: DataFrame, composite: bool = False
) -> DataFrame:
    """Build radar layers with scaled VV and VH, their difference and their sum.

    Composites include a pixel if either polarisation has signal.
    """
    scenes = _filter_by_sensor(sources, "s1").select(*_LAYER_COLUMNS, "height", "width")
    raw = fill_missing_tiles(scenes, tiles, len(_POLARISATIONS))
    if composite:
        return average_scenes(
            raw,
            _COMPOSITE_GROUP_KEY,
            scaled_backscatter,
            with_polarisation_mixes,
            any_band=True,
        )
    return with_pixels(
        raw,
        map_bands(
            lambda decibels: with_polarisation_mixes(scaled_backscatter(decibels))
        ),
    )


def build_optical_layers(
    sources: DataFrame, tiles: DataFrame, composite: bool = False
) -> DataFrame:
    """Build optical layers on the radar grid: six reflectance bands followed by four spectral indices.

    Composites mask nodata independently for each band.
    """
    resampled = resample_to_grid(
        _filter_by_sensor(sources, "s2"), tiles, _LAYER_COLUMNS, len(OPTICAL_BANDS)
    )
    raw = _with_scene_maxima(resampled, len(OPTICAL_BANDS))
    if composite:
        return average_scenes(
            raw,
            _COMPOSITE_GROUP_KEY,
            scaled_reflectance,
            with_spectral_indices,
            arguments=["maxima"],
        )
    return with_pixels(
        raw,
        map_bands(
            lambda *args: with_spectral_indices(scaled_reflectance(*args)), "maxima"
        ),
    )


def build_elevation_layers(
    sources: DataFrame, tiles: DataFrame, max_metres: float = MAX_ELEVATION_M
) -> DataFrame:
    """Build elevation layers on the radar grid, normalised by ``max_metres``."""
    resampled = resample_to_grid(
        _filter_by_sensor(sources, "dem"), tiles, _LAYER_COLUMNS, 1
    )
    return with_pixels(
        resampled, map_bands(partial(scaled_elevation, highest=max_metres))
    )


def with_pixels(layers: DataFrame, pixels: Column) -> DataFrame:
    """Replace each tile's ``pixels`` and drop any helper columns."""
    return layers.select(*_TILE_COLUMNS, pixels.alias("pixels"))


def _filter_by_sensor(sources: DataFrame, sensor: str) -> DataFrame:
    grid_size_cols = {
        "grid_height": col("grid.height"),
        "grid_width": col("grid.width"),
    }
    return sources.where(col("sensor") == sensor).withColumns(grid_size_cols)


def _with_scene_maxima(layers: DataFrame, num_bands: int) -> DataFrame:
    """Add the per-band ``maxima`` of each scene in a layer. The second pass reads only the per-tile maxima."""
    layers = stage(
        layers.withColumn(
            "peaks", array(*(array_max(band(index)) for index in range(num_bands)))
        )
    )
    maxima = array(*(F.max(get("peaks", index)) for index in range(num_bands)))
    return join_skewed(
        layers,
        stage(layers.groupBy(*LAYER_SCENE_KEY).agg(maxima.alias("maxima"))),
        LAYER_SCENE_KEY,
    )
