"""Flood masks from radar change detection, with previews for visual quality checks."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zip_with

from overbank.functions.channels import turned_to_water
from overbank.functions.layers import (
    MASK,
    OPTICAL_CHANNELS,
    RADAR_CHANNELS,
    flooded_pixels,
)
from overbank.functions.tiles import TILE_KEY, band, map_bands, tile_area
from overbank.operators.catalog import AREA_YEAR_KEY
from overbank.operators.layers import with_pixels
from overbank.operators.tiling import explode_pixels
from overbank.sources.workspace import stage

PREVIEW_STRIDE = 12

_VH_INDEX = RADAR_CHANNELS.index("vh")
# Source layer and channel index for each panel that shows a channel unchanged.
_PANELS = {
    "s1_pre_vh": ("s1_pre", _VH_INDEX),
    "s1_flood_vh": ("s1_flood", _VH_INDEX),
    "s2_flood_ndwi": ("s2_flood", OPTICAL_CHANNELS.index("ndwi")),
    "dem": ("dem", 0),
}
PREVIEW_LAYERS = [layer for layer, _ in _PANELS.values()]
_STRETCH_EPSILON = 1e-8


def build_change_mask(layers: DataFrame) -> DataFrame:
    """Build a single-band mask that is 1 where radar shows open water during the flood but not before."""
    return _as_layer(
        _join_pre_and_flood_radar(layers),
        MASK,
        map_bands(turned_to_water, "pre_pixels"),
    )


def compute_flooded_fraction(masks: DataFrame) -> DataFrame:
    """Compute the count and fraction of flooded pixels per area-year."""
    flooded_count = F.sum(flooded_pixels("pixels"))
    return masks.groupBy(*AREA_YEAR_KEY, "state").agg(
        flooded_count.alias("flooded_pixels"),
        (flooded_count / F.sum(tile_area())).alias("flood_pixel_fraction"),
    )


def build_preview_panels(layers: DataFrame) -> DataFrame:
    """Build single-band preview layers for the mask, the VH change and the supporting channels."""
    vh_change = zip_with(
        band(_VH_INDEX),
        band(_VH_INDEX, "pre_pixels"),
        lambda after, before: after - before,
    )
    panels = [
        build_change_mask(layers),
        _as_layer(_join_pre_and_flood_radar(layers), "vh_change", vh_change),
    ]
    for name, (layer, channel) in _PANELS.items():
        panels.append(
            _as_layer(layers.where(col("layer") == layer), name, band(channel))
        )
    return reduce(DataFrame.unionByName, panels)


def downsample(panels: DataFrame, stride: int = PREVIEW_STRIDE) -> DataFrame:
    """Sample every ``stride``-th row and column of single-band layers and add a per-panel min-max stretch."""
    keys = [*AREA_YEAR_KEY, "layer"]
    pixels = stage(explode_pixels(panels, keys, ["value"], stride))
    ranges = pixels.groupBy(*keys).agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    stretched = (col("value") - col("low")) / (
        col("high") - col("low") + _STRETCH_EPSILON
    )
    return (
        pixels.join(stage(ranges), keys)
        .withColumn("stretched_value", stretched)
        .drop("low", "high")
    )


def _as_layer(layers: DataFrame, name: str, pixels: Column) -> DataFrame:
    return with_pixels(layers.withColumn("layer", lit(name)), pixels)


def _join_pre_and_flood_radar(layers: DataFrame) -> DataFrame:
    """Join the VV and VH bands of each flood-stage tile to those of its pre-flood tile, as ``pre_pixels``."""
    join_keys = [*AREA_YEAR_KEY, *TILE_KEY]
    radar = with_pixels(layers, F.slice("pixels", 1, 2 * tile_area()))
    pre_flood = radar.where(col("layer") == "s1_pre").select(
        *join_keys, col("pixels").alias("pre_pixels")
    )
    return radar.where(col("layer") == "s1_flood").join(pre_flood, join_keys)
