"""Valid-pixel coverage per scene. Tiles are reduced to counts map-side."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from overbank.functions.numeric import EPSILON, floor_div
from overbank.functions.tiles import (
    REQUIRED_BANDS,
    TILE_KEY,
    band_value,
    is_valid_pixel,
    last_tile_index,
    required_bands,
    tile_area,
)
from overbank.operators.relational import join_skewed

PREVIEW_SIDE = 512
# Sampling this many tiles keeps the standard error of coverage below 0.006, even if whole tiles are missing at random.
PREVIEW_TILES = 16_384


def valid_coverage(scenes: DataFrame, tiles: DataFrame) -> DataFrame:
    """Return the count and fraction of valid pixels per radar or optical scene; null for scenes without tiles.

    A pixel is valid if any of its sensor's required bands holds data with a magnitude above ``EPSILON``.
    """
    scenes = _select_coverage_scenes(scenes)
    offsets = explode(sequence(lit(0), tile_area() - 1))
    pixels = join_skewed(tiles, scenes, ["scene_id"]).withColumn("offset", offsets)
    counts = _count_valid_pixels(
        pixels, once_per_copy=col("offset") == 0, weight=lit(1)
    )
    coverage = col("valid_pixels") / _scene_area()
    return scenes.join(counts, "scene_id", "left").select(
        "scene_id", "valid_pixels", coverage.alias("coverage")
    )


def preview_coverage(
    scenes: DataFrame,
    tiles: DataFrame,
    side: int = PREVIEW_SIDE,
    max_tiles: int = PREVIEW_TILES,
) -> DataFrame:
    """Estimate coverage from a sample of about ``side`` by ``side`` pixels; exact for scenes up to that size.

    Sampling is stratified. A scene with more than ``max_tiles`` tiles is split into fixed-size groups
    of tiles, and only one tile per group, chosen by key, is inspected. Each sampled tile is split into
    equal runs of pixels, and one pixel is sampled per run. Samples are chosen by hash because a
    regular lattice could alias with striping in the imagery.
    """
    longer_side = greatest("scene_height", "scene_width", lit(side))
    num_tile_rows = last_tile_index("scene_height") + 1
    num_tile_cols = last_tile_index("scene_width") + 1
    scenes = _select_coverage_scenes(scenes).withColumn(
        "every", ceil(num_tile_rows * num_tile_cols / max_tiles)
    )
    for dimension in ("height", "width"):
        preview_size = floor_div(col(f"scene_{dimension}") * side, longer_side)
        scenes = scenes.withColumn(
            f"preview_{dimension}", greatest(preview_size, lit(1)).cast("int")
        )

    tile_index = col("tile_row") * num_tile_cols + col("tile_col")
    interval = col("every")
    is_sampled = tile_index % interval == pmod(
        xxhash64("scene_id", floor_div(tile_index, interval)), interval
    )
    sample_rate = (
        interval * col("preview_height") * col("preview_width") / _scene_area()
    )
    sampled_tiles = join_skewed(tiles, scenes, ["scene_id"]).where(is_sampled)
    sampled_tiles = sampled_tiles.withColumn(
        "runs", ceil(tile_area() * least(sample_rate, lit(1.0)))
    )
    runs = sampled_tiles.withColumn("run", explode(sequence(lit(0), col("runs") - 1)))
    jitter = when(
        col("runs") < tile_area(), pmod(xxhash64(*TILE_KEY, "run"), tile_area())
    ).otherwise(0)
    pixels = runs.withColumn(
        "offset", floor_div(col("run") * tile_area() + jitter, col("runs")).cast("int")
    )
    counts = _count_valid_pixels(
        pixels,
        once_per_copy=col("run") == 0,
        weight=interval * tile_area() / col("runs"),
    )
    counts = (
        tiles.select("scene_id")
        .distinct()
        .join(counts, "scene_id", "left")
        .fillna(0, "valid_pixels")
    )
    coverage = col("valid_pixels") / _scene_area()
    return scenes.join(counts, "scene_id", "left").select(
        "scene_id",
        "preview_height",
        "preview_width",
        when(coverage > 1, 1.0).otherwise(coverage).alias("coverage"),
    )


def _scene_area() -> Column:
    return col("scene_height") * col("scene_width")


def _select_coverage_scenes(scenes: DataFrame) -> DataFrame:
    return scenes.where(col("sensor").isin(*REQUIRED_BANDS)).select(
        "scene_id",
        "nodata",
        required_bands(col("sensor")).alias("bands"),
        col("height").cast("long").alias("scene_height"),
        col("width").cast("long").alias("scene_width"),
    )


def _count_valid_pixels(
    pixels: DataFrame, once_per_copy: Column, weight: Column
) -> DataFrame:
    """Sum ``weight`` per scene over rows with a valid pixel at ``offset``. Duplicate tiles are counted once."""

    def has_signal(band_index: int) -> Column:
        value = band_value(band_index, col("offset"))
        return (
            (col("bands") > band_index)
            & (F.abs(value) > EPSILON)
            & is_valid_pixel(value, col("nodata"))
        )

    is_valid = reduce(
        operator.or_, map(has_signal, range(max(REQUIRED_BANDS.values())))
    )
    return (
        pixels.groupBy("scene_id", *TILE_KEY, weight.alias("weight"))
        .agg(
            floor_div(count_if(is_valid), count_if(once_per_copy)).alias("valid_pixels")
        )
        .groupBy("scene_id")
        .agg(F.sum(col("valid_pixels") * col("weight")).alias("valid_pixels"))
    )
