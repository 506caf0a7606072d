"""Compute per-pixel normalised channels and flood masks, and persist the aligned layers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from overbank.functions.layers import OPTICAL_CHANNELS, RADAR_CHANNELS
from overbank.functions.tiles import TILE_KEY, last_tile_index
from overbank.operators import layers, masks
from overbank.operators.catalog import AREA_YEAR_KEY, LAYER_KEY, validate_sources
from overbank.operators.relational import filter_valid_rows
from overbank.operators.tiling import SCENE_TILE, explode_pixels
from overbank.plans.imagery.selection import DEFAULT_MODE, SENSORS, layer_sources
from overbank.sources.resumable import ResumableTable
from overbank.sources.signatures import rows_digest
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage


class AlignedScenes:
    """Builds aligned layers for a data directory. The mode must yield one layer per sensor and flood stage.

    If ``layers_dir`` is set, masks and patches use the layers written there by ``layer_index``.
    Missing or stale layers are built and written first.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        mode: str,
        layers_dir: str | None = None,
    ):
        if mode == "all":
            raise ValueError(
                "This job needs one layer per stage; choose a mode other than 'all'."
            )
        self._spark = spark
        self._data_dir = data_dir
        self._mode = mode
        self._layers_dir = layers_dir
        self._tiles = load(spark, data_dir, "scene_tiles")
        self._composite = mode == "composite"

    def sources(self, *sensors: str) -> DataFrame:
        return filter_valid_rows(
            layer_sources(self._spark, self._data_dir, self._mode, sensors or SENSORS)
        )

    def radar(self) -> DataFrame:
        return layers.build_radar_layers(
            self.sources("s1"), self._tiles, self._composite
        )

    def optical(self) -> DataFrame:
        return layers.build_optical_layers(
            self.sources("s2"), self._tiles, self._composite
        )

    def elevation(self) -> DataFrame:
        return layers.build_elevation_layers(self.sources("dem"), self._tiles)

    def built(self, sources: DataFrame) -> DataFrame:
        """Return the layers for the given sources, materialised to avoid recomputation."""
        if self._layers_dir is None:
            return stage(layers.build_layers(sources, self._tiles, self._composite))
        layer_table = stored_layers(Outputs(self._spark, self._layers_dir), self._mode)
        return layer_table.read(
            _refresh_layers(layer_table, sources, self._tiles, self._composite)
        )

    def mask(self) -> DataFrame:
        return masks.build_change_mask(
            self.built(
                self.sources("s1").where(col("layer").isin("s1_pre", "s1_flood"))
            )
        )


def radar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VV and VH backscatter scaled to [0, 1], plus their difference and sum, for all valid radar scenes."""
    tiles = load(spark, data_dir, "scene_tiles")
    radar = load(spark, data_dir, "scenes").where(col("sensor") == "s1")
    return layers.radar_pixels(
        stage(filter_valid_rows(validate_sources(radar, tiles))), tiles
    )


def optical_features(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_MODE
) -> DataFrame:
    """Compute optical reflectance and spectral indices per flood stage, resampled onto the radar grid."""
    return explode_pixels(
        AlignedScenes(spark, data_dir, mode).optical(), LAYER_KEY, OPTICAL_CHANNELS
    )


def elevation_features(
    spark: SparkSession, data_dir: str, mode: str = DEFAULT_MODE
) -> DataFrame:
    """Compute normalised elevation, resampled onto each area-year's radar grid."""
    return explode_pixels(
        AlignedScenes(spark, data_dir, mode).elevation(), AREA_YEAR_KEY, ["elevation"]
    )


def radar_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the radar scenes of each flood stage to reduce speckle."""
    return explode_pixels(
        AlignedScenes(spark, data_dir, "composite").radar(), LAYER_KEY, RADAR_CHANNELS
    )


def optical_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the optical scenes of each flood stage to fill cloud gaps."""
    return optical_features(spark, data_dir, "composite")


def flood_change_mask(
    spark: SparkSession,
    data_dir: str,
    mode: str = DEFAULT_MODE,
    layers_dir: str | None = None,
) -> DataFrame:
    """Flag pixels where radar shows a change to open water. This is the training label for patch models."""
    pixels = explode_pixels(
        AlignedScenes(spark, data_dir, mode, layers_dir).mask(),
        AREA_YEAR_KEY,
        ["is_flooded"],
    )
    return pixels.withColumn("is_flooded", col("is_flooded").cast("int"))


def flood_extent(
    spark: SparkSession,
    data_dir: str,
    mode: str = DEFAULT_MODE,
    layers_dir: str | None = None,
) -> DataFrame:
    """Compute the flood fraction per area and year."""
    return masks.compute_flooded_fraction(
        AlignedScenes(spark, data_dir, mode, layers_dir).mask()
    )


def layer_previews(
    spark: SparkSession,
    data_dir: str,
    mode: str = DEFAULT_MODE,
    stride: int = masks.PREVIEW_STRIDE,
    layers_dir: str | None = None,
) -> DataFrame:
    """Build thumbnails of the flood mask and related channels for visual inspection."""
    scenes = AlignedScenes(spark, data_dir, mode, layers_dir)
    preview_sources = scenes.sources().where(col("layer").isin(*masks.PREVIEW_LAYERS))
    return masks.downsample(
        masks.build_preview_panels(scenes.built(preview_sources)), stride
    )


def layer_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = DEFAULT_MODE,
    rebuild: str = "false",
) -> DataFrame:
    """Write all layers as tiles and return the processing status of each source scene.

    The status is ``saved``, ``skipped_existing`` if a previous run completed the layer from the
    same scenes and tiles, or the scene's validation error. ``rebuild`` is a SQL predicate on
    ``area_id``, ``event_year`` and ``layer`` that forces matching layers to be rebuilt.
    """
    sources = layer_sources(spark, data_dir, mode)
    tiles = load(spark, data_dir, "scene_tiles")
    layer_table = stored_layers(Outputs.of(spark, output_dir, "layers"), mode)
    build_results = _refresh_layers(
        layer_table,
        filter_valid_rows(sources),
        tiles,
        mode == "composite",
        expr(rebuild),
    )
    status = coalesce("problem", "status").alias("status")
    return sources.join(build_results, list(layer_table.keys), "left").select(
        *layers.LAYER_SCENE_KEY, status
    )


def stored_layers(outputs: Outputs, mode: str = DEFAULT_MODE) -> ResumableTable:
    """Return the tile table written by ``layer_index``. Each mode uses a separate table."""
    keys = layers.LAYER_SCENE_KEY if mode == "all" else LAYER_KEY
    return ResumableTable(outputs, f"layers_{mode}", keys, layers.LAYER_SCHEMA)


def _refresh_layers(
    layer_table: ResumableTable,
    sources: DataFrame,
    tiles: DataFrame,
    composite: bool,
    force: Column | None = None,
) -> DataFrame:
    """Build layers whose scenes have changed or have new tiles. Tiles are immutable, so only their keys are hashed."""
    keys = list(layer_table.keys)
    tile_digests = (
        tiles.select(*SCENE_TILE)
        .distinct()
        .groupBy("scene_id")
        .agg(rows_digest(*TILE_KEY).alias("tiles"))
    )
    inputs = sources.join(tile_digests, "scene_id")
    expected_layers = inputs.groupBy(*keys).agg(
        F.max(
            (last_tile_index("grid.height") + 1) * (last_tile_index("grid.width") + 1)
        ).alias("expected_rows"),
        rows_digest(*sorted(inputs.columns)).alias("signature"),
    )

    def build_pending_layers(pending: DataFrame) -> DataFrame:
        return layers.build_layers(
            stage(sources.join(pending, keys, "left_semi")), tiles, composite
        )

    return layer_table.build(stage(expected_layers), build_pending_layers, force)
