"""Classify scenes by flood stage and select the source scenes for each layer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from overbank.operators import catalog, coverage
from overbank.sources.tables import load
from overbank.sources.workspace import stage

# Scene selection modes per flood stage: one layer per scene, a mean composite, or a single selected scene.
MODES = ("all", "composite", "best_coverage", "representative")
DEFAULT_MODE = "best_coverage"
SENSORS = ("s1", "s2", "dem")


def scene_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each scene as before, during or after that year's flood, based on its name."""
    timing_columns = (
        "window_start",
        "window_end",
        "overlap_days",
        "days_before",
        "days_after",
    )
    return _load_classified_scenes(spark, data_dir).select(
        "scene_id", *catalog.SENSOR_STAGE_KEY, *timing_columns
    )


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scenes by area-year, sensor and flood stage to detect missing stages early."""
    return catalog.summarise_catalog(_load_classified_scenes(spark, data_dir))


def scene_valid_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact fraction of valid pixels (not cloud, swath edge or gap) per radar and optical scene."""
    return coverage.valid_coverage(
        load(spark, data_dir, "scenes"), load(spark, data_dir, "scene_tiles")
    )


def approx_scene_coverage(
    spark: SparkSession, data_dir: str, side: int = coverage.PREVIEW_SIDE
) -> DataFrame:
    """Estimate each scene's valid pixel fraction from a preview, by default at most 512 pixels per side."""
    return coverage.preview_coverage(
        load(spark, data_dir, "scenes"), load(spark, data_dir, "scene_tiles"), side
    )


def representative_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scene whose dates best match the flood event for each stage."""
    return catalog.select_representative_scenes(
        _load_classified_scenes(spark, data_dir)
    ).select(*catalog.SENSOR_STAGE_KEY, "scene_id", "file_name")


def best_coverage_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the scene with the highest valid coverage for each stage. These are the default layer sources."""
    selected = catalog.select_best_coverage_scenes(
        _load_classified_scenes(spark, data_dir), scene_valid_coverage(spark, data_dir)
    )
    return selected.select(
        *catalog.SENSOR_STAGE_KEY, "scene_id", "file_name", "coverage"
    )


def layer_sources(
    spark: SparkSession,
    data_dir: str,
    mode: str = DEFAULT_MODE,
    sensors: Sequence[str] = SENSORS,
) -> DataFrame:
    """Return each layer's source scenes with their target grid or validation error.

    Candidates are validated before selection, so a layer is skipped only if none of its scenes is valid.
    """
    if mode not in MODES:
        raise ValueError(f"The mode must be one of {', '.join(MODES)}, not {mode!r}.")
    tiles = load(spark, data_dir, "scene_tiles")
    candidates = catalog.find_layer_candidates(
        _load_classified_scenes(spark, data_dir), load(spark, data_dir, "scenes")
    )
    validated = stage(
        catalog.validate_sources(
            candidates.where(col("sensor").isin("s1", *sensors)), tiles
        )
    )
    rank = col("remoteness") if mode == "representative" else lit(0)
    if mode == "best_coverage":
        scene_coverage = coverage.valid_coverage(
            catalog.filter_competing_candidates(validated), tiles
        ).select("scene_id", "coverage")
        validated = stage(validated.join(scene_coverage, "scene_id", "left"))
        rank = coalesce(-col("coverage"), "remoteness")
    ranked = validated.withColumn("preference", struct(isnotnull("problem"), rank))
    selected = catalog.choose_sources(
        catalog.assign_grids(ranked), mode in ("best_coverage", "representative")
    )
    return stage(selected.where(col("sensor").isin(*sensors)))


def _load_classified_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.classify_scenes(
        load(spark, data_dir, "scenes"), load(spark, data_dir, "flood_events")
    )
