"""Scene selection from the catalog, applied before any pixel transformations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    datediff,
    greatest,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    upper,
    when,
)

from overbank.functions.layers import REQUIRED_LAYERS, STAGES
from overbank.functions.parsing import parse_scene_date_range
from overbank.functions.tiles import REQUIRED_BANDS, required_bands
from overbank.operators.events import STATE_YEAR_KEY, deduplicate_yearly_events
from overbank.operators.relational import first_per_key, join_skewed

AREA_YEAR_KEY = ["area_id", "event_year"]
SENSOR_STAGE_KEY = [*AREA_YEAR_KEY, "sensor", "stage"]
LAYER_KEY = [*AREA_YEAR_KEY, "layer"]
GRID_COLUMNS = ("height", "width", "crs", "origin_x", "origin_y", "pixel_size")

# Sentinel distance from the event for undated scenes, so that they rank last.
UNKNOWN_GAP_DAYS = 10**9


def classify_scenes(scenes: DataFrame, events: DataFrame) -> DataFrame:
    """Return radar and optical scenes with their ``stage``, overlap and day offsets relative to the year's event.

    A stage tag in the file name takes precedence. Otherwise the stage is ``unknown`` if the scene's
    dates cannot be parsed, and ``window`` if there is no year or event to compare them with.
    """
    file_name = upper("file_name")
    start = col("window_start")
    end = col("window_end")
    is_comparable = start.isNotNull() & col("start_date").isNotNull()
    stage = (
        when(file_name.contains("PRE"), "pre")
        .when(file_name.contains("FLOOD") & ~file_name.contains("WINDOW"), "flood")
        .when(file_name.contains("POST"), "post")
        .when(col("event_year").isNotNull() & start.isNull(), "unknown")
        .when(~is_comparable, "window")
        .when(end <= col("start_date"), "pre")
        .when(start >= col("end_date"), "post")
        .otherwise("flood")
    )
    overlap = when(
        is_comparable, datediff(least(end, "end_date"), greatest(start, "start_date"))
    )
    return (
        scenes.where(col("sensor").isin(*REQUIRED_BANDS))
        .withColumn(
            "dates", parse_scene_date_range(col("file_name"), col("event_year"))
        )
        .withColumns(
            {"window_start": col("dates.start"), "window_end": col("dates.end")}
        )
        .join(deduplicate_yearly_events(events), STATE_YEAR_KEY, "left")
        .select(
            *scenes.columns,
            start,
            end,
            stage.alias("stage"),
            greatest(overlap, lit(0)).alias("overlap_days"),
            coalesce(F.abs(datediff("start_date", end)), lit(UNKNOWN_GAP_DAYS)).alias(
                "days_before"
            ),
            coalesce(F.abs(datediff(start, "end_date")), lit(UNKNOWN_GAP_DAYS)).alias(
                "days_after"
            ),
        )
    )


def candidates(classified: DataFrame) -> DataFrame:
    """Filter to scenes with an event year and a known stage."""
    return classified.where(col("event_year").isNotNull() & col("stage").isin(*STAGES))


def select_representative_scenes(classified: DataFrame) -> DataFrame:
    """Select the scene closest to the event per area-year, sensor and stage, breaking ties by lowest ``scene_id``."""
    return first_per_key(
        candidates(classified), SENSOR_STAGE_KEY, [_event_distance_days(), "scene_id"]
    )


def select_best_coverage_scenes(
    classified: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Select the scene with the highest coverage per area-year, sensor and stage.

    If no scene is readable, fall back to the representative scene with coverage 0.
    """
    is_unreadable = col("coverage").isNull()
    scored = candidates(classified).join(
        coverage.select("scene_id", "coverage"), "scene_id", "left"
    )
    order_by = [
        is_unreadable,
        -col("coverage"),
        when(is_unreadable, _event_distance_days()),
        "scene_id",
    ]
    return first_per_key(scored, SENSOR_STAGE_KEY, order_by).fillna(0.0, ["coverage"])


def summarise_catalog(classified: DataFrame) -> DataFrame:
    """Return the scene count and representative file name per area-year, sensor and stage."""
    is_candidate = col("event_year").isNotNull() & col("stage").isin(*STAGES)
    selected = min_by(
        when(is_candidate, col("file_name")), struct(_event_distance_days(), "scene_id")
    )
    return classified.groupBy(*SENSOR_STAGE_KEY).agg(
        count("*").alias("scene_count"), selected.alias("selected_file")
    )


def validate_sources(sources: DataFrame, tiles: DataFrame) -> DataFrame:
    """Add a ``problem`` column that flags scenes with no tiles or too few bands."""
    scenes_with_tiles = (
        tiles.select("scene_id").distinct().withColumn("has_tiles", lit(True))
    )
    too_few_bands = col("band_count") < required_bands(col("sensor"))
    problem = when(col("has_tiles").isNull(), "unreadable").when(
        too_few_bands, "too_few_bands"
    )
    return (
        sources.join(scenes_with_tiles, "scene_id", "left")
        .withColumn("problem", problem)
        .drop("has_tiles")
    )


def find_layer_candidates(classified: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the candidate scenes for each ``layer``, with their distance from the event as ``remoteness``.

    An area's elevation files are candidates in each of its years.
    """
    layer = concat_ws("_", "sensor", "stage").alias("layer")
    imagery = candidates(classified).select(
        *scenes.columns, layer, _event_distance_days().alias("remoteness")
    )
    dem_scenes = scenes.where(col("sensor") == "dem").drop("event_year")
    elevation = imagery.select(*AREA_YEAR_KEY).distinct().join(dem_scenes, "area_id")
    return imagery.unionByName(
        elevation.withColumns({"layer": lit("dem"), "remoteness": lit(0)})
    )


def filter_competing_candidates(validated: DataFrame) -> DataFrame:
    """Filter to valid candidates in layers that have more than one. Only their pixels can affect selection."""
    valid = validated.where(col("problem").isNull())
    return valid.join(
        valid.groupBy(*LAYER_KEY).count().where(col("count") > 1),
        LAYER_KEY,
        "left_semi",
    )


def choose_sources(gridded_sources: DataFrame, one_per_stage: bool) -> DataFrame:
    """Select the candidate with the lowest ``preference`` for each layer.

    If ``one_per_stage`` is false, only elevation files are deduplicated and all other scenes are kept.
    A candidate with a ``problem`` is selected only if there is no valid one, so that the failure is reported.
    """
    needs_dedup = lit(one_per_stage) | (col("sensor") == "dem")
    best = first_per_key(
        gridded_sources.where(needs_dedup),
        LAYER_KEY,
        [isnotnull("problem"), "preference", "scene_id"],
    )
    return best.unionByName(gridded_sources.where(~needs_dedup)).drop(
        "preference", "remoteness", "coverage"
    )


def assign_grids(sources: DataFrame) -> DataFrame:
    """Add each area-year's reference ``grid``, taken from the preferred valid radar scene of the earliest stage.

    Radar scenes are aligned by pixel position, so they must match the grid's size. Other scenes are
    resampled, which requires them to share the grid's CRS.
    """
    stage_order = array_position(lit([f"s1_{stage}" for stage in STAGES]), col("layer"))
    valid_radar = sources.where((col("sensor") == "s1") & col("problem").isNull())
    grids = first_per_key(
        valid_radar, AREA_YEAR_KEY, [stage_order, "preference", "scene_id"]
    ).select(*AREA_YEAR_KEY, struct(*GRID_COLUMNS).alias("grid"))
    same_size = (col("height") == col("grid.height")) & (
        col("width") == col("grid.width")
    )
    problem = (
        when(col("grid").isNull(), "no_radar_grid")
        .when(col("crs") != col("grid.crs"), "other_crs")
        .when((col("sensor") == "s1") & ~same_size, "other_size")
    )
    return join_skewed(sources, grids, AREA_YEAR_KEY, "left").withColumn(
        "problem", coalesce("problem", problem)
    )


def find_missing_layers(scenes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the area-years that cannot produce patches, with their missing required layers in ``lacking``."""
    valid_layers = sources.where(col("problem").isNull()).select(
        *AREA_YEAR_KEY, "layer"
    )
    area_year_layers = (
        scenes.select(*AREA_YEAR_KEY)
        .dropna()
        .unionByName(valid_layers, allowMissingColumns=True)
    )
    missing_layers = array_except(
        lit(list(REQUIRED_LAYERS)), collect_set("layer")
    ).alias("lacking")
    return (
        area_year_layers.groupBy(*AREA_YEAR_KEY)
        .agg(missing_layers)
        .where(array_size("lacking") > 0)
    )


def _event_distance_days() -> Column:
    stage = col("stage")
    return (
        when(stage == "pre", col("days_before"))
        .when(stage == "post", col("days_after"))
        .otherwise(-col("overlap_days"))
    )
