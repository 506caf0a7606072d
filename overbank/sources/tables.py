"""Schemas and loaders for the input tables."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from overbank.session import use_small_batches
from overbank.sources.store import StoredTable
from overbank.sources.workspace import matching_paths

SCHEMAS = {
    "states": "state string, state_id bigint, latitude double, longitude double",
    "flood_events": "event_id bigint, state string, event_year int, start_date date, end_date date",
    "rain_readings": """
        state_name string, district string, obs_date string, obs_year int, obs_month string,
        avg_rainfall string, agency_name string, loaded_at timestamp_ntz""",
    "river_readings": """
        state_name string, district string, station string, latitude double, longitude double,
        acquisition_time string, measure_name string, measure_value string, loaded_at timestamp_ntz""",
    "soil_responses": "response_id bigint, state string, fetched_at timestamp_ntz, payload string",
    "soil_cache": """
        line_id bigint, state string, obs_date date,
        soil_moisture_0_7cm double, soil_moisture_7_28cm double, soil_source string""",
    "scenes": """
        scene_id bigint, area_id bigint, state string, event_year int, sensor string, file_name string,
        band_count int, height int, width int, crs string, origin_x double, origin_y double,
        pixel_size double, nodata double""",
    "scene_tiles": "scene_id bigint, tile_row int, tile_col int, height int, width int, pixels array<float>",
    # raster_id is optional. Within a state-year, it identifies the raster that a patch's coordinates refer to.
    "patches": """
        patch_id bigint, state string, event_year int, chunk_id bigint, local_patch int,
        pixel_row int, pixel_col int, s1_pre array<float>, s1_flood array<float>, s1_post array<float>,
        s2_pre array<float>, s2_flood array<float>, s2_post array<float>, dem array<float>,
        flood_mask array<tinyint>, raster_id bigint""",
    "patch_scores": """
        model_name string, state string, event_year int, grid_row int, grid_col int, split_name string,
        target_fraction double, probability double, pred_fraction double""",
    "drive_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "source_manifest": "file_path string, size_bytes bigint, modified_at timestamp_ntz",
}

_PIXEL_TABLES = ("scene_tiles", "patches")


def load(spark: SparkSession, data_dir: str | Sequence[str], name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder), falling back to a ``StoredTable`` of that name.

    Multiple folders are searched in order and the first match is used. Listing one job's ``output_dir``
    before the input folders therefore lets any other job read its outputs.
    """
    table = _find_table(spark, data_dir, name)
    if table is None:
        raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
    return table


def load_or_empty(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> DataFrame:
    """Read a table written by a previous run, or return an empty DataFrame if it does not exist."""
    table = _find_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name]) if table is None else table


def as_folders(data_dir: str | Sequence[str]) -> list[str]:
    return list(data_dir) if isinstance(data_dir, (list, tuple)) else [data_dir]


def event_calendar(
    spark: SparkSession, events: Iterable[tuple[str, int, str, str]]
) -> DataFrame:
    """Build a ``flood_events`` table from ``(state, year, start_date, end_date)`` tuples with ``yyyy-MM-dd`` dates."""
    rows = []
    for event_id, (state, year, *date_strings) in enumerate(events, 1):
        start, end = map(date.fromisoformat, date_strings)
        if start > end:
            raise ValueError(f"The {year} event in {state} ends before it starts.")
        rows.append((event_id, state, year, start, end))
    return spark.createDataFrame(rows, SCHEMAS["flood_events"])


def load_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream Parquet files from a folder using the schema of table ``name``."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def _find_table(
    spark: SparkSession, data_dir: str | Sequence[str], name: str
) -> DataFrame | None:
    if name in _PIXEL_TABLES:
        # Column functions can limit the batch size only on the active session, and a job may use a different one.
        use_small_batches(spark)
    for folder in as_folders(data_dir):
        if matching_paths(spark, f"{folder}/{name}.parquet"):
            return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
        if (stored_table := StoredTable(spark, f"{folder}/{name}")).exists():
            return stored_table.read().to(StructType.fromDDL(SCHEMAS[name]))
    return None
