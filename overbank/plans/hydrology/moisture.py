"""Soil moisture jobs that process saved API responses. The caller is responsible for fetching them."""

from pyspark.sql import DataFrame, SparkSession

from overbank.operators import soil
from overbank.plans.hydrology.series import rain_clean_readings
from overbank.sources.store import Outputs
from overbank.sources.tables import load, load_or_empty
from overbank.sources.workspace import stage


def soil_request_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations and date ranges to request from the weather API to cover the rainfall data."""
    return soil.request_extent(
        rain_clean_readings(spark, data_dir), load(spark, data_dir, "states")
    )


def soil_response_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the saved JSON responses into daily rows and write ``rejected_responses``."""
    return _load_valid_entries(
        spark, data_dir, Outputs.of(spark, output_dir, "soil")
    ).drop("fetched_at")


def soil_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the saved responses into ``soil_cache`` and return the updated table.

    The first run seeds the cache from the input table of the same name, if present. Responses always
    overwrite matching cached days, so the job is idempotent. Also writes ``rejected_responses``.
    """
    outputs = Outputs.of(spark, output_dir, "soil")
    cache = outputs.table("soil_cache", soil.SOIL_DAY)
    if not cache.exists():
        cache.write(
            soil.latest_cache_entries(load_or_empty(spark, data_dir, "soil_cache"))
        )
    cache.upsert(soil.latest_entries(_load_valid_entries(spark, data_dir, outputs)))
    return cache.read()


def _load_valid_entries(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    parsed = stage(soil.parse_responses(load(spark, data_dir, "soil_responses")))
    outputs.write("rejected_responses", soil.rejected_responses(parsed))
    return soil.explode_responses(parsed)
