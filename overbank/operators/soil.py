"""Build soil moisture request parameters, parse saved API responses and deduplicate the cache."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    is_variant_null,
    isnull,
    lit,
    posexplode,
    transform,
    when,
)

from overbank.functions.parsing import parse_iso_date, parse_json
from overbank.operators.relational import last_per_key

SOIL_DAY = ("state", "date")
SOURCE_TAG = "weather_archive"
# Maps each depth's column name to its key in the weather API response.
DEPTH_KEYS = {
    "soil_moisture_0_7cm": "soil_moisture_0_to_7cm_mean",
    "soil_moisture_7_28cm": "soil_moisture_7_to_28cm_mean",
}
SOIL_COLUMNS = (*SOIL_DAY, *DEPTH_KEYS, "soil_source")


def request_extent(rain: DataFrame, states: DataFrame) -> DataFrame:
    """Return each state's centre coordinates and rainfall date range as request parameters."""
    date_ranges = rain.groupBy("state").agg(
        F.min("date").cast("string").alias("start_date"),
        F.max("date").cast("string").alias("end_date"),
    )
    return states.select("state", "latitude", "longitude").join(date_ranges, "state")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each payload into date and per-depth moisture arrays, recording any validation error in ``problem``."""

    def extract_array(key: str) -> Column:
        return col(f"json.daily.{key}").try_cast("array<variant>")

    def has_length_mismatch(key: str) -> Column:
        value = col(f"json.daily.{key}")
        is_present = value.isNotNull() & ~is_variant_null(value)
        return is_present & ~array_size(extract_array(key)).eqNullSafe(
            array_size("date")
        )

    daily_fields = ", ".join(
        f"`{key}`: variant" for key in ("time", *DEPTH_KEYS.values())
    )
    dates = transform(
        extract_array("time"), lambda entry: parse_iso_date(entry.try_cast("string"))
    )
    depth_cols = {
        name: extract_array(key).try_cast("array<double>")
        for name, key in DEPTH_KEYS.items()
    }
    rejection_reason = (
        when(col("json").isNull(), "not_json")
        .when(col("date").isNull(), "no_dates")
        .when(exists("date", isnull), "bad_date")
        .when(
            array_contains(array(*map(has_length_mismatch, DEPTH_KEYS.values())), True),
            "unequal_lists",
        )
    )
    return (
        responses.withColumn(
            "json", parse_json("payload", f"daily struct<{daily_fields}>")
        )
        .withColumns({"date": dates, **depth_cols})
        .withColumn("problem", rejection_reason)
        .drop("payload", "json")
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("problem").isNotNull()).select(
        "response_id", "state", "fetched_at", "problem"
    )


def explode_responses(parsed: DataFrame) -> DataFrame:
    """Explode valid responses into one row per array position. Missing depths are null."""
    array_cols = [coalesce(name, array()).alias(name) for name in ("date", *DEPTH_KEYS)]
    entries = posexplode(when(col("problem").isNull(), arrays_zip(*array_cols))).alias(
        "entry_no", "entry"
    )
    return parsed.select("response_id", "fetched_at", "state", entries).select(
        "response_id",
        "fetched_at",
        "entry_no",
        "state",
        "entry.*",
        lit(SOURCE_TAG).alias("soil_source"),
    )


def latest_entries(entries: DataFrame) -> DataFrame:
    """Return the most recently fetched entry per state and day, even if its values are null."""
    return last_per_key(
        entries, SOIL_DAY, ["fetched_at", "response_id", "entry_no"]
    ).select(*SOIL_COLUMNS)


def latest_cache_entries(cache_lines: DataFrame) -> DataFrame:
    """Return the most recently written cache entry per state and day."""
    return last_per_key(
        cache_lines.withColumnRenamed("obs_date", "date"), SOIL_DAY, ["line_id"]
    ).select(*SOIL_COLUMNS)
