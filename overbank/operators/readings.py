"""Parse raw export records into typed readings and aggregate them into daily and yearly series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    stddev_samp,
    year,
)

from overbank.functions.parsing import (
    measure_type,
    parse_date,
    parse_gauge_time,
    parse_number,
)
from overbank.functions.text import canonical_district, name_key, remove_spaces
from overbank.operators.relational import with_non_null_columns

DISTRICT = ("state", "district")
DISTRICT_DAY = (*DISTRICT, "date")
RIVER_DAY = (*DISTRICT_DAY, "river_measure_type")

_YEARLY_STATISTICS = {"mean": avg, "max": F.max, "min": F.min, "std": stddev_samp}
YEARLY_COLUMNS = [
    f"{source}_{statistic}"
    for source in ("rain", "river")
    for statistic in _YEARLY_STATISTICS
]


def state_aliases(states: DataFrame) -> DataFrame:
    """Return the ``state_key`` aliases of each configured state, with and without spaces."""
    aliases = array_distinct(array(name_key("state"), name_key(remove_spaces("state"))))
    return states.select("state", explode(aliases).alias("state_key"))


def clean_rain(
    raw_df: DataFrame,
    states: DataFrame,
    keep: Sequence[str] = (),
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return parsed records with a configured state, a valid date and finite rainfall. Duplicates are retained."""
    parsed_cols = {
        "date": parse_date("obs_date", extra_date_formats),
        "rainfall_mm": parse_number("avg_rainfall"),
    }
    return _filter_valid_lines(raw_df, states, parsed_cols).select(
        *keep, *DISTRICT, *parsed_cols
    )


def clean_river(
    raw_df: DataFrame, states: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return parsed records with a configured state, a valid timestamp and a finite level or discharge."""
    parsed_cols = {
        "observed_at": parse_gauge_time(col("acquisition_time")),
        "river_measure_type": measure_type(col("measure_name")),
        "river_value": parse_number("measure_value"),
    }
    return _filter_valid_lines(raw_df, states, parsed_cols).select(
        *keep, *DISTRICT, "station", *parsed_cols
    )


def _filter_valid_lines(
    raw_df: DataFrame, states: DataFrame, parsed_cols: Mapping[str, Column]
) -> DataFrame:
    valid_df = with_non_null_columns(
        raw_df, {"state_key": name_key("state_name"), **parsed_cols}
    )
    return valid_df.join(state_aliases(states), "state_key").withColumn(
        "district", canonical_district("district")
    )


def rain_by_day(rain: DataFrame) -> DataFrame:
    """Aggregate rainfall per district and day. Multiple reports describe the same rainfall, so they are averaged."""
    return rain.groupBy(*DISTRICT_DAY).agg(avg("rainfall_mm").alias("rainfall_mm"))


def river_by_day(river: DataFrame) -> DataFrame:
    """Aggregate readings across stations per district, day and measure. Supports streaming DataFrames."""
    return (
        with_reading_date(river)
        .groupBy(*RIVER_DAY)
        .agg(
            avg("river_value").alias("river_daily_mean"),
            F.max("river_value").alias("river_daily_max"),
            F.min("river_value").alias("river_daily_min"),
            count("*").alias("river_obs_count"),
        )
    )


def with_reading_date(river: DataFrame) -> DataFrame:
    return river.withColumn("date", col("observed_at").cast("date"))


def hydrology_by_state_day(rain: DataFrame, river: DataFrame) -> DataFrame:
    """Aggregate individual readings per state and day. Statistics are null for a source with no readings."""
    return (
        _union_readings(rain, river)
        .groupBy("state", "date")
        .agg(
            avg("rain").alias("rain_mean"),
            F.sum("rain").alias("rain_sum"),
            avg("river").alias("river_mean"),
            F.max("river").alias("river_max"),
        )
    )


def hydrology_by_state_year(rain: DataFrame, river: DataFrame) -> DataFrame:
    """Compute each source's mean, max, min and sample standard deviation per state and calendar year."""
    statistics = [
        aggregate(source).alias(f"{source}_{name}")
        for source in ("rain", "river")
        for name, aggregate in _YEARLY_STATISTICS.items()
    ]
    return (
        _union_readings(rain, river)
        .groupBy("state", year("date").alias("year"))
        .agg(*statistics)
    )


def _union_readings(rain: DataFrame, river: DataFrame) -> DataFrame:
    """Union rain and river readings to avoid two separate aggregations and a full outer join."""
    rain = rain.select("state", "date", col("rainfall_mm").alias("rain"))
    river = with_reading_date(river).select(
        "state", "date", col("river_value").alias("river")
    )
    return rain.unionByName(river, allowMissingColumns=True)
