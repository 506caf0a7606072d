"""Joins with the flood calendar.

The calendar is small and its intervals are short, so each is exploded to one row per day. This turns
range joins into equi-joins on state and date.
"""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
    year,
    zeroifnull,
)

from overbank.operators.readings import with_reading_date
from overbank.operators.relational import last_per_key
from overbank.sources.workspace import stage

STATE_YEAR_KEY = ["state", "event_year"]
PHASE_DAYS = 30
_EVENT_KEY = ["event_id", *STATE_YEAR_KEY]
# Maps each statistic to its (partial aggregation, merge) functions.
_AGGREGATIONS = {"sum": (F.sum, F.sum), "count": (count, F.sum), "max": (F.max, F.max)}


def deduplicate_yearly_events(events: DataFrame) -> DataFrame:
    """Keep the last listed event (highest ``event_id``) per state and year."""
    return last_per_key(events, STATE_YEAR_KEY, ["event_id"])


def unused_events(events: DataFrame) -> DataFrame:
    """Return the events dropped by jobs that deduplicate to one event per state and year."""
    return events.join(
        deduplicate_yearly_events(events).select("event_id"), "event_id", "left_anti"
    )


def filter_to_yearly_events(event_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the rows of each state-year's last listed event, since patches have a year but no ``event_id``."""
    return event_rows.join(
        deduplicate_yearly_events(events).select("event_id"), "event_id", "left_semi"
    ).drop("event_id")


def label_events(daily_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Flag rows whose date falls within an event, bounds inclusive. If events overlap, use the last listed."""
    calendar = last_per_key(
        _explode_event_days(events, 0), ["state", "date"], ["event_id"]
    ).select(
        "state",
        "date",
        "event_year",
        col("start_date").alias("event_start"),
        col("end_date").alias("event_end"),
    )
    return daily_rows.join(calendar, ["state", "date"], "left").select(
        *daily_rows.columns,
        col("event_start").isNotNull().cast("int").alias("is_flood_event"),
        "event_year",
        "event_start",
        "event_end",
    )


def compute_event_coverage(daily_rows: DataFrame, events: DataFrame) -> DataFrame:
    """Count each event's days, the days covered by a daily table, and the matching rows."""
    daily_counts = daily_rows.groupBy("state", "date").count()
    return (
        _explode_event_days(events, 0)
        .join(daily_counts, ["state", "date"], "left")
        .groupBy(*events.columns)
        .agg(
            count("*").alias("event_days"),
            count("count").alias("covered_days"),
            zeroifnull(F.sum("count")).alias("rows"),
        )
    )


def join_event_phases(
    readings: DataFrame,
    events: DataFrame,
    time_col: str,
    phase_days: int = PHASE_DAYS,
    grace_days: int = 0,
) -> DataFrame:
    """Join readings to events close in time and add the ``in_pre``, ``in_event`` and ``in_post`` flags.

    All phase boundaries are at midnight. The event phase extends ``grace_days`` past the end date to
    include sub-daily readings from the last day; those are in the post phase as well. Unmatched
    readings are kept with nulls, and ``is_first_pair`` marks exactly one row per reading.
    """
    timestamp = col(time_col).cast("timestamp_ntz")

    def to_midnight(date_col: str, offset_days: int = 0) -> Column:
        return date_add(date_col, offset_days).cast("timestamp_ntz")

    event_rank = row_number().over(
        Window.partitionBy("state", "date").orderBy("event_id")
    )
    calendar = _explode_event_days(events, max(phase_days, grace_days)).withColumn(
        "is_first_pair", event_rank == 1
    )
    return readings.join(calendar, ["state", "date"], "left").withColumns(
        {
            "is_first_pair": coalesce("is_first_pair", lit(True)),
            "in_pre": (timestamp >= to_midnight("start_date", -phase_days))
            & (timestamp < to_midnight("start_date")),
            "in_event": timestamp.between(
                to_midnight("start_date"), to_midnight("end_date", grace_days)
            ),
            "in_post": (timestamp > to_midnight("end_date"))
            & (timestamp <= to_midnight("end_date", phase_days)),
        }
    )


def compute_event_rain_features(
    rain: DataFrame, events: DataFrame, phase_days: int = PHASE_DAYS
) -> DataFrame:
    """Compute ten rainfall features per event, filling nulls with 0."""
    districts, readings = _aggregate_phases(
        join_event_phases(rain, events, "date", phase_days), "district", "rainfall_mm"
    )
    district_total = when(col("district").isNotNull(), col("event_sum"))
    features = districts.groupBy("event_id").agg(
        _phase_mean("pre").alias(f"rain_pre{phase_days}_mean"),
        F.sum("pre_sum").alias(f"rain_pre{phase_days}_sum"),
        _phase_mean("event").alias("rain_event_mean"),
        F.sum("event_sum").alias("rain_event_sum"),
        F.max("event_max").alias("rain_event_max"),
        _phase_mean("post").alias(f"rain_post{phase_days}_mean"),
        F.sum("post_sum").alias(f"rain_post{phase_days}_sum"),
        avg(district_total).alias("rain_district_event_sum_mean"),
        F.max(district_total).alias("rain_district_event_sum_max"),
    )
    counts = readings.groupBy("state", col("year").alias("event_year")).agg(
        F.sum("readings").alias("rain_rows")
    )
    return (
        events.select(*_EVENT_KEY)
        .join(features, "event_id", "left")
        .join(counts, STATE_YEAR_KEY, "left")
        .fillna(0)
    )


def compute_event_river_features(
    river: DataFrame, events: DataFrame, phase_days: int = PHASE_DAYS
) -> DataFrame:
    """Compute ten river features per event, filling nulls with 0. ``river_rows`` is counted across all years."""
    phases = join_event_phases(
        with_reading_date(river), events, "observed_at", phase_days, grace_days=1
    )
    station_peak = when(col("station").isNotNull(), col("event_max"))
    stations, readings = _aggregate_phases(phases, "station", "river_value")
    features = stations.groupBy("event_id").agg(
        _phase_mean("pre").alias(f"river_pre{phase_days}_mean"),
        F.max("pre_max").alias(f"river_pre{phase_days}_max"),
        _phase_mean("event").alias("river_event_mean"),
        F.max("event_max").alias("river_event_max"),
        _phase_mean("post").alias(f"river_post{phase_days}_mean"),
        F.max("post_max").alias(f"river_post{phase_days}_max"),
        avg(station_peak).alias("river_station_event_max_mean"),
        F.max(station_peak).alias("river_station_event_max_max"),
        count(station_peak).alias("river_event_station_count"),
    )
    counts = readings.groupBy("state").agg(F.sum("readings").alias("river_rows"))
    return (
        events.select(*_EVENT_KEY)
        .join(features, "event_id", "left")
        .join(counts, "state", "left")
        .fillna(0)
    )


def _explode_event_days(events: DataFrame, margin_days: int) -> DataFrame:
    dates = sequence(
        date_sub("start_date", margin_days), date_add("end_date", margin_days)
    )
    return events.withColumn("date", explode(dates))


def _aggregate_phases(
    phases: DataFrame, location_col: str, value: str
) -> tuple[DataFrame, DataFrame]:
    """Return phase aggregates per event and location, and reading counts per state and calendar year, in one scan."""
    partial_aggs, final_aggs = [], []
    for phase, (name, (aggregate, merge)) in product(
        ("pre", "event", "post"), _AGGREGATIONS.items()
    ):
        partial_aggs.append(
            aggregate(when(col(f"in_{phase}"), col(value))).alias(f"{phase}_{name}")
        )
        final_aggs.append(merge(f"{phase}_{name}").alias(f"{phase}_{name}"))
    by_year = phases.groupBy(
        "state", year("date").alias("year"), "event_id", location_col
    )
    totals = stage(
        by_year.agg(*partial_aggs, count_if("is_first_pair").alias("readings"))
    )
    return totals.groupBy("event_id", location_col).agg(*final_aggs), totals.select(
        "state", "year", "readings"
    )


def _phase_mean(phase: str) -> Column:
    return try_divide(F.sum(f"{phase}_sum"), F.sum(f"{phase}_count"))
