"""Clean rainfall and river readings and derive time series from them."""

from pyspark.sql import DataFrame, SparkSession

from overbank.operators import events, readings, sequences
from overbank.sources.tables import load
from overbank.sources.workspace import stage


def rain_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rainfall readings for the configured states, dropping invalid records."""
    return readings.clean_rain(
        load(spark, data_dir, "rain_readings"), load(spark, data_dir, "states")
    )


def river_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed gauge readings for the configured states, classified as level or discharge."""
    return readings.clean_river(
        load(spark, data_dir, "river_readings"), load(spark, data_dir, "states")
    )


def daily_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the rainfall readings by district and day."""
    return readings.rain_by_day(rain_clean_readings(spark, data_dir))


def daily_river(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gauge readings by district, day and measure to match the grain of the rainfall data."""
    return readings.river_by_day(river_clean_readings(spark, data_dir))


def state_daily_hydrology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rainfall and river readings by state and day, as input for model sequences."""
    return readings.hydrology_by_state_day(
        rain_clean_readings(spark, data_dir), river_clean_readings(spark, data_dir)
    )


def yearly_hydrology_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eight hydrology statistics per state and year, used as context features by patch models."""
    return readings.hydrology_by_state_year(
        rain_clean_readings(spark, data_dir), river_clean_readings(spark, data_dir)
    )


def monsoon_sequences(
    spark: SparkSession, data_dir: str, length: int = sequences.MONSOON_DAYS
) -> DataFrame:
    """Build fixed-length, zero-filled daily sequences ending on 31 August for each state and year."""
    return sequences.sequences_to_monsoon_end(
        stage(state_daily_hydrology(spark, data_dir)), length
    )


def event_sequences(
    spark: SparkSession, data_dir: str, length: int = sequences.EVENT_SEQUENCE_DAYS
) -> DataFrame:
    """Build zero-filled daily sequences starting 30 days before each flood event."""
    flood_events = load(spark, data_dir, "flood_events")
    return sequences.sequences_around_events(
        state_daily_hydrology(spark, data_dir), flood_events, length
    )


def rain_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rainfall before, during and after each flood event, and its distribution across districts."""
    return events.compute_event_rain_features(
        rain_clean_readings(spark, data_dir), load(spark, data_dir, "flood_events")
    )


def river_event_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute river statistics before, during and after each flood event, plus station peaks."""
    return events.compute_event_river_features(
        river_clean_readings(spark, data_dir), load(spark, data_dir, "flood_events")
    )


def event_hydrology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all twenty rainfall and river features per flood event, for use as graph node features."""
    river = river_event_features(spark, data_dir).drop(*events.STATE_YEAR_KEY)
    return rain_event_features(spark, data_dir).join(river, "event_id")
