"""Build the labelled daily dataset and its summary reports."""

from pyspark.sql import DataFrame, SparkSession

from overbank.operators import summaries
from overbank.operators.daily import build_daily_dataset
from overbank.operators.events import compute_event_coverage
from overbank.plans.hydrology.moisture import soil_cache_upsert
from overbank.plans.hydrology.series import rain_clean_readings, river_clean_readings
from overbank.sources.store import Outputs
from overbank.sources.tables import load

# Columns included in the correlation matrix.
CORRELATED_COLUMNS = (
    "is_flood_event",
    "rainfall_mm",
    "rainfall_roll3_sum",
    "rainfall_roll7_sum",
    "river_daily_mean",
    "river_daily_max",
)


def daily_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily district records with rainfall, river statistics, flood labels, and rolling and lag features."""
    return _build_daily_table(spark, data_dir)


def daily_dataset_with_soil(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the soil cache and build the daily dataset with state-level soil moisture."""
    return _build_daily_table(
        spark, data_dir, soil=soil_cache_upsert(spark, data_dir, output_dir)
    )


def state_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage per state and year: row, flood row and district counts, plus summary statistics."""
    return summaries.by_state_year(daily_dataset(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of missing values in each column of the daily dataset."""
    return summaries.missing_fractions(daily_dataset(spark, data_dir))


def event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rainfall and river statistics between flood and non-flood days, per state."""
    return summaries.by_event_label(daily_dataset(spark, data_dir))


def event_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot mean rainfall by flood label, with one row per state."""
    return summaries.pivot_event_label(daily_dataset(spark, data_dir))


def state_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily mean rainfall and flood flags per state, for plotting."""
    return summaries.by_state_day(daily_dataset(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among the flood label and the main rainfall and river features."""
    return summaries.correlations(daily_dataset(spark, data_dir), CORRELATED_COLUMNS)


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of the flood label in the daily dataset."""
    return summaries.class_shares(daily_dataset(spark, data_dir), summaries.LABEL)


def daily_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the daily dataset once and write it with all its summaries, naming each table after its job.

    Returns the data coverage of each flood event, since an event without rainfall data
    would otherwise go unnoticed.
    """
    outputs = Outputs.of(spark, output_dir, "daily_reports")
    daily = outputs.write(
        "daily_dataset", daily_dataset(spark, data_dir), partition_by=["year"]
    )
    outputs.write_all(
        state_year_summary=summaries.by_state_year(daily),
        missing_profile=summaries.missing_fractions(daily),
        event_summary=summaries.by_event_label(daily),
        event_pivot=summaries.pivot_event_label(daily),
        state_timeline=summaries.by_state_day(daily),
        correlation_matrix=summaries.correlations(daily, CORRELATED_COLUMNS),
        class_balance=summaries.class_shares(daily, summaries.LABEL),
    )
    return compute_event_coverage(daily, load(spark, data_dir, "flood_events"))


def _build_daily_table(
    spark: SparkSession, data_dir: str, soil: DataFrame | None = None
) -> DataFrame:
    rain = rain_clean_readings(spark, data_dir)
    river = river_clean_readings(spark, data_dir)
    raw_rain_count = load(spark, data_dir, "rain_readings").count()
    return build_daily_dataset(
        rain, river, load(spark, data_dir, "flood_events"), soil, raw_rain_count
    )
