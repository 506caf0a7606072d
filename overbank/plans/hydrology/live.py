"""Streaming jobs that process all available Parquet files in the ``inbox`` directory and then stop.

Rerun with the same ``output_dir`` to ingest new files; each file is processed once.
"""

from pyspark.sql import DataFrame, SparkSession

from overbank.sources.store import Outputs
from overbank.sources.tables import load, load_stream
from overbank.streaming import rainfall, river


def stream_daily_river(
    spark: SparkSession, data_dir: str, inbox: str, output_dir: str
) -> DataFrame:
    """Ingest new gauge readings, regardless of lateness, and return the updated daily river statistics."""
    outputs = Outputs(spark, output_dir)
    readings = load_stream(spark, inbox, "river_readings")
    river.start_daily_river(
        readings, load(spark, data_dir, "states"), outputs
    ).awaitTermination()
    return river.read_daily_river(outputs)


def stream_rolling_rainfall(
    spark: SparkSession, data_dir: str, inbox: str, output_dir: str
) -> DataFrame:
    """Ingest new rainfall readings and return each district's latest 3-, 7- and 14-day rolling rainfall."""
    outputs = Outputs(spark, output_dir)
    readings = load_stream(spark, inbox, "rain_readings")
    rainfall.start_rolling_rainfall(
        readings, load(spark, data_dir, "states"), outputs
    ).awaitTermination()
    return rainfall.read_rolling_rainfall(outputs)
