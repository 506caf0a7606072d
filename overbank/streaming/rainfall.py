"""Rolling rainfall totals per district, updated incrementally from a stream of daily reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    row_number,
    sort_array,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from overbank.functions.vectors import array_sum
from overbank.operators.daily import ROLLING_ROWS
from overbank.operators.readings import DISTRICT, DISTRICT_DAY, clean_rain
from overbank.operators.relational import join_null_safe
from overbank.sources.store import Outputs, StoredTable
from overbank.streaming.upserts import start_upserts

_RETENTION_DAYS = max(ROLLING_ROWS)


def start_rolling_rainfall(
    lines: DataFrame, states: DataFrame, outputs: Outputs, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that maintains the ``rolling_rainfall`` table from raw rainfall records.

    The only streaming state is one row per district, with the sum and count for each of its latest
    14 days. An evicted day can never re-enter that window, so no relevant late data is lost. Each row
    also stores the ID of the last batch that updated it, which makes batch replays idempotent.
    """
    table = _rolling_rainfall_table(outputs)

    def compute_updates(readings: DataFrame, batch_id: int) -> DataFrame:
        updates = _aggregate_latest_days(readings).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )
        return _with_rolling_totals(
            _merge_with_stored(updates, table.read()) if table.exists() else updates
        )

    return start_upserts(clean_rain(lines, states), table, compute_updates, interval)


def read_rolling_rainfall(outputs: Outputs) -> DataFrame:
    """Read the stored rolling totals for each district."""
    return _rolling_rainfall_table(outputs).read().drop("days", "batch_id")


def _rolling_rainfall_table(outputs: Outputs) -> StoredTable:
    return outputs.table("rolling_rainfall", DISTRICT)


def _aggregate_latest_days(readings: DataFrame) -> DataFrame:
    """Aggregate each district's latest days into a map from date to rainfall sum and report count."""
    day_stats = struct(F.sum("rainfall_mm").alias("total"), count("*").alias("reports"))
    recency_rank = row_number().over(
        Window.partitionBy(*DISTRICT).orderBy(desc("date"))
    )
    daily_totals = readings.groupBy(*DISTRICT_DAY).agg(day_stats.alias("day"))
    latest = daily_totals.withColumn("age", recency_rank).where(
        col("age") <= _RETENTION_DAYS
    )
    return latest.groupBy(*DISTRICT).agg(
        map_from_entries(collect_list(struct("date", "day"))).alias("days")
    )


def _merge_with_stored(updates: DataFrame, stored: DataFrame) -> DataFrame:
    def merge_day_stats(_: Column, a: Column, b: Column) -> Column:
        return struct(
            *(
                (zeroifnull(a[field]) + zeroifnull(b[field])).alias(field)
                for field in ("total", "reports")
            )
        )

    stored = stored.select(
        *DISTRICT,
        col("days").alias("stored_days"),
        col("batch_id").alias("stored_batch_id"),
    )
    return (
        join_null_safe(updates, stored, DISTRICT, "left")
        .where("stored_batch_id IS NULL OR stored_batch_id < batch_id")
        .withColumn(
            "days",
            coalesce(map_zip_with("days", "stored_days", merge_day_stats), "days"),
        )
        .select(*updates.columns)
    )


def _with_rolling_totals(df: DataFrame) -> DataFrame:
    daily_means = transform("latest.value", lambda day: day["total"] / day["reports"])
    return df.withColumn(
        "latest",
        F.slice(sort_array(map_entries("days"), asc=False), 1, _RETENTION_DAYS),
    ).select(
        *DISTRICT,
        col("latest.key")[0].alias("latest_date"),
        daily_means[0].alias("rainfall_mm"),
        *(
            array_sum(F.slice(daily_means, 1, size)).alias(f"rainfall_roll{size}_sum")
            for size in ROLLING_ROWS
        ),
        array_size("latest").alias("days_used"),
        map_from_entries("latest").alias("days"),
        "batch_id",
    )
