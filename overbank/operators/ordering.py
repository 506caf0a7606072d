"""Exact running totals, row numbers and quantiles for groups too large for one task.

A plain window or ``percentile`` sends a whole group to one task. Here a group is split into
consecutive blocks, each block is windowed independently, and the totals of preceding blocks are added.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from overbank.sources.workspace import stage


def index_block(index_col: str) -> Column:
    """Bucket an integer index into blocks of at most 65,536 rows. The index must be unique within its group."""
    return shiftright(index_col, 16)


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    value_cols: Sequence[str],
    block_id: Column | None = None,
) -> DataFrame:
    """Add ``<name>_running`` (including the current row) and ``<name>_total`` per group for each value column.

    ``order_by`` must be unique within a group, so aggregate ties first. ``block_id`` may be any value
    that is non-decreasing in sort order. By default, blocks come from range partitioning, which suits
    any distribution; they are staged because sampled partition boundaries would differ between reads.
    """
    if block_id is None:
        df = stage(
            df.repartitionByRange(*keys, *order_by).withColumn(
                "_block", spark_partition_id()
            )
        )
    else:
        df = df.withColumn("_block", block_id)
    # A struct key makes the join null-safe and lets the join and the window share one shuffle.
    df = df.withColumn("_slot", struct(*keys, "_block")).drop("_block")

    group_window = Window.partitionBy(*(f"_slot.{key}" for key in keys)).orderBy(
        "_slot._block"
    )
    preceding_blocks = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_blocks = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_totals = df.groupBy("_slot").agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets = block_totals.select(
        "_slot",
        *(
            coalesce(F.sum(name).over(preceding_blocks), lit(0)).alias(
                f"{name}_running"
            )
            for name in value_cols
        ),
        *(F.sum(name).over(all_blocks).alias(f"{name}_total") for name in value_cols),
    )

    running_window = (
        Window.partitionBy("_slot")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_cols = {
        f"{name}_running": col(f"{name}_running") + F.sum(name).over(running_window)
        for name in value_cols
    }
    return df.join(offsets, "_slot").withColumns(running_cols).drop("_slot")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    block_id: Column | None = None,
    count_name: str | None = None,
) -> DataFrame:
    """Add consecutive zero-based row numbers per group, and the group size if ``count_name`` is given."""
    totals = running_totals(
        df.withColumn("_one", lit(1)), keys, order_by, ["_one"], block_id
    )
    count_cols = [col("_one_total").alias(count_name)] if count_name else []
    return totals.select(
        *df.columns, (col("_one_running") - 1).alias(output_col), *count_cols
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of the non-null values, one column per entry in ``quantiles``."""
    value_counts = (
        df.where(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("_n"))
    )

    def interpolate_quantile(q: float) -> Column:
        position = q * (col("_n_total") - 1)
        lower = F.min(when(col("_n_running") > floor(position), col(value_col)))
        upper = F.min(when(col("_n_running") > ceil(position), col(value_col)))
        return lower + (upper - lower) * F.max(position - floor(position))

    cumulative_counts = running_totals(value_counts, keys, [value_col], ["_n"])
    return cumulative_counts.groupBy(*keys).agg(
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
