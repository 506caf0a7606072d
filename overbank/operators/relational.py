"""DataFrame helpers for filtering, joins, deduplication and repartitioning."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

_GRID_BLOCK = 128
_MAX_BROADCAST_KEYS = 1_000_000


def with_non_null_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive computed columns and drop rows where any of them is null.

    Predicate pushdown would copy each expression into the filter and evaluate it twice.
    Passing the values through a single-row generator prevents the pushdown.
    """
    new_cols = list(columns)
    other_cols = [name for name in df.columns if name not in new_cols]
    computed = df.withColumns(dict(columns)).select(
        *other_cols, inline(array(struct(*new_cols)))
    )
    return computed.dropna(subset=new_cols)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation (``problem`` is null) and drop that column."""
    return validated_df.where(col("problem").isNull()).drop("problem")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join in which null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    large_df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed table to a lookup table with one row per key.

    When the lookup is too large to broadcast, adaptive query execution splits skewed partitions. It
    does so only if each side has its own shuffle and no downstream step relies on its partitioning,
    which joining on a temporary copy of the keys guarantees. The join is null-safe.
    """
    join_key = struct(*keys)
    return (
        large_df.withColumn("_key", join_key)
        .join(lookup_df.withColumn("_key", join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def prefilter_by_keys(large_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop rows whose integer ``key`` is not in ``keys_df`` ahead of a join, without shuffling ``large_df``.

    Uses a broadcast semi-join for up to a million distinct keys. Above that, ``large_df`` is returned unfiltered.
    """
    keys = keys_df.select(key).distinct()
    return (
        large_df.join(broadcast(keys), key, "left_semi")
        if keys.count() <= _MAX_BROADCAST_KEYS
        else large_df
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    first_row = min_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(first_row.alias("_row")).select("_row.*")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key, ordered by ``order_by``."""
    last_row = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_row")).select("_row.*")


def repartition_by_row_count(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition expensive work items, such as files to read, scaling the partition count with the row count."""
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(min_partitions, math.ceil(df.count() / rows_per_task)))


def explode_grid(df: DataFrame, last_index_by_axis: Mapping[str, Column]) -> DataFrame:
    """Explode each row into one row per grid cell, from 0 through the last index of each axis.

    Grids are first split into blocks and repartitioned across the cluster, so that no single task
    has to generate a large grid.
    """
    start_cols = {axis: f"_{axis}_start" for axis in last_index_by_axis}
    for axis, last_index in last_index_by_axis.items():
        df = df.withColumn(
            start_cols[axis],
            explode(sequence(lit(0), last_index.cast("long"), lit(_GRID_BLOCK))),
        )
    df = df.repartition(df.sparkSession.sparkContext.defaultParallelism)
    for axis, last_index in last_index_by_axis.items():
        start = col(start_cols[axis])
        indices = sequence(
            start.cast("int"), least(start + _GRID_BLOCK - 1, last_index).cast("int")
        )
        df = df.withColumn(axis, explode(indices))
    return df.drop(*start_cols.values())
