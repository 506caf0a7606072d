"""Sample windows for patch extraction and assign them to chunks. Most land is dry, so dry windows are downsampled."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from overbank.functions.numeric import floor_div
from overbank.operators.catalog import AREA_YEAR_KEY
from overbank.operators.ordering import index_block, number_rows, running_totals

MIN_FLOOD_FRACTION = 0.01
KEEP_EVERY_EMPTY = 5
CHUNK_SIZE = 1500
LEGACY_CHUNK_SIZE = 2000


def sample_windows(
    windows: DataFrame,
    min_fraction: float = MIN_FLOOD_FRACTION,
    interval: int = KEEP_EVERY_EMPTY,
) -> DataFrame:
    """Keep windows with a flood fraction of at least ``min_fraction``, plus every ``interval``-th empty window."""
    fraction = col("flood_fraction")
    flagged = windows.withColumn("empty", (fraction == 0).cast("int"))
    with_counts = running_totals(
        flagged, AREA_YEAR_KEY, ["window_index"], ["empty"], index_block("window_index")
    )
    is_empty_kept = (fraction == 0) & (col("empty_running") % interval == 0)
    with_sample_flag = with_counts.select(
        *windows.columns, is_empty_kept.alias("is_empty_kept")
    )
    return with_sample_flag.where((fraction >= min_fraction) | col("is_empty_kept"))


def sample_windows_legacy(
    windows: DataFrame,
    min_fraction: float = MIN_FLOOD_FRACTION,
    interval: int = KEEP_EVERY_EMPTY,
    keys: Sequence[str] = AREA_YEAR_KEY,
) -> DataFrame:
    """Sample with the legacy rule: keep an empty window when the count kept so far is a multiple of ``interval``.

    Each decision depends on all previous ones, but only through that count modulo ``interval``. Each
    block of windows is therefore summarised as a mapping from its start remainder to its end remainder.
    A prefix scan over these mappings gives each block's actual start, so blocks can be sampled in parallel.
    """
    block_keys = [*keys, "block"]

    def compute_remainders(sorted_pdf: pd.DataFrame, start: int) -> list[int]:
        flooded = sorted_pdf["flood_fraction"] >= min_fraction
        return list(
            accumulate(
                flooded,
                lambda acc, has_flood: (acc + (has_flood or acc == 0)) % interval,
                initial=start,
            )
        )

    def summarise_block(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("window_index")
        return (
            pdf[block_keys]
            .drop_duplicates()
            .assign(
                ends=[
                    [
                        compute_remainders(sorted_pdf, start)[-1]
                        for start in range(interval)
                    ]
                ]
            )
        )

    def compute_block_starts(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("block")
        *starts, _ = accumulate(
            sorted_pdf["ends"], lambda start, ends: ends[start], initial=0
        )
        return sorted_pdf[block_keys].assign(start=starts)

    def flag_sampled_windows(pdf: pd.DataFrame) -> pd.DataFrame:
        sorted_pdf = pdf.sort_values("window_index")
        prior_remainders = np.array(
            compute_remainders(sorted_pdf, int(pdf["start"].iloc[0]))[:-1]
        )
        is_empty_kept = (prior_remainders == 0) & (sorted_pdf["flood_fraction"] == 0)
        return sorted_pdf.drop(columns=["block", "start"]).assign(
            is_empty_kept=is_empty_kept
        )

    is_flooded = col("flood_fraction") >= min_fraction
    eligible = windows.where(is_flooded | (col("flood_fraction") == 0))
    with_block = eligible.withColumn("block", index_block("window_index"))
    block_ddl = with_block.select(*block_keys).schema.toDDL()
    summaries = with_block.groupBy(*block_keys).applyInPandas(
        summarise_block, f"{block_ddl}, ends array<int>"
    )
    starts = summaries.groupBy(*keys).applyInPandas(
        compute_block_starts, f"{block_ddl}, start int"
    )
    blocks = with_block.join(starts, block_keys).groupBy(*block_keys)
    with_sample_flag = blocks.applyInPandas(
        flag_sampled_windows, f"{windows.schema.toDDL()}, is_empty_kept boolean"
    )
    return with_sample_flag.where(is_flooded | col("is_empty_kept"))


def assign_chunks(
    windows: DataFrame,
    chunk_size: int = CHUNK_SIZE,
    keys: Sequence[str] = AREA_YEAR_KEY,
    order: str = "window_index",
) -> DataFrame:
    """Add ``chunk_id`` and ``local_patch`` within each group of ``keys``, sorted by the integer column ``order``."""
    row_number = col("number")
    return (
        number_rows(windows, keys, [order], "number", index_block(order))
        .withColumns(
            {
                "chunk_id": floor_div(row_number, chunk_size),
                "local_patch": (row_number % chunk_size).cast("int"),
            }
        )
        .drop("number", "window_index")
    )
