"""Recover positions for legacy patches that were saved without them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from overbank.functions.layers import MASK, PATCH_SIZE, flood_fraction
from overbank.operators import sampling
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.patch_table import POSITION
from overbank.operators.patching import PatchGrid, window_fractions
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage

_CHUNK = [*STATE_YEAR_KEY, "chunk_id"]


def recovered_patch_positions(
    spark: SparkSession,
    data_dir: str,
    masks: str,
    output_dir: str | None = None,
    size: int = PATCH_SIZE,
    stride: int = PATCH_SIZE,
    chunk_size: int = sampling.LEGACY_CHUNK_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Recover positions for the ``patches`` table by replaying legacy sampling on the full masks.

    ``masks`` is the path to a Parquet table of mask tiles for each state-year.
    """
    outputs = Outputs.of(spark, output_dir, "recovered_positions")
    patches = load(spark, data_dir, "patches")
    return recover_positions(
        spark.read.parquet(masks),
        patches,
        outputs,
        PatchGrid(size, stride),
        chunk_size,
        strict,
    )


def recover_positions(
    masks: DataFrame,
    patches: DataFrame,
    outputs: Outputs,
    grid: PatchGrid,
    chunk_size: int = sampling.LEGACY_CHUNK_SIZE,
    strict: bool = False,
) -> DataFrame:
    """Match saved patches, in order, to the window origins produced by legacy sampling.

    If a chunk's saved and replayed sizes differ, the mask or sampling rule differs from the original.
    The entire state-year then gets null positions and a ``status`` of ``count_mismatch``. Both sizes
    are written to ``chunk_mismatches``, after which ``ValueError`` is raised if ``strict`` is set.
    """
    sampled = sampling.sample_windows_legacy(
        stage(window_fractions(masks, grid, STATE_YEAR_KEY)), keys=STATE_YEAR_KEY
    )
    replayed = stage(sampling.assign_chunks(stage(sampled), chunk_size, STATE_YEAR_KEY))
    saved_sizes = patches.groupBy(*_CHUNK).agg(count("*").alias("saved_size"))
    replayed_sizes = replayed.groupBy(*_CHUNK).agg(count("*").alias("replayed_size"))
    sizes = saved_sizes.join(replayed_sizes, _CHUNK, "full").fillna(
        0, ["saved_size", "replayed_size"]
    )
    mismatches = outputs.write(
        "chunk_mismatches", sizes.where(col("saved_size") != col("replayed_size"))
    )
    if strict and (mismatch := mismatches.first()):
        raise ValueError(
            f"The replayed sampling does not give the saved number of patches: {mismatch.asDict()}."
        )

    mismatched_keys = mismatches.select(*STATE_YEAR_KEY).distinct()
    origins = replayed.join(mismatched_keys, STATE_YEAR_KEY, "left_anti").select(
        *_CHUNK, "local_patch", *POSITION
    )
    saved_patches = patches.select(
        *_CHUNK, "local_patch", flood_fraction(MASK).alias("mask_fraction")
    )
    status = (
        when(col("pixel_row").isNull(), "count_mismatch")
        .otherwise("recovered")
        .alias("status")
    )
    return saved_patches.join(origins, [*_CHUNK, "local_patch"], "left").select(
        *saved_patches.columns, status, *POSITION
    )
