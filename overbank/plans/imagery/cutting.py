"""Sample flood mask windows and write training patches. Default sizes match the patch archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from overbank.functions.layers import MASK, PATCH_SIZE, flood_fraction
from overbank.operators import catalog, patching, sampling
from overbank.operators.catalog import AREA_YEAR_KEY
from overbank.operators.events import STATE_YEAR_KEY, unused_events
from overbank.operators.masks import build_change_mask
from overbank.operators.ordering import number_rows
from overbank.operators.relational import filter_valid_rows
from overbank.plans.imagery.alignment import AlignedScenes
from overbank.plans.imagery.selection import DEFAULT_MODE, layer_sources
from overbank.plans.patches.dataset import aligned_patch_dataset
from overbank.plans.patches.inference import stored_patch_predictions
from overbank.sources.store import Outputs
from overbank.sources.tables import as_folders, load
from overbank.sources.workspace import stage


def patch_windows(
    spark: SparkSession, data_dir: str, size: int = PATCH_SIZE, stride: int = PATCH_SIZE
) -> DataFrame:
    """Compute the flood fraction of every full-size window in each flood mask."""
    masks = AlignedScenes(spark, data_dir, DEFAULT_MODE).mask()
    return patching.window_fractions(masks, patching.PatchGrid(size, stride))


def sampled_patches(
    spark: SparkSession,
    data_dir: str,
    size: int = PATCH_SIZE,
    stride: int = PATCH_SIZE,
    chunk_size: int = sampling.CHUNK_SIZE,
) -> DataFrame:
    """Select all flooded windows and one in five dry windows for training, and assign them to chunks."""
    sampled = sampling.sample_windows(
        stage(patch_windows(spark, data_dir, size, stride))
    )
    return sampling.assign_chunks(stage(sampled), chunk_size)


def replayed_patch_positions(
    spark: SparkSession,
    data_dir: str,
    size: int = PATCH_SIZE,
    stride: int = PATCH_SIZE,
    chunk_size: int = sampling.LEGACY_CHUNK_SIZE,
) -> DataFrame:
    """Replay legacy sampling to reconstruct window positions for chunks saved without them."""
    sampled = sampling.sample_windows_legacy(
        stage(patch_windows(spark, data_dir, size, stride))
    )
    return sampling.assign_chunks(stage(sampled), chunk_size)


def scene_patch_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = DEFAULT_MODE,
    size: int = PATCH_SIZE,
    stride: int = PATCH_SIZE,
    chunk_size: int = sampling.CHUNK_SIZE,
    min_fraction: float = sampling.MIN_FLOOD_FRACTION,
    keep_every_empty: int = sampling.KEEP_EVERY_EMPTY,
) -> DataFrame:
    """Write the ``patches`` table from raw scenes and return its chunk-level ``patch_index``.

    Chunks are numbered per state and year, and each area is a separate raster. Layers are cached
    in ``output_dir`` in the same format as ``layer_index``. Area-years missing elevation, pre-flood
    radar or flood radar produce no patches and are written to ``skipped_area_years``; the job fails
    if no patches remain. For years with multiple events, the extras are written to ``unused_events``.
    """
    grid = patching.PatchGrid(size, stride)
    outputs = Outputs.of(spark, output_dir, "scene_patches")
    scenes = AlignedScenes(spark, data_dir, mode, outputs.folder)
    sources = layer_sources(spark, data_dir, mode)
    skipped, _ = outputs.write_all(
        skipped_area_years=catalog.find_missing_layers(
            load(spark, data_dir, "scenes"), sources
        ),
        unused_events=unused_events(load(spark, data_dir, "flood_events")),
    )
    layers = scenes.built(
        filter_valid_rows(sources).join(skipped, AREA_YEAR_KEY, "left_anti")
    )
    masks = stage(build_change_mask(layers))
    windows = stage(patching.window_fractions(masks, grid))
    sampled = stage(sampling.sample_windows(windows, min_fraction, keep_every_empty))
    if sampled.isEmpty():
        raise ValueError(
            "No patches were cut. Check the masks, or keep more of the dry windows."
        )

    indexed_windows = stage(
        number_rows(sampled, [], [*AREA_YEAR_KEY, "window_index"], "patch_id")
    )
    chunked_windows = sampling.assign_chunks(
        indexed_windows, chunk_size, STATE_YEAR_KEY, order="patch_id"
    )
    patches = patching.extract_patches(layers.unionByName(masks), chunked_windows, grid)
    saved_patches = outputs.write(
        "patches", patches.withColumn("raster_id", col("area_id"))
    )
    index = saved_patches.groupBy(*AREA_YEAR_KEY, "state", "chunk_id").agg(
        count("*").alias("patch_count"),
        avg(flood_fraction(MASK)).alias("flood_fraction"),
    )
    return outputs.write("patch_index", index)


def scene_patch_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mode: str = DEFAULT_MODE,
    size: int = PATCH_SIZE,
    stride: int = PATCH_SIZE,
) -> DataFrame:
    """Build the patch feature table from raw scenes, persisting the layers, patches and predictions."""
    patches_dir = Outputs.of(spark, output_dir, "scene_patches").folder
    scene_patch_index(spark, data_dir, patches_dir, mode, size, stride)
    input_dirs = [patches_dir, *as_folders(data_dir)]
    stored_patch_predictions(spark, input_dirs, patches_dir)
    return aligned_patch_dataset(spark, input_dirs, predictions_dir=patches_dir)
