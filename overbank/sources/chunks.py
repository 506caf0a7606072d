"""Validation of patch chunks, stored as one ``<layer>_<chunk>.npy`` per layer and aligned by patch index."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    get,
    lit,
    posexplode,
    regexp_extract,
    split,
    when,
)

from overbank.functions.layers import MASK
from overbank.functions.paths import get_parent_dir, get_file_name
from overbank.sources.arrays import probe_arrays

CHUNK_KEYS = ["folder", "chunk_id"]

# Maps each file prefix to its layer.
PREFIXES = {
    "X_s1_pre": "s1_pre",
    "X_s1_flood": "s1_flood",
    "X_s1_post": "s1_post",
    "X_s2_pre": "s2_pre",
    "X_s2_flood": "s2_flood",
    "X_s2_post": "s2_post",
    "X_dem": "dem",
    "y_mask": MASK,
}


def validate_chunks(files_df: DataFrame) -> DataFrame:
    """Return a ``status`` for every chunk that has a mask file, and for every patches folder without one.

    A chunk is valid when all eight layers exist under their current names, pass array validation and
    have the same number of patches.
    """
    name_pattern = rf"^({'|'.join(PREFIXES)})_([0-9]+)\.npy\z"
    prefix, chunk_number = (
        regexp_extract(get_file_name("file_path"), name_pattern, group)
        for group in (1, 2)
    )
    layer_files_df = _filter_patch_files(files_df, name_pattern)
    expected_prefixes = lit(list(PREFIXES))
    patch_count = get("dims", 0)
    chunks_df = (
        probe_arrays(layer_files_df)
        .groupBy(
            get_parent_dir("file_path").alias("folder"), chunk_number.alias("number")
        )
        .agg(
            array_except(expected_prefixes, collect_list(prefix)).alias("missing"),
            array_except(
                expected_prefixes, collect_list(when(col("status") == "ok", prefix))
            ).alias("unsound"),
            when(F.min(patch_count) == F.max(patch_count), F.min(patch_count)).alias(
                "length"
            ),
        )
        .where(~array_contains("missing", "y_mask"))
    )
    any_missing = array_size("missing") > 0
    any_invalid = array_size("unsound") > 0
    status = (
        when(any_missing, "missing_layer")
        .when(any_invalid, "bad_array")
        .when(col("length").isNull(), "count_mismatch")
        .otherwise("valid")
    )
    bad_layers = when(any_missing, col("missing")).when(any_invalid, col("unsound"))
    validated_df = chunks_df.select(
        "folder",
        col("number").try_cast("long").alias("chunk_id"),
        status.alias("status"),
        array_join(bad_layers, ",").alias("bad_layers"),
        when(~any_invalid, col("length")).alias("patch_count"),
    )
    mask_folders_df = (
        layer_files_df.where(prefix == "y_mask")
        .select(get_parent_dir("file_path").alias("folder"))
        .distinct()
    )
    no_mask_folders_df = _find_patch_folders(files_df).join(
        mask_folders_df, "folder", "left_anti"
    )
    return validated_df.unionByName(
        no_mask_folders_df.withColumn("status", lit("no_chunks")),
        allowMissingColumns=True,
    )


def _filter_patch_files(files_df: DataFrame, name_pattern: str) -> DataFrame:
    return files_df.where(
        (get_file_name(get_parent_dir("file_path")) == "patches")
        & get_file_name("file_path").rlike(name_pattern)
    )


def _find_patch_folders(files_df: DataFrame) -> DataFrame:
    """Return every folder named ``patches``, including those that contain only subfolders."""
    path_parts_df = files_df.select(
        split(get_parent_dir("file_path"), "/").alias("parts")
    )
    matches_df = path_parts_df.select(
        "parts", posexplode("parts").alias("depth", "name")
    ).where(col("name") == "patches")
    return matches_df.select(
        array_join(F.slice("parts", 1, col("depth") + 1), "/").alias("folder")
    ).distinct()
