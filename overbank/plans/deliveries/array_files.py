"""Validate and ingest delivered array files: raw rasters, saved layers and patch chunks.

When ``folder`` is given, jobs read that directory tree instead of ``drive_files``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from overbank.functions.layers import LAYER_CHANNELS, MASK, flood_fraction
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.ordering import number_rows, running_totals
from overbank.operators.relational import filter_valid_rows
from overbank.sources import arrays, chunks, rasters
from overbank.sources.chunk_patches import ChunkFiles, ignored_layers, skipped_chunks
from overbank.sources.files import locate_files, report_rejected_files, read_folder
from overbank.sources.raster_formats import NPY, RasterFormat
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage

_LAYER_PATH = r"^[^/]+/ready/[^/]+/[^/]+/[^/]+\z"
_RASTER_PATH = r"^[^/]+/raw/[^/]+\z"


def array_file_probe(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Check that each array file is complete, is non-empty and has the expected rank for its path."""
    probed = arrays.probe_arrays(_load_array_files(spark, data_dir, folder))
    shape = array_join(col("dims").cast("array<string>"), "x")
    return probed.select(
        "file_path", "expected_rank", "status", shape.alias("shape"), "error_text"
    )


def layer_file_resolution(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Select the file to use for each saved layer when multiple versions exist and some are invalid."""
    files = _load_array_files(spark, data_dir, folder)
    return arrays.resolve_layer_files(files.where(col("file_path").rlike(_LAYER_PATH)))


def chunk_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Validate patch chunks for training and return each chunk's status and any errors.

    Writes ``valid_chunks`` and ``skipped_chunks``, then raises ``ValueError`` if no chunk is valid.
    """
    outputs = Outputs.of(spark, output_dir, "chunk_manifest")
    manifest = stage(chunks.validate_chunks(_load_array_files(spark, data_dir, folder)))
    is_valid = col("status") == "valid"
    valid_chunks, _ = outputs.write_all(
        valid_chunks=manifest.where(is_valid).drop("status", "bad_layers"),
        skipped_chunks=manifest.where(~is_valid).drop("patch_count"),
    )
    if valid_chunks.isEmpty():
        raise ValueError(
            f"No patch chunk is valid; see skipped_chunks in {outputs.folder}."
        )
    return manifest


def complete_chunks(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """List the chunks that have the layers required for graph nodes, under current or legacy file names."""
    layers = array_join(sort_array(map_keys("files")), ",").alias("layers")
    inspected = ChunkFiles.of(spark, data_dir, folder).inspect()
    return filter_valid_rows(inspected).select(
        *chunks.CHUNK_KEYS, "patch_count", layers
    )


def patch_chunk_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Ingest chunk files into the ``patches`` table and return each patch's metadata and flood fraction.

    Chunks are renumbered within each state and year, with the original file number preserved as
    ``source_chunk``. Also writes ``skipped_chunks`` and the ``ignored_layers`` of ingested chunks.
    """
    files = ChunkFiles.of(spark, data_dir, folder)
    inspected = stage(files.inspect())
    chunk_sizes = filter_valid_rows(inspected).select(
        *chunks.CHUNK_KEYS, *STATE_YEAR_KEY, "patch_count"
    )
    numbered = running_totals(
        number_rows(chunk_sizes, STATE_YEAR_KEY, chunks.CHUNK_KEYS, "number"),
        [],
        chunks.CHUNK_KEYS,
        ["patch_count"],
    )
    first_id = (col("patch_count_running") - col("patch_count")).alias("first_id")
    patches = files.read(inspected).join(
        stage(numbered.select(*chunks.CHUNK_KEYS, "number", first_id)),
        chunks.CHUNK_KEYS,
    )
    patches = patches.withColumn("patch_id", col("first_id") + col("local_patch")).drop(
        "first_id", "drive"
    )
    stored_patches, *_ = Outputs.of(spark, output_dir, "patch_chunk_ingest").write_all(
        patches=patches.withColumnRenamed("chunk_id", "source_chunk").withColumnRenamed(
            "number", "chunk_id"
        ),
        skipped_chunks=skipped_chunks(inspected),
        ignored_layers=ignored_layers(inspected),
    )
    return stored_patches.withColumn("flood_fraction", flood_fraction(MASK)).drop(
        *LAYER_CHANNELS, MASK
    )


def raster_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    raster_format: RasterFormat = NPY,
    folder: str | None = None,
) -> DataFrame:
    """Validate raw rasters, write them as tiles and return each tile's position and band means.

    Writes ``tiles``, ``catalog`` and ``rejected_rasters``. Pass ``raster_format`` to read other
    formats, such as GeoTIFF, and ``folder`` to read files of any size in place.
    """
    if folder:
        files = locate_files(spark, folder, f"*{raster_format.suffix}")
        metadata_files = read_folder(spark, folder, "*.json")
    else:
        raw_files = (
            load(spark, data_dir, "drive_files")
            .where(col("file_path").rlike(_RASTER_PATH))
            .drop("modified_at")
        )
        files, metadata_files = (
            raw_files.where(col("file_path").endswith(suffix))
            for suffix in (raster_format.suffix, ".json")
        )

    outputs = Outputs.of(spark, output_dir, "raster_file_ingest")
    inspected = stage(rasters.inspect_rasters(files, metadata_files, raster_format))
    catalog, _ = outputs.write_all(
        catalog=rasters.raster_catalog(inspected),
        rejected_rasters=report_rejected_files(inspected),
    )
    tiles = outputs.write("tiles", rasters.tile_rasters(files, catalog, raster_format))
    return rasters.summarise_tiles(tiles, catalog)


def _load_array_files(
    spark: SparkSession, data_dir: str, folder: str | None
) -> DataFrame:
    return (
        arrays.read_array_headers(spark, folder)
        if folder
        else load(spark, data_dir, "drive_files")
    )
