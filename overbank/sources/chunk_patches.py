"""Reader for patches in chunk files, supporting both current and legacy file names."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_insert,
    array_join,
    array_size,
    ceil,
    col,
    collect_list,
    concat,
    explode,
    get,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_extract,
    sequence,
    sort_array,
    split_part,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from overbank.functions.csv_fields import field_at, find_position_by_name
from overbank.functions.layers import LAYER_CHANNELS, MASK, REQUIRED_LAYERS
from overbank.functions.numeric import to_int_or_null
from overbank.functions.parsing import parse_number
from overbank.functions.paths import get_top_level_dir, get_parent_dir
from overbank.functions.tensors import flat_map_rows
from overbank.operators.relational import (
    prefilter_by_keys,
    repartition_by_row_count,
    with_non_null_columns,
    filter_valid_rows,
)
from overbank.sources.arrays import probe_arrays, read_array_headers
from overbank.sources.chunks import CHUNK_KEYS, PREFIXES
from overbank.sources.csv_files import CsvFiles
from overbank.sources.files import open_file, read_folder
from overbank.sources.raster_formats import read_npy_header
from overbank.sources.tables import load
from overbank.sources.workspace import qualify_path, stage

LEGACY_PREFIXES = {"X_pre": "s1_pre", "X_flood": "s1_flood", "Y_mask": MASK}
VALUES_PER_RANGE = 16_000_000
PATCH_KEYS = [*CHUNK_KEYS, "local_patch"]

_LAYER_BY_PREFIX = PREFIXES | LEGACY_PREFIXES
_CHANNELS = LAYER_CHANNELS | {MASK: 1}
_FOLDER = r"^[^/]+/ready/[^/]+/[^/]+/patches/"
_NUMBER = "(0|[1-9][0-9]{0,17})"
_ARRAY_PATH = rf"{_FOLDER}({'|'.join(_LAYER_BY_PREFIX)})_{_NUMBER}\.npy\z"
_METADATA_PATH = rf"{_FOLDER}(patch_metadata)_{_NUMBER}\.csv\z"


@dataclass(frozen=True)
class ChunkFiles:
    """The array and metadata files in every ``<drive>/ready/<state>/<year>/patches``.

    If ``root`` is set, the files are under that directory and ``arrays`` holds only their headers.
    Each array is then read in patch ranges, so the number of tasks scales with its size.
    """

    arrays: DataFrame
    metadata: DataFrame
    root: str | None = None

    @classmethod
    def from_table(cls, files_df: DataFrame) -> "ChunkFiles":
        return cls(
            _filter_by_path(files_df, _ARRAY_PATH),
            _filter_by_path(files_df, _METADATA_PATH),
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "ChunkFiles":
        arrays_df = _filter_by_path(read_array_headers(spark, root), _ARRAY_PATH)
        metadata_df = _filter_by_path(
            read_folder(spark, root, "patch_metadata_*.csv"), _METADATA_PATH
        )
        return cls(stage(arrays_df), stage(metadata_df), qualify_path(spark, root))

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, folder: str | None) -> "ChunkFiles":
        """Load from ``folder`` if given, otherwise from the ``drive_files`` table."""
        return (
            cls.from_folder(spark, folder)
            if folder
            else cls.from_table(load(spark, data_dir, "drive_files"))
        )

    def versions(self) -> DataFrame:
        """Return each file's location and a ``version`` hash covering its name, timestamp and loaded bytes."""
        columns = get_parent_dir("file_path").alias("folder"), xxhash64("*").alias(
            "version"
        )
        return (
            self.arrays.select(*columns)
            .union(self.metadata.select(*columns))
            .withColumns(_parse_folder_columns())
        )

    def inspect(self) -> DataFrame:
        """Return each chunk's location, ``patch_count``, usable ``files`` by layer, ``ignored`` layers and ``problem``.

        A legacy file name is used only if the current one is absent. A layer is usable if its array is
        valid, has the expected channel count and matches the mask's shape; elevation may omit the channel
        axis. A chunk requires the mask, elevation, and pre-flood and flood radar layers.
        """
        prefix = regexp_extract("file_path", _ARRAY_PATH, 1)
        dims = col("dims")
        needs_channel_axis = (col("layer") == "dem") & (array_size("dims") == 3)
        expected_channels = _map_literal(_CHANNELS)[col("layer")]
        is_valid = (
            (array_size(dims) == 4)
            & (get(dims, 1) == expected_channels)
            & ~array_contains(dims, 0)
        )
        shape = when(is_valid, array(*(get(dims, axis) for axis in (0, 2, 3))))
        candidate = struct(
            prefix.isin(list(LEGACY_PREFIXES)),
            "file_path",
            shape.alias("shape"),
            "layer",
        )
        layers_df = (
            probe_arrays(self.arrays)
            .withColumn("layer", _map_literal(_LAYER_BY_PREFIX)[prefix])
            .withColumn(
                "dims",
                when(
                    needs_channel_axis, array_insert(dims, 2, lit(1).cast("long"))
                ).otherwise(dims),
            )
            .groupBy(*_chunk_key_columns(_ARRAY_PATH), "layer")
            .agg(F.min(candidate).alias("file"))
        )
        mask_shape = F.max(when(col("layer") == MASK, col("file.shape"))).alias("shape")
        chunks_df = layers_df.groupBy(*CHUNK_KEYS).agg(
            collect_list("file").alias("found"), mask_shape
        )

        usable_files = F.filter("found", lambda file: file["shape"] == col("shape"))
        missing_layers = array_except(lit(list(REQUIRED_LAYERS)), usable_files["layer"])
        error = (
            when(col("event_year").isNull(), "the folder names no year")
            .when(col("shape").isNull(), f"no usable {MASK}")
            .when(
                array_size(missing_layers) > 0,
                concat(lit("no usable "), array_join(missing_layers, ", ")),
            )
        )
        return chunks_df.withColumns(_parse_folder_columns()).select(
            *CHUNK_KEYS,
            *_parse_folder_columns(),
            get("shape", 0).alias("patch_count"),
            (get("shape", 1) * get("shape", 2)).alias("patch_pixels"),
            map_from_arrays(usable_files["layer"], usable_files["file_path"]).alias(
                "files"
            ),
            sort_array(array_except("found.layer", usable_files["layer"])).alias(
                "ignored"
            ),
            error.alias("problem"),
        )

    def read(self, chunks_df: DataFrame) -> DataFrame:
        """Read the valid chunks from ``inspect`` into one row per patch, with an array for each layer in ``files``.

        Each folder is treated as a separate raster. Positions are null unless the metadata file provides them.
        """
        chunks_df = filter_valid_rows(chunks_df)
        pixels_by_file = map_from_entries(
            collect_list(struct("file_path", "pixels"))
        ).alias("pixels")
        decoded_df = flat_map_rows(
            self._ranges(chunks_df),
            _read_file_patches,
            "file_path string, local_patch int, pixels array<float>",
        )
        patches_df = decoded_df.groupBy(
            *_chunk_key_columns(_ARRAY_PATH), "local_patch"
        ).agg(pixels_by_file)

        patch_index = explode(sequence(lit(0), (col("patch_count") - 1).cast("int")))
        locations_df = chunks_df.select(
            *CHUNK_KEYS,
            *_parse_folder_columns(),
            "files",
            patch_index.alias("local_patch"),
        )
        locations_df = stage(locations_df.join(self._positions(), PATCH_KEYS, "left"))
        layer_cols = {
            name: try_element_at("pixels", try_element_at("files", lit(name)))
            for name in _CHANNELS
        }
        columns = layer_cols | {
            MASK: layer_cols[MASK].try_cast("array<tinyint>"),
            "raster_id": xxhash64("folder"),
        }
        return (
            patches_df.join(locations_df, PATCH_KEYS)
            .withColumns(columns)
            .drop("pixels", "files")
        )

    def _ranges(self, chunks_df: DataFrame) -> DataFrame:
        """Return the files or patch ranges to decode. Files in a table are decoded in place, without a shuffle."""
        layer_files_df = chunks_df.select(
            explode("files").alias("layer", "file_path"), "patch_count", "patch_pixels"
        )
        if self.root is None:
            keyed_dfs = (
                df.withColumn("path_hash", xxhash64("file_path"))
                for df in (self.arrays, layer_files_df)
            )
            return prefilter_by_keys(*keyed_dfs, "path_hash").select(
                "file_path", "file_bytes"
            )
        patches_per_range = ceil(
            VALUES_PER_RANGE
            / col("patch_pixels")
            / _map_literal(_CHANNELS)[col("layer")]
        )
        ranges_df = layer_files_df.select(
            "file_path",
            concat(lit(f"{self.root}/"), "file_path").alias("location"),
            explode(sequence(lit(0), col("patch_count") - 1, patches_per_range)).alias(
                "first"
            ),
            patches_per_range.alias("count"),
        )
        return repartition_by_row_count(ranges_df, rows_per_task=4)

    def _positions(self) -> DataFrame:
        metadata = CsvFiles.from_table(self.metadata)
        axis_aliases = {
            "pixel_row": ["row", "grid_row"],
            "pixel_col": ["col", "grid_col"],
        }
        positions = (
            find_position_by_name(col("header"), names).alias(f"{axis}_at")
            for axis, names in axis_aliases.items()
        )
        origin_cols = {
            axis: to_int_or_null(parse_number(field_at(f"{axis}_at")))
            for axis in axis_aliases
        }
        lines_df = with_non_null_columns(
            metadata.fields(metadata.headers.select("file_path", *positions)),
            origin_cols,
        )
        return lines_df.select(
            *_chunk_key_columns(_METADATA_PATH),
            col("line_no").alias("local_patch"),
            *origin_cols,
        )


def skipped_chunks(chunks_df: DataFrame) -> DataFrame:
    return chunks_df.where(col("problem").isNotNull()).select(*CHUNK_KEYS, "problem")


def ignored_layers(chunks_df: DataFrame) -> DataFrame:
    return filter_valid_rows(chunks_df).select(
        *CHUNK_KEYS, explode("ignored").alias("layer")
    )


def _read_file_patches(file: dict) -> Iterator[dict]:
    """Yield a range of a file's patches (all by default). A corrupt file yields nothing; ``inspect`` reports it."""
    with open_file(file) as stream:
        try:
            shape, is_column_major, dtype = read_npy_header(stream)
        except ValueError:
            return
        if len(shape) < 3 or 0 in shape:
            return
        start = file.get("first", 0)
        values_per_patch = math.prod(shape[1:])
        patch_indices = range(start, min(start + file.get("count", shape[0]), shape[0]))
        if is_column_major:
            stream.seek(0)
            patches = np.load(stream)[start:]
        else:
            stream.seek(stream.tell() + start * values_per_patch * dtype.itemsize)
            patches = (
                np.frombuffer(stream.read(values_per_patch * dtype.itemsize), dtype)
                for _ in patch_indices
            )
        for index, patch in zip(patch_indices, patches):
            yield {
                "file_path": file["file_path"],
                "local_patch": index,
                "pixels": patch.astype(np.float32).ravel(),
            }


def _filter_by_path(files_df: DataFrame, pattern: str) -> DataFrame:
    return files_df.where(col("file_path").rlike(pattern))


def _chunk_key_columns(pattern: str) -> list[Column]:
    chunk_id = regexp_extract("file_path", pattern, 2).try_cast("long")
    return [get_parent_dir("file_path").alias("folder"), chunk_id.alias("chunk_id")]


def _parse_folder_columns() -> dict[str, Column]:
    state, year = (split_part("folder", lit("/"), lit(part)) for part in (3, 4))
    return {
        "drive": get_top_level_dir("folder"),
        "state": state,
        "event_year": year.try_cast("int"),
    }


def _map_literal(mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
