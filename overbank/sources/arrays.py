"""Validation of ``.npy`` files. Only the short text header needs parsing, so the checks run in Spark SQL."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_size,
    coalesce,
    col,
    concat,
    conv,
    count,
    decode,
    format_string,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    when,
)

from overbank.functions.paths import get_parent_dir, get_file_name
from overbank.sources.files import locate_files, with_file_bytes

# The magic bytes in hex, followed by a format version. Version 1 has a two-byte header length.
_NPY_MAGIC_HEX = "934E554D5059"
_VERSIONS = ("0100", "0200", "0300")
_PREAMBLE_BYTES = 12
_MAX_HEADER_BYTES = 65_535

# Patterns for the three header dictionary entries, matched after stripping whitespace around punctuation.
_PADDING = r"\B\s++|\s++\B"
_TYPE = r"'descr':'[<>|=]?(b1|[iu][1248]|f(?:2|4|8|16)|c(?:8|16|32)|[SUV][0-9]{1,9}|[Mm]8)(?:\[\w+\])?'"
_ORDER = r"'fortran_order':(?:True|False)"
_SHAPE = r"'shape':\(((?:(?:[0-9]{1,18},){1,64}[0-9]{0,18})?)\)"
_ENTRY = f"(?:{_TYPE}|{_ORDER}|{_SHAPE})"
_HEADER = rf"^(?=.*'descr')(?=.*'fortran_order')(?=.*'shape')\{{{_ENTRY},{_ENTRY},{_ENTRY},?\}}\z"


def read_array_headers(spark: SparkSession, root: str) -> DataFrame:
    """List the files under ``root`` with their sizes, reading only the leading bytes needed for validation."""
    return with_file_bytes(
        locate_files(spark, root), _PREAMBLE_BYTES + _MAX_HEADER_BYTES
    )


def probe_arrays(files_df: DataFrame, expected_rank: Column | None = None) -> DataFrame:
    """Return the ``status`` and ``dims`` of every ``.npy`` file; ``dims`` is null for unreadable files.

    The expected rank defaults to 4 for patch chunks, 2 for elevation and 3 for other layers.
    """
    if expected_rank is None:
        in_patches_dir = get_file_name(get_parent_dir("file_path")) == "patches"
        expected_rank = (
            when(in_patches_dir, 4)
            .when(get_file_name("file_path") == "DEM.npy", 2)
            .otherwise(3)
        )
    rank = array_size("dims")
    status = (
        when(col("dims").isNull(), "unreadable")
        .when(rank != col("expected_rank"), "wrong_rank")
        .when(array_contains("dims", 0), "empty")
        .otherwise("ok")
    )
    error = (
        when(
            col("status") == "wrong_rank",
            format_string("%d dimensions, not %d", rank, "expected_rank"),
        )
        .when(col("status") == "empty", "a dimension is 0")
        .otherwise(col("read_error"))
    )
    return (
        _parse_header_shapes(files_df.where(col("file_path").endswith(".npy")))
        .withColumn("expected_rank", expected_rank)
        .withColumn("status", status)
        .select(
            "file_path", "expected_rank", "status", "dims", error.alias("error_text")
        )
    )


def has_values() -> Column:
    """Check whether a probed array is readable and non-empty, regardless of rank."""
    return coalesce(~array_contains("dims", 0), lit(False))


def resolve_layer_files(files_df: DataFrame) -> DataFrame:
    """Select the highest-priority usable file per folder, sensor and stage.

    The priority order is best coverage (1), composite (2), any other version (3), then radar layers
    with legacy file names that have no sensor prefix (4).
    """
    name_pattern = r"(?s)^(?:(s1|s2)_)?(pre|flood|post)_(.*)\.npy\z"
    sensor, stage, version = (
        regexp_extract(get_file_name("file_path"), name_pattern, group)
        for group in (1, 2, 3)
    )
    priority = (
        when(sensor == "", 4)
        .when(version == "best_coverage", 1)
        .when(version == "composite", 2)
        .otherwise(3)
    )
    best_file = F.min(
        when(has_values(), struct(priority.alias("priority"), "file_path"))
    )
    return (
        probe_arrays(files_df.where(get_file_name("file_path").rlike(name_pattern)))
        .groupBy(
            get_parent_dir("file_path").alias("folder"),
            when(sensor == "", "s1").otherwise(sensor).alias("sensor"),
            stage.alias("stage"),
        )
        .agg(count("*").cast("int").alias("candidates"), best_file.alias("best"))
        .select(
            "folder", "sensor", "stage", "candidates", "best.file_path", "best.priority"
        )
    )


def _parse_header_shapes(files_df: DataFrame) -> DataFrame:
    """Return each file's ``dims``, or a ``read_error`` if its header is invalid or its data is truncated."""

    def read_little_endian(offset: int, num_bytes: int) -> Column:
        hex_bytes = (
            substring("preamble", 2 * index + 1, 2)
            for index in reversed(range(offset, offset + num_bytes))
        )
        return conv(concat(*hex_bytes), 16, 10).cast("long")

    is_v1 = col("preamble").startswith(_NPY_MAGIC_HEX + _VERSIONS[0])
    has_magic = substring("preamble", 1, 16).isin(
        [_NPY_MAGIC_HEX + version for version in _VERSIONS]
    )
    header_bytes = when(is_v1, read_little_endian(8, 2)).otherwise(
        read_little_endian(8, 4)
    )
    header_text = decode(
        substring("file_bytes", col("header_start") + 1, col("header_bytes")),
        "ISO-8859-1",
    )

    dtype = regexp_extract("header", _TYPE, 1)
    item_size = substr(dtype, lit(2)).try_cast("double") * when(
        dtype.startswith("U"), 4
    ).otherwise(1)
    dims = regexp_extract_all(
        regexp_extract("header", _SHAPE, 1), lit("[0-9]+"), 0
    ).cast("array<bigint>")
    expected_bytes = aggregate(dims, item_size, lambda acc, dim: acc * dim)
    data_bytes = col("size_bytes") - col("header_start") - col("header_bytes")
    has_header = coalesce(col("header").rlike(_HEADER) & (data_bytes >= 0), lit(False))
    error = when(~has_header, "no complete array header").when(
        data_bytes < expected_bytes, "the data is cut off"
    )
    if "size_bytes" not in files_df.columns:
        files_df = files_df.withColumn("size_bytes", length("file_bytes"))
    return (
        files_df.withColumn(
            "preamble", F.hex(substring("file_bytes", 1, _PREAMBLE_BYTES))
        )
        .withColumns(
            {
                "header_start": _PREAMBLE_BYTES - when(is_v1, 2).otherwise(0),
                "header_bytes": when(
                    has_magic & (header_bytes <= _MAX_HEADER_BYTES), header_bytes
                ).cast("int"),
            }
        )
        .withColumn(
            "header",
            regexp_replace(replace(header_text, lit('"'), lit("'")), _PADDING, ""),
        )
        .withColumn("read_error", error)
        .select(
            "file_path",
            "read_error",
            when(col("read_error").isNull(), dims).alias("dims"),
        )
    )
