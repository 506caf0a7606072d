"""Source file utilities: recursive directory listing and change detection between runs."""

import io
from collections.abc import Iterator
from fnmatch import fnmatchcase
from functools import reduce
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit, struct, when

from overbank.functions.numeric import floor_div
from overbank.functions.paths import get_extension, get_parent_dir, get_file_name
from overbank.functions.tensors import flat_map_rows
from overbank.operators.relational import repartition_by_row_count
from overbank.sources.tables import SCHEMAS
from overbank.sources.workspace import qualify_path, stage

_FILES_PER_TASK = 256


def select_file_metadata(files: DataFrame) -> DataFrame:
    """Select the path, size and modification time of files stored in a table."""
    return files.select(
        "file_path",
        length("file_bytes").cast("long").alias("size_bytes"),
        "modified_at",
    )


def list_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively list the relative path, size and modification time (UTC) of files whose names match ``pattern``.

    The listing runs on executors, one directory level at a time. Spark's file sources would skip
    empty files and names starting with an underscore, which are exactly what a crash leaves behind.
    """
    root = qualify_path(spark, root)

    def list_entries(folder: dict) -> Iterator[dict]:
        file_system, base_path = resolve_filesystem(root)
        for entry in file_system.get_file_info(
            fs.FileSelector(f"{base_path}/{folder['file_path']}")
        ):
            is_folder = entry.type == fs.FileType.Directory
            if is_folder or fnmatchcase(entry.base_name, pattern):
                path = entry.path.removeprefix(base_path).lstrip("/")
                yield {
                    "file_path": path,
                    "size_bytes": entry.size,
                    "modified_at": entry.mtime,
                    "is_folder": is_folder,
                }

    listings = []
    folders = spark.range(1).select(lit("").alias("file_path"))
    while not folders.isEmpty():
        repartitioned = repartition_by_row_count(folders, _FILES_PER_TASK)
        entries = stage(
            flat_map_rows(
                repartitioned,
                list_entries,
                f"{SCHEMAS['source_manifest']}, is_folder boolean",
            )
        )
        listings.append(entries.where(~col("is_folder")).drop("is_folder"))
        folders = entries.where("is_folder").select("file_path")
    return reduce(DataFrame.unionByName, listings)


def locate_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List files with their fully qualified ``location``, repartitioned for parallel reads."""
    location = concat(lit(f"{qualify_path(spark, root)}/"), "file_path")
    listing = list_folder(spark, root, pattern).withColumn("location", location)
    return repartition_by_row_count(listing, _FILES_PER_TASK)


def read_folder(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """Recursively read matching files into a DataFrame with the ``drive_files`` schema."""
    return with_file_bytes(locate_files(spark, root, pattern)).drop("size_bytes")


def with_file_bytes(files: DataFrame, header_bytes: int | None = None) -> DataFrame:
    """Read each file into ``file_bytes``, limited to the first ``header_bytes`` bytes if given."""

    def read_file(file: dict) -> list[dict]:
        with open_file(file) as stream:
            return [file | {"file_bytes": memoryview(stream.read(header_bytes))}]

    return flat_map_rows(
        files, read_file, f"{SCHEMAS['drive_files']}, size_bytes bigint"
    )


def open_file(file: dict) -> BinaryIO:
    """Open a seekable stream over a row's ``file_bytes`` or the file at its ``location``. Runs on executors."""
    if "file_bytes" in file:
        return io.BytesIO(file["file_bytes"])
    file_system, path = resolve_filesystem(file["location"])
    return file_system.open_input_file(path)


def build_inventory(listing: DataFrame) -> DataFrame:
    """Add each file's folder, name, extension and size in megabytes (rounded half up to two decimals)."""
    return listing.select(
        "file_path",
        get_parent_dir("file_path").alias("folder"),
        get_file_name("file_path").alias("file_name"),
        get_extension("file_path").alias("extension"),
        "size_bytes",
        (floor_div(col("size_bytes") + 5_000, 10_000) / 100).alias("size_mb"),
        "modified_at",
    )


def diff_listings(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Return the files that were added, removed, or changed in size or modification time."""

    def pack_metadata(listing: DataFrame, alias: str) -> DataFrame:
        return listing.select(
            "file_path", struct("size_bytes", "modified_at").alias(alias)
        )

    old, new = col("old"), col("new")
    joined = pack_metadata(previous, "old").join(
        pack_metadata(current, "new"), "file_path", "full"
    )
    return joined.where(~old.eqNullSafe(new)).select(
        "file_path",
        when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("modified")
        .alias("change_kind"),
        old["size_bytes"].alias("old_size_bytes"),
        new["size_bytes"].alias("new_size_bytes"),
        old["modified_at"].alias("old_modified_at"),
        new["modified_at"].alias("new_modified_at"),
    )


def report_rejected_files(validation_results: DataFrame) -> DataFrame:
    """Return the path and rejection reason of each file that failed validation."""
    return validation_results.where(col("problem").isNotNull()).select(
        "file_path", "problem"
    )


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified location to a PyArrow file system and path. Runs on executors."""
    return fs.FileSystem.from_uri(
        quote(location, safe=":/@").replace("s3a://", "s3://", 1)
    )
