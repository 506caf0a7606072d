"""Inventory and change detection for delivered files."""

from pyspark.sql import DataFrame, SparkSession

from overbank.sources import files
from overbank.sources.store import Outputs
from overbank.sources.tables import load, load_or_empty


def file_inventory(
    spark: SparkSession, data_dir: str, folder: str | None = None, pattern: str = "*"
) -> DataFrame:
    """List every delivered file with its folder, type and size.

    When ``folder`` is given, lists the files in that directory tree whose names match ``pattern`` instead.
    """
    if folder:
        return files.build_inventory(files.list_folder(spark, folder, pattern))
    return files.build_inventory(
        files.select_file_metadata(load(spark, data_dir, "drive_files"))
    )


def changed_sources(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the files added, removed or modified since the last run; empty if nothing needs rebuilding.

    Writes the current listing to ``source_manifest`` as the baseline for the next run with the same
    ``output_dir``. The first run uses the input table of that name as its baseline.
    """
    manifest = Outputs.of(spark, output_dir, "changed_sources").table("source_manifest")
    previous = (
        manifest.read()
        if manifest.exists()
        else load_or_empty(spark, data_dir, "source_manifest")
    )
    current = manifest.write(
        files.select_file_metadata(load(spark, data_dir, "drive_files"))
    )
    return files.diff_listings(current, previous)
