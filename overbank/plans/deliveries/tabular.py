"""Ingest delivered CSV files. When ``folder`` is given, jobs read that directory tree instead of ``drive_files``."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, md5

from overbank.operators.relational import filter_valid_rows
from overbank.sources import feature_tables, hydro_csv
from overbank.sources.csv_files import CsvFiles
from overbank.sources.files import report_rejected_files
from overbank.sources.signatures import compute_signature
from overbank.sources.store import Outputs
from overbank.sources.tables import load
from overbank.sources.workspace import stage

_EXPORT_PATH = r"^[^/]+/data/[^/]*\.csv\z"


def rainfall_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
    other_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned readings from all rainfall exports, regardless of column order.

    Writes ``skipped_rain_files``, and raises ``ValueError`` if no file has the required headers.
    """
    exports = _load_csv_exports(spark, data_dir, folder).where(
        ~hydro_csv.is_river_file()
    )
    states = load(spark, data_dir, "states")
    layouts = stage(hydro_csv.rain_layouts(exports, states))
    Outputs.of(spark, output_dir, "exports").write(
        "skipped_rain_files", report_rejected_files(layouts)
    )
    if filter_valid_rows(layouts).isEmpty():
        raise ValueError(
            f"No rainfall file has the headers {', '.join(hydro_csv.RAIN_HEADERS.values())}."
        )
    return hydro_csv.read_rain(exports, layouts, states, other_date_formats)


def river_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Return cleaned readings from all gauge exports, inferring the measurement type from each file's header.

    Writes ``skipped_river_files``.
    """
    exports = _load_csv_exports(spark, data_dir, folder).where(
        hydro_csv.is_river_file()
    )
    layouts = stage(hydro_csv.river_layouts(exports))
    Outputs.of(spark, output_dir, "exports").write(
        "skipped_river_files", report_rejected_files(layouts)
    )
    return hydro_csv.read_river(exports, layouts, load(spark, data_dir, "states"))


def hydro_csv_by_role(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute daily aggregates from exports with any schema by inferring their date and measure columns.

    Files missing either column are recorded in ``unknown_schema_files``.
    """
    exports = _load_csv_exports(spark, data_dir, folder)
    layouts = stage(hydro_csv.infer_layouts(exports))
    Outputs.of(spark, output_dir, "exports").write(
        "unknown_schema_files", report_rejected_files(layouts)
    )
    return hydro_csv.summarise_days(exports, layouts)


def hydro_csv_yearly_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Compute yearly statistics for every numeric column in every export, as candidate context features.

    Files with neither a date nor a year column are recorded in ``undated_files``.
    """
    exports = _load_csv_exports(spark, data_dir, folder)
    layouts = stage(hydro_csv.year_layouts(exports))
    Outputs.of(spark, output_dir, "exports").write(
        "undated_files", report_rejected_files(layouts)
    )
    return hydro_csv.summarise_years(exports, layouts)


def newest_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the latest version of each state's feature table in each delivery."""
    return feature_tables.select_latest_tables(
        load(spark, data_dir, "drive_files"), load(spark, data_dir, "states")
    )


def pooled_feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union each delivery's state tables on their shared numeric features, with one row per line and feature.

    Missing and infinite values are replaced with 0. See ``store_pooled_features`` for outputs and caching.
    """
    outputs = Outputs.of(spark, output_dir, "pooled_feature_table")
    return store_pooled_features(
        outputs, data_dir, col("drive"), feature_tables.pool_by_drive
    )


def store_pooled_features(
    outputs: Outputs,
    data_dir: str,
    pool_key: Column,
    combine_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Validate the latest tables' lines, validate their columns per ``pool_key``, and pool them with ``combine_fn``.

    Writes the result to ``pooled_features`` and records exclusions in ``skipped_tables``,
    ``rejected_lines`` and ``dropped_columns``. ``pooled_sources`` is written last. Later runs return
    the cached result as long as those sources are unchanged.
    """
    spark = outputs.spark
    files = load(spark, data_dir, "drive_files").where(
        col("file_path").endswith(feature_tables.FILE_SUFFIX)
    )
    file_metadata = files.select(
        "file_path",
        length("file_bytes").alias("size_bytes"),
        md5("file_bytes").alias("md5"),
    )
    latest_tables = stage(
        newest_feature_tables(spark, data_dir).join(file_metadata, "file_path")
    )
    source_manifest = outputs.table("pooled_sources")
    if source_manifest.exists():
        if compute_signature([source_manifest.read()]) == compute_signature(
            [latest_tables]
        ):
            return outputs.read("pooled_features")
        # Invalidate the manifest first so that a crash cannot leave new output paired with the old sources.
        source_manifest.write(latest_tables.select("file_path").limit(0))

    csv_files = CsvFiles.from_table(files, count_blank=True)
    layouts = stage(feature_tables.table_layouts(csv_files, latest_tables))
    lines = stage(feature_tables.validate_lines(csv_files, layouts))
    columns = stage(feature_tables.validate_columns(lines, layouts, pool_key))
    pooled, *_ = outputs.write_all(
        pooled_features=combine_fn(lines, columns),
        skipped_tables=report_rejected_files(layouts),
        rejected_lines=feature_tables.rejected_lines(lines),
        dropped_columns=columns.where(col("problem").isNotNull()),
    )
    source_manifest.write(latest_tables)
    return pooled


def _load_csv_exports(
    spark: SparkSession, data_dir: str, folder: str | None
) -> CsvFiles:
    if folder:
        return CsvFiles.from_folder(spark, folder)
    return CsvFiles.from_table(
        load(spark, data_dir, "drive_files").where(col("file_path").rlike(_EXPORT_PATH))
    )
