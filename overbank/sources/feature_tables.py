"""Validation and pooling of the per-state feature tables in deliveries, whose schemas differ."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnull,
    lit,
    lower,
    posexplode,
    transform,
    when,
)

from overbank.functions.csv_fields import field_at, find_position_by_name
from overbank.functions.numeric import finite_or_null, to_int_or_null
from overbank.functions.parsing import parse_decimal
from overbank.functions.paths import get_top_level_dir, get_file_name
from overbank.functions.text import trimmed
from overbank.operators.relational import first_per_key, join_skewed, filter_valid_rows
from overbank.sources.csv_files import CsvFiles

FILE_SUFFIX = "_aligned_tabular_dataset.csv"
LINE_COLUMNS = ["state", "state_id", "line_no", "year", "is_flood"]

# Identifiers and label-derived columns, which must be excluded from model inputs.
NON_FEATURES = (
    "state",
    "year",
    "chunk_id",
    "local_patch",
    "is_flood",
    "label_flood_fraction",
    "flood_fraction",
    "is_empty_kept",
)
# Tokens for missing or infinite values. They are filled with 0 and do not make a column non-numeric.
_MISSING_VALUE_PATTERN = r"(?i)^(?:|na|n/a|null|[+-]?(?:nan|inf|infinity))\z"


def select_latest_tables(files_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Select the most recently modified table per delivery and configured state, breaking ties by ascending path."""
    file_names_df = states_df.select(
        "state", "state_id", concat(lower("state"), lit(FILE_SUFFIX)).alias("file_name")
    )
    candidates_df = files_df.join(
        file_names_df, get_file_name("file_path") == col("file_name")
    ).select(
        get_top_level_dir("file_path").alias("drive"),
        "state",
        "state_id",
        "file_path",
        "modified_at",
    )
    latest_first = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00' - modified_at")
    return first_per_key(candidates_df, ["drive", "state"], [latest_first, "file_path"])


def table_layouts(csv_files: CsvFiles, tables_df: DataFrame) -> DataFrame:
    """Return each selected table's header, setting ``problem`` if the year or label column is missing."""
    positions = {
        f"{name}_at": find_position_by_name(col("header"), [name])
        for name in ("year", "is_flood")
    }
    error = when(col("year_at").isNull(), "missing year").when(
        col("is_flood_at").isNull(), "missing is_flood"
    )
    headers_df = csv_files.headers.join(tables_df.drop("modified_at"), "file_path")
    return headers_df.withColumns(positions).withColumn("problem", error)


def validate_lines(csv_files: CsvFiles, layouts_df: DataFrame) -> DataFrame:
    """Parse the lines of valid tables, setting ``problem`` unless the year is an integer and the label is 0 or 1."""
    year, label = (
        to_int_or_null(_parse_numeric(field_at(f"{name}_at")))
        for name in ("year", "is_flood")
    )
    error = when(col("year").isNull(), "the year is not a whole number").when(
        ~col("is_flood").isin(0, 1).eqNullSafe(True), "is_flood is not 0 or 1"
    )
    lines = csv_files.fields(filter_valid_rows(layouts_df)).withColumns(
        {"year": year, "is_flood": label}
    )
    lines = lines.withColumn("line_no", col("line_no").cast("long"))
    return lines.select(
        "drive", "file_path", *LINE_COLUMNS, "header", "fields", error.alias("problem")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    return lines.where(col("problem").isNotNull()).select(
        "file_path", "line_no", "problem"
    )


def validate_columns(
    lines: DataFrame, layouts_df: DataFrame, pool_key: Column
) -> DataFrame:
    """Return each pool's columns, setting ``problem`` unless the column is a numeric feature in all its tables."""
    tables_df = filter_valid_rows(layouts_df).select(pool_key.alias("pool"), "header")
    features_df = tables_df.select(
        "pool", explode(array_distinct(array_compact("header"))).alias("feature")
    )
    table_counts_df = tables_df.groupBy("pool").agg(count("*").alias("tables"))
    feature_counts_df = join_skewed(
        features_df.groupBy("pool", "feature").count(), table_counts_df, ["pool"]
    )
    text_flags_df = (
        _cells(lines)
        .groupBy(pool_key.alias("pool"), "feature")
        .agg(bool_or(isnull("value")).alias("has_text"))
    )
    error = (
        when(col("feature").isin(*NON_FEATURES), "an identifier or a label")
        .when(col("count") < col("tables"), "not in every table")
        .when(col("has_text"), "holds text")
    )
    return feature_counts_df.join(text_flags_df, ["pool", "feature"], "left").select(
        "pool", "feature", error.alias("problem")
    )


def pool_by_drive(lines: DataFrame, columns: DataFrame) -> DataFrame:
    """Return one row per valid line and feature (long format), since the common features vary by delivery."""
    features_df = filter_valid_rows(columns).withColumnRenamed("pool", "drive")
    cells_df = _cells(lines)
    return cells_df.join(features_df, ["drive", "feature"], "left_semi").select(
        cells_df.columns
    )


def pool_feature_rows(lines: DataFrame, feature_names: Sequence[str]) -> DataFrame:
    """Return valid lines with one column per feature. Headers can be any text, so are sanitized to ``f<i>_<name>``."""
    values = transform(
        lit(list(feature_names)).cast("array<string>"),
        lambda name: _value(field_at(array_position("header", name).cast("int"))),
    )
    aliases = (
        f"f{index}_{re.sub(r'[^A-Za-z0-9]', '_', name)}"
        for index, name in enumerate(feature_names)
    )
    feature_exprs = (f"values[{index}] AS {name}" for index, name in enumerate(aliases))
    return (
        filter_valid_rows(lines)
        .withColumn("values", values)
        .selectExpr("file_path", *LINE_COLUMNS, *feature_exprs)
    )


def _cells(lines: DataFrame) -> DataFrame:
    """Unpivot valid lines to one ``value`` per column (null for text), keeping the first of duplicate column names."""
    cells_df = filter_valid_rows(lines).select(
        "*", posexplode("header").alias("index", "feature")
    )
    deduped_df = cells_df.where(
        array_position("header", col("feature")) == col("index") + 1
    )
    return deduped_df.select(
        "drive",
        *LINE_COLUMNS,
        "feature",
        _value(field_at(col("index") + 1)).alias("value"),
    )


def _parse_numeric(field: Column) -> Column:
    normalized = lower(trimmed(field))
    return coalesce(
        parse_decimal(field),
        when(normalized == "true", 1.0).when(normalized == "false", 0.0),
    )


def _value(field: Column) -> Column:
    is_numeric_or_missing = (
        field.isNull()
        | _parse_numeric(field).isNotNull()
        | trimmed(field).rlike(_MISSING_VALUE_PATTERN)
    )
    return coalesce(
        finite_or_null(_parse_numeric(field)), when(is_numeric_or_missing, 0.0)
    )
