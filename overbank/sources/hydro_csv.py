"""Readers for rainfall and river gauge CSV exports.

Each reader has two steps. A ``*_layouts`` function returns one row per file, with column
positions and a ``problem`` if the file must be skipped. A second function reads the valid files.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    avg,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    posexplode,
    stddev_samp,
    substring_index,
    transform,
    try_element_at,
    when,
)

from overbank.functions.csv_fields import (
    field_at,
    find_position_by_substring,
    find_position_by_name,
)
from overbank.functions.numeric import to_int_or_null
from overbank.functions.parsing import (
    MEASURE_FRAGMENTS,
    parse_date,
    parse_gauge_time,
    parse_number,
)
from overbank.functions.paths import get_file_name
from overbank.functions.text import trimmed, remove_spaces
from overbank.operators.readings import clean_rain, clean_river
from overbank.operators.relational import with_non_null_columns, filter_valid_rows
from overbank.sources.csv_files import CsvFiles

RIVER_TAG = "Riverlevel"

# Required headers in standard exports, keyed by internal column name.
RAIN_HEADERS = {
    "state_name": "State",
    "district": "District",
    "obs_date": "Date",
    "avg_rainfall": "Avg_rainfall",
}
RIVER_HEADERS = {
    "state_name": "State",
    "district": "District",
    "acquisition_time": "Data Acquisition Time",
}

# Columns in non-standard layouts are matched by exact name, in this order, and then by substring.
DATE_NAMES = (
    "Date",
    "date",
    "Data Acquisition Time",
    "data acquisition time",
    "datetime",
    "Time",
)
DATE_FRAGMENTS = ("date", "time")
YEAR_NAMES = ("year", "Year")
RAIN_NAMES = ("Avg_rainfall", "rainfall_mm", "Rainfall", "rainfall", "avg_rainfall")
RAIN_FRAGMENTS = ("rain",)
LEVEL_FRAGMENTS = ("water level", "river_level")
DISCHARGE_FRAGMENTS = ("discharge",)


def is_river_file() -> Column:
    return get_file_name("file_path").contains(RIVER_TAG)


def rain_layouts(files: CsvFiles, states: DataFrame) -> DataFrame:
    """Return the layouts of files named ``<state>_*.csv``, excluding gauge files."""
    file_name = lower(get_file_name("file_path"))
    prefixes = states.select(
        concat(lower(remove_spaces("state")), lit("_")).alias("prefix")
    )
    # Also matching on the first token makes this an equi-join.
    same_first_token = substring_index(file_name, "_", 1) == substring_index(
        "prefix", "_", 1
    )
    has_prefix = same_first_token & file_name.startswith(col("prefix"))
    headers = files.headers.where(~is_river_file()).join(
        prefixes, has_prefix, "left_semi"
    )
    return headers.select(
        "file_path",
        *_positions(RAIN_HEADERS),
        _missing_headers(RAIN_HEADERS).alias("problem"),
    )


def read_rain(
    files: CsvFiles,
    layouts: DataFrame,
    states: DataFrame,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned rainfall readings with their source file path."""
    lines = files.fields(filter_valid_rows(layouts)).select(
        "file_path", *_text_fields(RAIN_HEADERS)
    )
    return clean_rain(lines, states, ["file_path"], extra_date_formats)


def river_layouts(files: CsvFiles) -> DataFrame:
    """Return the layouts of files named ``*_Riverlevel.csv``, preferring a level column over a discharge column."""
    header = col("header")
    measure_pos = coalesce(
        *(
            find_position_by_substring(header, [fragment])
            for fragment in MEASURE_FRAGMENTS.values()
        )
    )
    headers = files.headers.where(col("file_path").endswith(f"_{RIVER_TAG}.csv"))
    missing_measure_error = when(
        col("measure_value_at").isNull(), "no level or discharge column"
    )
    return headers.withColumn("measure_value_at", measure_pos).select(
        "file_path",
        *_positions({**RIVER_HEADERS, "station": "Station"}),
        "measure_value_at",
        try_element_at(header, "measure_value_at").alias("measure_name"),
        coalesce(missing_measure_error, _missing_headers(RIVER_HEADERS)).alias(
            "problem"
        ),
    )


def read_river(files: CsvFiles, layouts: DataFrame, states: DataFrame) -> DataFrame:
    """Return cleaned gauge readings with their source file path; empty with the same schema if no file is valid."""
    text_columns = _text_fields([*RIVER_HEADERS, "station", "measure_value"])
    lines = files.fields(filter_valid_rows(layouts)).select(
        "file_path", "measure_name", *text_columns
    )
    return clean_river(lines, states, keep=["file_path"])


def infer_layouts(files: CsvFiles) -> DataFrame:
    """Infer the layouts of files with unknown headers from common date and measure column names."""
    header = col("header")
    date_pos = coalesce(
        find_position_by_name(header, DATE_NAMES),
        find_position_by_substring(header, DATE_FRAGMENTS),
    )
    rain_pos = coalesce(
        find_position_by_name(header, RAIN_NAMES),
        find_position_by_substring(header, RAIN_FRAGMENTS),
    )
    river_pos = coalesce(
        find_position_by_substring(header, LEVEL_FRAGMENTS),
        find_position_by_substring(header, DISCHARGE_FRAGMENTS),
    )
    problem = when(col("date_at").isNull(), "no date column").when(
        col("value_at").isNull(), "no measure column"
    )
    return (
        files.headers.withColumn("header", transform(header, trimmed))
        .withColumns(
            {
                "kind": when(is_river_file(), "river").otherwise("rain"),
                "date_at": date_pos,
                "value_at": when(is_river_file(), river_pos).otherwise(rain_pos),
            }
        )
        .withColumns(
            {
                "date_column": try_element_at(header, "date_at"),
                "value_column": try_element_at(header, "value_at"),
                "problem": problem,
            }
        )
    )


def summarise_days(files: CsvFiles, layouts: DataFrame) -> DataFrame:
    """Compute the count, mean, sum and maximum of the inferred measure column per file and day."""
    lines = _with_valid_dates(files.fields(filter_valid_rows(layouts).drop("header")))
    readings = with_non_null_columns(
        lines, {"value": parse_number(field_at("value_at"))}
    )
    return readings.groupBy(
        "file_path", "date", "kind", "date_column", "value_column"
    ).agg(
        count("*").alias("reading_count"),
        avg("value").alias("value_mean"),
        F.sum("value").alias("value_sum"),
        F.max("value").alias("value_max"),
    )


def year_layouts(files: CsvFiles) -> DataFrame:
    """Infer layouts for yearly summaries, falling back to a year column if there is no date column."""
    layouts = infer_layouts(files).withColumn(
        "year_at", find_position_by_name(col("header"), YEAR_NAMES)
    )
    problem = when(coalesce("date_at", "year_at").isNull(), "no date or year column")
    return layouts.select(
        "file_path", "kind", "header", "date_at", "year_at", problem.alias("problem")
    )


def summarise_years(files: CsvFiles, layouts: DataFrame) -> DataFrame:
    """Compute the mean, max, min and sample standard deviation of each column's numeric values per file and year."""
    explicit_year = to_int_or_null(parse_number(field_at("year_at")))
    year = when(col("date_at").isNull(), explicit_year).otherwise(
        F.year(_parse_line_date())
    )
    lines = files.fields(filter_valid_rows(layouts)).withColumn(
        "date_text", field_at("date_at")
    )
    lines = with_non_null_columns(lines, {"year": year})
    cells = lines.select(
        "file_path",
        "kind",
        "year",
        "fields",
        posexplode("header").alias("index", "column_name"),
    )
    numeric_cells = with_non_null_columns(
        cells, {"value": parse_number(field_at(col("index") + 1))}
    )
    return numeric_cells.groupBy("file_path", "kind", "year", "column_name").agg(
        avg("value").alias("value_mean"),
        F.max("value").alias("value_max"),
        F.min("value").alias("value_min"),
        stddev_samp("value").alias("value_std"),
    )


def _positions(headers: Mapping[str, str]) -> list[Column]:
    return [
        find_position_by_name(col("header"), [header]).alias(f"{name}_at")
        for name, header in headers.items()
    ]


def _text_fields(names: Iterable[str]) -> list[Column]:
    return [field_at(f"{name}_at").alias(name) for name in names]


def _missing_headers(headers: Mapping[str, str]) -> Column:
    missing = array_except(lit(list(headers.values())), "header")
    return when(
        array_size(missing) > 0, concat(lit("missing "), array_join(missing, ", "))
    )


def _parse_line_date() -> Column:
    """Parse ``date_text`` using the date format for the file's ``kind``."""
    text = col("date_text")
    return when(col("kind") == "river", parse_gauge_time(text).cast("date")).otherwise(
        parse_date(text)
    )


def _with_valid_dates(lines: DataFrame) -> DataFrame:
    """Add a parsed ``date`` column and drop rows without a valid date."""
    return with_non_null_columns(
        lines.withColumn("date_text", field_at("date_at")), {"date": _parse_line_date()}
    )
