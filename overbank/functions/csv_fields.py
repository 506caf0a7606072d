"""Field parsing for CSV files whose schema varies from file to file, which ``from_csv`` does not support."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    concat,
    lit,
    lower,
    nullifzero,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    try_element_at,
    when,
)

_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"'


def split_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving quotes. Lines without quotes use a fast path."""
    regex_fields = regexp_extract_all(
        concat(lit(","), line), lit(f",((?:{_QUOTED_FIELD_PATTERN})?[^,]*)"), 1
    )
    return when(line.contains('"'), regex_fields).otherwise(split(line, ","))


def unquoted(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unescaped = replace(
        regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )


def field_at(position: Column | str) -> Column:
    """Return the unquoted value at a 1-based position in ``fields``, or null if the line has too few fields."""
    return unquoted(try_element_at("fields", position))


def find_position_by_name(header: Column, names: Sequence[str]) -> Column:
    """Return the 1-based header position of the first of ``names`` that is present, or null if none is."""
    return coalesce(*(nullifzero(array_position(header, name)) for name in names)).cast(
        "int"
    )


def find_position_by_substring(header: Column, substrings: Sequence[str]) -> Column:
    """Return the 1-based position of the first column name containing any of ``substrings``, or null.

    Column names are matched case-insensitively; ``substrings`` must be lowercase.
    """

    def matches(name: Column) -> Column:
        return array_contains(
            array(*(lower(name).contains(substring) for substring in substrings)), True
        )

    return nullifzero(array_position(transform(header, matches), True)).cast("int")
