"""Strict parsers for exported text. Malformed input returns null and never raises."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    find_in_set,
    from_json,
    get,
    lit,
    lower,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    try_make_timestamp_ntz,
    try_to_date,
    when,
)

from overbank.functions.numeric import finite_or_null
from overbank.functions.text import trimmed

LEVEL = "river_level_m"
DISCHARGE = "river_discharge_m3s"
# Header substrings that identify each measure, in order of precedence.
MEASURE_FRAGMENTS = {LEVEL: "river water level", DISCHARGE: "discharge"}

MONTHS = "january february march april may june july august september october november december".split()

# Examples of accepted formats: 1.25e1, 2021-08-31, 31-8-2021 14:00 and July_1_to_July_15.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_GAUGE_TIME_PATTERN = (
    r"([0-9]{1,2})-([0-9]{1,2})-((?!0000)[0-9]{4}) ([0-9]{1,2}:[0-9]{1,2})"
)
_PADDED_GAUGE_TIME_PATTERN = r"\d\d-\d\d-[1-9]\d\d\d \d\d:\d\d"
_DATE_RANGE_PATTERN = r"([A-Za-z]+)_([0-9]{1,2})_to_([A-Za-z]+)_([0-9]{1,2})"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column | str) -> Column:
    """Parse a finite decimal number, ignoring surrounding whitespace."""
    return finite_or_null(parse_decimal(text))


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number like ``parse_number``, but return infinity on overflow."""
    return _extract_full_match(text, _NUMBER_PATTERN).try_cast("double")


def parse_date(text: Column | str, other_formats: Sequence[str] = ()) -> Column:
    """Parse a date as ``yyyy-MM-dd``, falling back to the Spark datetime patterns in ``other_formats``.

    Surrounding whitespace is ignored, and invalid dates return null.
    """
    fallbacks = (try_to_date(trimmed(text), pattern) for pattern in other_formats)
    return coalesce(
        _extract_full_match(text, _DATE_PATTERN).try_cast("date"), *fallbacks
    )


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date formatted exactly as ``yyyy-MM-dd``."""
    return when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_gauge_time(text: Column) -> Column:
    """Parse a day-first timestamp with optional zero padding, independent of the session time zone.

    Nearly all timestamps are zero-padded, and reordering those by byte position halves the parsing cost.
    """
    raw = text.cast("binary")
    by_position = concat(
        raw.substr(7, 4), raw.substr(3, 4), raw.substr(1, 2), raw.substr(11, 6)
    ).cast("string")
    by_regex = when(
        text.rlike(_anchor_pattern(_GAUGE_TIME_PATTERN)),
        regexp_replace(text, _anchor_pattern(_GAUGE_TIME_PATTERN), "$3-$2-$1 $4"),
    )
    return (
        when(text.rlike(rf"^{_PADDED_GAUGE_TIME_PATTERN}\z"), by_position)
        .otherwise(by_regex)
        .try_cast("timestamp_ntz")
    )


def is_json(text: Column | str) -> Column:
    """Return whether a string is exactly one valid JSON document.

    Spark's parser ignores trailing content. To detect it, the text is wrapped in an array with its own
    MD5 digest as a sentinel, which the text cannot contain. The sentinel must parse as the second element.
    """
    digest = md5(text)
    elements = from_json(
        concat(lit("["), text, lit(',"'), digest, lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return coalesce(get(elements, 1) == digest, lit(False))


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON object with ``schema``, ignoring extra keys. Return null unless the text is exactly one document."""
    return when(is_json(text), from_json(text, schema))


def measure_type(header: Column) -> Column:
    """Classify a gauge column header as level or discharge, returning null for anything else."""
    return coalesce(
        *(
            when(header.rlike(f"(?i){text}"), measure)
            for measure, text in MEASURE_FRAGMENTS.items()
        )
    )


def parse_scene_date_range(file_name: Column, year: Column) -> Column:
    """Parse a scene's file name into a struct of ``start`` and ``end`` dates, or null if either is invalid.

    If the end month is earlier than the start month, the range ends in the following year.
    """

    def extract_month(group: int) -> Column:
        month_name = lower(regexp_extract(file_name, _DATE_RANGE_PATTERN, group))
        return find_in_set(month_name, lit(",".join(MONTHS)))

    def extract_date(date_year: Column, group: int) -> Column:
        day = regexp_extract(file_name, _DATE_RANGE_PATTERN, group + 1).try_cast("int")
        return try_make_timestamp_ntz(
            date_year, extract_month(group), day, lit(0), lit(0), lit(0)
        ).cast("date")

    start = extract_date(year, 1)
    end = extract_date(year + (extract_month(3) < extract_month(1)).cast("int"), 3)
    return when(
        start.isNotNull() & end.isNotNull(),
        struct(start.alias("start"), end.alias("end")),
    )


def _anchor_pattern(pattern: str) -> str:
    return rf"^\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    """Return the trimmed text if it fully matches the pattern, otherwise null.

    Most values have no surrounding whitespace, so they are only validated and skip the extraction.
    """
    text = col(text) if isinstance(text, str) else text
    extracted = nullif(
        regexp_extract(text, _anchor_pattern(f"({pattern})"), 1), lit("")
    )
    return when(text.rlike(rf"^{pattern}\z"), text).otherwise(extracted)
