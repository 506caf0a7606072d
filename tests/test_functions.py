import csv
import io
import math
from datetime import date, datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct, transform

from overbank.functions import channels, parsing, paths
from overbank.functions.csv_fields import split_fields, unquoted
from overbank.functions.numeric import clip_scale, pearson
from overbank.functions.text import canonical_district
from tests.support import create_df

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def apply_to_values(spark, column_fn, values, data_type="string") -> dict:
    rows = (
        create_df(spark, f"value {data_type}", [(value,) for value in values])
        .select(column_fn(col("value")))
        .collect()
    )
    return {value: row[0] for value, row in zip(values, rows)}


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "1.25e1": 12.5,
        ".5": 0.5,
        "8.": 8.0,
        "+7": 7.0,
        f"{NO_BREAK_SPACE}-3\t": -3.0,
    }
    non_ascii_digit = "\N{ARABIC-INDIC DIGIT ONE}"
    invalid = [
        None,
        "",
        ".",
        "NA",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "12,5",
        "1d",
        "0x1p3",
        "1 2",
        non_ascii_digit,
    ]
    assert apply_to_values(
        spark, parsing.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        f" 2021-08-31{NO_BREAK_SPACE}": date(2021, 8, 31),
    }
    invalid = [
        None,
        "2021-02-29",
        "2021-8-31",
        "2021-08",
        "31/08/2021",
        "2021-08-31T00:00",
        "0000-01-01",
    ]
    assert apply_to_values(
        spark, parsing.parse_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_supports_additional_formats(spark):
    expected = {
        "2021-02-01": date(2021, 2, 1),
        " 1/2/2021": date(2021, 2, 1),
        "30/2/2021": None,
        "1/2/2021 x": None,
    }
    assert (
        apply_to_values(
            spark, lambda text: parsing.parse_date(text, ["d/M/yyyy"]), list(expected)
        )
        == expected
    )


def test_parse_gauge_time_is_day_first_and_ignores_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    valid = {
        "02-03-2021 14:05": datetime(2021, 3, 2, 14, 5),
        "\t2-3-2021 4:5 ": datetime(2021, 3, 2, 4, 5),
        "14-03-2021 02:30": datetime(2021, 3, 14, 2, 30),
    }
    out_of_range = ["31-08-2021 24:00", "31-08-2021 23:60", "31-02-2021 01:00"]
    invalid = [*out_of_range, None, "31-08-2021", "31-08-21 14:00", "1-1-2021 1:00:00"]
    assert apply_to_values(
        spark, parsing.parse_gauge_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_level_takes_precedence_over_discharge(spark):
    expected = {
        "RIVER WATER LEVEL at Discharge Site": parsing.LEVEL,
        "Daily discharge": parsing.DISCHARGE,
        "Water Level": None,
    }
    assert apply_to_values(spark, parsing.measure_type, list(expected)) == expected


def test_canonical_district_preserves_accents_and_maps_blanks_to_null(spark):
    expected = {f"{NO_BREAK_SPACE} café x\t": "CAFÉ X", " \t": None}
    assert apply_to_values(spark, canonical_district, list(expected)) == expected


def test_parse_scene_date_range(spark):
    expected = {
        "S1_december_20_to_JANUARY_5.tif": (date(2020, 12, 20), date(2021, 1, 5)),
        "July_1_to_July_15.tif": (date(2020, 7, 1), date(2020, 7, 15)),
        "Jul_1_to_Jul_15.tif": None,
        "June_31_to_July_15.tif": None,
        "JULY_1_TO_JULY_15.tif": None,
    }
    assert (
        apply_to_values(
            spark,
            lambda name: parsing.parse_scene_date_range(name, lit(2020)),
            list(expected),
        )
        == expected
    )


def test_extracts_path_components(spark):
    expected = {
        "a b/c.d/E.Tar.GZ": ("a b/c.d", "E.Tar.GZ", "gz"),
        "README": ("", "README", None),
        "a.b/c.": ("a.b", "c.", ""),
    }

    def split_path(path):
        return struct(
            paths.get_parent_dir(path),
            paths.get_file_name(path),
            paths.get_extension(path),
        )

    assert apply_to_values(spark, split_path, list(expected)) == expected


def test_clip_scale_handles_null_non_finite_and_out_of_range_values(spark):
    expected = {
        math.nan: 0.0,
        None: 0.0,
        -math.inf: 0.0,
        math.inf: 1.0,
        15.0: 0.5,
        99.0: 1.0,
    }
    assert (
        apply_to_values(
            spark, lambda value: clip_scale(value, 10.0, 20.0), list(expected), "double"
        )
        == expected
    )


def test_correlation_uses_complete_pairs_and_is_null_for_constants(spark):
    df = create_df(
        spark,
        "x double, y double, c double",
        [(1, 2, 0.1), (2, 4, 0.1), (3, 6, 0.1), (None, -50, 7)],
    )
    x, y, c = map(col, "xyc")
    assert df.agg(pearson(x, y), pearson(x, c)).first() == (pytest.approx(1), None)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.text('ab ,"', max_size=5), min_size=2, max_size=5),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    parsed = apply_to_values(
        spark, lambda line: transform(split_fields(line), unquoted), lines
    )
    assert [parsed[line] for line in lines] == [
        [field or None for field in record] for record in records
    ]


def test_radar_channels_handle_nan_and_infinity():
    decibels = np.array([[np.nan, np.inf, -np.inf]] * 2, np.float32)
    result = channels.with_polarisation_mixes(channels.scaled_backscatter(decibels))
    np.testing.assert_allclose(
        result.T, [[0, 1 / 7, -1 / 7, 1 / 7], [1, 1, 0, 2], [0, 0, 0, 0]], atol=1e-7
    )


def test_water_detection_requires_decreased_and_low_backscatter():
    before = np.array([[0.6, 0.6, 0.6, 0.7], [0.6, 0.7, 0.52, 0.9]], np.float32)
    after = np.array([[0.6, 0.6, 0.6, 0.5], [0.5, 0.6, 0.50, 0.9]], np.float32)
    assert channels.turned_to_water(after, before).tolist() == [
        True,
        False,
        False,
        True,
    ]


def test_spectral_indices():
    bands = np.array([[0.1, 0], [0.3, 0], [0.2, 0], [0.6, 0], [0.1, 0], [0.0, 0]])
    indices = channels.with_spectral_indices(bands)[6:]
    np.testing.assert_allclose(
        indices.T, [[0.5, -1 / 3, 0.5, -5 / 7], [0] * 4], atol=1e-5
    )
