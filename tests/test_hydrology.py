import json
from datetime import date, datetime

import pytest

from overbank.functions.parsing import DISCHARGE, LEVEL
from overbank.operators import events, readings, sequences, soil
from overbank.plans.hydrology.district_days import daily_reports
from overbank.plans.hydrology.moisture import soil_cache_upsert
from overbank.plans.statements import build_statement
from overbank.sources.store import Outputs
from overbank.sources.tables import event_calendar
from overbank.sources.workspace import stage
from tests.support import (
    FIXED_TIMESTAMP,
    STATES,
    assert_same_rows,
    write_input_tables,
    create_df,
    run_sql,
    table,
    collect_sorted_tuples,
)

SHALLOW, DEEP = soil.DEPTH_KEYS.values()


def august_date(day: int) -> date:
    return date(2021, 8, day)


def rain(spark, *rows):
    schema = "state string, district string, date date, rainfall_mm double"
    return create_df(spark, schema, [("Marsh", *row) for row in rows])


def river(spark, *rows):
    schema = """
        state string, station string, district string,
        observed_at timestamp_ntz, river_measure_type string, river_value double"""
    return create_df(spark, schema, [("Marsh", "Weir", *row) for row in rows])


def create_calendar_df(spark, *periods):
    return event_calendar(
        spark, [("Marsh", start.year, str(start), str(end)) for start, end in periods]
    )


def test_event_calendar_rejects_end_before_start(spark):
    with pytest.raises(ValueError, match="ends before"):
        create_calendar_df(spark, (august_date(2), august_date(1)))


def test_daily_report_outputs_match_sql_definitions(spark, data_dir, tmp_path):
    daily_reports(spark, data_dir, str(tmp_path))
    report_names = [path.name for path in tmp_path.iterdir()]
    assert len(report_names) == 8
    for name in report_names:
        assert_same_rows(
            Outputs(spark, str(tmp_path)).read(name).toArrow(),
            run_sql(build_statement(name), data_dir),
        )


def test_state_name_matching_normalises_case_spaces_and_underscores(spark):
    matched_names = [" upper_vale\t", "UPPERVALE", "Upper Vale", "Upper Vale", "marsh"]
    unmatched_names = ["Upper  Vale", "Mar sh", "Elsewhere", None]
    rows = [
        {"state_name": name, "obs_date": "2021-08-01", "avg_rainfall": "1"}
        for name in matched_names + unmatched_names
    ]
    raw_df = table(spark, "rain_readings", rows)
    cleaned_df = readings.clean_rain(raw_df, table(spark, "states", STATES))
    assert (
        collect_sorted_tuples(cleaned_df, "state", "district")
        == [("Marsh", None)] + [("Upper Vale", None)] * 4
    )


def test_label_events_uses_inclusive_bounds_and_last_listed_event_on_overlap(spark):
    rain_df = rain(spark, *(("A", august_date(day), 0) for day in (1, 2, 12, 20, 21)))
    labelled_df = events.label_events(
        rain_df,
        create_calendar_df(
            spark, (august_date(10), august_date(20)), (august_date(2), august_date(12))
        ),
    )
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            labelled_df, "date", "is_flood_event", "event_start"
        )
    ] == [
        (0, None),
        (1, august_date(2)),
        (1, august_date(2)),
        (1, august_date(10)),
        (0, None),
    ]


def test_gauge_readings_on_last_event_day_are_in_event_and_post_phases(spark):
    expected = {
        datetime(2021, 7, 2): (True, False, False),
        datetime(2021, 8, 1): (False, True, False),
        datetime(2021, 8, 31, 12): (False, True, True),
        datetime(2021, 9, 1): (False, True, True),
        datetime(2021, 9, 1, 0, 1): (False, False, True),
        datetime(2021, 9, 30, 0, 1): (False, False, False),
    }
    river_df = readings.with_reading_date(
        river(spark, *(("A", observed_at, LEVEL, 1) for observed_at in expected))
    )
    phases_df = events.join_event_phases(
        river_df,
        create_calendar_df(spark, (august_date(1), august_date(31))),
        "observed_at",
        grace_days=1,
    )
    assert {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            phases_df, "observed_at", "in_pre", "in_event", "in_post"
        )
    } == expected


def test_rain_features_are_computed_per_event_within_a_year(spark):
    rain_rows = [
        ("A", date(2021, 7, 2), 1),
        ("A", august_date(1), 2),
        ("A", august_date(2), 4),
        ("B", august_date(2), 10),
    ]
    rain_rows += [
        (None, august_date(2), 20),
        ("A", august_date(20), 7),
        ("A", date(2021, 1, 1), 50),
        ("A", date(2020, 1, 1), 50),
    ]
    calendar_df = create_calendar_df(
        spark, (august_date(1), august_date(2)), (august_date(20), august_date(20))
    )
    assert collect_sorted_tuples(
        events.compute_event_rain_features(rain(spark, *rain_rows), calendar_df).drop(
            "state", "event_year"
        )
    ) == [
        (1, 1, 1, 9, 36, 20, 7, 7, 8, 10, 7),
        (2, 9, 36, 7, 7, 7, 0, 0, 7, 7, 7),
    ]
    assert collect_sorted_tuples(events.unused_events(calendar_df), "event_id") == [
        (1,)
    ]


def test_river_features_match_hand_computed_values(spark):
    levels = {
        (2021, 7, 31, 23): 1,
        (2021, 8, 1, 0): 3,
        (2021, 8, 2, 12): 9,
        (2021, 8, 9, 0): 5,
        (2019, 1, 1, 0): 70,
    }
    weir_df = river(
        spark,
        *(
            ("A", datetime(*time_parts), LEVEL, level)
            for time_parts, level in levels.items()
        ),
    )
    bridge_df = river(spark, ("A", datetime(2021, 8, 1, 6), LEVEL, 6)).replace(
        "Weir", "Bridge"
    )
    features_df = events.compute_event_river_features(
        weir_df.union(bridge_df),
        create_calendar_df(spark, (august_date(1), august_date(2))),
    )
    assert collect_sorted_tuples(
        features_df.drop("event_id", "state", "event_year")
    ) == [(1, 1, 6, 9, 7, 9, 7.5, 9, 2, 6)]


def test_sequences_are_zero_filled_for_year_without_august_readings(spark):
    rain_df = rain(spark, ("A", august_date(31), 4), ("A", date(2020, 1, 5), 9))
    state_daily_df = readings.hydrology_by_state_day(rain_df, river(spark))
    steps = collect_sorted_tuples(
        sequences.sequences_to_monsoon_end(state_daily_df),
        "year",
        "step",
        "date",
        "rain_sum",
        "river_max",
    )
    assert steps[:30] == [
        (2020, step, date(2020, 8, 2 + step), 0, 0) for step in range(30)
    ]
    assert steps[59:] == [(2021, 29, august_date(31), 4, 0)]


def response(
    response_id: int, payload: dict | str | None, fetched_at: datetime = FIXED_TIMESTAMP
) -> dict:
    payload_text = (
        json.dumps({"daily": payload}) if isinstance(payload, dict) else payload
    )
    return {
        "response_id": response_id,
        "state": "Marsh",
        "fetched_at": fetched_at,
        "payload": payload_text,
    }


def test_malformed_responses_are_rejected_with_a_reason(spark):
    dates = ["2021-08-01"]
    valid_json = json.dumps({"daily": {"time": dates}})
    # The malformed payloads are synthetic.
    cases = [
        (None, "not_json"),
        (valid_json[:-1], "not_json"),
        (valid_json + " trailing", "not_json"),
        (f"{valid_json},{valid_json}", "not_json"),
        (valid_json.replace('"', "'"), "not_json"),
        (valid_json + ',"x":1', "not_json"),
        (valid_json + "]", "not_json"),
        ("", "not_json"),
        (json.dumps(valid_json), "no_dates"),
        ('{"x": 1, "x": 2, "daily": {"y": 1, "y": 2, "time": []}}', None),
        (f"[{valid_json}]", "no_dates"),
        ({"Time": dates}, "no_dates"),
        ({"time": dates[0]}, "no_dates"),
        ({"time": [*dates, None]}, "bad_date"),
        ({"time": ["2021-02-30"]}, "bad_date"),
        ({"time": dates, DEEP: []}, "unequal_lists"),
        ({"time": dates, SHALLOW: 0.3}, "unequal_lists"),
        ({"time": []}, None),
        ({"time": dates * 2, SHALLOW: [None, 1], DEEP: None}, None),
    ]
    responses = [
        response(response_id, payload) for response_id, (payload, _) in enumerate(cases)
    ]
    parsed_df = soil.parse_responses(table(spark, "soil_responses", responses))
    assert [
        reason
        for _, reason in collect_sorted_tuples(parsed_df, "response_id", "problem")
    ] == [reason for _, reason in cases]
    entries = collect_sorted_tuples(
        soil.explode_responses(parsed_df), "entry_no", "date", *soil.DEPTH_KEYS
    )
    assert entries == [(0, august_date(1), None, None), (1, august_date(1), 1.0, None)]


def test_soil_cache_persists_between_runs(spark, tmp_path):
    def run_upsert(run_name, **tables):
        cache_df = soil_cache_upsert(
            spark,
            write_input_tables(spark, tmp_path / run_name, **tables),
            str(tmp_path / "out"),
        )
        return collect_sorted_tuples(cache_df, "date", "soil_moisture_0_7cm")

    seed_values = [(2, 1, 0.2), (1, 1, 0.1), (3, 2, 0.3)]
    cached_rows = [
        {
            "line_id": line_id,
            "state": "Marsh",
            "obs_date": august_date(day),
            "soil_moisture_0_7cm": moisture,
        }
        for line_id, day, moisture in seed_values
    ]
    responses = [
        response(
            1,
            {"time": ["2021-08-02"] * 2, SHALLOW: [0.9, None]},
            fetched_at=datetime(2024, 2, 1),
        ),
        response(2, {"time": ["2021-08-02"], SHALLOW: [0.8]}),
        response(3, None),
    ]
    expected = [(august_date(1), 0.2), (august_date(2), None)]
    assert (
        run_upsert("first", soil_cache=cached_rows, soil_responses=responses)
        == expected
    )
    assert collect_sorted_tuples(
        Outputs(spark, str(tmp_path / "out")).read("rejected_responses"), "response_id"
    ) == [(3,)]
    assert run_upsert("again", soil_responses=responses) == expected
    new_response = response(4, {"time": ["2021-08-03"], SHALLOW: [0.5]})
    assert run_upsert("later", soil_responses=[new_response]) == [
        *expected,
        (august_date(3), 0.5),
    ]


def test_soil_cache_upsert_without_existing_cache(spark, tmp_path):
    data_dir = write_input_tables(
        spark, tmp_path, soil_responses=[response(1, {"time": ["2021-08-01"]})]
    )
    assert collect_sorted_tuples(soil_cache_upsert(spark, data_dir)) == [
        ("Marsh", august_date(1), None, None, "weather_archive")
    ]
