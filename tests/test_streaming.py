"""Streaming output is independent of micro-batch boundaries, arrival order, restarts and replayed batches."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from overbank.plans.statements import build_statement
from overbank.sources.store import Outputs, StoredTable
from overbank.sources.tables import load, load_stream
from overbank.streaming import rainfall, river
from tests.support import (
    STATES,
    assert_same_rows,
    run_sql,
    table,
    collect_sorted_tuples,
)

STREAMS = {
    "river_readings": (
        river.start_daily_river,
        river.read_daily_river,
        build_statement("daily_river"),
    ),
    "rain_readings": (
        rainfall.start_rolling_rainfall,
        rainfall.read_rolling_rainfall,
        build_statement("latest_rainfall_totals"),
    ),
}


@pytest.mark.parametrize("source", STREAMS)
def test_batch_replay_after_crash_is_idempotent(
    spark, any_data_dir, tmp_path, monkeypatch, source
):
    start_query, read_output, sql = STREAMS[source]
    input_dir = str(tmp_path / "inbox")
    outputs = Outputs(spark, str(tmp_path / "out"))
    load(spark, any_data_dir, source).repartition(3).write.parquet(input_dir)

    original_upsert = StoredTable.upsert
    upsert_calls = []

    def crash_after_second_upsert(stored_table, df):
        original_upsert(stored_table, df)
        upsert_calls.append(stored_table.path)
        if len(upsert_calls) == 2:
            raise ConnectionError("lost before the batch was committed")

    def run_query():
        start_query(
            load_stream(spark, input_dir, source, 1),
            load(spark, any_data_dir, "states"),
            outputs,
        ).awaitTermination()

    monkeypatch.setattr(StoredTable, "upsert", crash_after_second_upsert)
    with pytest.raises(StreamingQueryException, match="lost before"):
        run_query()
    run_query()
    assert len(upsert_calls) == 4
    assert_same_rows(read_output(outputs).toArrow(), run_sql(sql, any_data_dir))


def test_late_rainfall_updates_only_days_within_rolling_window(spark, tmp_path):
    input_dir = str(tmp_path / "inbox")
    outputs = Outputs(spark, str(tmp_path / "out"))

    def ingest_batch(*readings):
        records = [
            {"state_name": "Marsh", "obs_date": f"2021-08-{day:02}", "avg_rainfall": mm}
            for day, mm in readings
        ]
        table(spark, "rain_readings", records).write.parquet(input_dir, mode="append")
        stream = load_stream(spark, input_dir, "rain_readings")
        rainfall.start_rolling_rainfall(
            stream, table(spark, "states", STATES), outputs
        ).awaitTermination()
        return [
            row[2:]
            for row in collect_sorted_tuples(rainfall.read_rolling_rainfall(outputs))
        ]

    assert ingest_batch((1, "NA")) == []
    assert ingest_batch((30, "2"), (28, "1")) == [(date(2021, 8, 30), 2, 3, 3, 3, 2)]
    assert ingest_batch(*((day, "1") for day in range(2, 28, 2))) == [
        (date(2021, 8, 30), 2, 4, 8, 15, 14)
    ]
    assert ingest_batch((2, "100"), (4, "3"), (30, "4")) == [
        (date(2021, 8, 30), 3, 5, 9, 17, 14)
    ]
