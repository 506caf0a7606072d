"""Tests for the CSV file readers. All file contents, valid or malformed, are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from overbank.functions.parsing import DISCHARGE, LEVEL
from overbank.plans.deliveries import listings, tabular
from overbank.sources.csv_files import CsvFiles
from overbank.sources.files import read_folder
from overbank.sources.store import Outputs
from tests.support import (
    STATES,
    write_input_tables,
    create_drive_files_df,
    collect_sorted_tuples,
    write_tree,
)

DAY = date(2021, 8, 1)
CSV_EXPORTS = {
    "d 1+/data/Marsh_2021.csv": b"State,District,Date,Avg_rainfall\n"
    + b"Marsh,a,2021-08-01,1\n" * 2
    + b"Marsh,a\n",
    "d 1+/data/uppervale_x.csv": (
        b'\xef\xbb\xbf"Avg_rainfall",Note,Date,State,District\r\n\r\n'
        b'2,\xff,2021-08-01,marsh,"b, ""c"""\r\n3,,2021-08-01,Upper Vale\r\nNA,,2021-08-01,Marsh,d'
    ),
    "d 1+/data/Marsh_renamed.csv": b"State, Observation Date,Daily Rain (mm) \nMarsh,2021-08-01,4\n",
    "d 1+/data/Elsewhere_2021.csv": b"State,District,Date,Avg_rainfall\nMarsh,a,2021-08-01,5\n",
    "d 1+/data/Marsh_Riverlevel.csv": (
        b"Discharge,State,District,Data Acquisition Time,River Water Level (m),Station\n"
        b"90,Marsh,a,1-8-2021 6:00,7, Weir \n"
    ),
    "d2/data/Any_Riverlevel.csv": (
        b"State,District,Data Acquisition Time,Daily DISCHARGE\nMarsh,a,01-08-2021 06:00,80\n"
    ),
    "d2/data/Warm_Riverlevel.csv": b"State,District,Data Acquisition Time,Temperature\nMarsh,a,01-08-2021 06:00,20\n",
}


@pytest.fixture(params=["table", "folder"])
def run(request, spark, tmp_path):
    """Provide a job runner that ingests the same files from a table or a folder and returns the result and reports."""

    def run_job(job, contents=CSV_EXPORTS):
        in_table = request.param == "table"
        files_df = create_drive_files_df(spark, contents if in_table else {})
        data_dir = write_input_tables(
            spark, tmp_path, states=STATES, drive_files=files_df
        )
        folder = None if in_table else write_tree(tmp_path / "a tree", contents)
        outputs = Outputs(spark, str(tmp_path / "out"))
        return job(spark, data_dir, outputs.folder, folder), outputs

    return run_job


def names(df) -> list[str]:
    return [path.rsplit("/", 1)[-1] for path, in collect_sorted_tuples(df, "file_path")]


def test_rainfall_ingest_maps_columns_by_header(run):
    result, outputs = run(tabular.rainfall_csv_ingest)
    assert collect_sorted_tuples(result) == [
        ("d 1+/data/Marsh_2021.csv", "Marsh", "A", DAY, 1),
        ("d 1+/data/Marsh_2021.csv", "Marsh", "A", DAY, 1),
        ("d 1+/data/uppervale_x.csv", "Marsh", 'B, "C"', DAY, 2),
        ("d 1+/data/uppervale_x.csv", "Upper Vale", None, DAY, 3),
    ]
    assert names(outputs.read("skipped_rain_files")) == ["Marsh_renamed.csv"]


def test_rainfall_ingest_fails_without_a_usable_file(run):
    with pytest.raises(ValueError, match="No rainfall file"):
        run(
            tabular.rainfall_csv_ingest,
            {"d/data/Marsh_2021.csv": b"state,district,date,avg_rainfall\n"},
        )


def test_river_ingest_infers_measure_type_from_header(run):
    result, outputs = run(tabular.river_csv_ingest)
    assert collect_sorted_tuples(
        result, "river_value", "river_measure_type", "station"
    ) == [
        (7, LEVEL, " Weir "),
        (80, DISCHARGE, None),
    ]
    assert names(outputs.read("skipped_river_files")) == ["Warm_Riverlevel.csv"]


def test_river_ingest_without_files_returns_empty_df_with_schema(run):
    result, _ = run(tabular.river_csv_ingest, {"d/notes.txt": b""})
    assert result.isEmpty()
    assert dict(result.dtypes)["observed_at"] == "timestamp_ntz"


def test_infers_column_roles_from_header(run):
    result, outputs = run(tabular.hydro_csv_by_role)
    assert collect_sorted_tuples(
        result, "value_max", "kind", "date_column", "value_column", "reading_count"
    ) == [
        (1, "rain", "Date", "Avg_rainfall", 2),
        (3, "rain", "Date", "Avg_rainfall", 2),
        (4, "rain", "Observation Date", "Daily Rain (mm)", 1),
        (5, "rain", "Date", "Avg_rainfall", 1),
        (7, "river", "Data Acquisition Time", "River Water Level (m)", 1),
        (80, "river", "Data Acquisition Time", "Daily DISCHARGE", 1),
    ]
    assert names(outputs.read("unknown_schema_files")) == ["Warm_Riverlevel.csv"]


def test_yearly_stats_accept_year_column_without_date(run):
    files = {
        "d/data/yearly.csv": b"year,mm\n2021,1\n2021.0,5\nnone,9\n",
        "d/data/undated.csv": b"mm\n1\n",
    }
    result, outputs = run(tabular.hydro_csv_yearly_stats, files)
    [row] = collect_sorted_tuples(
        result.where("column_name = 'mm'"),
        "year",
        "value_mean",
        "value_max",
        "value_min",
        "value_std",
    )
    assert row == pytest.approx((2021, 3, 5, 1, 8**0.5))
    assert names(outputs.read("undated_files")) == ["undated.csv"]


def test_splits_large_file_across_partitions_and_preserves_line_numbers(
    spark, many_partitions
):
    lines = [f" line {number}" for number in range(20_000)]
    content = (
        "\n \nheader\r\n"
        + "".join(line + "\r\n" + " \n" * (len(line) % 2) for line in lines)
        + "\t"
    )
    files = CsvFiles.from_table(
        create_drive_files_df(spark, {"large.csv": content.encode()})
    )
    assert collect_sorted_tuples(files.headers, "header") == [(["header"],)]
    assert collect_sorted_tuples(files.lines, "line_no", "line") == list(
        enumerate(lines)
    )
    assert files.lines.select(spark_partition_id()).distinct().count() > 1


def test_read_folder_includes_empty_and_hidden_files(spark, tmp_path):
    contents = {
        "top.npy": b"x" * 5_000,
        "a/b/_repair.npy": b"y" * 4_999,
        "a/b/c/empty.npy": b"",
        "a/notes.txt": b"z",
    }
    root = write_tree(tmp_path, contents)
    assert collect_sorted_tuples(read_folder(spark, root)) == collect_sorted_tuples(
        create_drive_files_df(spark, contents)
    )
    inventory = listings.file_inventory(spark, "unused", folder=root, pattern="*.npy")
    assert collect_sorted_tuples(inventory, "folder", "file_name", "size_mb") == [
        ("", "top.npy", 0.01),
        ("a/b", "_repair.npy", 0.0),
        ("a/b/c", "empty.npy", 0.0),
    ]


def test_detects_changes_against_previous_manifest(spark, tmp_path):
    def detect_changes(run_name, contents):
        data_dir = write_input_tables(
            spark,
            tmp_path / run_name,
            drive_files=create_drive_files_df(spark, contents),
        )
        return collect_sorted_tuples(
            listings.changed_sources(spark, data_dir, str(tmp_path / "out")),
            "file_path",
            "change_kind",
        )

    assert detect_changes("first", {"a": b"1", "b": b""}) == [
        ("a", "added"),
        ("b", "added"),
    ]
    assert detect_changes("same_sizes", {"a": b"2", "b": b""}) == []
    assert detect_changes("third", {"a": b"22"}) == [
        ("a", "modified"),
        ("b", "removed"),
    ]


def test_pooled_table_has_shared_numeric_features_and_is_cached_until_sources_change(
    spark, tmp_path
):
    def build_pooled_table(run_name, marsh_line):
        contents = {
            "d/x/marsh_aligned_tabular_dataset.csv": b"year,is_flood,depth,note,only_here\n"
            + marsh_line,
            "d/y/upper vale_aligned_tabular_dataset.csv": b"note,depth,is_flood,year\n1,inf,0,2022\n",
        }
        data_dir = write_input_tables(
            spark,
            tmp_path / run_name,
            states=STATES,
            drive_files=create_drive_files_df(spark, contents),
        )
        return tabular.pooled_feature_table(spark, data_dir, str(tmp_path / "out"))

    initial_df = build_pooled_table("first", b"2021,1,0.5,wet,9")
    assert collect_sorted_tuples(
        initial_df, "state_id", "year", "feature", "value"
    ) == [(1, 2022, "depth", 0), (2, 2021, "depth", 0.5)]
    assert sorted(
        build_pooled_table("same", b"2021,1,0.5,wet,9").inputFiles()
    ) == sorted(initial_df.inputFiles())
    assert collect_sorted_tuples(
        build_pooled_table("changed", b"2021,1,0.75,wet,9"), "value"
    ) == [(0,), (0.75,)]
