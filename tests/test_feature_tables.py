"""Tests for delivered feature tables. All file contents, valid or malformed, are synthetic."""

import csv
from dataclasses import replace

import pytest
from overbank.plans.deliveries import tabular
from overbank.plans.learning.table_models import delivered_table_models
from overbank.sources.csv_files import CsvFiles
from overbank.sources.store import Outputs
from tests.support import (
    STATES,
    write_input_tables,
    create_drive_files_df,
    read_input_rows,
    collect_sorted_tuples,
)

MARSH = "marsh_aligned_tabular_dataset.csv"
VALE = "upper vale_aligned_tabular_dataset.csv"


def test_accepts_float_formatted_years_and_labels_and_reports_invalid_lines(
    spark, tmp_path
):
    lines = [
        "2021,1,1,1",
        "2021.0,0,2,1",
        "",
        "2021,1.0,1e999,wet",
        "2021,True,False",
        "2021.5,1,x",
        "2021,2,x",
        "2021",
    ]
    files = {
        f"d/{MARSH}": "\r\n".join(["year,is_flood,depth,note", *lines]).encode(),
        f"d/z/{MARSH}": b"year",
    }
    outputs = Outputs(spark, str(tmp_path / "out"))
    data_dir = write_input_tables(
        spark, tmp_path, states=STATES, drive_files=create_drive_files_df(spark, files)
    )
    pooled_df = tabular.pooled_feature_table(spark, data_dir, outputs.folder)
    assert collect_sorted_tuples(pooled_df, "line_no", "is_flood", "value") == [
        (2, 1, 1),
        (3, 0, 2),
        (5, 1, 0),
        (6, 1, 0),
    ]
    assert collect_sorted_tuples(outputs.read("rejected_lines"), "line_no") == [
        (7,),
        (8,),
        (9,),
    ]
    assert ("note", "holds text") in collect_sorted_tuples(
        outputs.read("dropped_columns"), "feature", "problem"
    )


def test_line_numbers_count_blank_lines_across_file_chunks(spark):
    lines = [
        "header",
        *(
            f"line {line_no}" if line_no % 3 else " " * (line_no % 2)
            for line_no in range(2, 9000)
        ),
    ]
    files = CsvFiles.from_table(
        create_drive_files_df(
            spark, {"large.csv": ("\n" + "\r\n".join(lines)).encode()}
        ),
        count_blank=True,
    )
    assert collect_sorted_tuples(files.lines, "line_no", "line") == [
        (line_no, f"line {line_no}") for line_no in range(2, 9000) if line_no % 3
    ]


def test_delivered_table_models_predict_every_validation_row(spark, data_dir, tmp_path):
    files = {
        row["file_path"]: row["file_bytes"]
        for row in read_input_rows(data_dir, "drive_files")
    }
    expected = []
    for path, state in collect_sorted_tuples(
        tabular.newest_feature_tables(spark, data_dir), "file_path", "state"
    ):
        reader = csv.DictReader(files[path].decode("utf-8-sig").splitlines())
        for record in reader:
            if record.get("year") in ("2023", "2023.0") and record.get("is_flood") in (
                "0",
                "1",
            ):
                expected.append(
                    (path, reader.line_num, state, 2023, int(record["is_flood"]))
                )
    predictions_df = delivered_table_models(spark, data_dir, str(tmp_path))
    assert dict(predictions_df.dtypes)["line_no"] == "bigint"
    model_names = "boosted_trees", "random_forest"
    assert collect_sorted_tuples(predictions_df.drop("probability", "prediction")) == [
        (name, *row) for name in model_names for row in expected
    ]
    assert (
        Outputs(spark, str(tmp_path / "delivered_tables"))
        .read("metrics")
        .where("roc_auc >= 0.85")
        .count()
        == 2
    )
