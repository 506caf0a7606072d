from datetime import date, datetime
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import array_repeat, col, explode, lit, raise_error

from overbank import cli
from overbank.sources import store
from overbank.sources.exports import FORMATS, read_table, write_table
from overbank.sources.resumable import ResumableTable
from overbank.sources.store import Outputs, StoredTable
from overbank.sources.workspace import Scratch, matching_paths, shared_folder, stage
from tests.support import create_df, collect_sorted_tuples


def pairs(spark, *rows):
    return create_df(spark, "key string, value int", rows)


def test_staging_uses_session_checkpoint_dir(spark):
    staged_df = stage(pairs(spark, ("a", 1)))
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert collect_sorted_tuples(staged_df) == [("a", 1)]
    assert all(
        checkpoint_dir.removeprefix("file:") in path for path in staged_df.inputFiles()
    )


def test_only_local_session_falls_back_to_temp_dir():
    def create_mock_session(master):
        return SimpleNamespace(
            conf={},
            sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
        )

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(create_mock_session("yarn"))
    local_session = create_mock_session("local[2]")
    shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once()


def test_write_replaces_contents_without_deleting_files(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    assert not table.exists()
    first_version = table.write(pairs(spark, ("a", 1)))
    table.write(pairs(spark, ("b", 2)))
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(first_version),
    ) == ([("b", 2)], [("a", 1)])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.write(pairs(spark, ("a", 1)))
    with pytest.raises(Exception, match="crash"):
        table.write(
            spark.range(4).select(raise_error("crash").cast("string").alias("key"))
        )
    assert collect_sorted_tuples(table.read()) == [("a", 1)]


def test_upserts_replace_by_key_across_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 2)
    table = StoredTable(spark, str(tmp_path), ["key"])
    expected = {}
    for rows in [
        [("a", 1), (None, 1)],
        [("a", 2), ("b", 2)],
        [("a", None), (None, 3)],
        [],
        [("b", 5)],
    ]:
        table.upsert(pairs(spark, *rows))
        expected.update(rows)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(
            expected.items(), key=str
        )
    assert len(list(tmp_path.glob("*-full-*"))) == 2


def test_compaction_rewrites_only_modified_partitions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_PENDING_UPSERTS", 1)
    table = StoredTable(spark, str(tmp_path), ["key"], partition="length(key)")
    expected = {}
    for rows in [
        [],
        [("a", 1), ("bb", 1), ("cc", 1)],
        [("bb", 2)],
        [("ddd", 2), ("bb", 3)],
        [("a", 4)],
    ]:
        table.upsert(pairs(spark, *rows))
        expected.update(rows)
        assert collect_sorted_tuples(table.read()) == sorted(expected.items())
    compactions = [
        sorted(partition.name for partition in version.glob("part=*"))
        for version in sorted(tmp_path.glob("*-parts-*"))
    ]
    assert compactions == [["part=1", "part=2"], ["part=2", "part=3"]]


def test_scratch_tables_are_deleted_on_exit_and_staged_tables_remain(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.stage(pairs(spark, ("a", 1)))
        staged_df = stage(scratch_df)
    assert collect_sorted_tuples(staged_df) == [("a", 1)]
    assert not any(matching_paths(spark, path) for path in scratch_df.inputFiles())


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_values_and_types(spark, tmp_path, file_format):
    rows = [
        (' a, "b" ', date(2021, 8, 31), datetime(2021, 8, 31, 14), 0.1 + 0.2),
        (None, None, None, 1.0),
    ]
    df = create_df(
        spark, "text string, day date, moment timestamp_ntz, amount double", rows
    )
    path = str(tmp_path / "export")
    write_table(df, path, file_format)
    assert collect_sorted_tuples(
        read_table(spark, path, df.schema, file_format)
    ) == collect_sorted_tuples(df)
    with pytest.raises(AnalysisException, match="already exists"):
        write_table(df, path, file_format)


class TestResumableTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        return ResumableTable(
            Outputs(spark, str(tmp_path)), "units", ["key"], "key string, value int"
        )

    @staticmethod
    def build(table, signatures, value, rows_per_unit=2, force=None):
        units = [(key, signature, 2) for key, signature in signatures.items()]
        requested_df = create_df(
            table.outputs.spark,
            "key string, signature int, expected_rows bigint",
            units,
        )
        value_col = explode(array_repeat(lit(value), rows_per_unit)).alias("value")
        return dict(
            collect_sorted_tuples(
                table.build(
                    requested_df,
                    lambda pending_df: pending_df.select("key", value_col),
                    force,
                ),
                "key",
                "status",
            )
        )

    def test_only_new_changed_and_forced_units_are_built(self, table):
        self.build(table, {"same": 1, "changed": 1, "forced": 1}, value=1)
        signatures = {"same": 1, "changed": 2, "forced": 1, "new": 1}
        status = self.build(table, signatures, value=2, force=col("key") == "forced")
        assert status == {
            "same": "skipped_existing",
            "changed": "saved",
            "forced": "saved",
            "new": "saved",
        }
        assert collect_sorted_tuples(table.read()) == sorted(
            [("same", 1), ("changed", 2), ("forced", 2), ("new", 2)] * 2
        )

    def test_incomplete_rebuild_preserves_previous_data(self, table):
        self.build(table, {"a": 1}, value=1)
        with pytest.raises(RuntimeError, match="incomplete"):
            self.build(table, {"a": 1}, value=2, rows_per_unit=1, force=lit(True))
        assert collect_sorted_tuples(table.read()) == [("a", 1)] * 2

    def test_corrupt_unit_is_rebuilt(self, table, tmp_path):
        self.build(table, {"a": 1}, value=1)
        # Simulate corruption by truncating the Parquet files.
        for path in tmp_path.glob("units/data/*/*.parquet"):
            path.write_bytes(path.read_bytes()[:40])
        with pytest.raises(RuntimeError, match="incomplete"):
            table.read()
        assert self.build(table, {"a": 1}, value=2) == {"a": "saved"}
        assert collect_sorted_tuples(table.read()) == [("a", 2)] * 2


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    cli.main([])
    assert "top_flooded_patches" in capsys.readouterr().out
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "top_flooded_patches",
            "--data",
            data_dir,
            "--set",
            "k=3",
            "--result",
            result_path,
            "--format",
            "json",
        ]
    )
    assert spark.read.json(result_path).count() == 3
    with pytest.raises(SystemExit):
        cli.main(["top_flooded_patches", "--data", data_dir, "--set", "radius=3"])
