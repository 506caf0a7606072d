"""Helpers shared by the tests."""

import io
import os
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overbank.sources.tables import SCHEMAS

FIXED_TIMESTAMP = datetime(2024, 1, 1)
STATES = [
    {"state": "Upper Vale", "state_id": 1, "latitude": 10.0, "longitude": 70.0},
    {"state": "Marsh", "state_id": 2, "latitude": 20.0, "longitude": 80.0},
]


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_drive_files_df(spark: SparkSession, contents: dict[str, bytes]) -> DataFrame:
    rows = [
        {"file_path": path, "modified_at": FIXED_TIMESTAMP, "file_bytes": data}
        for path, data in contents.items()
    ]
    return table(spark, "drive_files", rows)


def npy(array: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array)
    return buffer.getvalue()


def loaded(content: bytes) -> np.ndarray | None:
    try:
        return np.load(io.BytesIO(content))
    except Exception:
        return None


def select_windows_sequentially(
    mask: np.ndarray,
) -> list[tuple[tuple[int, int], np.ndarray]]:
    """Return the origin and contents of each 8x8 window selected by a sequential scan of the mask."""
    selected = []
    for row, col in np.ndindex(mask.shape[0] // 8, mask.shape[1] // 8):
        window = mask[8 * row : 8 * row + 8, 8 * col : 8 * col + 8]
        if window.any() or len(selected) % 5 == 0:
            selected.append(((8 * row, 8 * col), window))
    return selected


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    columns = columns or df.columns
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that columns, types and rows match, ignoring order. Floats are compared within `tolerance`."""
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_columns:
        assert actual[name].equals(expected[name]), name
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=tolerance, atol=tolerance, err_msg=name
        )


def write_input_tables(
    spark: SparkSession, folder: Path, **tables: DataFrame | list[dict]
) -> str:
    """Write input tables as Parquet for end-to-end job tests and return the data directory."""
    for table_name, rows in tables.items():
        df = table(spark, table_name, rows) if isinstance(rows, list) else rows
        df.write.parquet(f"{folder}/{table_name}.parquet")
    return str(folder)


def write_tree(root, contents: dict[str, bytes]) -> str:
    for path, data in contents.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(data)
        os.utime(
            root / path, (0, (FIXED_TIMESTAMP - datetime(1970, 1, 1)).total_seconds())
        )
    return str(root)


def read_input_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table without Spark, for brute-force checks."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
