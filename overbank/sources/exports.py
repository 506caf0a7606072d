"""CSV, JSON and Parquet exports of results, for tools outside Spark."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Options that preserve strings in a write/read round trip.
FORMATS = {
    "parquet": {},
    "json": {"ignoreNullFields": False},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write a directory of part files. Fails if the path already exists."""
    df.write.format(file_format).options(**FORMATS[file_format]).save(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read an export with an explicit schema to restore its column types, including dates."""
    return (
        spark.read.format(file_format)
        .options(**FORMATS[file_format])
        .schema(schema)
        .load(path)
    )
