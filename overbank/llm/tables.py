"""The corpus tables and their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from overbank.sources.tables import as_folders
from overbank.sources.workspace import matching_paths

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def load(spark: SparkSession, data_dir: str | Sequence[str], name: str) -> DataFrame:
    """Read the file or folder ``<data_dir>/<name>.parquet`` from the first data directory that contains it."""
    for folder in as_folders(data_dir):
        if matching_paths(spark, path := f"{folder}/{name}.parquet"):
            return spark.read.schema(SCHEMAS[name]).parquet(path)
    raise FileNotFoundError(f"There is no table {name} in {data_dir}.")
