"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

START_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_READER_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# Applied only to keys not already set by the cluster or the caller.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Text exports are highly compressed, so even small files benefit from parallel parsing.
    "spark.sql.files.openCostInBytes": "256k",
    # Tile and patch rows hold thousands of values each, so use smaller batches.
    _READER_ROWS: "256",
    _BATCH_BYTES: "4m",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use JVM case mappings to avoid slow ICU table initialization at executor startup.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The river stream never evicts its daily state, so store it on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session and apply defaults for unset SQL settings."""
    builder = SparkSession.builder.appName("overbank").config(
        map=START_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    existing_conf = spark.conf.getAll
    for key, value in SQL_DEFAULTS.items():
        if key not in existing_conf:
            spark.conf.set(key, value)
    return spark


def use_small_batches(spark: SparkSession) -> None:
    """Limit Parquet reader and Arrow batches to a few megabytes, unless the session already sets their sizes.

    With Spark's defaults, a batch holds thousands of tiles, and readers and workers need several
    copies of it. The settings are read at execution time, so they are left set on the session.
    """
    for key in (_BATCH_BYTES, _READER_ROWS):
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, SQL_DEFAULTS[key])
