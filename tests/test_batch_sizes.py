"""Tests that pixel batches sent to Python workers are limited to a few MB, even in a user-created SparkSession."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from overbank.functions.layers import map_layers
from overbank.functions.tensors import map_rows
from overbank.functions.tiles import map_bands
from overbank.sources.tables import load

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture
def tiles(spark, configure):
    """Return 32 MB of tiles in one partition, with the Arrow batch size reset to Spark's default."""
    configure(MAX_BATCH_BYTES_KEY, "1m")
    spark.conf.unset(MAX_BATCH_BYTES_KEY)
    pixels_expr = "array_repeat(float(id), 4096) AS pixels"
    return spark.range(2048, numPartitions=1).selectExpr(
        "32 AS height", "32 AS width", pixels_expr
    )


def get_max_batch_bytes(tiles) -> int:
    @arrow_udf("long")
    def batch_bytes(pixels: pa.Array) -> pa.Array:
        return pa.array(np.full(len(pixels), pixels.nbytes))

    return tiles.agg(F.max(batch_bytes("pixels"))).first()[0]


def test_map_bands_limits_batch_size(tiles):
    assert (
        get_max_batch_bytes(tiles.withColumn("pixels", map_bands(np.negative)))
        < 5 << 20
    )


def test_preserves_user_configured_batch_size(spark, tiles):
    spark.conf.set(MAX_BATCH_BYTES_KEY, "16m")
    assert (
        15 << 20
        < get_max_batch_bytes(tiles.withColumn("pixels", map_bands(np.negative)))
        < 17 << 20
    )


def test_map_rows_limits_batch_size(tiles):
    def count_batches(rows):
        """Count batches from gaps in buffer addresses, since rows in a batch are contiguous in memory."""
        addresses = [row["pixels"].ctypes.data for row in list(rows)]
        boundaries = np.flatnonzero(np.diff(addresses, prepend=0, append=0) != 4 * 4096)
        yield {"batches": len(boundaries) - 1}

    assert 8 <= map_rows(tiles, count_batches, "batches int").first().batches <= 10


def test_map_layers_limits_batch_size(tiles):
    patches = tiles.withColumnRenamed("pixels", "s1_pre")
    assert (
        get_max_batch_bytes(
            patches.withColumn("pixels", map_layers(np.negative, ["s1_pre"], "float"))
        )
        < 5 << 20
    )


def test_limits_parquet_reader_batch_size_unless_configured(spark, tiles, configure):
    configure(READER_BATCH_SIZE_KEY, "1000")
    map_bands(np.negative)
    assert spark.conf.get(READER_BATCH_SIZE_KEY) == "1000"
    spark.conf.unset(READER_BATCH_SIZE_KEY)
    map_bands(np.negative)
    assert spark.conf.get(READER_BATCH_SIZE_KEY) == "256"


@pytest.mark.parametrize(
    ("name", "column"), [("scene_tiles", "pixels"), ("patches", "s1_pre")]
)
def test_limits_batch_size_in_non_active_session(spark, tiles, tmp_path, name, column):
    tiles.withColumnRenamed("pixels", column).write.parquet(
        f"{tmp_path}/{name}.parquet"
    )
    loaded_df = load(spark.newSession(), str(tmp_path), name)
    pixels = (
        map_bands(np.negative)
        if name == "scene_tiles"
        else map_layers(np.negative, [column], "float")
    )
    assert get_max_batch_bytes(loaded_df.withColumn("pixels", pixels)) < 5 << 20
