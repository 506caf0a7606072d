"""Convert pixel arrays between Spark and NumPy through Arrow, without intermediate Python lists."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from overbank.session import use_small_batches

_BATCH_BYTES = 8 << 20
_ROW_OVERHEAD_BYTES = 1 << 10


def to_tensor(list_array: pa.ListArray, *shape: int) -> np.ndarray:
    """Convert equal-length lists to a single ``[row, *shape]`` array. Null lists are zero-filled."""
    valid_mask = list_array.is_valid().to_numpy(zero_copy_only=False)
    if np.any(list_array.value_lengths().drop_null().to_numpy() != np.prod(shape)):
        raise ValueError(f"Every array in the column must have shape {shape}.")
    values = list_array.flatten().to_numpy(zero_copy_only=False).reshape(-1, *shape)
    if valid_mask.all():
        return values
    tensor = np.zeros((len(list_array), *shape), values.dtype)
    tensor[valid_mask] = values
    return tensor


def to_list_array(tensor: np.ndarray) -> pa.ListArray:
    """Convert a tensor to an Arrow array with one flattened list per entry along the first axis."""
    offsets = np.arange(len(tensor) + 1) * np.prod(tensor.shape[1:])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), tensor.ravel())


def flat_map_rows(
    df: DataFrame, func: Callable[[dict], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``func`` to each row and flatten the resulting rows."""
    return map_rows(df, lambda rows: chain.from_iterable(map(func, rows)), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``. Array columns are NumPy arrays on input and output.

    Input and output batches are limited to a few megabytes, no matter how many rows one input row produces.
    """
    use_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema).toNullable()
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(chain.from_iterable(map(_iter_rows, batches))):
            buffer.append(row)
            buffer_bytes += _ROW_OVERHEAD_BYTES + sum(
                getattr(value, "nbytes", 0) for value in row.values()
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def _iter_rows(batch: pa.RecordBatch) -> Iterator[dict]:
    columns = [
        (
            column.to_numpy(zero_copy_only=False)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )
        for column in batch.columns
    ]
    return (dict(zip(batch.schema.names, values)) for values in zip(*columns))
