"""Sums over numeric arrays."""

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, lit


def array_sum(values: Column | str) -> Column:
    """Sum the elements of an array in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def elementwise_sum(values: Column | str) -> Column:
    """Sum equal-length arrays element-wise across rows, with partial aggregation before the shuffle."""
    return vector_to_array(Summarizer.sum(array_to_vector(values)))
