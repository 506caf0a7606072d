"""Block-wise replacements for window functions match the results of a single sorted pass."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from overbank.operators.ordering import (
    exact_quantiles,
    index_block,
    number_rows,
    running_totals,
)
from overbank.operators.relational import explode_grid
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def rows() -> pd.DataFrame:
    """Return data with a hot key, a null key and a single-row key; positions span many blocks and both signs."""
    rng = np.random.default_rng(1)
    keys = ["hot"] * 700 + [None] * 200 + ["cold"] * 99 + ["single"]
    positions = (rng.permutation(1000) - 300) * 997
    return pd.DataFrame(
        {"key": keys, "position": positions, "amount": rng.integers(0, 9, 1000)}
    )


@pytest.mark.parametrize("by_index", [False, True])
def test_running_totals(spark, rows, by_index):
    block = index_block("position") if by_index else None
    result = running_totals(
        spark.createDataFrame(rows), ["key"], ["position"], ["amount"], block
    )
    groups = rows.sort_values("position").groupby("key", dropna=False)["amount"]
    expected = zip(sorted(rows["position"]), groups.cumsum(), groups.transform("sum"))
    assert collect_sorted_tuples(
        result, "position", "amount_running", "amount_total"
    ) == list(expected)


def test_number_rows_descending_without_partition_keys(spark, rows):
    result = number_rows(
        spark.createDataFrame(rows), [], [desc("position")], "number", count_name="size"
    )
    expected = [
        (row_number, position, 1000)
        for row_number, position in enumerate(sorted(rows["position"], reverse=True))
    ]
    assert collect_sorted_tuples(result, "number", "position", "size") == expected


def test_quantiles_interpolate_across_ties_and_blocks(spark, rows):
    rows["value"] = np.where(rows["amount"] < 3, 0.0, rows["position"] / 7)
    quantiles = {"low": 0.0, "third": 1 / 3, "median": 0.5, "p98": 0.98, "high": 1.0}
    result = exact_quantiles(
        spark.createDataFrame(rows), ["key"], "value", quantiles
    ).fillna("null")
    expected = rows.fillna("null").groupby("key")["value"]
    assert {key: values for key, *values in result.collect()} == {
        key: pytest.approx(list(values.quantile(list(quantiles.values()))))
        for key, values in expected
    }


def test_quantiles_skip_nulls(spark):
    df = create_df(spark, "value double", [(1,), (2,), (None,), (3,), (10,)])
    assert exact_quantiles(
        df, [], "value", {"median": 0.5, "p95": 0.95}
    ).first() == pytest.approx((2.5, 8.95))


def test_explode_grid_generates_all_cells_across_multiple_partitions(spark):
    sizes = create_df(
        spark, "name string, rows int, cols int", [("large", 300, 129), ("one", 1, 1)]
    )
    cells = explode_grid(sizes, {"row": col("rows") - 1, "col": col("cols") - 1})
    assert collect_sorted_tuples(cells, "name", "row", "col") == [
        *product(["large"], range(300), range(129)),
        ("one", 0, 0),
    ]
    assert (
        cells.where("name = 'large'").select(spark_partition_id()).distinct().count()
        > 1
    )
