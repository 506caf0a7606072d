"""Dense map grids built from scored patches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from overbank.operators.ordering import exact_quantiles
from overbank.operators.relational import explode_grid

GRID_CELL_KEY = ["grid_row", "grid_col"]

# Cap the colour scale at this quantile so that outliers do not reduce contrast. The cap is at least LIMIT_FLOOR.
LIMIT_QUANTILE = 0.98
LIMIT_FLOOR = 0.1
_LIMIT_COLUMNS = {"target_fraction": "target_limit", "pred_fraction": "pred_limit"}


def compute_colour_limits(scores: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Compute each group's upper colour limits for target and predicted fractions; null if there are no values."""
    unpivoted = scores.unpivot(
        list(group_keys), list(_LIMIT_COLUMNS), "fraction", "value"
    )
    quantiles = exact_quantiles(
        unpivoted, [*group_keys, "fraction"], "value", {"high": LIMIT_QUANTILE}
    )
    limits = (
        F.max(when(col("fraction") == name, col("high"))).alias(limit)
        for name, limit in _LIMIT_COLUMNS.items()
    )
    return quantiles.groupBy(*group_keys).agg(*limits)


def build_dense_maps(
    cells: DataFrame, scores: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Expand ``cells`` to a dense grid per group and year, with nulls for missing cells.

    Colour limits are computed over all of a group's ``scores``, so that its maps are comparable.
    """
    map_keys = [*group_keys, "event_year"]
    map_bounds = (
        cells.groupBy(*map_keys)
        .agg(*(F.max(axis).alias(f"last_{axis}") for axis in GRID_CELL_KEY))
        .join(compute_colour_limits(scores, group_keys), list(group_keys), "left")
        .withColumns(
            {
                limit: greatest(limit, lit(LIMIT_FLOOR))
                for limit in _LIMIT_COLUMNS.values()
            }
        )
    )
    grid = explode_grid(
        map_bounds, {axis: col(f"last_{axis}") for axis in GRID_CELL_KEY}
    )
    return grid.join(cells, [*map_keys, *GRID_CELL_KEY], "left").select(
        *cells.columns, *_LIMIT_COLUMNS.values()
    )
