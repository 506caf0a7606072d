"""Propagate ``features`` arrays over the patch graph without shuffling a copy per edge.

Patches in one cell have the same neighbours, so their features are pre-aggregated per cell, which
also reduces a dense cell to one row. Cells are then grouped into square blocks with a halo as wide
as the propagation distance, and each block computes all hops in one pass.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    zip_with,
)

from overbank.functions.numeric import floor_div
from overbank.functions.tensors import to_list_array, to_tensor
from overbank.functions.vectors import elementwise_sum
from overbank.operators.neighbours import CELL_KEYS, RASTER_KEYS, offsets
from overbank.operators.relational import join_skewed

BLOCK_CELLS = 64

# Maps one row of values per cell to the sum over each cell's neighbours.
NeighbourSum = Callable[[np.ndarray], np.ndarray]
# Computes output columns from a NeighbourSum, per-cell patch counts and per-cell feature totals.
Stencil = Callable[[NeighbourSum, np.ndarray, np.ndarray], dict[str, pa.Array]]


def with_neighbour_mean(nodes: DataFrame, radius: int = 1) -> DataFrame:
    """Add ``neighbor_count`` and the ``neighbor_mean`` array; both are zero for isolated nodes."""

    def stencil(
        sum_neighbours: NeighbourSum, counts: np.ndarray, totals: np.ndarray
    ) -> dict[str, pa.Array]:
        neighbour_counts = sum_neighbours(counts)
        mean = sum_neighbours(totals) / np.maximum(neighbour_counts, 1)
        return {
            "neighbor_count": pa.array(neighbour_counts.ravel(), pa.int32()),
            "neighbor_mean": to_list_array(mean),
        }

    cells = _apply_by_block(
        nodes,
        stencil,
        "neighbor_count int, neighbor_mean array<double>",
        radius,
        reach=radius,
    )
    return join_skewed(nodes, cells, CELL_KEYS, "left").withColumns(
        {
            "neighbor_count": coalesce("neighbor_count", lit(0)),
            "neighbor_mean": coalesce(
                "neighbor_mean", array_repeat(lit(0.0), array_size("features"))
            ),
        }
    )


def with_propagated_features(
    nodes: DataFrame, hops: int = 2, radius: int = 1
) -> DataFrame:
    """Add a ``hop<k>`` column per hop: the features multiplied k times by the normalised adjacency matrix.

    After k hops a patch's value is its own features divided by ``degree ** k``, plus a neighbour
    term that is the same for every patch in its cell.
    """
    if hops < 1:
        raise ValueError("There must be at least one hop.")
    hop_cols = [f"hop{hop}" for hop in range(1, hops + 1)]

    def stencil(
        sum_neighbours: NeighbourSum, counts: np.ndarray, totals: np.ndarray
    ) -> dict[str, pa.Array]:
        degree = sum_neighbours(counts) + 1.0
        columns, neighbour_term = {}, 0.0
        for hop, name in enumerate(hop_cols, 1):
            messages = sum_neighbours(totals / np.sqrt(degree)) / np.sqrt(degree)
            totals = totals / degree + counts * messages
            neighbour_term = neighbour_term / degree + messages
            columns |= {
                name: to_list_array(neighbour_term),
                f"{name}_own_share": pa.array(degree.ravel() ** -hop),
            }
        return columns

    def build_hop_column(name: str) -> Column:
        propagated = zip_with(
            "features",
            name,
            lambda x, neighbour_term: x * col(f"{name}_own_share") + neighbour_term,
        )
        return coalesce(propagated, "features").alias(name)

    fields_ddl = ", ".join(
        f"{name} array<double>, {name}_own_share double" for name in hop_cols
    )
    # The halo needs one extra hop because the outermost cells' degrees depend on their neighbours.
    cells = _apply_by_block(
        nodes, stencil, fields_ddl, radius, reach=(hops + 1) * radius
    )
    return join_skewed(nodes, cells, CELL_KEYS, "left").select(
        *nodes.columns, *map(build_hop_column, hop_cols)
    )


def _apply_by_block(
    nodes: DataFrame, stencil: Stencil, fields_ddl: str, radius: int, reach: int
) -> DataFrame:
    """Apply ``stencil`` to each block with a halo of ``reach`` cells, returning one row per non-empty cell."""
    steps, padding = offsets(radius), reach + radius

    def process_block(block: pa.Table) -> pa.Table:
        rows = (
            block["cell_row"].to_numpy() - block["block_row"].to_numpy() * BLOCK_CELLS
        )
        cols = (
            block["cell_col"].to_numpy() - block["block_col"].to_numpy() * BLOCK_CELLS
        )
        # Empty cells point one past the last row, where `sum_neighbours` appends zeros.
        index = np.full((BLOCK_CELLS + 2 * padding,) * 2, len(block))
        index[rows + padding, cols + padding] = np.arange(len(block))
        neighbour_indices = [
            index[rows + padding + row_offset, cols + padding + col_offset]
            for row_offset, col_offset in steps
        ]

        def sum_neighbours(values: np.ndarray) -> np.ndarray:
            padded = np.pad(values, ((0, 1), (0, 0)))
            return sum(padded[indices] for indices in neighbour_indices)

        totals = block["totals"].combine_chunks()
        columns = stencil(
            sum_neighbours,
            block["patches"].to_numpy()[:, None],
            to_tensor(totals, len(totals[0])),
        )
        is_interior = (rows // BLOCK_CELLS == 0) & (cols // BLOCK_CELLS == 0)
        return pa.table({name: block[name] for name in CELL_KEYS} | columns).filter(
            is_interior
        )

    cells = (
        nodes.where(col("cell_row").isNotNull())
        .groupBy(*CELL_KEYS)
        .agg(count("*").alias("patches"), elementwise_sum("features").alias("totals"))
    )
    for axis in ("row", "col"):
        first, last = (
            floor_div(col(f"cell_{axis}") + shift, BLOCK_CELLS)
            for shift in (-reach, reach)
        )
        cells = cells.withColumn(
            f"block_{axis}", explode(sequence(greatest(first, lit(0)), last))
        )
    schema = f"{nodes.select(*CELL_KEYS).schema.toNullable().toDDL()}, {fields_ddl}"
    return cells.groupBy(*RASTER_KEYS, "block_row", "block_col").applyInArrow(
        process_block, schema
    )
