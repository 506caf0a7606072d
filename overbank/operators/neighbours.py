"""Edge construction for the patch graph.

Patches are assigned to grid cells. Neighbours are found by an equi-join on offset cells, so cost
scales with the edge count rather than quadratically with the patches per state-year. Patches with
different values of ``raster_id`` are never neighbours; those without one share a default raster.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from overbank.functions.numeric import floor_div
from overbank.operators.events import STATE_YEAR_KEY
from overbank.operators.ordering import index_block, number_rows
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import stage

RASTER_KEYS = [*STATE_YEAR_KEY, "raster_id"]
CELL_KEYS = [*RASTER_KEYS, "cell_row", "cell_col"]
NODES_PER_PART = 256
_AXES = {"cell_row": "pixel_row", "cell_col": "pixel_col"}


def offsets(radius: int) -> list[tuple[int, int]]:
    """Return the offsets to all other cells within ``radius`` rows and columns."""
    if radius < 1:
        raise ValueError("The radius must be at least 1.")
    return [
        step for step in product(range(-radius, radius + 1), repeat=2) if step != (0, 0)
    ]


def with_grid_cells(patches: DataFrame, patch_size: int) -> DataFrame:
    """Assign grid cells by pixel position. Cell indices are null if either coordinate is missing."""
    cells = {
        cell: when(_has_position(), floor_div(col(pixel), patch_size))
        for cell, pixel in _AXES.items()
    }
    return _with_raster_id(patches).withColumns(cells)


def with_ranked_cells(patches: DataFrame) -> DataFrame:
    """Assign grid cells by the dense rank of each raster's pixel rows and columns, ignoring spacing."""
    patches = _with_raster_id(patches)
    positioned = patches.where(_has_position())
    coordinates = positioned.unpivot(
        RASTER_KEYS, list(_AXES.values()), "axis", "pixel"
    ).distinct()
    ranks = stage(
        number_rows(
            coordinates, [*RASTER_KEYS, "axis"], ["pixel"], "rank", index_block("pixel")
        )
    )
    for cell, pixel in _AXES.items():
        axis_ranks = (
            ranks.where(col("axis") == pixel)
            .drop("axis")
            .withColumnsRenamed({"pixel": pixel, "rank": cell})
        )
        positioned = positioned.join(axis_ranks, [*RASTER_KEYS, pixel])
    # Patches without a position bypass the joins, where their shared null key would cause skew.
    return positioned.unionByName(
        patches.where(~_has_position()), allowMissingColumns=True
    )


def build_neighbour_edges(
    nodes: DataFrame, radius: int = 1, node_cols: Sequence[str] = ("patch_id",)
) -> DataFrame:
    """Build bidirectional edges between nodes in neighbouring cells, with ``src_`` and ``dst_`` copies of ``node_cols``.

    Only half of the offsets are joined; each match also emits its reverse edge. Dense cells are
    salted so that the edges between two such cells are generated across many tasks.
    """
    positioned = nodes.dropna(subset=list(_AXES)).select(
        *CELL_KEYS, struct(*node_cols).alias("node")
    )
    salt_counts = positioned.groupBy(*CELL_KEYS).agg(
        ceil(count("*") / NODES_PER_PART).alias("parts")
    )
    dense_cells = stage(salt_counts.where(col("parts") > 1))
    num_salts = coalesce("parts", lit(1))
    shifted = _explode_offsets(
        positioned, [step for step in offsets(radius) if step > (0, 0)]
    ).join(dense_cells, CELL_KEYS, "left")
    shifted = shifted.select(
        *CELL_KEYS,
        col("node").alias("a"),
        explode(sequence(lit(0), num_salts - 1)).alias("part"),
    )
    salt = pmod(xxhash64("node"), num_salts).alias("part")
    salted = positioned.join(dense_cells, CELL_KEYS, "left").select(
        *CELL_KEYS, col("node").alias("b"), salt
    )
    pairs = shifted.join(salted, [*CELL_KEYS, "part"])
    edges = pairs.selectExpr(
        *STATE_YEAR_KEY,
        "inline(array(struct(a AS src, b AS dst), struct(b AS src, a AS dst)))",
    )
    endpoint_cols = (
        col(f"{endpoint}.{name}").alias(f"{endpoint}_{name}")
        for name in node_cols
        for endpoint in ("src", "dst")
    )
    return edges.select(*endpoint_cols, *STATE_YEAR_KEY)


def weighted_adjacency(nodes: DataFrame, radius: int = 1) -> DataFrame:
    """Return the normalised adjacency: edges and self-loops weighted by ``1 / sqrt(src_degree * dst_degree)``."""
    node_counts = nodes.dropna(subset=list(_AXES)).groupBy(*CELL_KEYS).count()
    neighbours = (
        _explode_offsets(node_counts, offsets(radius))
        .groupBy(*CELL_KEYS)
        .agg(F.sum("count").alias("neighbours"))
    )
    degree = coalesce("neighbours", lit(0)) + 1.0
    nodes = stage(
        join_skewed(
            nodes.select("patch_id", *CELL_KEYS), neighbours, CELL_KEYS, "left"
        ).withColumn("degree", degree)
    )
    edges = build_neighbour_edges(nodes, radius, ["patch_id", "degree"]).selectExpr(
        "src_patch_id", "dst_patch_id", "1 / sqrt(src_degree * dst_degree) AS weight"
    )
    return edges.union(nodes.selectExpr("patch_id", "patch_id", "1 / degree"))


def _with_raster_id(patches: DataFrame) -> DataFrame:
    existing_cols = [col("raster_id")] if "raster_id" in patches.columns else []
    return patches.withColumn(
        "raster_id", coalesce(*existing_cols, lit(0).cast("long"))
    )


def _has_position() -> Column:
    return col("pixel_row").isNotNull() & col("pixel_col").isNotNull()


def _explode_offsets(cells: DataFrame, steps: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row once per offset in ``steps``, shifting its cell indices by that offset."""
    targets = ", ".join(
        f"struct(cell_row + {row_offset}, cell_col + {col_offset})"
        for row_offset, col_offset in steps
    )
    other_cols = (name for name in cells.columns if name not in _AXES)
    return cells.selectExpr(
        *other_cols, f"inline(array({targets})) AS (cell_row, cell_col)"
    )
