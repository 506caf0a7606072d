"""Assign rows to evenly sized shards while co-locating linked rows. Runs entirely in the JVM."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    log2,
    pmod,
    stack,
    struct,
    try_divide,
    when,
    xxhash64,
)

from overbank.llm.documents import with_row_ids
from overbank.operators.ordering import number_rows, running_totals
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import Scratch, stage

_MAX_STALLED_STEPS = 2
_ASSIGNMENT_COLUMNS = ["node", "size", "shard"]
_SHARD_PAIR_KEY = ["shard", "wanted"]


def shard_rows(
    df: DataFrame,
    size: Column,
    group: Column,
    order_by: Sequence[Column],
    shard_count: int = 16,
    max_steps: int = 10,
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``size`` and its assigned ``shard`` and ``slot``.

    Each row is linked to the first row of its ``group``, so a group of n rows needs n edges.
    ``partition_graph`` then co-locates groups where shard balance allows, and splits any group
    larger than a shard. Slots are numbered consecutively from 0, sorted by ``order_by``.

    A null group creates no edges, and a size that is null or below 1 is treated as 1. Duplicate and
    tied rows each get their own slot. Rows are never split, so one very large row can skew its shard.
    Empty input returns no rows. The struct prevents name collisions with the input columns.
    """
    wrapped_rows = df.select(
        struct("*").alias("row"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        group.alias("group"),
        struct(
            *(key.alias(f"key_{index}") for index, key in enumerate(order_by))
        ).alias("order"),
    )
    keyed_rows = with_row_ids(wrapped_rows)
    with Scratch(df.sparkSession) as scratch:
        nodes = scratch.stage(
            number_rows(keyed_rows.drop("row"), [], ["order", "row_id"], "node").drop(
                "order"
            )
        )
        group_members = nodes.select("node", "group").dropna()
        group_roots = group_members.groupBy("group").agg(
            F.min("node").alias("neighbour")
        )
        assignments = partition_graph(
            nodes,
            join_skewed(group_members, group_roots, ["group"]),
            shard_count,
            max_steps,
        )
        block = floor(col("node") / (shard_count * _block_count(nodes.count())))
        slots = number_rows(assignments, ["shard"], ["node"], "slot", block)
        slots = stage(
            slots.join(nodes.select("node", "row_id"), "node").select(
                "row_id", "shard", "slot"
            )
        )
    return keyed_rows.join(slots, "row_id").select("row", "size", "shard", "slot")


def partition_graph(
    nodes: DataFrame, links: DataFrame, shard_count: int, max_steps: int = 10
) -> DataFrame:
    """Assign a ``shard`` to each unique integer ``node`` of positive ``size`` using balanced label propagation.

    ``links`` holds undirected edges between ``node`` and ``neighbour``. Duplicate edges add weight;
    self-loops and edges to null or unknown nodes are ignored. Linked nodes start evenly distributed.
    In each step a node proposes a move to the shard with most of its neighbours, and moves are applied
    by gain per byte within quotas, so that no shard grows past the mean size. The assignment with the
    smallest edge cut is kept. Isolated nodes then fill the remaining capacity, smaller nodes last.
    """
    if shard_count < 1:
        raise ValueError("shard_count must be positive.")
    with Scratch(nodes.sparkSession) as scratch:
        both_directions = stack(lit(2), "node", "neighbour", "neighbour", "node").alias(
            "node", "neighbour"
        )
        edges = scratch.stage(
            links.where(col("node") != col("neighbour")).select(both_directions)
        )
        endpoints = edges.select("node", lit(True).alias("linked")).distinct()
        nodes = scratch.stage(
            nodes.select("node", "size").join(endpoints, "node", "left")
        )
        node_count, total_size = nodes.select(
            count("*"), coalesce(F.sum("size"), lit(0))
        ).first()
        capacity = total_size / shard_count
        block_count = _block_count(node_count)

        linked_nodes = nodes.where("linked")
        isolated_nodes = nodes.where(isnull("linked"))
        # Add self-loops so that the join that looks up neighbours' shards also returns the node's own.
        edges_with_loops = edges.union(
            linked_nodes.select("node", col("node").alias("neighbour"))
        )
        initial_assignments = _assign_by_capacity(
            linked_nodes, [1.0] * shard_count, block_count
        )
        assignments = _propagate_labels(
            initial_assignments,
            edges_with_loops,
            capacity,
            block_count,
            max_steps,
            scratch,
        )

        def assign_isolated(assigned: DataFrame, condition: Column) -> DataFrame:
            return _assign_by_capacity(
                isolated_nodes.where(condition),
                _get_remaining_capacities(assigned, capacity, shard_count),
                block_count,
            )

        is_large = col("size") > total_size / max(node_count, 1)
        assignments = assignments.union(
            scratch.stage(assign_isolated(assignments, is_large))
        )
        return stage(assignments.union(assign_isolated(assignments, ~is_large)))


def _block_count(row_count: int) -> int:
    """Return about sqrt(n) blocks for n rows, which keeps both levels of a running total small."""
    return math.isqrt(row_count) + 1


def _get_remaining_capacities(
    assignments: DataFrame, capacity: float, shard_count: int
) -> list[float]:
    shard_sizes = dict(assignments.groupBy("shard").sum("size").collect())
    return [
        max(0.0, capacity - shard_sizes.get(shard, 0)) for shard in range(shard_count)
    ]


def _assign_by_capacity(
    nodes: DataFrame, capacities: list[float], block_count: int
) -> DataFrame:
    """Order nodes by hash and range-partition them by cumulative size, in proportion to ``capacities``."""
    cumulative_sizes = running_totals(
        nodes,
        [],
        [xxhash64("node"), "node"],
        ["size"],
        pmod(xxhash64("node"), block_count),
    )
    midpoint = (
        (col("size_running") - col("size") / 2) / col("size_total") * sum(capacities)
    )
    lower_bounds = lit([0.0, *accumulate(capacities[:-1])])

    def bisect(shard: Column, step: Column) -> Column:
        return when(
            get(lower_bounds, shard + step) <= midpoint, shard + step
        ).otherwise(shard)

    steps = lit([2**bit for bit in reversed(range(len(capacities).bit_length()))])
    return cumulative_sizes.select(
        "node", "size", aggregate(steps, lit(0), bisect).alias("shard")
    )


def _propagate_labels(
    assignments: DataFrame,
    edges: DataFrame,
    capacity: float,
    block_count: int,
    max_steps: int,
    scratch: Scratch,
) -> DataFrame:
    best_assignments = assignments
    best_cut_size = math.inf
    best_step = 0
    for step in range(max_steps + 1):
        proposals = scratch.stage(_propose_moves(assignments, edges, step))
        quotas = scratch.stage(_compute_move_quotas(proposals, capacity))
        cut_size = quotas.select(F.sum("cut")).first()[0] or 0
        if cut_size < best_cut_size:
            best_assignments = proposals.select(_ASSIGNMENT_COLUMNS)
            best_cut_size = cut_size
            best_step = step
        if cut_size == 0 or step in (max_steps, best_step + _MAX_STALLED_STEPS):
            break
        assignments = _apply_moves(proposals, quotas, block_count)
    return best_assignments


def _propose_moves(assignments: DataFrame, edges: DataFrame, step: int) -> DataFrame:
    """Return each node's assignment, ``cut`` edge count, target shard (``wanted``) and cut reduction (``gain``).

    A node with no gain targets its current shard. Two neighbours that kept swapping shards would
    never converge, so steps alternate between following only neighbours with smaller ids and only
    those with larger ids.
    """
    node = col("node")
    neighbour = col("neighbour")
    neighbour_shards = edges.join(
        assignments.withColumnRenamed("node", "neighbour"), "neighbour"
    )
    votes = neighbour_shards.groupBy("node", "shard").agg(
        count_if(neighbour != node).alias("votes"),
        bool_or(neighbour > node if step % 2 else neighbour < node).alias("allowed"),
        F.max(when(neighbour == node, col("size"))).alias("size"),
    )
    is_other_shard = isnull("size")
    candidate = struct("votes", xxhash64("node", "shard").alias("tie"), "shard")
    vote_summary = votes.groupBy("node").agg(
        F.max(when(~is_other_shard, struct("votes", "size", "shard"))).alias("home"),
        F.max(when(is_other_shard & col("allowed"), candidate)).alias("best"),
        F.sum(when(is_other_shard, col("votes"))).alias("cut"),
    )
    gain = greatest(col("best.votes") - col("home.votes"), lit(0))
    target_shard = when(gain > 0, col("best.shard")).otherwise(col("home.shard"))
    known_nodes = vote_summary.where(isnotnull("home"))
    return known_nodes.select(
        "node",
        "home.size",
        "home.shard",
        "cut",
        target_shard.alias("wanted"),
        gain.alias("gain"),
    )


def _compute_move_quotas(proposals: DataFrame, capacity: float) -> DataFrame:
    """Compute each shard pair's ``quota``: the matching reverse flow plus a share of the target's free capacity.

    There is at most one row per shard pair regardless of node count, so a single task is enough.
    """
    zero = lit(0).cast("long")
    forward = ["shard", "wanted", "size", zero, "cut"]
    reverse = ["wanted", "shard", zero, "size", zero]
    both_directions = stack(lit(2), *forward, *reverse).alias(
        *_SHARD_PAIR_KEY, "flow", "back", "cut"
    )
    sums = (F.sum(name).alias(name) for name in ("flow", "back", "cut"))
    flows = (
        proposals.withColumn("size", col("size").cast("long"))
        .select(both_directions)
        .groupBy(_SHARD_PAIR_KEY)
        .agg(*sums)
        .coalesce(1)
    )

    target_window = Window.partitionBy("wanted")
    free_capacity = capacity - F.sum("back").over(target_window)
    inflow = F.sum(when(col("shard") != col("wanted"), col("flow"))).over(target_window)
    quota = least("flow", "back") + try_divide("flow", inflow) * free_capacity
    return flows.select(*_SHARD_PAIR_KEY, "cut", quota.alias("quota"))


def _apply_moves(
    proposals: DataFrame, quotas: DataFrame, block_count: int
) -> DataFrame:
    """Return the next assignments, applying the moves with the highest gain per byte up to each shard pair's quota."""
    priority = floor(log2(col("size") / col("gain"))) * block_count + pmod(
        xxhash64("node"), block_count
    )
    ranked_moves = running_totals(
        proposals.where(col("gain") > 0), _SHARD_PAIR_KEY, ["node"], ["size"], priority
    )
    moves_with_quotas = join_skewed(ranked_moves, quotas.drop("cut"), _SHARD_PAIR_KEY)
    new_shard = when(col("size_running") <= col("quota"), col("wanted")).otherwise(
        col("shard")
    )
    unchanged = proposals.where(col("gain") == 0).select(_ASSIGNMENT_COLUMNS)
    return unchanged.union(
        moves_with_quotas.withColumn("shard", new_shard).select(_ASSIGNMENT_COLUMNS)
    )
