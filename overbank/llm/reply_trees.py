"""Flatten reply trees into linear conversations."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    nanvl,
    sort_array,
    struct,
    when,
)

from overbank.operators.relational import first_per_key
from overbank.sources.workspace import Scratch, stage

_MESSAGE_KEY = ["tree_id", "message_id"]
_BRANCH_KEY = ["tree_id", "leaf_id"]


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` to messages whose parent is the previous turn.

    Null turns sort last, and ties are broken by role and then text. Duplicate rows are kept.
    """
    turn_window = Window.partitionBy("conv_id").orderBy(
        *map(asc_nulls_last, ["turn", "role", "text"])
    )
    row_number = F.row_number().over(turn_window)
    return turns.select(
        col("conv_id").alias("tree_id"),
        row_number.alias("message_id"),
        when(row_number > 1, row_number - 1).alias("parent_id"),
        "role",
        "text",
        lit(None).cast("double").alias("score"),
    )


def select_top_branches(messages: DataFrame, per_tree: int | None = 1) -> DataFrame:
    """Select the top ``per_tree`` root-to-leaf paths of each tree, or all paths if it is ``None``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``.
    Branches are ranked by mean message score, then by length, then by lowest leaf id.
    Returns ``tree_id``, ``leaf_id``, a 1-based ``branch_rank``, ``score`` and the ordered ``turns``.
    Paths are built from ids alone, and text is joined only to the selected branches.

    Null and NaN scores are ignored, and a branch with no scores ranks last. A message with a null or
    missing parent is a root. A null ``tree_id`` is treated as a regular key. Rows with the same ids
    are deduplicated, keeping the highest score. Messages with a null id, and those in or descending
    from a cycle, are dropped. Roles and texts pass through unchanged, whether null, empty or long.
    Empty input returns no rows. Other columns are ignored.
    """
    valid_messages = messages.where(col("message_id").isNotNull()).select(
        struct("tree_id").alias("tree_id"),
        "message_id",
        "parent_id",
        "role",
        "text",
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
    )
    dedup_order = [isnull("score"), -col("score"), "parent_id", "role", "text"]
    with Scratch(messages.sparkSession) as scratch:
        nodes = scratch.stage(first_per_key(valid_messages, _MESSAGE_KEY, dedup_order))
        steps = _build_leaf_paths(nodes, scratch)
        top_branches = _rank_branches(steps, nodes)
        if per_tree is not None:
            top_branches = top_branches.where(col("branch_rank") <= per_tree)

        branch_messages = _shuffle_join(
            _shuffle_join(steps, top_branches, _BRANCH_KEY),
            nodes.select(*_MESSAGE_KEY, "role", "text"),
            _MESSAGE_KEY,
        )
        turn = struct(
            (-col("height")).alias("place"), struct("role", "text").alias("turn")
        )
        branches = branch_messages.groupBy(*_BRANCH_KEY, "branch_rank", "score").agg(
            sort_array(collect_list(turn))["turn"].alias("turns")
        )
        return stage(branches.withColumn("tree_id", col("tree_id.tree_id")))


def _build_leaf_paths(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per message on each leaf-to-root path, with its ``height`` above the leaf.

    Uses pointer jumping: each self-join doubles the span of ``jumps`` and the path length, so a
    thread of depth d takes log2(d) joins. Each iteration stages its paths and jumps as one table.
    """
    parents = nodes.select("tree_id", col("message_id").alias("ancestor"))
    edges = nodes.select(*_MESSAGE_KEY, col("parent_id").alias("ancestor"))
    edges = scratch.stage(
        _shuffle_join(edges, parents, ["tree_id", "ancestor"], "left_semi")
    )
    internal_nodes = edges.select("tree_id", col("ancestor").alias("message_id"))
    leaves = _shuffle_join(nodes, internal_nodes, _MESSAGE_KEY, "left_anti")
    path_parts = [
        scratch.stage(
            leaves.select(
                *_MESSAGE_KEY,
                col("message_id").alias("leaf_id"),
                lit(0).alias("height"),
            )
        )
    ]

    jumps, distance, previous_count = edges, 1, None
    # Jumps run out unless there is a cycle, in which case their count stops decreasing.
    while (jump_count := jumps.count()) not in (0, previous_count):
        new_steps = _shuffle_join(
            reduce(DataFrame.unionByName, path_parts), jumps, _MESSAGE_KEY
        )
        new_steps = new_steps.withColumns(
            {"message_id": col("ancestor"), "height": col("height") + distance}
        )
        next_hops = jumps.select("tree_id", col("message_id").alias("via"), "ancestor")
        doubled_jumps = _shuffle_join(
            jumps.withColumnRenamed("ancestor", "via"), next_hops, ["tree_id", "via"]
        ).drop("via")
        combined = scratch.stage(
            new_steps.drop("ancestor").unionByName(
                doubled_jumps, allowMissingColumns=True
            )
        )
        path_parts.append(combined.where(col("height").isNotNull()).drop("ancestor"))
        jumps = combined.where(col("ancestor").isNotNull()).select(*edges.columns)
        distance = 2 * distance
        previous_count = jump_count

    steps = reduce(DataFrame.unionByName, path_parts)
    return (
        _shuffle_join(steps, jumps, _MESSAGE_KEY, "left_anti") if jump_count else steps
    )


def _shuffle_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Force a sort-merge join: ids compress so well that a seemingly small broadcast could exhaust driver memory."""
    return left.join(right.hint("merge"), keys, how)


def _rank_branches(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    scored_steps = _shuffle_join(
        steps, nodes.select(*_MESSAGE_KEY, "score"), _MESSAGE_KEY
    )
    branches = scored_steps.groupBy(_BRANCH_KEY).agg(
        avg("score").alias("score"), count("*").alias("length")
    )
    # Round so that equal means stay tied regardless of floating-point summation order.
    order_by = [F.round("score", 9).desc_nulls_last(), desc("length"), "leaf_id"]
    return branches.withColumn(
        "branch_rank",
        F.row_number().over(Window.partitionBy("tree_id").orderBy(*order_by)),
    )
