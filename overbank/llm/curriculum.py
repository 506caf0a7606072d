"""Mix data sources using weights that vary over the course of training. Runs entirely in the JVM."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    element_at,
    explode,
    get,
    greatest,
    isnull,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    sqrt,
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


@dataclass(frozen=True)
class Curriculum:
    """The sampling plan returned by ``plan_curriculum``.

    ``rows`` holds each input ``row`` as a struct, with its ``row_id``, ``source`` and ``size``.
    ``sources`` holds each source's ``source_size``, integrated ``weight`` and ``target`` token count.
    ``draws`` has one row per training sample: ``row_id``, ``size``, zero-based ``epoch``,
    ``position`` in training from 0 to 1, and ``step``, its consecutive rank by position.
    """

    rows: DataFrame
    sources: DataFrame
    draws: DataFrame

    def training_rows(self) -> DataFrame:
        """Return one row per sample, with the original input columns, range-sorted into training order."""
        samples = self.rows.select("row_id", "row").join(
            self.draws.select("row_id", "step"), "row_id"
        )
        return samples.orderBy("step").select("row.*")


def plan_curriculum(
    df: DataFrame,
    schedule: DataFrame,
    size: Column,
    row_key: Column,
    budget_ratio: float = 1.5,
    max_epochs: int = 2,
    seed: int = 42,
) -> Curriculum:
    """Plan how often and when each row is sampled during training.

    ``df`` needs a ``source`` column. ``size`` is a row's token count, and ``row_key`` seeds its shuffle
    order so that runs are reproducible. ``schedule`` gives each ``source`` a ``weight`` at ``progress``
    knots from 0 to 1. Weights are linearly interpolated between knots and held constant outside them.

    The budget, ``budget_ratio`` times the total token count, is allocated to sources in proportion to
    their integrated weights. Each source is capped at ``max_epochs`` times its size, and the excess is
    redistributed by weight. Sources are reshuffled every epoch, and whole rows are sampled until the
    target is met to within half a row. A sample's position is the progress at which the source's
    cumulative demand (its schedule scaled to its target) reaches the midpoint of that row.

    A null source is treated as a regular source. Sources with no weight and rows with a null or
    non-positive size are never sampled. Duplicate rows are sampled independently, rows are never
    truncated, and ties are broken by shuffle order. Knots at the same progress are averaged; null,
    negative and non-finite knots are ignored. Empty input produces no samples. Other columns pass
    through unchanged.
    """
    token_count = greatest(size.cast("long"), lit(0)).alias("size")
    wrapped = df.select(
        struct("*").alias("row"),
        "source",
        token_count,
        xxhash64(row_key, lit(seed)).alias("seed"),
    )
    wrapped = with_row_ids(wrapped)
    with Scratch(df.sparkSession) as scratch:
        sizes = wrapped.groupBy("source").agg(
            F.sum("size").alias("source_size"), count("*").alias("source_rows")
        )
        weighted_sources = scratch.stage(
            join_skewed(
                sizes, _integrate_schedule(schedule), ["source"], "left"
            ).fillna(0, "weight")
        )
        sources = stage(
            _allocate_token_budget(weighted_sources, budget_ratio, max_epochs)
        )
        samples = scratch.stage(_sample_rows(wrapped, sources, max_epochs))
        ranked_samples = number_rows(
            samples, [], ["position", "shuffle", "row_id", "epoch"], "step"
        )
        allocations = sources.select("source", "source_size", "weight", "target")
        return Curriculum(
            wrapped.drop("seed"), allocations, stage(ranked_samples.drop("shuffle"))
        )


def build_ramp_schedule(df: DataFrame, mean_weights: Sequence[float]) -> DataFrame:
    """Build a schedule that starts uniform and ramps linearly so that each source averages its mean weight.

    ``mean_weights`` are assigned round-robin to the sources in ``df``, sorted by code point with nulls last.
    """
    sources = df.select("source", isnull("source").alias("missing")).distinct()
    ranked = number_rows(sources, [], ["missing", "source"], "rank")
    mean = get(
        lit([float(weight) for weight in mean_weights]),
        (col("rank") % len(mean_weights)).cast("int"),
    )
    start_weight = lit(float(min(mean_weights)))
    knots = create_map(lit(0.0), start_weight, lit(1.0), 2 * mean - start_weight)
    return ranked.select("source", explode(knots).alias("progress", "weight"))


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's integrated ``weight`` and linear ``segments``, with the cumulative area ``before`` each."""
    progress = col("progress").cast("double")
    weight = col("weight").cast("double")
    valid_knots = schedule.where(
        progress.between(0, 1) & (weight >= 0) & (weight < math.inf)
    )
    knots = valid_knots.groupBy("source", progress.alias("progress")).agg(
        avg(weight).alias("weight")
    )

    source_window = Window.partitionBy("source").orderBy("progress")
    intervals = knots.withColumns(
        {
            "lead_in": when(row_number().over(source_window) == 1, progress).otherwise(
                0.0
            ),
            "until": lead("progress", 1, 1.0).over(source_window),
            "end_weight": coalesce(lead("weight").over(source_window), "weight"),
        }
    )
    lead_in_cols = [lit(0.0), "lead_in", "weight"]
    interval_cols = ["progress", "until", "end_weight"]
    stacked_cols = stack(lit(2), *lead_in_cols, *interval_cols).alias(
        "progress", "until", "end_weight"
    )
    segments = intervals.select("source", "weight", stacked_cols)
    width = col("until") - progress
    segments = segments.withColumn(
        "area", width * (weight + col("end_weight")) / 2
    ).where(col("area") > 0)
    preceding_area = coalesce(
        F.sum("area").over(source_window.rowsBetween(Window.unboundedPreceding, -1)),
        lit(0.0),
    )
    segments = segments.withColumns(
        {"before": preceding_area, "slope": (col("end_weight") - weight) / width}
    )
    sorted_segments = sort_array(
        collect_list(struct("progress", "weight", "slope", "before"))
    )
    return segments.groupBy("source").agg(
        F.sum("area").alias("weight"), sorted_segments.alias("segments")
    )


def _allocate_token_budget(
    sources: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps, in one pass over any number of sources.

    Sources reach their caps in order of cap / weight. For each source, assuming that only the preceding
    ones are capped gives a candidate tokens-per-weight rate for the rest. The true rate is the maximum.
    """
    sources = sources.withColumn("cap", col("source_size") * max_epochs)
    budget = budget_ratio * (sources.select(F.sum("source_size")).first()[0] or 0)
    weighted_sources = sources.where(col("weight") > 0).select(
        "source", "cap", "weight"
    )
    with_sort_key = weighted_sources.withColumn("urgency", -col("cap") / col("weight"))
    totals = running_totals(with_sort_key, [], ["urgency", "source"], ["cap", "weight"])
    capped_tokens = col("cap_total") - col("cap_running")
    tokens_per_weight = (
        totals.select(F.max((budget - capped_tokens) / col("weight_running"))).first()[
            0
        ]
        or 0.0
    )
    return sources.withColumn(
        "target", least(col("cap").cast("double"), col("weight") * tokens_per_weight)
    )


def _sample_rows(df: DataFrame, sources: DataFrame, max_epochs: int) -> DataFrame:
    non_empty_rows = df.where(col("size") > 0).select(
        "row_id", "source", "size", "seed"
    )
    active_sources = sources.where(col("target") > 0)
    epochs = least(ceil(col("target") / col("source_size")), lit(max_epochs)).cast(
        "int"
    )
    # Sum a source's n rows in sqrt(n) blocks of sqrt(n) rows, so that no task holds all of a large source.
    layout = active_sources.select(
        "source", epochs.alias("epochs"), ceil(sqrt("source_rows")).alias("blocks")
    )
    candidates = join_skewed(non_empty_rows, layout, ["source"])
    candidates = candidates.withColumn(
        "epoch", explode(sequence(lit(0), col("epochs") - 1))
    )
    candidates = candidates.withColumn("shuffle", xxhash64("seed", "epoch"))
    block_id = col("epoch") * col("blocks") + pmod("shuffle", "blocks")
    totals = running_totals(
        candidates, ["source"], ["shuffle", "row_id"], ["size"], block_id
    )

    target_fraction = (col("size_running") - col("size") / 2) / col("target")
    samples = (
        join_skewed(totals, active_sources, ["source"])
        .where(target_fraction < 1)
        .withColumn("demand", target_fraction * col("weight"))
    )
    started_segments = F.filter(
        "segments", lambda segment: segment["before"] <= col("demand")
    )
    position = _invert_schedule_integral(col("segment"), col("demand")).alias(
        "position"
    )
    return samples.withColumn("segment", element_at(started_segments, -1)).select(
        "row_id", "size", "epoch", "shuffle", position
    )


def _invert_schedule_integral(segment: Column, demand: Column) -> Column:
    """Return the progress at which the schedule's integral reaches ``demand``.

    Solves the quadratic in a form that remains valid when the slope is 0.
    """
    area = demand - segment["before"]
    end_weight = sqrt(
        greatest(segment["weight"] ** 2 + 2 * segment["slope"] * area, lit(0.0))
    )
    progress_offset = coalesce(
        try_divide(2 * area, segment["weight"] + end_weight), lit(0.0)
    )
    return least(segment["progress"] + progress_offset, lit(1.0))
