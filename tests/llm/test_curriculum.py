import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from overbank.llm import jobs
from overbank.llm.curriculum import plan_curriculum, build_ramp_schedule
from tests.llm.support import row_multiset, split_on_whitespace, with_clashing_columns
from tests.support import create_df, read_input_rows

SCHEDULE_SCHEMA = "source string, progress double, weight double"


def create_doc_sizes_df(spark, rows):
    return with_clashing_columns(
        create_df(spark, "doc_id bigint, source string, tokens bigint", rows)
    )


def compute_capped_allocation(sizes, weights):
    """Allocate 150% of the total size by weight, capping each source at twice its size and redistributing the excess."""
    capped = set()
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(
            2 * sizes[source] for source in capped
        )
        uncapped_weight = sum(
            weight for source, weight in weights.items() if source not in capped
        )
        targets = {
            source: (
                2 * sizes[source]
                if source in capped
                else remaining_budget * weights[source] / uncapped_weight
            )
            for source in sizes
        }
        if not (
            over_cap := {
                source for source in sizes if targets[source] > 2 * sizes[source]
            }
        ):
            return targets
        capped |= over_cap


def test_sampling_follows_each_source_schedule(spark, many_partitions):
    rng = random.Random(3)
    knots = {
        "rising": [(0, 0), (1, 4)],
        "tent": [(0.25, 1), (0.5, 5), (0.6, 0), (0.9, 0), (1, 1)],
        None: [(0.5, 9)],
    }
    doc_counts = {"rising": 1500, "tent": 1200, None: 300, "unweighted": 50}
    rows = [
        (None, source, rng.randrange(1, 40))
        for source, count in doc_counts.items()
        for _ in range(count)
    ]
    rows = [(doc_id, *row[1:]) for doc_id, row in enumerate(rows)]
    edge_case_knots = [
        ("tent", None, 1),
        ("tent", 0.7, -1),
        ("tent", 0.8, math.nan),
        ("tent", 2, 1),
        ("tent", 0.5, 5),
    ]
    schedule_df = create_df(
        spark,
        SCHEDULE_SCHEMA,
        [(name, *knot) for name in knots for knot in knots[name]] + edge_case_knots,
    )
    plan = plan_curriculum(
        create_doc_sizes_df(spark, rows), schedule_df, col("tokens"), col("doc_id")
    )

    progress = np.linspace(0, 1, 100_001)
    cum_weights = {
        name: np.cumsum(np.interp(progress, *zip(*points))) / len(progress)
        for name, points in knots.items()
    }
    sizes = {
        name: sum(size for _, source, size in rows if source == name)
        for name in doc_counts
    }
    targets = compute_capped_allocation(
        sizes,
        {name: curve[-1] for name, curve in cum_weights.items()} | {"unweighted": 0},
    )
    assert dict(row_multiset(plan.sources, "source", "target").keys()) == pytest.approx(
        targets, rel=1e-4
    )
    assert targets[None] == 2 * sizes[None]

    samples = (
        plan.draws.join(plan.rows.drop("size"), "row_id").orderBy("step").collect()
    )
    assert [row.step for row in samples] == list(range(len(samples)))
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    sampled_tokens = Counter()
    for row in samples:
        expected_tokens = (
            np.interp(row.position, progress, cum_weights[row.source])
            / cum_weights[row.source][-1]
            * targets[row.source]
        )
        assert sampled_tokens[row.source] + row.size / 2 == pytest.approx(
            expected_tokens, abs=3
        )
        sampled_tokens[row.source] += row.size
    assert {name: sampled_tokens[name] for name in targets} == pytest.approx(
        targets, abs=21
    )
    assert [row.doc_id for row in plan.training_rows().collect()] == [
        row.row.doc_id for row in samples
    ]


def test_sampling_handles_nulls_duplicates_and_extreme_sizes(spark):
    rows = [
        (None, None, 5),
        (1, None, 5),
        (1, None, 5),
        (2, "a", None),
        (3, "a", 0),
        (4, "b", -3),
        (5, "c", 10**12),
    ]
    docs_df = create_doc_sizes_df(spark, rows)
    mixed_df = plan_curriculum(
        docs_df, build_ramp_schedule(docs_df, [1]), col("tokens"), col("doc_id"), 9.0
    ).training_rows()
    assert mixed_df.columns == docs_df.columns
    assert row_multiset(mixed_df, "doc_id") == {(None,): 2, (1,): 4, (5,): 2}


def test_empty_input_returns_no_training_rows(spark):
    docs_df = create_doc_sizes_df(spark, [])
    assert (
        plan_curriculum(
            docs_df, build_ramp_schedule(docs_df, [1]), col("tokens"), col("doc_id")
        )
        .training_rows()
        .isEmpty()
    )


def test_source_mix_job_meets_targets_and_is_deterministic(
    spark, corpus_dir, configure
):
    doc_lengths = defaultdict(dict)
    for row in read_input_rows(corpus_dir, "documents"):
        doc_lengths[row["source"]][row["doc_id"]] = len(
            split_on_whitespace(row["text"])
        )
    sizes = {source: sum(lengths.values()) for source, lengths in doc_lengths.items()}
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_allocation(
        sizes,
        {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)},
    )

    result = jobs.report_source_mix(spark, corpus_dir).collect()
    sampled_words = Counter()
    assert len(result) == sum(map(len, doc_lengths.values()))
    for row in result:
        assert (row.size, row.source_size) == (
            doc_lengths[row.source][row.doc_id],
            sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source]) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - targets[source])
        <= max(doc_lengths[source].values()) / 2
        for source in sizes
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert row_multiset(jobs.report_source_mix(spark, corpus_dir)) == Counter(
        map(tuple, result)
    )
