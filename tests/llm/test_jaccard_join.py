import random
from collections import Counter
from itertools import combinations

import pytest

from overbank.llm import jobs
from overbank.llm.components import connected_components
from overbank.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from overbank.llm.prefix_join import PrefixJoin
from overbank.sources.workspace import Scratch
from tests.llm.support import (
    row_multiset,
    documents,
    lower_ascii,
    edge_case_documents,
    random_text,
    runs,
    split_on_whitespace,
)
from tests.support import create_df, read_input_rows, collect_sorted_tuples

REPORT_COLUMNS = "doc_id", "n_shingles", "component_id", "n_links"


def shingles(text, ngram_size=5):
    words = split_on_whitespace(lower_ascii(text))
    return frozenset(runs(words, min(ngram_size, len(words)) or 1))


def brute_force_similar_pairs(shingle_sets, threshold_pct=80):
    for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2):
        if (
            100 * min(len(left), len(right))
            >= threshold_pct * max(len(left), len(right))
            > 0
        ):
            overlap = len(left & right)
            if 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap):
                yield a, b, overlap / (len(left) + len(right) - overlap)


def classes(rows):
    shingle_sets = [frozenset(map(hash, shingles(text))) for _, text in rows]
    components = [{index} for index in range(len(rows))]
    degree = Counter()
    for a, b, _ in brute_force_similar_pairs(shingle_sets):
        degree.update([a, b])
        if components[a] is not components[b]:
            for index in (merged := components[a] | components[b]):
                components[index] = merged
    for index, (doc_id, _) in enumerate(rows):
        member_ids = [
            rows[member][0]
            for member in components[index]
            if rows[member][0] is not None
        ]
        yield doc_id, len(shingle_sets[index]), min(member_ids, default=None), degree[
            index
        ]


def apply_random_edits(text, rng, num_edits, vocab_size=5000):
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = [
            f"w{rng.randrange(vocab_size)}"
        ] * rng.randrange(2)
    return " ".join(words)


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_match_brute_force_with_small_cells(
    spark, many_partitions, count_links
):
    rng = random.Random(5)
    long_doc_words = random_text(7, 600).split()
    rows = [
        *edge_case_documents(),
        *(
            (doc_id, apply_random_edits(random_text(1, 120), rng, doc_id % 6))
            for doc_id in range(150)
        ),
        *(
            (400 - step, " ".join(long_doc_words[10 * step : 10 * step + 104]))
            for step in range(40)
        ),
        (500, random_text(2, 104)),
        (501, random_text(2, 84)),
        (502, random_text(3, 104)),
        (503, random_text(3, 83)),
        (504, "ONE"),
        (505, "one one"),
        (506, "É"),
        (507, "é"),
        (508, apply_random_edits(random_text(905, 30_000), rng, 200)),
        (509, "la\tLA la\nla la"),
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), cell_shingles=3000, count_links=count_links
    )
    column_slice = slice(None if count_links else -1)
    assert row_multiset(clusters_df, *REPORT_COLUMNS[column_slice]) == Counter(
        row[column_slice] for row in classes(rows)
    )


def test_deduplicates_dense_cluster_without_all_pairs_comparison(spark, monkeypatch):
    visit_counts = []
    original_verify = PrefixJoin._verify

    def verify_spy(prefix_join, visits_df, *args):
        visit_counts.append(visits_df.count())
        return original_verify(prefix_join, visits_df, *args)

    monkeypatch.setattr(PrefixJoin, "_verify", verify_spy)
    docs_df = documents(
        spark,
        [(doc_id, f"{random_text(1, 60)} page{doc_id}") for doc_id in range(5000)],
    )
    assert collect_sorted_tuples(
        drop_near_duplicates(docs_df, cell_shingles=6000), "doc_id"
    ) == [(0,)]
    assert sum(visit_counts) < 4 * 5000


@pytest.mark.parametrize(("width", "percent"), [(1, 50), (2, 80)])
def test_returns_each_similar_set_pair_once(spark, width, percent):
    rng = random.Random(width)
    texts = [
        apply_random_edits(
            random_text(seed % 8, 12 + 4 * (seed % 8), 60), rng, seed % 7, 60
        )
        for seed in range(400)
    ]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, enumerate(texts)), width, percent, cell_shingles=1500
    )
    sets_by_id = {
        set_id: shingles(texts[doc_id], width)
        for doc_id, set_id in members_df.collect()
    }
    distinct_sets = list({shingles(text, width) for text in texts})
    expected = [
        (frozenset([distinct_sets[a], distinct_sets[b]]), jaccard)
        for a, b, jaccard in brute_force_similar_pairs(distinct_sets, percent)
    ]
    assert len(sets_by_id) == len(distinct_sets) and len(expected) > 200
    assert Counter(
        (frozenset([sets_by_id[a], sets_by_id[b]]), jaccard)
        for a, b, jaccard in pairs_df.collect()
    ) == Counter(expected)


def test_long_shuffled_chain_forms_one_connected_component(spark):
    nodes = random.Random(6).sample(range(10, 210), 200)
    edges_df = create_df(
        spark, "a bigint, b bigint", [*zip(nodes, nodes[1:]), (1, 2), (2, 1), (3, 3)]
    )
    with Scratch(spark) as scratch:
        assert collect_sorted_tuples(connected_components(edges_df, scratch)) == [
            (2, 1),
            *((node, 10) for node in range(11, 210)),
        ]


def test_empty_input_returns_no_rows(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicates_job_clusters_every_document(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    assert row_multiset(
        jobs.near_duplicates(spark, corpus_dir), *REPORT_COLUMNS
    ) == Counter(classes(rows))
