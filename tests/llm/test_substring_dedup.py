import math
from collections import Counter

import numpy as np
import pytest

from overbank.llm import jobs
from overbank.llm.count_min import merge_and_estimate_counts
from overbank.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    runs,
    sha256,
    split_on_whitespace,
)
from tests.support import read_input_rows


def brute_force_dedup(rows, window_size):
    """Reference implementation: yield each document's ID, word count, removed positions and deduplicated text."""
    ranked_docs = [
        (math.inf if doc_id is None else doc_id, doc_id, split_on_whitespace(text))
        for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, words in ranked_docs:
        for window in runs(words, window_size):
            min_rank[window] = min(rank, min_rank.get(window, math.inf))
    for rank, doc_id, words in ranked_docs:
        starts = [
            start
            for start, window in enumerate(runs(words, window_size))
            if min_rank[window] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window_size)}
        deduped_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        yield doc_id, len(words), tuple(sorted(removed)), deduped_text


@pytest.mark.parametrize(("width", "block_bytes"), [(13, 1 << 22), (3, 5000)])
def test_dedup_matches_brute_force(spark, width, block_bytes):
    passage = random_text(1, 55)
    rows = [
        *edge_case_documents(),
        *(
            (
                doc_id,
                f"{random_text(doc_id, 30, 12)}\n{passage}\t{random_text(-doc_id - 99, doc_id % 20)}",
            )
            for doc_id in range(10, 90)
        ),
        (1000, "la " * 13),
        (1001, " ".join(passage.split()[:12])),
        (1002, passage.upper()),
        (1003, random_text(905, 30_000)[-2000:]),
        *((doc_id, passage) for doc_id in range(2000, 2040)),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), width, block_bytes
    ).collect()
    removed = [
        tuple(position for span in row.removed_spans for position in range(*span))
        for row in result
    ]
    actual = [
        (row.doc_id, row.n_words, positions, row.text)
        for row, positions in zip(result, removed)
    ]
    assert Counter(actual) == Counter(brute_force_dedup(rows, width))
    assert [row.n_removed for row in result] == list(map(len, removed))


def test_count_min_sketch_never_underestimates_and_rarely_overcounts_unique_windows():
    rng = np.random.default_rng(0)
    singletons, duplicates = (
        rng.integers(-(2**31), 2**31, size, np.int32) for size in (1_000_000, 50_000)
    )
    cells = np.concatenate([singletons, duplicates, duplicates])
    estimates = merge_and_estimate_counts(cells, np.ones(len(cells), np.int8))
    assert estimates.min() == 1 and estimates[len(singletons) :].min() == 2
    assert 0 < np.mean(estimates[: len(singletons)] > 1) < 0.01


def test_handles_empty_input_and_documents_shorter_than_window(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
    result = remove_repeated_passages(documents(spark, [(1, " a  b "), (2, None)]))
    assert row_multiset(result, "doc_id", "text", "n_words", "n_removed") == {
        (1, "a b", 2, 0): 1,
        (2, "", 0, 0): 1,
    }


def test_job_reports_every_document_and_scans_input_once(spark, corpus_dir, capsys):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    expected = [
        (doc_id, count, len(removed), sha256(text))
        for doc_id, count, removed, text in brute_force_dedup(rows, 13)
    ]
    result = jobs.report_repeated_passages(spark, corpus_dir)
    assert row_multiset(result) == Counter(expected)
    result.explain()
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("FileScan") == 1
