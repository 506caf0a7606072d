import random
import re
from collections import Counter, defaultdict

import pytest

from overbank.llm import jobs
from overbank.llm.decontamination import find_contamination
from overbank.llm.inverted_index import PositionalIndex
from tests.llm.support import (
    row_multiset,
    documents,
    lower_ascii,
    edge_case_documents,
    random_text,
    runs,
    sha256,
    with_clashing_columns,
)
from tests.support import create_df, read_input_rows, collect_sorted_tuples


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def brute_force_contamination(rows, items):
    """Yield each document's ID, word count, hit positions and matched item IDs using an exhaustive n-gram scan."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in runs(terms(text), min(13, len(terms(text))) or 1):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_item_ids = set()
        for ngram_size in ngram_sizes:
            for start, ngram in enumerate(runs(words, ngram_size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids_by_ngram[ngram] - {None}
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_item_ids)
        )


def benchmark(spark, items):
    return with_clashing_columns(create_df(spark, "item_id bigint, text string", items))


def test_contamination_matches_brute_force(spark, many_partitions):
    question = random_text(1, 30)
    items = [
        (1, question),
        (1, question),
        (10, question.upper().replace(" ", ", ")),
        (2, "Émile"),
        (3, "la " * 14),
        (4, "a short item"),
        (5, None),
        (6, "?!"),
        (None, random_text(909, 15)),
        (7, " ".join(random_text(905, 30_000).split()[-13:])),
        (8, random_text(907, 13)),
        (9, "a word that is nowhere"),
    ]
    rows = [
        *edge_case_documents(),
        (1, f"{random_text(2, 570)} {question}"),
        (2, f"{random_text(2, 571)} {question}"),
        (3, " ".join(question.split()[:12])),
        (4, "A_SHORT-item: émile, a short item! Émile a short"),
        (4, "A_SHORT-item: émile, a short item! Émile a short"),
    ]
    report = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    hit_positions = [
        tuple(position for span in row.hit_spans for position in range(*span))
        for row in report
    ]
    actual = [
        (row.doc_id, row.n_words, positions, tuple(row.item_ids))
        for row, positions in zip(report, hit_positions)
    ]
    assert Counter(actual) == Counter(brute_force_contamination(rows, items))
    assert [row.n_hit for row in report] == list(map(len, hit_positions))
    contaminated_by_id = {row.doc_id: row.contaminated for row in report}
    assert [contaminated_by_id[doc_id] for doc_id in (1, 2, 3, 900, 904, 905)] == [
        True,
        False,
        False,
        False,
        True,
        False,
    ]


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_finds_all_phrase_and_proximity_matches(spark, tmp_path, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcdef", weights=[9, 6, 4, 2, 1, 1], k=80) for _ in range(12)]
    phrases = [
        rng.choices("abcdef", k=length) for length in (0, 1, 2, 2, 3, 3, 3, 4, 4, 5)
    ] + [list("aaa"), list("az")]
    expected = []
    for phrase_id, phrase in enumerate(phrases):
        pattern = re.compile(".*?".join(phrase))
        for doc_id, text in enumerate(texts):
            matches = (
                pattern.match("".join(text), start, start + len(phrase) + slop)
                for start in range(len(text))
            )
            expected += [
                (phrase_id, doc_id, *match.span())
                for match in matches
                if match and phrase
            ]

    PositionalIndex.build(
        documents(spark, enumerate(map(" ".join, texts))), str(tmp_path / "index")
    )
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.proximity_matches(
        create_df(spark, "phrase_id int, terms array<string>", enumerate(phrases)), slop
    )
    assert len(expected) > 100
    assert row_multiset(
        matches_df, "phrase_id", "doc_key.id", "start", "end"
    ) == Counter(expected)
    assert index.lookup("f").count() == sum(text.count("f") for text in texts)


def test_handles_empty_documents_or_benchmark(spark):
    assert find_contamination(
        documents(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    report_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert collect_sorted_tuples(
        report_df, "doc_id", "n_words", "n_hit", "contaminated"
    ) == [(1, 2, 0, False)]


def test_contamination_job_reports_every_document(spark, corpus_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_input_rows(corpus_dir, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(corpus_dir, "benchmark")
    ]
    expected = [
        (
            doc_id,
            num_words,
            len(hits),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            0 < num_words <= 20 * len(hits),
        )
        for doc_id, num_words, hits, item_ids in brute_force_contamination(rows, items)
    ]
    assert any(contaminated for *_, contaminated in expected)
    assert row_multiset(
        jobs.report_benchmark_contamination(spark, corpus_dir)
    ) == Counter(expected)
