from collections import Counter

from overbank.llm import jobs
from overbank.llm.quality_rules import QualityThresholds, apply_quality_rules
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_documents,
    random_text,
    runs,
    split_on_whitespace,
)
from tests.support import read_input_rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_expected_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngram_counts = Counter(runs(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def generate_digit_free_text(seed, num_words):
    """Generate random text without digits, so distinct lines stay distinct after line normalisation."""
    return random_text(seed, num_words).translate(
        str.maketrans("0123456789", "abcdefghij")
    )


def test_metrics_match_reference_implementation(spark):
    repeated_phrase = random_text(1, 15)
    rows = [
        *edge_case_documents(),
        (1, f"{repeated_phrase} {random_text(2, 70)} {repeated_phrase}"),
        (2, f"{repeated_phrase} {random_text(2, 69)} {repeated_phrase}"),
        (3, "a <b> & c\n\n \na <b> & c\na <b> & c \n \n#*$%|"),
        (4, "x " * 8),
        (5, "x " * 9),
        (6, random_text(6, 20)),
        (7, random_text(7, 20_000, 3)),
        (8, f"{repeated_phrase} {random_text(8, 300_000)} {repeated_phrase}"),
    ]
    assert row_multiset(
        apply_quality_rules(documents(spark, rows)), *METRIC_COLUMNS
    ) == Counter(compute_expected_metrics(*row) for row in rows)


def test_removes_per_host_boilerplate_and_rejects_depleted_documents(
    spark, many_partitions
):
    boilerplate = generate_digit_free_text(0, 25)
    rows = [
        *(
            (
                doc_id,
                f"Page {doc_id}: MENU\n\n{generate_digit_free_text(doc_id, 30)}\n{boilerplate}",
                None,
            )
            for doc_id in range(1, 7)
        ),
        (7, f"page 70 - menu\n{boilerplate}\nlittle else", None),
        (8, f"Page 8: MENU\n{generate_digit_free_text(8, 30)}", "elsewhere"),
        *(
            (doc_id, generate_digit_free_text(99, 30), "copies")
            for doc_id in range(10, 30)
        ),
        *(
            (
                doc_id,
                f"{boilerplate}\n{generate_digit_free_text(doc_id, 30)}",
                "at the limit",
            )
            for doc_id in range(30, 35)
        ),
    ]
    result = apply_quality_rules(documents(spark, rows + rows[:1])).collect()
    rows_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) + 1
    first_doc = rows_by_id[1]
    assert (
        first_doc.clean_text,
        first_doc.removed_lines,
        first_doc.n_removed_words,
    ) == (f"\n{generate_digit_free_text(1, 30)}", [0, 3], 28)
    assert (
        rows_by_id[7].clean_text,
        rows_by_id[7].depleted,
        rows_by_id[7].base_failed,
    ) == ("little else", True, False)
    assert [row.doc_id for row in result if not row.kept] == [7]
    assert all(
        rows_by_id[doc_id].clean_text == text for doc_id, text, _ in rows if doc_id >= 8
    )


def test_boilerplate_threshold_for_large_host_uses_line_share_up_to_ceiling(spark):
    doc_frequencies = {"seven times": 7, "twelve times": 12}
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    generate_digit_free_text(doc_id, 25),
                    *(
                        line
                        for line, count in doc_frequencies.items()
                        if doc_id < count
                    ),
                ]
            ),
        )
        for doc_id in range(100)
    ]
    for thresholds in (
        QualityThresholds(max_line_share=0.1),
        QualityThresholds(max_line_share=0.5, line_documents_ceiling=11),
    ):
        assert row_multiset(
            apply_quality_rules(documents(spark, rows), limits=thresholds),
            "n_removed_words",
        ) == {(2,): 12, (0,): 88}


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).isEmpty()


def test_quality_rules_job_reports_metrics_and_keeps_most_documents_passing_base_rules(
    spark, corpus_dir
):
    result = jobs.report_quality_rules(spark, corpus_dir).collect()
    expected = Counter(
        compute_expected_metrics(row["doc_id"], row["text"])
        for row in read_input_rows(corpus_dir, "documents")
    )
    assert (
        Counter(tuple(row[name] for name in METRIC_COLUMNS) for row in result)
        == expected
    )
    outcome_counts = Counter((row.base_failed, row.kept) for row in result)
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.02 * outcome_counts[False, True]
    )
