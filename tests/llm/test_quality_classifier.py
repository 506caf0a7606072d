import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from overbank.llm import jobs
from overbank.llm.crf import LinearChainCrf, forward_backward
from overbank.llm.quality_classifier import QualityModel, is_held_out
from overbank.llm.tables import load
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_documents,
    with_clashing_columns,
)
from tests.support import (
    write_input_tables,
    create_df,
    read_input_rows,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def model(spark, corpus_dir):
    return QualityModel.fit(
        load(spark, corpus_dir, "documents"), load(spark, corpus_dir, "labels")
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 9]
    sequences = [rng.normal(0, 4, length) for length in lengths]
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    log_partition = 0.0
    for emissions in sequences:
        label_sequences = np.array(list(product([0, 1], repeat=len(emissions))))
        weights = np.exp(
            [
                labels @ emissions + sum(transitions[pair] for pair in pairwise(labels))
                for labels in label_sequences
            ]
        )
        marginals += list(weights @ label_sequences / weights.sum())
        log_partition += np.log(weights.sum())
        for labels, weight in zip(label_sequences, weights):
            np.add.at(
                transition_counts, (labels[:-1], labels[1:]), weight / weights.sum()
            )
    result = forward_backward(
        np.concatenate(sequences),
        transitions,
        np.concatenate(list(map(np.arange, lengths))),
    )
    for actual, expected in zip(result, (marginals, transition_counts, log_partition)):
        np.testing.assert_allclose(actual, expected, rtol=1e-9)


def test_forward_backward_is_stable_on_long_sequence_with_extreme_emissions():
    emissions = np.tile([5000.0, -5000.0], 50_000)
    marginals, _, log_partition = forward_backward(
        emissions, 8 * np.eye(2), np.arange(len(emissions))
    )
    np.testing.assert_allclose(marginals, emissions > 0, atol=1e-9)
    assert np.isfinite(log_partition)


def test_crf_outperforms_per_item_baseline():
    rng = np.random.default_rng(1)
    labels = np.cumsum(rng.random(6000) < 0.05) % 2
    features = (labels + rng.normal(size=6000))[:, None]
    positions = np.arange(6000) % 100
    crf = LinearChainCrf.fit(
        features[:3000], labels[:3000], positions[:3000], l2=1.0, steps=50
    )
    crf_accuracy = np.mean(
        (crf.marginals(features[3000:], positions[3000:]) > 0.5) == labels[3000:]
    )
    assert crf_accuracy > np.mean((features[3000:, 0] > 0.5) == labels[3000:]) + 0.1


def test_classifies_lines_and_weights_document_score_by_line_length(
    spark, corpus_dir, model
):
    good_ids = {
        row["doc_id"]
        for row in read_input_rows(corpus_dir, "labels")
        if row["quality"] == 1
    }
    texts = [
        row["text"] or ""
        for row in read_input_rows(corpus_dir, "documents")
        if row["doc_id"] in good_ids
    ]
    good_lines = sorted(
        {line for text in texts for line in text.split("\n") if len(line) > 500}
    )[:40:10]
    # The low-quality lines are synthetic test data.
    lines = [
        good_lines[0],
        good_lines[1],
        "",
        good_lines[2].replace(" ", "$$$ "),
        good_lines[3].replace(" ", "### "),
    ]
    [prediction] = (
        documents(spark, [(1, "\n".join(lines))]).select(model.judge("text")).first()
    )
    assert prediction.line_numbers == [0, 1, 3, 4]
    assert [score > 0.5 for score in prediction.line_scores] == [
        True,
        True,
        False,
        False,
    ]
    lengths = [len(line.strip()) for line in lines if line]
    assert prediction.score == pytest.approx(
        np.average(prediction.line_scores, weights=lengths)
    )


def test_edge_case_scores_depend_only_on_text_and_match_after_reload(
    spark, model, tmp_path
):
    docs_df = documents(
        spark,
        [*edge_case_documents(), (1, "A line.\n" * 100_000), (2, "x" * 3_000_000)],
    )
    model.save(spark, str(tmp_path / "model"))
    reloaded_model = QualityModel.load(spark, str(tmp_path / "model"))
    scores = row_multiset(docs_df.select("text", model.judge("text")["score"]))
    assert scores == row_multiset(
        docs_df.repartition(5).select("text", reloaded_model.judge("text")["score"])
    )
    assert all(
        0 <= score <= 1 and ((text or "").strip() or score == 0)
        for text, score in scores
    )
    filtered_df = model.keep_good(docs_df, threshold=1e-300)
    assert filtered_df.columns == docs_df.columns
    assert row_multiset(filtered_df, "text") == {
        (text,): count for (text, score), count in scores.items() if score
    }


def test_model_without_valid_labels_keeps_all_non_blank_documents(spark):
    labels_df = create_df(
        spark,
        "doc_id bigint, quality int",
        [(None, 0), (903, None), (904, 0), (904, 1), (900, 0)],
    )
    docs_df = documents(spark, edge_case_documents())
    untrained_model = QualityModel.fit(docs_df, with_clashing_columns(labels_df))
    assert untrained_model.keep_good(docs_df).count() == sum(
        bool((text or "").strip()) for _, text in edge_case_documents()
    )
    assert (
        QualityModel.fit(documents(spark, []), labels_df)
        .keep_good(documents(spark, []))
        .isEmpty()
    )


def test_scoring_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    scored_rows = collect_sorted_tuples(
        jobs.report_quality_scores(spark, corpus_dir),
        "doc_id",
        "held_out",
        "score",
        "predicted",
    )
    assert [row[0] for row in scored_rows] == sorted(
        row["doc_id"] for row in read_input_rows(corpus_dir, "documents")
    )
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_input_rows(corpus_dir, "labels")
    }
    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and predicted == (score >= 0.7)
        confusion_matrix[true_labels.get(doc_id), predicted] += held_out
    assert (
        confusion_matrix[1, 1] > 19 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 9 * confusion_matrix[0, 1]
    )

    flipped_quality = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    labels_df = load(spark, corpus_dir, "labels").withColumn("quality", flipped_quality)
    docs_df = (
        load(spark, corpus_dir, "documents")
        .withColumns({"lang": lit("?"), "source": lit("?")})
        .repartition(3)
    )
    rescored_df = jobs.report_quality_scores(
        spark, write_input_tables(spark, tmp_path, documents=docs_df, labels=labels_df)
    )
    assert [
        score for _, score in collect_sorted_tuples(rescored_df, "doc_id", "score")
    ] == pytest.approx([row[2] for row in scored_rows])
