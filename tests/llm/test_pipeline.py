from collections import Counter

import pytest

import corpus_pipeline
from overbank.llm.tables import load
from overbank.sources.workspace import stage
from tests.llm.support import (
    row_multiset,
    documents,
    edge_case_documents,
    split_on_whitespace,
)
from tests.llm.test_decontamination import brute_force_contamination
from tests.llm.test_jaccard_join import classes
from tests.support import read_input_rows


def test_each_stage_consumes_previous_stage_output(spark, corpus_dir, monkeypatch):
    staged_dfs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "stage",
        lambda df: staged_dfs.append(stage(df)) or staged_dfs[-1],
    )
    shards_df = corpus_pipeline.run(spark, corpus_dir)
    columns = load(spark, corpus_dir, "documents").columns
    assert [df.columns for df in staged_dfs] == [columns] * 4 + [
        [*columns, "shard", "slot"]
    ]
    filtered, deduplicated, decontaminated, mixed = (
        list(row_multiset(df, "doc_id", "text").elements()) for df in staged_dfs[:4]
    )

    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in dict(filtered))
        for row in read_input_rows(corpus_dir, "labels")
    )
    assert (
        confusion_matrix[1, True] > 19 * confusion_matrix[1, False]
        and confusion_matrix[0, False] > 19 * confusion_matrix[0, True]
    )
    assert sorted(dict(deduplicated)) == sorted(
        {component_id for _, _, component_id, _ in classes(filtered)}
    )
    items = [
        (row["item_id"], row["text"])
        for row in read_input_rows(corpus_dir, "benchmark")
    ]
    assert sorted(dict(decontaminated)) == sorted(
        doc_id
        for doc_id, num_words, hits, _ in brute_force_contamination(deduplicated, items)
        if 20 * len(hits) < num_words
    )
    assert len(filtered) > len(deduplicated) > len(decontaminated)

    assert set(mixed) <= set(decontaminated) and set(Counter(mixed).values()) == {1, 2}
    word_counts = [
        sum(len(split_on_whitespace(text)) for _, text in rows)
        for rows in (decontaminated, mixed)
    ]
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], rel=0.02)
    assert row_multiset(shards_df, "doc_id", "text") == Counter(mixed)
    ids_in_training_order = iter(
        row.doc_id
        for path in sorted(staged_dfs[3].inputFiles())
        for row in spark.read.parquet(path).collect()
    )
    assert all(
        row.doc_id in ids_in_training_order
        for row in shards_df.where("shard = 3").orderBy("slot").collect()
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_conflicting_columns(
    spark, corpus_dir, name, apply
):
    docs_df = documents(spark, edge_case_documents())
    result_df = apply(spark, docs_df, corpus_dir)
    assert result_df.columns == docs_df.columns
    input_rows, output_rows = (
        row_multiset(df.drop("shard", "slot")) for df in (docs_df, result_df)
    )
    assert output_rows.keys() <= input_rows.keys()
    if name in ("benchmark_decontamination", "sharding"):
        assert output_rows == input_rows
    elif name == "ngram_jaccard_join":
        assert Counter(row[0] for row in (input_rows - output_rows).elements()) == {
            906: 1,
            None: 1,
            907: 1,
        }
    else:
        assert all(
            split_on_whitespace(row[1]) and count <= 2 * input_rows[row]
            for row, count in output_rows.items()
        )


def test_quality_filter_gives_same_result_for_unlabelled_batch_and_corpus(
    spark, corpus_dir
):
    corpus_df = load(spark, corpus_dir, "documents")
    batch_df = corpus_df.withColumn("doc_id", -1 - corpus_df["doc_id"])
    filtered_corpus, filtered_batch = (
        row_multiset(
            corpus_pipeline.keep_good_documents(spark, docs_df, corpus_dir), "text"
        )
        for docs_df in (corpus_df, batch_df)
    )
    assert (
        filtered_batch == filtered_corpus
        and 0 < filtered_batch.total() < corpus_df.count()
    )


def test_empty_input_returns_no_shards(spark, corpus_dir):
    docs_df = documents(spark, [])
    for _, apply in corpus_pipeline.STAGES:
        docs_df = stage(apply(spark, docs_df, corpus_dir))
    assert docs_df.isEmpty()
