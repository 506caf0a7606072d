"""Detect benchmark contamination in training documents by searching a positional index for benchmark n-grams."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
)

from overbank.llm.documents import select_keyed_documents, exclude_documents
from overbank.llm.inverted_index import PositionalIndex, tokenize_terms
from overbank.sources.workspace import Scratch, stage


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Report the n-gram overlap between each row of ``docs`` and the items in ``benchmark``.

    Searches for every n-gram of ``window`` words in an item, or for the whole item if it is shorter.
    ``slop`` allows up to that many intervening words. All words within a match count as matched.
    Pass a prebuilt ``index`` of ``docs`` to check multiple benchmarks without reindexing.

    Returns ``doc_id``, ``doc_key``, ``n_words``, ``n_hit``, ``hit_spans`` (disjoint word ranges),
    ``item_ids`` (sorted) and ``contaminated``, which is true when there is a match and the matches
    cover at least ``min_percent`` percent of the document's words.

    Null and empty texts have no words in either input, and texts are never truncated. Each row is
    evaluated on its own text, even if its ID is null or duplicated. Duplicate items count once, and an
    item with a null ID still matches but is omitted from ``item_ids``. An empty benchmark produces no
    matches, and empty ``docs`` produces an empty result. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        index = index or PositionalIndex.build(docs, scratch.new_path())
        ngrams = _extract_benchmark_ngrams(benchmark, window)
        phrases = scratch.stage(
            ngrams.select("terms")
            .distinct()
            .withColumn("phrase_id", monotonically_increasing_id())
        )
        matches = (
            index.proximity_matches(phrases, slop)
            if slop
            else index.phrase_matches(phrases)
        )

        phrase_items = ngrams.join(phrases, "terms").select("phrase_id", "item_id")
        matched_items = (
            matches.select("doc_key", "phrase_id")
            .distinct()
            .join(phrase_items, "phrase_id")
        )
        items_by_doc = matched_items.groupBy("doc_key").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )

        report = select_keyed_documents(docs).join(
            index.document_lengths(), "doc_key", "left"
        )
        report = report.join(_merge_spans(matches), "doc_key", "left").join(
            items_by_doc, "doc_key", "left"
        )
        n_hit = coalesce("n_hit", lit(0))
        return stage(
            report.select(
                "doc_id",
                "doc_key",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("hit_spans", array()).alias("hit_spans"),
                coalesce("item_ids", array()).alias("item_ids"),
                ((n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))).alias(
                    "contaminated"
                ),
            )
        )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **kwargs) -> DataFrame:
    """Remove the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    report = find_contamination(docs, benchmark, **kwargs)
    return exclude_documents(
        docs, stage(report.where("contaminated").select("doc_key"))
    )


def _extract_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    items = benchmark.select("item_id", tokenize_terms("text").alias("words")).where(
        size("words") > 0
    )
    starts = items.withColumn(
        "start",
        explode(sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))),
    )
    return starts.select(
        "item_id", F.slice("words", "start", ngram_size).alias("terms")
    ).distinct()


def _merge_spans(matches: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent match spans per document, and count the words they cover."""
    doc_window = Window.partitionBy("doc_key").orderBy("start")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    longest_matches = matches.groupBy("doc_key", "start").agg(F.max("end").alias("end"))
    with_gap_flag = longest_matches.withColumn("after_gap", col("start") > prev_max_end)
    with_span_id = with_gap_flag.withColumn(
        "span", count_if("after_gap").over(doc_window)
    )
    spans = with_span_id.groupBy("doc_key", "span").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return spans.groupBy("doc_key").agg(
        F.sum(col("end") - col("start")).alias("n_hit"),
        sort_array(collect_list(struct("start", "end"))).alias("hit_spans"),
    )
