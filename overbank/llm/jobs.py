"""Jobs that apply each corpus operator to a full table and report per-row results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    crc32,
    explode,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from overbank.llm.archive_reader import read_index, read_records, resolve_revisits
from overbank.llm.archive_writer import write_packages
from overbank.llm.chat_template import ChatTemplate, format_reply_trees
from overbank.llm.curriculum import plan_curriculum, build_ramp_schedule
from overbank.llm.decontamination import find_contamination
from overbank.llm.documents import select_keyed_documents, tokenize_words
from overbank.llm.jaccard_join import cluster_near_duplicates
from overbank.llm.quality_classifier import QualityModel, is_held_out
from overbank.llm.quality_rules import apply_quality_rules
from overbank.llm.reply_trees import turns_to_messages
from overbank.llm.sharding import shard_rows
from overbank.llm.substring_dedup import remove_repeated_passages
from overbank.llm.tables import load
from overbank.llm.url_filter import apply_url_rules
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import Scratch, stage

SOURCE_WEIGHTS = (3, 1, 2)
# Each rule is (host, path prefix, verdict).
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)


def report_benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 13, slop: int = 0
) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and hash of the matched items."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(docs, benchmark, window, slop=slop).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as a single training text, with its loss mask spans."""
    formatted = format_reply_trees(
        turns_to_messages(load(spark, data_dir, "conversations"))
    )
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def audit_chat_format(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format each conversation, parse it back, and hash the parsed turns and the text in the loss spans."""
    formatted = col("formatted")
    parsed = format_reply_trees(turns_to_messages(turns), template).select(
        col("tree_id").alias("conv_id"),
        template.parse(formatted).alias("turns"),
        array_join(template.loss_texts(formatted, col("loss_spans")), "").alias(
            "learned"
        ),
        length(formatted).cast("long").alias("formatted_chars"),
    )
    transcript = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(transcript, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def report_url_filtering(
    spark: SparkSession, data_dir: str, rules=URL_RULES
) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    rule_col = explode(
        lit([list(rule) for rule in rules]).cast("array<array<string>>")
    ).alias("rule")
    fields = (
        col("rule")[index].alias(name)
        for index, name in enumerate(["host", "path", "verdict"])
    )
    return apply_url_rules(
        load(spark, data_dir, "pages"), spark.range(1).select(rule_col).select(*fields)
    ).drop("url")


def report_repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents and report the removed word count and a hash of the remaining text."""
    deduplicated = remove_repeated_passages(load(spark, data_dir, "documents"), window)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def report_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much source boilerplate it contains, and whether it is kept."""
    evaluated = apply_quality_rules(load(spark, data_dir, "documents"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        n_removed_lines,
        "n_removed_words",
        "depleted"
    )


def audit_archive_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages and report the records read back. The packages are retained if ``output_dir`` is given."""
    with Scratch(spark) as scratch:
        packages = write_packages(
            load(spark, data_dir, "pages"), output_dir or scratch.new_path()
        )
        records = read_records(read_index(packages)).withColumn(
            "payload_bytes", length("payload").cast("long")
        )
        records = stage(records.drop("payload", "location", "url"))
    resolved = resolve_revisits(records, "payload_bytes")
    return resolved.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def report_quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document with a line-level quality model trained without the labels of the 25% holdout set."""
    docs = load(spark, data_dir, "documents")
    model = QualityModel.fit(
        docs, load(spark, data_dir, "labels").where(~is_held_out())
    )
    predictions = docs.select("doc_id", model.judge("text").alias("judged"))
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "judged.score",
        (col("judged.score") >= threshold).cast("int").alias("predicted"),
        size("judged.line_scores").alias("n_lines"),
        size(F.filter("judged.line_scores", lambda score: score < 0.5)).alias(
            "n_bad_lines"
        ),
    )


def report_source_mix(
    spark: SparkSession, data_dir: str, budget_ratio: float = 1.5, max_epochs: int = 2
) -> DataFrame:
    """Report how many words the curriculum samples from each document, and when the document first appears."""
    docs = select_keyed_documents(load(spark, data_dir, "documents"), "source")
    doc_sizes = docs.select(
        "doc_id", "doc_key", "source", size(tokenize_words("text")).alias("size")
    )
    schedule = build_ramp_schedule(docs, SOURCE_WEIGHTS)
    plan = plan_curriculum(
        doc_sizes, schedule, col("size"), col("doc_key"), budget_ratio, max_epochs
    )
    sample_stats = plan.draws.groupBy("row_id").agg(
        F.sum("size").alias("taken"),
        F.min("position").alias("first_position"),
        F.min("step").alias("first_step"),
    )
    report = join_skewed(
        plan.rows.join(sample_stats, "row_id", "left").fillna(0, "taken"),
        plan.sources,
        ["source"],
    )
    return report.select(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "first_position",
        "first_step",
    )


def report_shard_assignment(
    spark: SparkSession, data_dir: str, shard_count: int = 16
) -> DataFrame:
    """Report each document's shard and slot. Identical texts are co-located and shards are balanced by byte size."""
    docs = select_keyed_documents(load(spark, data_dir, "documents")).select(
        "doc_id",
        "doc_key",
        (octet_length("text") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        xxhash64("text").alias("content"),
    )
    return shard_rows(
        docs, col("size"), col("content"), [col("doc_key")], shard_count
    ).select(
        "row.doc_id",
        "size",
        "row.text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Report each document's near-duplicate cluster and its number of direct matches."""
    clusters = cluster_near_duplicates(
        load(spark, data_dir, "documents"), shingle_words, percent
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")
