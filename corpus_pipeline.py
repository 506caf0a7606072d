"""Corpus pipeline that filters, deduplicates, decontaminates, mixes and shards raw documents for training.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
returns rows of ``docs`` with all input columns preserved, regardless of their names. Text is never
truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    xxhash64,
)

from overbank.cli import main
from overbank.llm.curriculum import plan_curriculum, build_ramp_schedule
from overbank.llm.decontamination import decontaminate
from overbank.llm.documents import document_key, tokenize_words
from overbank.llm.jaccard_join import drop_near_duplicates
from overbank.llm.jobs import SOURCE_WEIGHTS
from overbank.llm.quality_classifier import QualityModel, is_held_out
from overbank.llm.sharding import shard_rows
from overbank.llm.tables import load
from overbank.sources.workspace import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the line-level quality model scores below 0.7, including null and empty texts.

    The model is trained on the labeled ``documents`` table, so a row's score does not depend on its
    id or on the other rows of ``docs``. Identical texts get the same score.
    """
    train_labels = load(spark, sf_dir, "labels").where(~is_held_out())
    return QualityModel.fit(load(spark, sf_dir, "documents"), train_labels).keep_good(
        docs
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each cluster.

    Exact duplicate rows are reduced to one. Rows with empty text are kept.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words are quoted from the benchmark.

    Only the text is compared. Rows with empty text are kept.
    """
    return decontaminate(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times according to the curriculum and return the rows in training order.

    Rows without words are never sampled. Null is treated as a single source, and duplicate rows are
    counted separately.
    """
    schedule = build_ramp_schedule(docs, SOURCE_WEIGHTS)
    return plan_curriculum(
        docs, schedule, size(tokenize_words("text")), document_key(docs)
    ).training_rows()


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates, to one of 16 shards and to its own slot.

    Existing ``shard`` and ``slot`` columns are overwritten. Identical texts are linked by their hash,
    and null is treated as empty text. Slots follow the storage order of the rows, so that each shard
    covers the whole curriculum.
    """
    text = coalesce("text", lit(""))
    storage_order = [
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    ]
    sharded_df = shard_rows(docs, octet_length(text) + 1, xxhash64(text), storage_order)
    row_with_shard = (
        col("row").withField("shard", col("shard")).withField("slot", col("slot"))
    )
    return sharded_df.select(row_with_shard.alias("row")).select("row.*")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_class),
    ("benchmark_decontamination", drop_benchmark_quotes),
    ("source_mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory for the next stage."""
    docs = load(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(jobs={"run": run})
