"""An exact similarity join of documents by the Jaccard index of their word shingles."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_json, xxhash64

from overbank.llm.components import connected_components
from overbank.llm.documents import document_key
from overbank.llm.prefix_join import PrefixJoin
from overbank.llm.shingle_sets import build_ordered_shingle_sets
from overbank.operators.relational import join_skewed
from overbank.sources.workspace import Scratch, stage

SHINGLES_PER_CELL = 1 << 17


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    cell_shingles: int = SHINGLES_PER_CELL,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents into connected components, linking pairs with at least ``percent`` Jaccard similarity.

    Each document is represented by its set of ``shingle_words``-word shingles. Words are split on ASCII
    whitespace, with A-Z lowercased, and shingles are compared by 64-bit fingerprints. Returns, for every
    row, ``doc_id``, ``doc_key``, ``n_shingles``, ``component_id`` (the smallest id in its cluster),
    ``is_first`` (whether it represents the cluster) and ``n_links`` (the number of rows it matches directly).

    Counting links requires verifying every near-duplicate pair. With ``count_links=False``, ``n_links`` is
    omitted and the same clusters are found in time linear, rather than quadratic, in the size of a dense cluster.

    A text shorter than ``shingle_words`` is a single shingle. Null, empty and blank texts match nothing.
    Long texts are not truncated. Duplicate rows match each other, and rows that share an id are
    distinguished by their text. Null ids sort last, so ``component_id`` is null only if every id in the
    cluster is null. Empty input produces empty output. Other columns are ignored.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = PrefixJoin(
            build_ordered_shingle_sets(docs, shingle_words, percent),
            percent,
            cell_shingles,
            scratch,
        )
        edges = join.counted_links() if count_links else join.connecting_links()
        components, count_cols = (
            connected_components(edges.select("set_id", "root"), scratch).toDF(
                "set_id", "root"
            ),
            [],
        )
        if count_links:
            components = (
                edges.groupBy("set_id")
                .agg(F.sum("links").alias("links"))
                .join(components, "set_id", "left")
            )
            count_cols = [
                (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
            ]

        clustered = join_skewed(join.members, components, ["set_id"], "left")
        clustered = scratch.stage(
            clustered.withColumn("root", coalesce("root", "set_id"))
        )
        representatives = clustered.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.min("doc_key").alias("first_key")
        )
        is_first = (col("doc_key") == col("first_key")).alias("is_first")
        labelled = join_skewed(clustered, representatives, ["root"]).withColumnRenamed(
            "size", "n_shingles"
        )
        return stage(
            labelled.select(
                "doc_id", "doc_key", "n_shingles", "component_id", is_first, *count_cols
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    cell_shingles: int = SHINGLES_PER_CELL,
) -> tuple[DataFrame, DataFrame]:
    """Return the similar pairs of shingle sets and the document-to-set mapping.

    The first DataFrame has ``left_set``, ``right_set`` and ``jaccard``, once per similar pair of distinct sets.
    The second has every row's ``doc_id`` and ``set_id``. See ``cluster_near_duplicates`` for edge cases.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = PrefixJoin(
            build_ordered_shingle_sets(docs, shingle_words, percent),
            percent,
            cell_shingles,
            scratch,
        )
        return stage(join.pairs()), stage(join.members.select("doc_id", "set_id"))


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_near_duplicates`` cluster, with its columns unchanged."""
    representatives = (
        cluster_near_duplicates(docs, count_links=False, **kwargs)
        .where("is_first")
        .select("doc_key")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), document_key(docs).alias("doc_key")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = keyed_docs.withColumn("repeat", row_number).where(col("repeat") == 1)
    return deduplicated.join(representatives, "doc_key", "left_semi").select("row.*")
